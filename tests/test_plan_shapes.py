"""Regression tests for the physical plan properties that cluster performance depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.ranking import sort_rows
from tallyloom.plans.cleaning.exports import read_exports
from tallyloom.plans.cleaning.prices import read_pricing
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.plans.cleaning.warehouse import read_warehouse_sales
from tallyloom.plans.registry import discover_batch_jobs
from tallyloom.plans.reports import domestic, exports
from tallyloom.session import temporary_settings
from tests.support import executed_plans


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "read", [read_sales, read_exports, read_pricing, read_warehouse_sales]
)
def test_cleaning_uses_no_shuffles_or_python_udfs(spark, data_dir, plan_of, read):
    plan_operators = set(operators(plan_of(read(spark, data_dir))))
    assert plan_operators <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


def test_report_prunes_columns_and_scans_and_parses_once(spark, data_dir, plan_of):
    plan = plan_of(domestic.monthly_sales_by_category(read_sales(spark, data_dir)))
    expected_schema = "struct<sale_date:string,style:string,qty:string,amount:string>"
    assert re.findall(r"ReadSchema: (.*)", plan) == [expected_schema]
    assert plan.count("as decimal(18,4))") == 1
    assert "TakeOrderedAndProject" in plan


def test_top_customers_report_uses_broadcast_semi_join(spark, data_dir, plan_of):
    plan = plan_of(
        exports.monthly_sales_by_top_customers(read_exports(spark, data_dir))
    )
    assert "BroadcastHashJoin LeftSemi" in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("top_categories", 1),
        ("dedupe_sales", 1),
        ("sku_overview_sql", 1),
        ("reconcile_warehouse_with_reports", 1),
        ("revenue_cube", 2),
        ("rolling_sku_revenue", 2),
        ("top_skus_per_month", 2),
        ("sales_at_price_in_force", 2),
        ("restate_monthly_revenue", 3),
    ],
)
def test_number_of_shuffles(spark, data_dir, plan_of, job, shuffles):
    plan_operators = operators(plan_of(discover_batch_jobs()[job](spark, data_dir)))
    assert plan_operators.count("Exchange") == shuffles
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(plan_operators)


@pytest.mark.parametrize(
    "job", ["pricing_across_platforms", "max_price_diff_across_platforms"]
)
def test_price_report_is_sorted_once(spark, data_dir, job):
    with executed_plans(spark) as plans:
        discover_batch_jobs()[job](spark, data_dir).collect()
    assert sum("rangepartitioning" in plan for plan in plans) == 1


def test_null_profiles_scan_each_table_once(spark, data_dir, plan_of):
    assert (
        operators(
            plan_of(discover_batch_jobs()["null_profiles"](spark, data_dir))
        ).count("Scan")
        == 3
    )


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(discover_batch_jobs()["top_skus_per_month"](spark, data_dir))
    assert operators(plan).count("WindowGroupLimit") == 2


def test_sort_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 8_000, 1, 8).select(
        F.expr("if(id % 2 = 0, 0, id) AS spread")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_rows = (
            sort_rows(skewed_df, "spread")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert [row.spread for row in sorted_rows] == sorted(
        row.spread for row in sorted_rows
    )
    assert len({row.task for row in sorted_rows if row.spread == 0}) >= 3
