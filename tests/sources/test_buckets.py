"""Tests that bucketed writes preserve all rows and their partitioning."""

import pytest

from tallyloom.sources.buckets import write_bucketed
from tests.support import (
    assert_rows_equal,
    executed_plans,
    make_df,
    get_shuffled_columns,
)

ROWS = [
    (None, "a"),
    (None, None),
    (1, "b"),
    (1, "b"),
    *((key, "c") for key in range(2, 50)),
]


def test_prepartitioned_rows_are_written_unsorted_and_grouped_without_shuffle(
    spark, tmp_path
):
    partitioned_df = make_df(spark, "k long, v string", ROWS).repartition(3, "k")
    with executed_plans(spark) as plans:
        counts = dict(
            write_bucketed(partitioned_df, str(tmp_path), ["k"], 3)
            .groupBy("k")
            .count()
            .collect()
        )
    assert counts == {None: 2, 1: 2} | dict.fromkeys(range(2, 50), 1)
    assert [columns for plan in plans for columns in get_shuffled_columns(plan)] == [
        {"k", "v"}
    ]
    assert not any("Sort (" in plan for plan in plans)
    assert len(list(tmp_path.glob("*.parquet"))) == 3


@pytest.mark.parametrize("rows", [ROWS, []])
def test_write_overwrites_existing_data_and_leaves_no_catalog_table(
    spark, tmp_path, rows
):
    tables_before = spark.catalog.listTables()
    for input_rows in ([(99, "old")], rows):
        bucketed_df = write_bucketed(
            make_df(spark, "k long, v string", input_rows), str(tmp_path), ["k"], 5
        )
    assert_rows_equal(bucketed_df, rows)
    assert spark.catalog.listTables() == tables_before
