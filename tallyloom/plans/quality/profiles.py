"""Column profiling: null counts and parse failure counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES, EXPORT_SALES, PRICE_LIST
from tallyloom.functions.numbers import parse_digits
from tallyloom.functions.rowwise import all_not_null
from tallyloom.functions.text import is_blank, null_if_empty
from tallyloom.operators.aggregates import count_nulls
from tallyloom.operators.columns import column
from tallyloom.plans.cleaning.exports import (
    EXPORT_RULES,
    REQUIRED_EXPORT_COLUMNS,
    is_sale_line,
    parse_exports,
)
from tallyloom.plans.cleaning.prices import PRICE_INT_COLUMNS
from tallyloom.plans.cleaning.rules import CleaningRule
from tallyloom.plans.cleaning.sales import SALES_RULES, is_reportable, parse_sales
from tallyloom.sources.parquet import read_feed

# For each raw table, the rules that parse strings into another type and can therefore fail.
TYPED_RULES = (
    (DOMESTIC_SALES, [SALES_RULES[name] for name in ("date", "qty", "amount", "b2b")]),
    (
        EXPORT_SALES,
        [EXPORT_RULES[name] for name in ("date", "pieces", "rate", "gross_amount")],
    ),
    (PRICE_LIST, [CleaningRule(name, parse_digits) for name in PRICE_INT_COLUMNS]),
)


def null_profiles(sales: DataFrame, exports: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the `null_count` per `column_name` for five datasets, scanning each raw table once.

    The datasets are the three raw tables, where empty strings count as null as they do in CSV,
    and the two cleaned sales tables.
    """
    parsed_sales = parse_sales(sales, keep=[_gaps(sales)]).withColumn(
        "_kept", is_reportable()
    )
    ledger = parse_exports(
        exports, keep=[_gaps(exports), is_sale_line().alias("_kept")]
    )
    ledger = ledger.withColumn(
        "_kept", F.col("_kept") & all_not_null(REQUIRED_EXPORT_COLUMNS)
    )
    profiles = [
        _count_nulls(parsed_sales, DOMESTIC_SALES.name, "clean_sales"),
        _count_nulls(ledger, EXPORT_SALES.name, "clean_international_sales"),
        _count_nulls(prices.select(_gaps(prices)), PRICE_LIST.name),
    ]
    return reduce(DataFrame.unionByName, profiles)


def _gaps(raw: DataFrame) -> Column:
    """Build a struct with a missing-value flag for each raw column."""
    checks = {"string": is_blank}
    flags = [
        checks.get(dtype, F.isnull)(column(name)).alias(name)
        for name, dtype in raw.dtypes
    ]
    return F.struct(*flags).alias("_gaps")


def _count_nulls(df: DataFrame, raw_name: str, cleaned_name: str = "") -> DataFrame:
    """Count missing raw values (`_gaps`) in all rows, and cleaned-column nulls in `_kept` rows."""
    missing = {
        (raw_name, name): F.col("_gaps")[name] for name in df.select("_gaps.*").columns
    }
    for name in df.drop("_gaps", "_kept").columns:
        missing[cleaned_name, name] = F.col("_kept") & F.isnull(name)
    counts = [
        F.struct(*map(F.lit, key), F.count_if(is_null))
        for key, is_null in missing.items()
    ]
    profile = df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    return profile.toDF("dataset", "column_name", "null_count")


class NullCounter:
    """Collects null counts as observed metrics during writes, avoiding a separate scan."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._observations: dict[str, Observation] = {}

    def watch(self, df: DataFrame, dataset: str) -> DataFrame:
        """Return `df` with an observation that counts its nulls when it is first written."""
        self._observations[dataset] = Observation()
        return df.observe(self._observations[dataset], *count_nulls(df))

    def counts(self) -> DataFrame:
        """Return the null counts with the same schema as `null_profiles`.

        Blocks until all observed datasets have been written.
        """
        counts = [
            F.struct(F.lit(dataset), F.lit(name), F.lit(count).cast("bigint"))
            for dataset, observation in self._observations.items()
            for name, count in observation.get.items()
        ]
        profile = self._spark.range(1, numPartitions=1).select(
            F.inline(F.array(*counts))
        )
        return profile.toDF("dataset", "column_name", "null_count")


def parse_failure_profile(
    raw: DataFrame, rules: Sequence[CleaningRule], source_table: str
) -> DataFrame:
    """Count missing, parsed and failed rows per rule, and find the most common invalid value.

    Only invalid values enter the grouping key, so a column's valid values are pre-aggregated into
    one row before the shuffle.
    """
    outcomes = raw.select(F.inline(F.array(*map(_parse_outcome, rules))))
    outcome_counts = outcomes.groupBy("column_name", "is_missing", "failure").count()
    is_missing = F.col("is_missing")
    has_failed = F.col("failure").isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    top_failure = F.min(F.when(has_failed, F.struct(-F.col("count"), "failure")))
    profile = outcome_counts.groupBy("column_name").agg(
        count_rows_where(is_missing).alias("missing_rows"),
        count_rows_where(~is_missing & ~has_failed).alias("parsed_rows"),
        count_rows_where(has_failed).alias("failed_rows"),
        top_failure["failure"].alias("top_failure"),
    )
    source_columns = raw.sparkSession.range(1).select(
        F.lit(source_table).alias("source_table"),
        F.explode(F.lit([rule.source for rule in rules])).alias("column_name"),
    )
    full_profile = source_columns.join(profile, "column_name", "left").fillna(0)
    return full_profile.select("source_table", *profile.columns)


def _parse_outcome(rule: CleaningRule) -> Column:
    raw_value = F.col(rule.source)
    return F.struct(
        F.lit(rule.source).alias("column_name"),
        is_blank(raw_value).alias("is_missing"),
        F.when(rule.value().isNull(), null_if_empty(raw_value)).alias("failure"),
    )


def run_null_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column, before and after cleaning."""
    sales = read_feed(spark, data_dir, DOMESTIC_SALES)
    exports = read_feed(spark, data_dir, EXPORT_SALES)
    prices = read_feed(spark, data_dir, PRICE_LIST)
    return null_profiles(sales, exports, prices)


def run_parse_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and parse failures separately for every typed column."""
    profiles = [
        parse_failure_profile(read_feed(spark, data_dir, feed), rules, feed.name)
        for feed, rules in TYPED_RULES
    ]
    return reduce(DataFrame.unionByName, profiles)
