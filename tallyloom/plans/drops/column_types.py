"""Infer column types per delivered file to show where sampling the first rows gets them wrong."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import CSV_DROPS
from tallyloom.functions.csv_text import header_or_default, split_fields
from tallyloom.functions.numbers import is_integer, is_number
from tallyloom.functions.rowwise import first_matching_label
from tallyloom.functions.text import null_if_missing
from tallyloom.operators.filters import drop_unparsed
from tallyloom.plans.drops.reading import explode_data_lines, parse_files
from tallyloom.sources.parquet import read_feed

# One bit flag per value type, so a column's types can be aggregated with a bitwise OR.
_BOOLEAN, _INTEGER, _FLOAT, _TEXT = 1, 2, 4, 8


def infer_csv_types(drops: DataFrame, sample_rows: int = 100) -> DataFrame:
    """Infer each file's column types from its first `sample_rows` rows and from all rows.

    The inferred type is the first of `empty`, `boolean`, `integer`, `float` and `text` that fits
    all values, ignoring missing-value tokens.
    """
    cells = explode_data_lines(drops).select(
        "file_id",
        "row_no",
        F.posexplode(split_fields(F.col("line"))).alias("column_no", "value"),
    )
    type_masks = (
        cells.withColumn("kind", _infer_value_type(F.col("value")))
        .groupBy("file_id", "column_no")
        .agg(
            F.bit_or(F.when(F.col("row_no") <= sample_rows, F.col("kind"))).alias(
                "in_sample"
            ),
            F.bit_or("kind").alias("in_full"),
        )
    )
    columns = drop_unparsed(parse_files(drops), "header").select(
        "file_id", F.posexplode("header").alias("column_no", "heading")
    )
    return columns.join(type_masks, ["file_id", "column_no"], "left").select(
        "file_id",
        "column_no",
        header_or_default(F.col("heading"), F.col("column_no")).alias("column_name"),
        _resolve_column_type(F.zeroifnull("in_sample")).alias("sample_type"),
        _resolve_column_type(F.zeroifnull("in_full")).alias("full_type"),
    )


def _infer_value_type(value: Column) -> Column:
    return (
        F.when(null_if_missing(value).isNull(), 0)
        .when(value.rlike(r"(?i)\A(?:true|false)\z"), _BOOLEAN)
        .when(~is_number(value), _TEXT)
        .when(is_integer(value) & value.try_cast("bigint").isNotNull(), _INTEGER)
        .otherwise(_FLOAT)
    )


def _resolve_column_type(type_mask: Column) -> Column:
    allowed_masks = {
        "empty": 0,
        "boolean": _BOOLEAN,
        "integer": _INTEGER,
        "float": _INTEGER | _FLOAT,
    }
    conditions = {
        name: type_mask.bitwiseOR(mask) == mask for name, mask in allowed_masks.items()
    }
    return first_matching_label({**conditions, "text": F.lit(True)})


def run_infer_csv_types(
    spark: SparkSession, data_dir: str, sample_rows: int = 100
) -> DataFrame:
    """Infer each delivered file's column types from its first rows and from all rows."""
    return infer_csv_types(read_feed(spark, data_dir, CSV_DROPS), sample_rows)
