"""Parse the text of CSV files into lines and fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.feeds import Feed
from tallyloom.functions.csv_text import header_key, split_fields, split_lines
from tallyloom.operators.columns import normalize_name

LINES_PER_BLOCK = 2_000


def parse_files(drops: DataFrame) -> DataFrame:
    """Add each file's `header` fields, their normalized `names`, and its data `lines`.

    All three columns are null for a file without a header.
    """
    lines = F.col("lines")
    return (
        drops.withColumn("lines", split_lines(F.col("csv_text")))
        .withColumns(
            {
                "header": split_fields(F.get(lines, 0)),
                "lines": F.when(
                    F.array_size(lines) > 0, F.slice(lines, 2, F.array_size(lines))
                ),
            }
        )
        .withColumn("names", F.transform("header", header_key))
    )


def explode_data_lines(
    drops: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return one row per data `line`, with `file_id`, `header`, `names` and a 1-based `row_no`.

    Each file is a single value, so it starts in a single task. That task only splits it into
    blocks, which are repartitioned across the cluster before their lines are parsed and cleaned.
    """
    offsets = F.sequence(F.lit(0), F.array_size("lines"), F.lit(lines_per_block))
    slices = F.transform(
        offsets, lambda offset: F.slice("lines", offset + 1, lines_per_block)
    )
    file_columns = ["file_id", "header", "names"]
    blocks = parse_files(drops).select(
        *file_columns, F.posexplode(slices).alias("block", "lines")
    )
    lines = blocks.repartition("file_id", "block").select(
        *file_columns, "block", F.posexplode("lines").alias("offset", "line")
    )
    row_no = F.col("block").cast("bigint") * lines_per_block + F.col("offset") + 1
    return lines.select(*file_columns, row_no.alias("row_no"), "line")


def parse_feed_rows(
    drops: DataFrame, feed: Feed, columns: Sequence[str], *extra: Column
) -> DataFrame:
    """Parse data lines into raw `feed` rows, resolving columns by name from each file's header.

    Columns missing from a file or a short line are null. `extra` expressions can reference the
    `header`, `names` and `fields` arrays.
    """

    def extract_field(name: str) -> Column:
        position = F.array_position("names", normalize_name(feed.headers[name])).cast(
            "int"
        )
        return F.get("fields", position - 1).alias(name)

    lines = explode_data_lines(drops).withColumn("fields", split_fields(F.col("line")))
    return lines.select("file_id", "row_no", *map(extract_field, columns), *extra)
