"""Missing-value handling, label normalization and regex matching."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a blank style, SKU, size or courier status in the reports.
UNKNOWN = "Unknown"

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null, preserving whitespace and tokens such as `NA`."""
    return F.when(text != "", text)


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace strings that exactly match a missing-value token with null."""
    return F.when(~text.isin(*tokens), text)


def is_blank(text: Column) -> Column:
    """Check whether the text is null or empty. The result is never null."""
    return text.isNull() | (text == "")


def fill_blank(text: Column, default: str = UNKNOWN) -> Column:
    """Replace null or empty strings with `default`, preserving whitespace."""
    return F.when(text != "", text).otherwise(default)


def null_if_unknown(label: Column) -> Column:
    """Replace the `UNKNOWN` placeholder from `fill_blank` with null."""
    return F.when(label != UNKNOWN, label)


def map_values(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the text in `mapping` by exact match. Return null for unmapped values."""
    return F.coalesce(*[F.when(text == key, value) for key, value in mapping.items()])


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so the result is locale-independent."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def label_key(text: Column) -> Column:
    """Trim and uppercase a manually entered label. Return null if the result is empty."""
    return ascii_upper(null_if_empty(F.trim(text)))


def plain_sku(sku: Column) -> Column:
    """Normalize a SKU to uppercase ASCII letters and digits to tolerate common entry errors."""
    return ascii_upper(F.regexp_replace(sku, "[^A-Za-z0-9]+", ""))


def plain_name(name: Column) -> Column:
    """Normalize a customer name: uppercase it and remove spaces, periods and commas."""
    return F.translate(F.upper(name), " .,", "")


def is_pattern(text: Column) -> Column:
    """Whether the text is a valid Java regular expression. Null counts as the empty pattern."""
    pattern = F.coalesce(text, F.lit(""))
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def matches_pattern(text: Column, pattern: str | None) -> Column:
    """Search for a regex, ignoring case. A None or empty pattern matches anything, even null."""
    return text.rlike(f"(?iu){pattern}") if pattern else F.lit(True)


def digest(text: Column) -> Column:
    """Return the binary SHA-256 hash of the text, for use as a fixed-size key."""
    return F.unhex(F.sha2(text, 256))
