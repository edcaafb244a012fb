"""Parse CSV text stored in a column.

Spark's `from_csv` needs one schema for all rows, whereas delivered files differ in the number
and order of their columns. These expressions return arrays instead.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import null_if_empty

# Matches a comma and the next field: up to the closing quote if quoted, else to the next comma.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def split_lines(text: Column) -> Column:
    """Split text into lines, dropping the byte order mark and any empty or space-only lines."""
    lines = F.split(F.regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n")
    return F.filter(lines, lambda line: F.trim(line) != "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Empty fields become null; whitespace is preserved."""
    return F.transform(_split_raw_fields(line), _unquote)


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return F.array_size(_split_raw_fields(line))


def header_key(header: Column) -> Column:
    """Normalize a header: trim, lowercase, and replace spaces and hyphens with underscores."""
    return F.translate(F.lower(F.btrim(header, F.lit(string.whitespace))), " -", "__")


def header_or_default(header: Column, position: Column) -> Column:
    """Return the header, or Spark's default name `_c<position>` (zero-based) if it is null."""
    return F.coalesce(header, F.concat(F.lit("_c"), position.cast("string")))


def _split_raw_fields(line: Column) -> Column:
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, null_if_empty(unquoted)).otherwise(null_if_empty(field))
