"""Parse numbers and booleans. Invalid input returns null whether or not ANSI mode is on.

Spark's casts accept values that are not valid numbers in a sales export (`1.5f`, `NaN`, non-ASCII
digits) and incur an exception for each value they reject, so a regex guards every cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use exact decimals for money so that sums and rankings do not depend on row order.
MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"

_MANTISSA_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_INTEGER_PATTERN = r"\A\s*+[+-]?+[0-9]++\s*+\z"
_FIXED_POINT_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}\s*+\z"
_NUMBER_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}(?:[eE][+-]?+[0-9]++)?+\s*+\z"


def is_integer(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional sign and surrounding whitespace."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Like `is_integer`, but a decimal point and an exponent are allowed too."""
    return text.rlike(_NUMBER_PATTERN)


def strip_thousands_separators(text: Column) -> Column:
    """Remove every comma."""
    return F.replace(text, F.lit(","))


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount, rounding half away from zero to four decimal places."""
    return (
        F.when(text.rlike(_FIXED_POINT_PATTERN), text)
        .otherwise(_sanitize_exponent(text))
        .try_cast(MONEY_TYPE)
    )


def parse_quantity(text: Column, dtype: str = "int") -> Column:
    """Parse a quantity, truncating toward zero: `1.0` becomes 1 and `-2.7` becomes -2."""
    truncated = F.concat(F.substring_index(text, ".", 1), F.lit(".0"))
    decimal_text = F.when(text.rlike(_FIXED_POINT_PATTERN), truncated).otherwise(
        _sanitize_exponent(text)
    )
    return F.when(is_integer(text), text.try_cast(dtype)).otherwise(
        decimal_text.try_cast("decimal(38,18)").try_cast(dtype)
    )


def parse_double(text: Column) -> Column:
    """Parse a number as a double. Return null if it is not finite."""
    value = F.when(is_number(text), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_digits(text: Column) -> Column:
    """Parse digits and commas as an int. Return null for signs, decimals, whitespace or words."""
    digits = strip_thousands_separators(text)
    return F.when(text.rlike(r"\A,*+[0-9][0-9,]*+\z"), digits.try_cast("int"))


def parse_bool(text: Column) -> Column:
    """Parse common boolean strings, ignoring case and surrounding whitespace."""
    return F.when(text.rlike(r"(?i)\A\s*+(?:false|f|no|n|0)\s*+\z"), False).when(
        text.rlike(r"(?i)\A\s*+(?:true|t|yes|y|1)\s*+\z"), True
    )


def _sanitize_exponent(text: Column) -> Column:
    """Number text that is safe to cast to a decimal; `1e-999999999` would stall the cast."""
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        is_number(text), F.when(magnitude < 1e-20, "0").when(magnitude < 1e20, text)
    )
