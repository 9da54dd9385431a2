"""Numeric helpers for timing data, where numbers may be stored as strings or be NaN.

Spark orders NaN above every number, so a plain ``value > 0`` is true for NaN. These helpers treat it as missing.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from lapwise.functions import ColumnOrName, as_column

# Spark's cast alone would also accept Java literals such as '91.5d' and '0x1p6'. The quantifiers are
# possessive to avoid backtracking over long digit sequences in malformed values.
_DECIMAL_TEXT = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    # x % inf is x for finite x and NaN otherwise. A conditional would evaluate the expression twice.
    return nan_to_null(as_column(value) % math.inf)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is greater than zero. False for null and NaN."""
    return F.coalesce(nan_to_null(value) > 0, F.lit(False))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive (a valid time or distance), otherwise null."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent, ignoring surrounding whitespace.

    Any other input returns null, and a number too large for a double returns infinity.
    """
    text = as_column(text).cast("string")
    # Fast path: nearly all values start with 1-9 and end in a digit, unlike the extra formats the cast accepts.
    # These skip the regex, which costs more than the read and the cast combined.
    is_plain_number = (
        (text >= "1") & (text < ":") & F.substring(text, -1, 1).between("0", "9")
    )
    return F.when(is_plain_number | text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite decimal number, returning null for any other input."""
    return finite_or_null(parse_decimal(text))


def to_milliseconds(seconds: ColumnOrName) -> Column:
    """Convert seconds to whole milliseconds, rounding half up. Non-finite values become null.

    The result stays a double, so extremely large times compare correctly instead of overflowing.
    """
    return F.round(finite_or_null(seconds) * 1000)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null stays null, and NaN becomes the upper bound."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def percent_over(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the percentage by which ``value`` exceeds ``baseline``."""
    return (F.try_divide(value, baseline) - 1) * 100


def root_mean_square(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean square (RMS)."""
    value = as_column(value)
    return F.sqrt(F.avg(value * value))


def row_no(window: WindowSpec) -> Column:
    """Return ``row_number`` as a BIGINT, the type used for all counts and keys in this package."""
    return F.row_number().over(window).cast("long")
