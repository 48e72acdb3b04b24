"""Column expressions for parsing, rounding, summing and comparing monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from crossfoot.rules import TOLERANCE

# Central, state and integrated tax. Cess is not part of the reconciled tax.
TAX_HEADS = ("cgst", "sgst", "igst")

# Data type for exact monetary totals.
MONEY_TOTAL_TYPE = "decimal(30,2)"

_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
# Exclude exponents of six or more digits, because the cast would try to expand them.
_DECIMAL_PATTERN = rf"^ *[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,5}})? *\z"
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"^ *[+-]?(?:(?:0++\.?+0*+|\.0++)[eE][+-]?\d+|{_MANTISSA}[eE]-0*+\d{{6,}}) *\z"
)
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"


def parse_decimal(text: Column, as_type: DecimalType) -> Column:
    """Parse an ASCII number such as ``-1.5`` or ``1.2E+05``; null if malformed or on overflow."""
    number = when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0").when(
        text.rlike(_DECIMAL_PATTERN), text
    )
    return number.try_cast(as_type)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign; null if malformed or on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("int")


def round_to_unit(amount: Column) -> Column:
    """Round to the nearest integer using half-even rounding."""
    return bround(amount).cast("long")


def total_tax() -> Column:
    """Return the exact sum of a line's tax heads, treating nulls as 0."""
    central, state, integrated = (coalesce(head, lit(0)) for head in TAX_HEADS)
    return (central + state + integrated).cast("decimal(20,2)")


def within_tolerance(difference: Column, tolerance: Column | int = TOLERANCE) -> Column:
    """Check whether the absolute difference is within the tolerance (inclusive)."""
    return F.abs(difference) <= tolerance


def sum_where(condition: Column, amount: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(amount))), lit(0))
