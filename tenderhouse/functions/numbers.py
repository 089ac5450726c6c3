"""Number parsing and exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderhouse.functions.text import strip

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

MILLION = 1_000_000
BILLION = 1_000_000_000
MONEY_TOTAL_TYPE = "decimal(28,2)"


def read_number(text: Column | str) -> Column:
    """Parse ``text`` as a double; null if it is not a valid number."""
    stripped = strip(text)
    return F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def read_integer(text: Column | str) -> Column:
    """Parse ``text`` as a bigint, truncating any fraction; null if invalid or out of range."""
    stripped = strip(text)
    integer = F.coalesce(
        stripped.try_cast("bigint"), stripped.try_cast("double").try_cast("bigint")
    )
    return F.when(stripped.rlike(NUMBER_PATTERN), integer)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Use before comparing or summing: Spark orders NaN above any number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def null_to_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, keeping the same decimal type when partial sums are re-aggregated."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is zero."""
    return F.try_divide(part.cast("double"), total.cast("double")) * 100


def rounded_ratio(
    numerator: Column, denominator: Column | int, scale: int, digits: int = 18
) -> Column:
    """Return the quotient as ``decimal(digits, scale)``, rounded half away from zero.

    Spark's decimal division and ``avg`` already round their results, so rounding again can push a
    value just below the midpoint over it. Integer division of the doubled numerator avoids this
    double rounding. The denominator must be non-negative; zero returns null.
    """
    divisor = F.nullif(F.lit(denominator).cast(MONEY_TOTAL_TYPE), F.lit(0))
    doubled = F.abs(numerator).cast(MONEY_TOTAL_TYPE) * (2 * 10**scale)
    abs_unscaled = F.call_function("div", doubled + divisor, divisor * 2)
    unscaled = F.when(numerator < 0, -abs_unscaled).otherwise(abs_unscaled)
    return (unscaled * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({digits},{scale})"
    )
