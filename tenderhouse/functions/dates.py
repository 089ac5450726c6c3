"""Date parsing and calendar arithmetic."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderhouse.functions.text import strip

COMPACT_DATE = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"

# An ISO date or date-time without a time zone. The capture group excludes sub-millisecond digits.
ISO_TIMESTAMP = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,3})?)?)"
    r"(?:(?<=\.[0-9]{3})[0-9]+)?\z"
)


def read_timestamp(text: Column | str) -> Column:
    """Parse ``YYYYMMDD`` or an ISO date/date-time, truncated to milliseconds; null if invalid."""
    text = strip(text)
    hyphenated = F.regexp_replace(text, COMPACT_DATE, "$1-$2-$3")
    iso_text = F.when(text.contains("-"), text).otherwise(hyphenated)
    return F.regexp_extract(iso_text, ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the system and session time zones."""
    return F.lit(timestamp.isoformat(timespec="milliseconds")).cast("timestamp_ntz")


def in_years(col_name: str, first_year: int, last_year: int) -> Column:
    """Build an inclusive year range filter that, unlike ``year()``, is pushed down to Parquet."""
    return (F.col(col_name) >= f"{first_year:04d}-01-01") & (
        F.col(col_name) < f"{last_year + 1:04d}-01-01"
    )


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``, preserving nulls."""
    return F.substring_index(F.to_date(timestamp).cast("string"), "-", 2)


def month_number(date_col: Column | str) -> Column:
    """Return the months since the start of year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_to_date(number: Column) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return F.make_date(F.floor(number / 12), number % 12 + 1, F.lit(1))


def months_ago(today: date, months: int) -> str:
    """Return the month ``months`` months before ``today``, as ``YYYYMM``."""
    year, month = divmod(today.year * 12 + today.month - 1 - months, 12)
    return f"{year:04d}{month + 1:02d}"
