"""Date functions that are independent of the session time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp. Midnight belongs to the new day."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours, unaffected by daylight saving changes."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
