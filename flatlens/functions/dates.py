"""Date parsing and calendar labels."""

from pyspark.sql import Column
from pyspark.sql.functions import date_part, format_string, lit, substring, when

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date; return null if invalid. A plain cast would also accept ``2021-2``."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def calendar_part(date: Column, part: str) -> Column:
    """Extract the ``year``, ``quarter`` or ``month`` of a date as a long."""
    return date_part(lit(part), date).cast("long")


def year_month_label(date: Column) -> Column:
    """Format a date as YYYY-MM."""
    return substring(date.cast("string"), 1, 7)


def year_month_from_parts(year: Column, month: Column) -> Column:
    """Format a year and a month number as YYYY-MM."""
    return format_string("%04d-%02d", year, month)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds between two timezone-naive timestamps, independent of the session time zone."""
    return (end - start).cast("interval second").cast("decimal(20, 6)").cast("double")
