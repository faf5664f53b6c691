"""Date, period and duration expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    substring,
    timestamp_seconds,
    trunc,
    try_to_date,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Matches an ISO 8601 duration prefix with optional integer hours, minutes and seconds.
_ISO_DURATION = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?"


def duration_seconds(iso_duration: Column | str) -> Column:
    """Convert a duration such as ``PT1H2M3S`` to seconds. Other formats, including ``P1DT2H``, return 0."""
    hours, minutes, seconds = (
        concat(lit("0"), regexp_extract(iso_duration, _ISO_DURATION, group)).cast(
            "double"
        )
        for group in (1, 2, 3)
    )
    return coalesce(
        (hours * SECONDS_PER_HOUR + minutes * 60 + seconds).try_cast("long"), lit(0)
    )


def published_date(published_at: Column | str = "published_at") -> Column:
    """Parse the date prefix of an ISO timestamp string, returning null if it is invalid."""
    return try_to_date(substring(published_at, 1, 10), "yyyy-MM-dd")


def period_month(date_col: Column | str = "published_date") -> Column:
    """Format a date as its ``yyyy-MM`` reporting month."""
    return date_format(date_col, "yyyy-MM")


def week_start(date_col: Column | str = "published_date") -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def periods_since_epoch(timestamp_col: Column | str, period_seconds: int) -> Column:
    """Count the whole periods of ``period_seconds`` between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp_col) / period_seconds)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp_col, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        periods_since_epoch(timestamp_col, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
