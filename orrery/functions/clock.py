"""Date and time helpers for ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, hour, lit, make_dt_interval, when

# Fixed default for ``now`` that keeps reports and dry runs reproducible.
DEFAULT_NOW = datetime(2024, 2, 1)
RETENTION_DAYS = 7

_RUN_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def wall_clock() -> datetime:
    """Return the current UTC time as a naive datetime in whole seconds, as stored in the tables."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the time zone conversion of ``lit(timestamp)``."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def retention_cutoff(now: datetime, days: int) -> Column:
    """Return the timestamp ``days`` days before ``now``, at the same time of day."""
    return timestamp_ntz_literal(now - timedelta(days=days))


def age_days(now: datetime, column: str) -> Column:
    """Return the number of calendar days from ``column`` to ``now``, ignoring the time of day."""
    return datediff(timestamp_ntz_literal(now).cast("date"), col(column).cast("date"))


def elapsed(unit: str, start: Column, end: Column) -> Column:
    """Return the number of whole days, hours, minutes or seconds between two timestamps."""
    return (end - start).cast(f"interval {unit}").cast("bigint")


def start_of_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def parse_run_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS]``, returning null for any other format or an invalid date.

    The regex is needed because a plain cast also accepts ``2024`` and ``2024-01``.
    """
    return when(text.rlike(_RUN_DATE_PATTERN), text.try_cast("timestamp_ntz"))
