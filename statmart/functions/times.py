"""Timestamp helpers. All timestamps are `timestamp_ntz` in UTC, so results don't depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def job_timestamp(timestamp: datetime | None = None) -> Column:
    """Return a timestamp literal, defaulting to now. The value stays constant when the plan is re-evaluated."""
    timestamp = timestamp or utc_now()
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def run_start() -> Column:
    """Return 00:00 on the row's `run_date` as a timestamp."""
    return col("run_date").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (timestamp - job_timestamp(datetime(1970, 1, 1))).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket that contains the timestamp."""
    micros = epoch_micros(timestamp)
    width_micros = lit(width_seconds * 1_000_000)
    return call_function("div", micros - pmod(micros, width_micros), width_micros)
