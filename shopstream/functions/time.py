"""Event-time arithmetic. Nothing here depends on the session's time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import TimestampType

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros(seconds: float) -> int:
    """Convert seconds to microseconds, the resolution of Spark timestamps."""
    return round(seconds * 1_000_000)


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down (toward negative infinity) to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def shift(ts: Column | str, seconds: float) -> Column:
    """Add ``seconds`` to the timestamp ``ts``."""
    return timestamp_micros(unix_micros(ts) + micros(seconds))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` floored to whole seconds."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def period_end(ts: Column | str, size_s: int) -> Column:
    """Return the exclusive end, in epoch seconds, of the epoch-aligned window containing ``ts``."""
    return floor_to(unix_seconds(ts), size_s) + size_s


def epoch_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))


def date_at(ts: Column | str, utc_offset_s: int = 0) -> Column:
    """Return the calendar date of ``ts`` at a fixed UTC offset."""
    return epoch_date(unix_seconds(ts) + utc_offset_s)


def format_utc(epoch_seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + make_dt_interval(secs=epoch_seconds)).cast("string")


def timestamps_to_epoch_seconds(df: DataFrame) -> DataFrame:
    """Convert every timestamp column to epoch seconds, rounding down."""
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return df.withColumns({name: unix_seconds(name) for name in timestamp_cols})
