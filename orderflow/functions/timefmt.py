"""Event-time helpers in fixed-offset local business time.

All conversions use integer arithmetic on epoch milliseconds, so they do
not depend on the session time zone and stay inside generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.config import LOCAL_OFFSET_MS

DAY_MS = 86_400_000
# Epoch milliseconds a Spark timestamp (microseconds in a long) can hold.
TIMESTAMP_MS_LIMIT = 9_223_372_036_854_775


def in_timestamp_range(c) -> Column:
    """True when epoch milliseconds fit a Spark timestamp."""
    return F.abs(_col(c)) <= F.lit(TIMESTAMP_MS_LIMIT)


_in_range = in_timestamp_range


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts_ms, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Calendar date of an epoch-millisecond instant at a fixed UTC offset.

    Null for instants outside the range of a timestamp.
    """
    c = _col(ts_ms)
    day = F.floor((c + F.lit(offset_ms)) / F.lit(DAY_MS))
    return F.when(_in_range(c), F.date_from_unix_date(day.cast("int")))


def local_time_string(ts_ms, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an epoch-millisecond instant at a fixed offset.

    Null for instants outside the range of a timestamp.
    """
    shifted = _col(ts_ms) + F.lit(offset_ms)
    day = F.floor(shifted / F.lit(DAY_MS))
    ms_of_day = shifted - day * F.lit(DAY_MS)
    secs = F.floor(ms_of_day / F.lit(1000))
    hh = F.floor(secs / F.lit(3600))
    mm = F.floor((secs % F.lit(3600)) / F.lit(60))
    ss = secs % F.lit(60)

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    text = F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "),
        two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss),
    )
    return F.when(_in_range(_col(ts_ms)), text)


def bucket_start(ts_ms, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of the given width holding ts_ms."""
    return F.floor(_col(ts_ms) / F.lit(width_ms)) * F.lit(width_ms)


def millis_to_timestamp(ts_ms) -> Column:
    """Epoch milliseconds as a Spark timestamp (an instant); null when out of range."""
    c = _col(ts_ms)
    return F.when(_in_range(c), F.timestamp_millis(c))


def lateness_ms(record_ts, event_ts_ms) -> Column:
    """Arrival lateness: broker time minus business time, in milliseconds."""
    return F.try_subtract(F.unix_millis(_col(record_ts)), _col(event_ts_ms))
