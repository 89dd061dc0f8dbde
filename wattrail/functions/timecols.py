"""Time expressions. All of them are independent of the session time zone."""

from __future__ import annotations

import datetime
import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp, truncated down to a whole second."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS)).cast("long")


def whole_second_time(ts: Column) -> Column:
    """The timestamp truncated down to its whole second."""
    return F.timestamp_seconds(whole_seconds(ts))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from start to end."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS)).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from start to end."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60.0 * MICROS)


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """A coarse bucket number (floor of epoch seconds over the width) used to split work."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * MICROS)).cast("long")


def resample_bucket(ts: Column, width_seconds: int = 60, align: str = "nearest") -> Column:
    """The bucket instant of a sample for resampling.

    With s the whole epoch seconds of the sample: ``nearest`` gives
    floor((s + floor(w/2)) / w) * w, so the bucket labelled T covers [T - w/2, T + w/2);
    ``floor`` gives floor(s / w) * w.
    """
    if width_seconds <= 0:
        raise ValueError("bucket width must be positive")
    s = whole_seconds(ts)
    if align == "nearest":
        b = F.floor((s + F.lit(width_seconds // 2)) / F.lit(width_seconds)) * F.lit(width_seconds)
    elif align == "floor":
        b = F.floor(s / F.lit(width_seconds)) * F.lit(width_seconds)
    else:
        raise ValueError("align must be 'nearest' or 'floor'")
    return F.timestamp_seconds(b.cast("long"))


def to_epoch_micros(value) -> int:
    """Exact epoch microseconds of an instant given as epoch seconds, a datetime or an ISO string.

    Naive datetimes and strings without an offset are read as UTC.
    """
    if isinstance(value, bool):
        raise TypeError("an instant cannot be a boolean")
    if isinstance(value, (int, float, decimal.Decimal)):
        return int((decimal.Decimal(str(value)) * MICROS).to_integral_value(rounding=decimal.ROUND_HALF_EVEN))
    if isinstance(value, str):
        value = datetime.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        delta = value - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds
    raise TypeError(f"cannot read an instant from {value!r}")


def instant(value) -> Column:
    """A timestamp literal for an instant (see :func:`to_epoch_micros`)."""
    return F.timestamp_micros(F.lit(to_epoch_micros(value)))


def in_whole_second_range(ts: Column, begin=None, end=None) -> Column:
    """Range test on whole seconds: floor(t) >= begin and floor(t) <= end, bounds keeping fractions.

    At [80.5, 200.25] a sample at 80.5 is out and one at 200.75 is in. Each bound is
    optional. The bounds are rounded (up for begin, down for end) so the test is a
    plain comparison of the timestamp column with a literal, which Parquet can push down.
    """
    cond = F.lit(True)
    if begin is not None:
        lo = -((-to_epoch_micros(begin)) // MICROS)
        cond = cond & (ts >= F.timestamp_seconds(F.lit(lo)))
    if end is not None:
        hi = to_epoch_micros(end) // MICROS + 1
        cond = cond & (ts < F.timestamp_seconds(F.lit(hi)))
    return cond
