"""Calendar and time-of-day fields derived from a zone-less timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS_PER_DAY = 144  # ten-minute slots


def weekday(date: Column) -> Column:
    """Day of week, 0 for Monday to 6 for Sunday."""
    return F.weekday(date)


def day_type(date: Column) -> Column:
    """'WD' for Monday to Friday, 'WE' for the weekend; no holiday calendar."""
    return F.when(F.weekday(date) < 5, F.lit("WD")).otherwise(F.lit("WE"))


def time_slot(ts: Column, minutes: int = 10) -> Column:
    """Index of the ``minutes``-long slot of the day, 0 at midnight."""
    return ((F.hour(ts) * 60 + F.minute(ts)) / F.lit(minutes)).cast("int")


def minute_number(ts: Column) -> Column:
    """Whole minutes from 1970 to a zone-less timestamp, in its own reading."""
    return F.unix_date(F.to_date(ts)) * 1440 + F.hour(ts) * 60 + F.minute(ts)


def week_start(ts: Column) -> Column:
    """The Monday of a zone-less timestamp's week, as a date."""
    return F.trunc(F.to_date(ts), "week")


def slot_label(slot: Column, minutes: int = 10) -> Column:
    """Start time of a slot as 'HH:MM'."""
    start = slot * minutes
    return F.format_string("%02d:%02d", (start / 60).cast("int"), start % 60)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond, no time zone involved."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def as_event_time(ts: Column) -> Column:
    """The instant whose UTC reading is the zone-less ``ts``.

    Watermarks and streaming windows need an instant; this mapping does not
    depend on the session time zone and keeps wall-clock window alignment.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def from_event_time(instant: Column) -> Column:
    """Inverse of :func:`as_event_time`: the zone-less UTC reading of an instant."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add date, slot and day_type columns computed from ``ts``."""
    t = F.col(ts)
    return df.withColumns(
        {
            "date": F.to_date(t),
            "slot": time_slot(t),
            "day_type": day_type(F.to_date(t)),
        }
    )
