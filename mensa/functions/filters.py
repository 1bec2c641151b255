"""Row predicates shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_date_range(start: str, end: str, date: str = "date") -> Column:
    """``date`` within [start, end], both inclusive (``yyyy-MM-dd``)."""
    return F.col(date).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def is_workday(day_type: str = "day_type") -> Column:
    """Monday to Friday (no holiday calendar)."""
    return F.col(day_type) == F.lit("WD")


def has_weather(*measures: str) -> Column:
    """Every named weather measure is present (default: temp, rain and wind)."""
    cond = F.lit(True)
    for m in measures or ("temp", "rain", "wind"):
        cond = cond & F.col(m).isNotNull()
    return cond


def in_slot_ranges(ranges: Sequence[tuple[int, int]], slot: str = "slot") -> Column:
    """``slot`` inside any of the inclusive ranges."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | F.col(slot).between(lo, hi)
    return cond


def in_venues(venues: Sequence[int], venue: str = "venue") -> Column:
    """``venue`` among the given codes."""
    return F.col(venue).isin(*venues)
