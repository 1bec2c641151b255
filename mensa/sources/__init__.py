"""Schemas, readers and writers for the card feeds, the fact table and reports."""

from mensa.sources.readers import Sources, read_table
from mensa.sources.schemas import (
    CARD_ACCOUNTS,
    CARD_MERCHANTS,
    CARD_TRADES,
    FACT_TABLE,
    VENUE_SITES,
    WEATHER_SAMPLES,
)

__all__ = [
    "CARD_ACCOUNTS",
    "CARD_MERCHANTS",
    "CARD_TRADES",
    "FACT_TABLE",
    "Sources",
    "VENUE_SITES",
    "WEATHER_SAMPLES",
    "read_table",
]
