"""Explicit schemas of the raw feeds and of the transaction fact table.

Raw feeds are read with these schemas instead of inferring them, so a feed that
drifts (a renamed or retyped column) fails at the scan rather than producing
silently different results downstream.
"""

import re

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE: dict[str, DataType] = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", name)
    return DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE[name]


def schema(ddl: str) -> StructType:
    """A schema from "name TYPE, ..." text; works without a running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = part.split()
        fields.append(StructField(name, _type(type_name), True))
    return StructType(fields)

# Raw trade feed: one row per line, fields kept as text exactly as delivered.
CARD_TRADES = schema(
    "account_id STRING, merchant_id STRING, syscode STRING, ts STRING, "
    "amount_cents STRING, received_at TIMESTAMP_NTZ"
)

# Account file: the line with the highest line_no wins for an account.
CARD_ACCOUNTS = schema(
    "account_id STRING, student_code STRING, gender STRING, birth_year INT, "
    "entry_year INT, student_type STRING, line_no BIGINT"
)

# Terminal file: venue codes 1-7 are dining venues.
CARD_MERCHANTS = schema(
    "syscode STRING, system_name STRING, merchant_id STRING, stall STRING, "
    "address STRING, opened STRING, venue_code INT, line_no BIGINT"
)

# One weather station, one sample every 10 minutes.
WEATHER_SAMPLES = schema(
    "stamp STRING, station STRING, temp DOUBLE, rain DOUBLE, humidity DOUBLE, wind DOUBLE"
)

# Venue coordinates for the heat map.
VENUE_SITES = schema(
    "venue_code INT, site_name STRING, lng DOUBLE, lat DOUBLE"
)

# The enriched transaction fact table.
FACT_TABLE = schema(
    "account_id STRING, merchant_id STRING, ts TIMESTAMP_NTZ, date DATE, slot INT, "
    "day_type STRING, amount DECIMAL(18,2), gender STRING, age INT, study_year INT, "
    "student_type STRING, stall STRING, venue INT, temp DECIMAL(10,1), "
    "rain DECIMAL(10,1), wind DECIMAL(10,1)"
)

FACT_COLUMNS = [f.name for f in FACT_TABLE.fields]
