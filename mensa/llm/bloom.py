"""Blocked Bloom filter over 64-bit keys: built by Spark, tested in numpy.

A key sets eight bits of one 256-bit block, so a test touches one cache line.  The filter
never grows beyond ``most_bytes``: more keys only let more false positives through, which the
join that follows removes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 4


def bloom_filter(keys: DataFrame, key: str, most_bytes: int = 8 << 20):
    """A function from a bigint column to a boolean column: false only if the key is not in ``keys``."""
    spark = keys.sparkSession
    count = keys.count()
    blocks = 1
    while blocks * 8 * _WORDS < min(2 * count, most_bytes // 2 + 1):
        blocks *= 2
    h = F.col(key)
    second = F.xxhash64(h)
    bits = [_two_bits(second, i) for i in range(_WORDS)]
    rows = (
        keys.where(h.isNotNull())
        .select(h.bitwiseAND(blocks - 1).alias("block"), *(b.alias(f"w{i}") for i, b in enumerate(bits)))
        .groupBy("block")
        .agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(_WORDS)))
        .toArrow()
        .to_pandas()
    )
    table = np.zeros((blocks, _WORDS), np.int64)
    table[rows["block"].to_numpy(np.int64)] = rows[[f"w{i}" for i in range(_WORDS)]].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def present(first: pd.Series, other: pd.Series) -> pd.Series:
        held = shared.value[first.to_numpy(np.int64) & (blocks - 1)]
        found = np.ones(len(first), bool)
        other = other.to_numpy(np.int64)
        for i in range(_WORDS):
            for shift in (12 * i, 12 * i + 6):
                found &= (held[:, i] >> ((other >> shift) & 63)) & 1 == 1
        return pd.Series(found)

    def test(column: Column) -> Column:
        known = F.coalesce(column, F.lit(0).cast("long"))
        return column.isNotNull() & present(known, F.xxhash64(known))

    return test


def _two_bits(value: Column, word: int) -> Column:
    one = F.lit(1).cast("long")

    def bit(shift: int) -> Column:
        place = F.shiftright(value, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", one, place)

    return bit(12 * word).bitwiseOR(bit(12 * word + 6))
