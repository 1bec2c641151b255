"""Lines that many documents share: exact reference counts, with sharded cuckoo filters in front of them.

An index is a folder.  ``counts`` has, for each distinct line, the number of documents that hold it.
``filters`` has the repeated lines, those that at least ``min_documents`` hold, as one cuckoo filter
for each shard.  Documents can be added and removed at any time; only lines that become repeated, or
cease to be, touch the filters.  Removing what was added restores the index, so a removal brings lines
back into the documents that stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.llm.cuckoo import CuckooFilter
from mensa.llm.storage import saved

_SPACE = b" \t\n\v\f\r"
_SHARD_KEYS = 1 << 20


def _line_keys(text: bytes) -> list[bytes]:
    """What each line is compared by: without white space at its ends, A-Z lower-cased."""
    return [line.strip(_SPACE) for line in text.lower().split(b"\n")]


def _hashed(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit halves of each key's hash."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.uint64).reshape(-1, 2)


@dataclass(frozen=True)
class LineIndex:
    """A stored index and how its filters are laid out."""

    spark: SparkSession
    path: str
    min_documents: int
    shards: int
    room: int  # repeated lines that the filters were made for
    bits: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        return cls(spark, path, *spark.read.parquet(f"{path}/layout").first())

    @property
    def counts(self) -> DataFrame:
        """``high, low, documents, turned``: 1 if the last change made the line repeated, -1 if it ceased to be, else 0."""
        return self.spark.read.schema("high long, low long, documents long, turned int").parquet(f"{self.path}/counts")

    @property
    def filters(self) -> DataFrame:
        return self.spark.read.schema("shard long, filter binary").parquet(f"{self.path}/filters")


def index_lines(documents: DataFrame, path: str, text_column: str = "text", min_documents: int = 10, bits: int = 32) -> LineIndex:
    """A new index of the lines of ``documents``, in the new folder ``path``.

    A line counts once for each row that holds it, so repeated rows count each time.  Blank lines are not
    indexed.  Null and empty texts have none.  ``bits`` is the length of a fingerprint in the filters.
    """
    start = LineIndex(documents.sparkSession, path, min_documents, 0, 0, bits)
    return _changed(start, None, documents, text_column, 1)


def add_documents(index: LineIndex, documents: DataFrame, path: str, text_column: str = "text") -> LineIndex:
    """``index`` with more documents, stored in the new folder ``path``."""
    return _changed(index, index.counts, documents, text_column, 1, path)


def remove_documents(index: LineIndex, documents: DataFrame, path: str, text_column: str = "text") -> LineIndex:
    """``index`` without documents that were added before, stored in the new folder ``path``."""
    return _changed(index, index.counts, documents, text_column, -1, path)


def _changed(
    index: LineIndex, counts: DataFrame | None, documents: DataFrame, text_column: str, sign: int, path: str | None = None
) -> LineIndex:
    spark, path, least = index.spark, path or index.path, index.min_documents
    lines = documents.select(F.col(text_column).cast("binary").alias("text")).mapInPandas(_distinct_lines, "high long, low long")
    merged = lines.groupBy("high", "low").agg(F.count("*").alias("change"))
    merged = merged.select("high", "low", F.lit(0).cast("long").alias("before"), (F.col("change") * sign).alias("change"))
    if counts is not None:
        before = counts.select("high", "low", F.col("documents").alias("before"), F.lit(0).cast("long").alias("change"))
        merged = merged.union(before).groupBy("high", "low").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
    after = F.col("before") + F.col("change")
    turned = (after >= least).cast("int") - (F.col("before") >= least).cast("int")
    merged.select("high", "low", after.alias("documents"), turned.alias("turned")).where("documents <> 0 OR turned <> 0").write.parquet(
        f"{path}/counts"
    )

    changed = LineIndex(spark, path, least, index.shards, index.room, index.bits)
    repeated = changed.counts.where(F.col("documents") >= least)
    n = repeated.count()
    changes, old = changed.counts.where("turned <> 0"), None
    if n <= index.room and index.shards:
        old = index.filters
    else:  # new filters with room to double
        shards = 1 << int(np.ceil(np.log2(max(1, 2 * n / _SHARD_KEYS))))
        changed = LineIndex(spark, path, least, shards, max(2 * n, 1024), index.bits)
        changes = repeated.withColumn("turned", F.lit(1))
    _filters(changed, changes, old).write.parquet(f"{path}/filters")
    layout = [(least, changed.shards, changed.room, index.bits)]
    spark.createDataFrame(layout, "min_documents int, shards int, room long, bits int").write.parquet(f"{path}/layout")
    return changed


def _distinct_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = [k for text in batch["text"] if text for k in set(_line_keys(text)) if k]
        yield pd.DataFrame(_hashed(keys).view(np.int64), columns=["high", "low"])


def _filters(index: LineIndex, changes: DataFrame, old: DataFrame | None) -> DataFrame:
    """The filter of every shard, with its lines that turned added or removed."""
    room, bits = -(-index.room // index.shards), index.bits
    if old is None:
        old = index.spark.range(index.shards).select(F.col("id").alias("shard"), F.lit(None).cast("binary").alias("filter"))

    def change(held: pd.DataFrame, turned: pd.DataFrame) -> pd.DataFrame:
        data = held["filter"].iat[0]
        # Shards differ a little in size, more so if small.
        kept = CuckooFilter.from_bytes(data, bits) if data is not None else CuckooFilter.with_room(room + 8 * int(room**0.5), bits)
        keys, turn = turned["low"].to_numpy(np.int64).view(np.uint64), turned["turned"].to_numpy()
        kept.remove(keys[turn < 0])
        kept.add(keys[turn > 0])
        return pd.DataFrame({"shard": held["shard"], "filter": [kept.to_bytes()]})

    changes = changes.select(F.pmod("high", F.lit(index.shards).cast("long")).alias("shard"), "low", "turned")
    return old.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, "shard long, filter binary")


def without_repeated_lines(index: LineIndex, documents: DataFrame, text_column: str = "text", most_bytes: int = 64 << 20) -> DataFrame:
    """``documents`` without the repeated lines of ``index``, and with ``n_lines`` before and ``n_dropped``.

    The documents must be among those indexed.  All lines that the filters take wrongly for repeated ones
    are then known from the reference counts, and go to the tasks with the filters: no line is dropped
    in error, and the texts are never shuffled.  Filters are sent in groups of ``most_bytes``; a corpus with
    more repeated lines than one group holds, 15 million at 64 MiB, takes another pass for each.

    Blank lines stay.  Null and empty texts have one empty line, and come back empty.  If all lines go, the
    text is empty.  Other columns stay; columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    sizes = index.filters.select("shard", F.length("filter").alias("bytes")).orderBy("shard").collect()
    each = max(1, most_bytes // max((r["bytes"] for r in sizes), default=1))
    found = documents.select(F.struct("*").alias("row"), F.col(text_column).cast("binary").alias("text"), F.lit(0).alias("n_dropped"))
    for start in range(0, len(sizes), each):
        drop = _dropper(index, start, start + each)
        found = found.withColumn("out", drop("text")).select(
            "row",
            F.col("out.text").alias("text"),
            (F.col("n_dropped") + F.col("out.n_dropped")).alias("n_dropped"),
            (F.col("n_lines") if start else F.col("out.n_lines")).alias("n_lines"),
        )
        if start + each < len(sizes):
            found = saved(found, "lines")
    columns = [
        F.col("text").cast("string").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in names
    ]
    return found.select(*columns, "n_lines", "n_dropped")


def _dropper(index: LineIndex, first: int, end: int):
    """A function of a text column that drops repeated lines whose shard is from ``first`` to before ``end``."""
    spark, shards, bits = index.spark, index.shards, index.bits
    rows = index.filters.where((F.col("shard") >= first) & (F.col("shard") < end)).toArrow().to_pylist()
    filters = spark.sparkContext.broadcast({r["shard"]: r["filter"] for r in rows})

    def tested(held: dict[int, CuckooFilter], halves: np.ndarray) -> np.ndarray:
        shard = (halves[:, 0].view(np.int64) % shards) if len(halves) else np.zeros(0, np.int64)
        hit = np.zeros(len(halves), bool)
        for s, kept in held.items():
            at = np.flatnonzero(shard == s) if shards > 1 else slice(None)
            hit[at] = kept.test(halves[at, 1])
        return hit

    def opened() -> dict[int, CuckooFilter]:
        return {s: CuckooFilter.from_bytes(data, bits) for s, data in filters.value.items()}

    def mistaken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = opened()
        for batch in batches:
            yield batch[tested(held, np.ascontiguousarray(batch.to_numpy(np.int64)).view(np.uint64))]

    once = index.counts.where(F.col("documents") < index.min_documents).select("high", "low")
    wrong = once.mapInPandas(mistaken, "high long, low long").toArrow()
    wrong = set(zip(*(wrong.column(c).to_pylist() for c in ("high", "low"))))

    @F.pandas_udf("text binary, n_lines int, n_dropped int")
    def drop(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held = opened()
        for batch in batches:
            texts = [text or b"" for text in batch]
            keys = [_line_keys(text) for text in texts]
            halves = _hashed([k for ks in keys for k in ks])
            hit = tested(held, halves)
            if wrong:
                for i in np.flatnonzero(hit):
                    hit[i] = tuple(halves[i].view(np.int64).tolist()) not in wrong
            out, at = [], 0
            for text, ks in zip(texts, keys):
                gone = [i for i in np.flatnonzero(hit[at : at + len(ks)]) if ks[i]]
                at += len(ks)
                if gone:
                    lines = text.split(b"\n")
                    for i in reversed(gone):
                        del lines[i]
                    text = b"\n".join(lines)
                out.append((text, len(ks), len(gone)))
            yield pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return drop
