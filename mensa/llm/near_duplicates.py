"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.bloom import bloom_filter
from mensa.llm.components import connected_components
from mensa.llm.storage import saved
from mensa.llm.words import WordHashes, mixed, run_hashes

_CHUNK = 1 << 15
_PART = 500  # nodes of a bucket that are compared with one another in one go, and most bytes that they bring
_PART_BYTES = 4 << 20


def shingle_set(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, A-Z lower-cased."""
    return np.unique(run_hashes(hashes.of(text.lower().split()), size))


def min_max_signature(shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under each permutation, side by side."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(multipliers), np.uint64)
    for i in range(0, len(shingles), _CHUNK):
        values = multipliers[:, None] * shingles[None, i : i + _CHUNK] + offsets[:, None]
        low, high = np.minimum(low, values.min(1)), np.maximum(high, values.max(1))
    return np.stack([low, high], 1).ravel()


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 30,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of word shingles overlap by ``min_percent`` of their
    union.  ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document that bears it.  Each of ``2 * bands`` permutations gives two signature values, its
    minimum and its maximum; two permutations make a band, so at 75 percent overlap a pair shares
    no band once in about 90,000 cases.

    Equal sets count as one node from the start.  In each bucket every node is compared with a leader,
    the node that most resembles the others.  What each has in common with the leader, and what it has
    beside it, bounds the overlap of any two nodes from above.  Nodes of a bucket that are still apart
    are compared with one another where that bound allows a link: first as few pairs as would join
    them all, then every pair that remains.  Large buckets are dealt in parts over many tasks.  Every
    link is confirmed on the full sets.

    A document without words, or with null text, has an empty set and is its own component.  A
    null id is never the smallest; if a component has no other, its id is null and ``kept`` is
    false.  Repeated rows stay, each with the same result.  Other columns are ignored.
    """
    docs = documents.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).cast("binary").alias("text"),
    ).withColumn("text_key", F.xxhash64("text"))
    sketches = saved(_sketches(docs, shingle_words, bands), "sketches")

    nodes = sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size")
    )
    entries = nodes.select("node", "text_key", "size", F.posexplode("bands").alias("i", "bucket"), "bands").select(
        "node", "text_key", "size", "bucket", F.expr(f"bands[(i + 1) % {bands}]").alias("further")
    )
    leaders = (
        entries.groupBy("bucket", "further")
        .agg(F.count("*").alias("n"), F.min("node").alias("leader"))
        .groupBy("bucket")
        .agg(F.sum("n").alias("size"), F.max(F.struct("n", "leader"))["leader"].alias("leader"))
        .where("size > 1")
        .drop("size")
    )
    members = saved(entries.join(leaders, "bucket"), "members")
    wanted = members.select("node", "text_key").distinct()
    sets = saved(_full_sets(docs, wanted, shingle_words), "sets")

    beside = saved(_beside_leaders(members.select("node", "leader", "size").distinct(), sets, min_percent), "beside")
    links = beside.where("linked AND node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    roots = wanted.select("node").distinct().join(connected_components(links), "node", "left")
    roots = saved(roots.select("node", F.coalesce("root", "node").alias("root")), "roots")
    for few in (True, False):
        more = _confirmed(_pairs_apart(members, roots, beside, min_percent, few), sets, min_percent)
        # Only the few components that a further link touches are joined anew.
        for end in ("a", "b"):
            ends = roots.select(F.col("node").alias(end), F.col("root").alias("_root"))
            more = more.join(ends, end).withColumn(end, F.col("_root")).drop("_root")
        further = connected_components(more).select(F.col("node").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
        roots = saved(roots, "roots")

    groups = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    groups = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = groups.join(smallest, "root").select("node", "component_id")
    return (
        sketches.select("doc_id", "n_shingles", "node")
        .join(component, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def _permutations(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of two permutations for each band."""
    seeds = mixed(np.arange(1, 4 * bands + 1, dtype=np.uint64))
    return seeds[: 2 * bands] | np.uint64(1), seeds[2 * bands :]


def _sketches(docs: DataFrame, size: int, bands: int) -> DataFrame:
    multipliers, offsets = _permutations(bands)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                shingles = shingle_set(text or b"", size, hashes)
                if not len(shingles):
                    rows.append((0, None, None))
                    continue
                signature = min_max_signature(shingles, multipliers, offsets)
                banded = run_hashes(signature, 4)[::4] ^ offsets[:bands]
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), banded.view(np.int64)))
            batch["n_shingles"], batch["node"], batch["bands"] = zip(*rows) if rows else ((), (), ())
            yield batch

    return docs.mapInPandas(sketch, f"{_id_field(docs)}, text_key long, n_shingles long, node binary, bands array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(node, shingles)`` of the wanted nodes, made again from one text of each."""
    wanted = wanted.groupBy("node").agg(F.min("text_key").alias("text_key"))
    present = bloom_filter(wanted, "text_key")
    texts = docs.select("text_key", "text").where(present(F.col("text_key"))).dropDuplicates(["text_key"])

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            batch["shingles"] = [shingle_set(t, size, hashes).tobytes() for t in batch.pop("text")]
            yield batch

    return texts.join(wanted, "text_key").select("node", "text").mapInPandas(shingle, "node binary, shingles binary")


def _with_sets(pairs: DataFrame, sets: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with the full sets of both ends."""
    for end, at in ((a, "at_a"), (b, "at_b")):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(at)), end)
    return pairs


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets overlap enough."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right):
            n = (len(x) + len(y)) // 8
            if 100 * min(len(x), len(y)) < min_percent * max(len(x), len(y)):
                found.append(False)
                continue
            both = np.sort(np.frombuffer(x + y, np.uint64))
            shared = int((both[1:] == both[:-1]).sum())
            found.append(100 * shared >= min_percent * (n - shared))
        return pd.Series(found, dtype=bool)

    return _with_sets(pairs, sets, "a", "b").where(alike("at_a", "at_b")).select("a", "b")


def _beside_leaders(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """``pairs(node, leader, size)`` with ``linked``, how much is ``common``, and the node's ``rest`` as short hashes."""

    @F.pandas_udf("linked boolean, common long, rest binary")
    def compared(nodes: pd.Series, leaders: pd.Series) -> pd.DataFrame:
        rows = []
        for x, y in zip(nodes, leaders):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            held = y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x
            common = int(held.sum())
            linked = 100 * common >= min_percent * (len(x) + len(y) - common)
            rows.append((linked, common, x[~held].astype(np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["linked", "common", "rest"])

    found = _with_sets(pairs.where("node <> leader"), sets, "node", "leader").withColumn("found", compared("at_a", "at_b"))
    own = pairs.where("node = leader").select("*", F.lit(True), F.col("size"), F.lit(b""))
    return found.select("node", "leader", "size", "found.*").union(own)


def _most_shared(common: np.ndarray, rest: list[bytes]) -> Iterator[np.ndarray]:
    """For each node, an upper bound of what its set shares with that of every node.

    Two nodes share no more of the leader's set than the one that has less of it.  Beside it they
    share what their short hashes have in common, or less.
    """
    hashes = np.frombuffer(b"".join(rest), np.uint32)
    owner = np.repeat(np.arange(len(rest)), [len(r) // 4 for r in rest])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    first, end = np.searchsorted(hashes, hashes), np.searchsorted(hashes, hashes, "right")
    places = np.argsort(owner, kind="stable")
    begins = np.searchsorted(owner[places], np.arange(len(rest) + 1))
    for i in range(len(rest)):
        own = places[begins[i] : begins[i + 1]]
        sizes = end[own] - first[own]
        # The places of all hashes equal to one of this node's.
        equal = np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        yield np.minimum(common, common[i]) + np.bincount(owner[equal], minlength=len(rest))


def _joining(possible: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few of the possible pairs as join all that they could; nodes of one root are joined already."""
    a, b, seen = [], [], np.zeros(len(root), bool)
    for start in range(len(root)):
        reached = [] if seen[start] else [start]
        seen[start] = True
        while reached:
            at = reached.pop()
            new = np.flatnonzero(possible[at] & ~seen)
            a += [at] * len(new)
            b += new.tolist()
            seen[new] = True
            same = np.flatnonzero((root == root[at]) & ~seen)
            seen[same] = True
            reached += [*new.tolist(), *same.tolist()]
    return np.array(a, np.int64), np.array(b, np.int64)


def _pairs_apart(members: DataFrame, roots: DataFrame, beside: DataFrame, min_percent: int, few: bool) -> DataFrame:
    """Pairs of one bucket with different roots that may be linked; with ``few`` no more than could join them all."""

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        node, part, size, common = (rows[c].to_numpy() for c in ("node", "part", "size", "common"))
        root = pd.factorize(rows["root"])[0]
        possible = root[:, None] != root
        if rows["low"].iat[0] != rows["high"].iat[0]:
            possible &= part[:, None] != part
        for i, shared in enumerate(_most_shared(common, rows["rest"].to_list())):
            possible[i] &= 100 * shared >= min_percent * (size + size[i] - shared)
        a, b = _joining(possible, root) if few else np.nonzero(np.triu(possible))
        return pd.DataFrame({"a": node[a], "b": node[b]})

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in chain(batches, [None]):
            parts = [x for x in (rest, batch) if x is not None and len(x)]
            if not parts:
                continue
            rows = pd.concat(parts, ignore_index=True)
            key = rows[["bucket", "low", "high"]].to_numpy()
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), *([len(rows)] if batch is None else [])]
            for start, end in pairwise(cuts):
                yield compared(rows.iloc[start:end])
            rest = rows.iloc[cuts[-1] :]

    placed = members.select("bucket", "node", "leader").join(roots, "node").join(beside, ["node", "leader"])
    mixed = (
        placed.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum(F.length("rest")).alias("bytes"), F.min("root").alias("first"), F.max("root").alias("last"))
        .where("first < last")
        .select("bucket", F.greatest(F.ceil(F.col("n") / _PART), F.ceil(F.col("bytes") / _PART_BYTES)).alias("parts"))
    )
    return (
        placed.join(mixed, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .select("bucket", "low", "high", "part", "node", "root", "size", "common", "rest")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInPandas(pairs, "a binary, b binary")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _id_field(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
