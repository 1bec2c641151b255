"""A probabilistic suffix tree over the bytes of texts, beside a smoothed word-count model."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mensa.llm.storage import saved
from mensa.llm.words import blocks, mixed

_END = b"\n"
_DEPTH = 5  # bytes of the longest context; with the next one they fit in 64 bits
_LEAD = 7  # bytes before each one when eight are read at once
_BLOCK = 1 << 20
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
_LONG_WORD = re.compile(rb"(?<![^ \n])[^ \n]{%d,}" % _BLOCK)


def _top(bytes_kept: int) -> np.uint64:
    return np.uint64((1 << 64) - (1 << 64 - 8 * bytes_kept))


def _spelled(text: bytes | None) -> bytes:
    """The words of a text, A-Z lower-cased, with one space between them and an end behind."""
    text = (text or b"").translate(_PLAIN).strip(b" ")
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text + _END


def _token_counts(texts: list[bytes]) -> np.ndarray:
    return np.array([text.count(b" ") + 1 + (text != _END) for text in texts], np.int64)


def _token_hashes(texts: list[bytes]) -> np.ndarray:
    """A hash for each word and each end of spelled texts: the sum of what its bytes give at their places."""
    text, at, hashes = b"".join(texts), 0, [np.zeros(0, np.uint64)]
    if len(text) > _BLOCK:
        text = _LONG_WORD.sub(lambda word: xxhash.xxh3_128_hexdigest(word[0]).encode(), text)
    while at < len(text):
        to = text.find(b" ", at + _BLOCK) + 1 or len(text)
        data = np.frombuffer(text, np.uint8, to - at, at)
        space, begins = data == 32, data == 10
        begins[1:] |= (space | begins)[:-1]
        begins[0] = True
        starts = np.flatnonzero(begins)
        places = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
        values = mixed((places << 8 | data).view(np.uint64))
        values[space] = 0
        hashes.append(np.add.reduceat(values, starts))
        at = to
    return np.concatenate(hashes)


def _parts(texts: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """``(text number, bytes)``: spelled texts in parts led by the bytes before them, which are ends before a text."""
    for i, text in enumerate(texts):
        text = _END * _LEAD + text
        for at in range(_LEAD, len(text), _BLOCK):
            yield i, text[at - _LEAD : at + _BLOCK]


def _part_groups(parts: list[tuple[int, bytes]]) -> Iterator[list[tuple[int, bytes]]]:
    """Groups of at most 65,536 parts, so that 16 bits number them."""
    for group in blocks([max(len(data), 32) for _, data in parts], 2 * _BLOCK):
        yield parts[group]


def _grams(parts: list[bytes]) -> np.ndarray:
    """For every byte behind the lead of its part: that byte on top, then the ``_DEPTH`` before it, the nearest first."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    eights = np.ndarray(len(data) - _LEAD, "<u8", data, strides=(1,))
    ends = np.cumsum([*map(len, parts)])
    grams = np.concatenate([eights[end - len(part) : end - _LEAD] for end, part in zip(ends, parts)])
    grams &= _top(_DEPTH + 1)
    return grams


@dataclass(frozen=True)
class SuffixTree:
    """Per depth: sorted contexts with their back-off weight, sorted context-byte pairs with their chance.

    Both are laid out like the top bytes of ``_grams``.  ``own`` tells for the last two bytes of a
    context whether this part of the tree decides behind them.
    """

    own: np.ndarray
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    pairs: list[np.ndarray]
    chances: list[np.ndarray]

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Chance of each top byte after the longest context that the tree holds; 0 where another part decides.

        Most grams are found with their longest context; only the others go on to shorter ones.
        Sorted grams are looked up fastest.
        """
        chance = np.ones(len(grams))
        left = np.flatnonzero(self.own[(grams >> np.uint64(40)).astype(np.uint16).byteswap()])
        for depth in range(_DEPTH, -1, -1):
            if not len(self.pairs[depth]):
                continue
            at, seen = _find(self.pairs[depth], grams[left] & _top(depth + 1))
            chance[left[seen]] *= self.chances[depth][at[seen]]
            left = left[~seen]
            at, held = _find(self.contexts[depth], grams[left] << np.uint64(8) & _top(depth))
            chance[left[held]] *= self.backoff[depth][at[held]]
        chance[left] /= 256
        return np.log10(chance)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    together = np.concatenate(keys)
    order = np.argsort(together, kind="stable")  # fast on a few sorted arrays in a row
    together = together[order]
    first = _firsts(together)
    return together[first], np.add.reduceat(np.concatenate(counts)[order], first)


def _counted(texts: DataFrame) -> DataFrame:
    """``kind, key, n``: counts of byte grams (kind 0) and of hashed words with ends (kind 1)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, tuple[list, list]] = {0: ([], []), 1: ([], [])}

        def add(kind: int, values: np.ndarray) -> Iterator[pd.DataFrame]:
            keys, counts = kept[kind]
            for part, out in zip(np.unique(values, return_counts=True), (keys, counts)):
                out.append(part)
            if sum(map(len, keys)) > 2_000_000:
                merged = _merged(keys, counts)
                keys[:], counts[:] = [merged[0]], [merged[1]]
                if len(merged[0]) > 1_000_000:
                    yield from emptied(kind)

        def emptied(kind: int) -> Iterator[pd.DataFrame]:
            keys, counts = kept[kind]
            if keys:
                key, n = _merged(keys, counts)
                keys.clear(), counts.clear()
                key = key if kind else key.byteswap()
                for at in range(0, len(key), 500_000):
                    yield pd.DataFrame({"kind": kind, "key": key[at : at + 500_000].view(np.int64), "n": n[at : at + 500_000]})

        for batch in batches:
            for part in blocks([len(t or b"") for t in batch["text"]], _BLOCK):
                texts = [*map(_spelled, batch["text"].iloc[part])]
                yield from add(1, _token_hashes(texts))
                for group in _part_groups([*_parts(texts)]):
                    yield from add(0, _grams([data for _, data in group]))
        yield from emptied(0)
        yield from emptied(1)

    return texts.mapInPandas(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def grow_tree(grams: DataFrame, least_count: int = 300, least_gain: float = 12.0) -> DataFrame:
    """``depth, pair, n, total``: the tree learned from ``grams(key, n)``, counts of a byte below the five before it.

    A context is retained if the bytes that follow it diverge from those that follow it without its first
    byte: by ``least_gain`` nats over all its occurrences, ``least_count`` at least.  So are the shorter
    contexts within a retained one.  Both limits are counts, so a longer corpus retains more contexts.
    """

    def low(column: str, depth: Column | int) -> Column:
        # All bits of 8 * depth; depth is at most six.
        return F.col(column).bitwiseAND(F.expr(f"shiftleft(1L, 8 * {depth}) - 1"))

    entries = (
        grams.select(F.explode(F.sequence(F.lit(0), F.lit(_DEPTH))).alias("depth"), "key", "n")
        .select("depth", low("key", "(depth + 1)").alias("pair"), "n")
        .groupBy("depth", "pair")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("pair", 8))
    )
    contexts = entries.groupBy("depth", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= least_count)
    entries = saved(entries.join(contexts, ["depth", "context"]), "contexts")
    shorter = entries.select((F.col("depth") + 1).alias("depth"), F.col("pair").alias("short"), (F.col("n") / F.col("total")).alias("before"))
    chance = F.col("n") / F.col("total")
    retained = (
        entries.where("depth > 0")
        .withColumn("short", low("pair", "depth"))
        .join(shorter, ["depth", "short"])
        .groupBy("depth", "context")
        .agg(F.sum(F.col("n") * F.log(chance / F.col("before"))).alias("gain"))
        .where(F.col("gain") >= least_gain)
        .select("context", F.explode(F.sequence(F.lit(0), "depth")).alias("depth"))
        .select("depth", low("context", "depth").alias("context"))
        .union(grams.sparkSession.createDataFrame([(0, 0)], "depth int, context long"))
        .distinct()
    )
    return saved(entries.join(retained, ["depth", "context"]).select("depth", "pair", "n", "total"), "tree")


def _tree_parts(tree: DataFrame, most_pairs: int) -> Iterator[SuffixTree]:
    """The tree in parts of about ``most_pairs`` context-byte pairs, dealt by the last two bytes of the context.

    The contexts of one byte and none, which all others build on, are in every part.
    """
    ending = F.shiftright("pair", 8).bitwiseAND(65535)
    sizes = tree.where("depth > 1").groupBy(ending.alias("ending")).count().collect()
    part, size = np.zeros(65536, np.int64), 0
    for ending_bytes, n in sorted(sizes):
        part[ending_bytes:] += size + n > most_pairs and size > 0
        size = n if size + n > most_pairs else size + n
    for i in range(part[-1] + 1):
        own = np.flatnonzero(part == i)
        within = (F.col("depth") < 2) | ending.between(int(own[0]), int(own[-1]))
        yield _built(tree.where(within).toArrow().to_pandas(), part == i)


def _built(rows: pd.DataFrame, own: np.ndarray) -> SuffixTree:
    """Each chance is smoothed by that of the next shorter context, in proportion to the number of different bytes seen."""
    tree = SuffixTree(own, [], [], [], [])
    rows = rows.assign(pair=rows["pair"].to_numpy(np.int64).view(np.uint64).byteswap())
    for depth in range(_DEPTH + 1):
        here = rows[rows["depth"] == depth].sort_values("pair")
        pair = here["pair"].to_numpy(np.uint64)
        contexts_here, first, place, follow = np.unique(
            pair << np.uint64(8) & _top(depth), return_index=True, return_inverse=True, return_counts=True
        )
        totals = here["total"].to_numpy(np.float64)
        before = np.full(len(pair), 1 / 256)
        if depth and len(pair):
            before = tree.chances[-1][_find(tree.pairs[-1], pair & _top(depth))[0]]
        tree.contexts.append(contexts_here)
        tree.backoff.append(follow / (totals[first] + follow))
        tree.pairs.append(pair)
        tree.chances.append((here["n"].to_numpy() + follow[place] * before) / (totals + follow[place]))
    return tree


def _tree_scores(tree: SuffixTree, texts: list[bytes]) -> np.ndarray:
    """Log10 probability of each spelled text, as far as this part of the tree decides."""
    scores = np.zeros(len(texts))
    for group in _part_groups([*_parts(texts)]):
        parts = [data for _, data in group]
        # With the number of its part below it, each gram finds its way back after sorting.
        grams = _grams(parts)
        grams |= np.repeat(np.arange(len(parts), dtype=np.uint64), [len(data) - _LEAD for data in parts])
        grams.sort()
        part = grams.astype(np.uint16)
        grams &= _top(_DEPTH + 1)
        first = _firsts(grams)
        logs = np.repeat(tree.log10(grams[first]), np.diff(first, append=len(grams)))
        np.add.at(scores, [i for i, _ in group], np.bincount(part, logs, len(parts)))
    return scores


def _with_partial_scores(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """``docs`` with what one part of the tree gives added to ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(tree)

    @F.pandas_udf("double")
    def partial(texts: pd.Series) -> pd.Series:
        sizes = [len(t or b"") for t in texts]
        split = ([*map(_spelled, texts.iloc[part])] for part in blocks(sizes, _BLOCK))
        return pd.Series(np.concatenate([_tree_scores(shared.value, part) for part in split]) if sizes else [], dtype=float)

    return docs.withColumn("score", F.col("score") + partial("text"))


def score_texts(
    documents: DataFrame, held_out: Column, frequent_words: int = 2_000_000, least_count: int = 300, most_pairs: int = 1 << 22
) -> DataFrame:
    """One row per document: log10 probabilities of its text from the rows that are not ``held_out``.

    ``score`` is that of the suffix tree: the words of the text, A-Z lower-cased, with one space between
    them and an end behind.  ``base_score`` multiplies word shares with one added to each count:
    ``n_tokens`` counts the words and one end, ``n_known`` those that occur among the
    ``train_tokens`` learned from.

    The counts of words with at least one in ``frequent_words`` of all tokens, which are no more than
    that many, go to every task.  The others are looked up by a join, in which none is frequent.
    Words are told apart by 64-bit hashes.  The tree goes out in parts of ``most_pairs`` context-byte pairs,
    each with a pass over the texts; one part holds what some gigabytes of text give.

    A null or empty text is a lone end.  Rows with a null id are learned from and scored.  Repeated
    rows count as often as they come.  Without rows to learn from all bytes are equally likely.
    """
    docs = documents.select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    counted = saved(_counted(docs.where(~F.col("held_out")).select("text")), "counts")
    docs = docs.withColumn("score", F.lit(0.0))
    parts = _tree_parts(grow_tree(counted.where("kind = 0"), least_count), most_pairs)
    tree = next(parts)
    for following in parts:
        docs, tree = saved(_with_partial_scores(docs, tree), "partly-scored"), following
    words = counted.where("kind = 1").select("key", "n")
    tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1, tokens / frequent_words)
    frequent = words.where(F.col("n") >= least).toArrow().to_pandas()
    # The index gives -1 for other words, which takes the zero at the end.
    shared = documents.sparkSession.sparkContext.broadcast(
        (
            tree,
            pd.Index(frequent["key"].to_numpy(np.int64).view(np.uint64)),
            np.append(np.log10(frequent["n"].to_numpy(np.float64) + 1), 0.0),
        )
    )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, frequent, logs = shared.value
        for batch in batches:
            for part in blocks([len(t or b"") for t in batch["text"]], _BLOCK):
                rows = batch.iloc[part]
                texts = [*map(_spelled, rows["text"])]
                sizes, hashed = _token_counts(texts), _token_hashes(texts)
                ends = np.cumsum(sizes)
                at = frequent.get_indexer(hashed)
                known = at >= 0
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"],
                        "held_out": rows["held_out"],
                        "n_tokens": sizes,
                        "known": np.add.reduceat(known.astype(np.int64), ends - sizes),
                        "logs": np.add.reduceat(logs[at], ends - sizes),
                        "score": rows["score"].to_numpy() + _tree_scores(tree, texts),
                        "rare": [
                            hashed[end - size : end][~known[end - size : end]].view(np.int64) for end, size in zip(ends, sizes)
                        ],
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    types = f"doc_id {kind}, held_out boolean, n_tokens long, known long, logs double, score double, rare array<long>"
    scored = saved(docs.mapInPandas(score, types).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words.where(F.col("n") < least), "key")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(tokens + different + 1))).alias("base_score"),
        "score",
    )
