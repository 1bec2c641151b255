"""Packing of tokenized documents into training sequences by bin completion."""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mensa.llm.storage import saved
from mensa.llm.words import blocks

_BLOCK = 2 << 20

#: One kind of sequence: how many there are, and the lengths in each with their numbers.
Filling = tuple[int, list[tuple[int, int]]]


_SPECIAL = b"<|"
_BETWEEN = "<|endoftext|>"
#: Signs that may stand behind a word; an apostrophe may belong to it.
_SIGNS = b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~'


class WordTokens(dict):
    """Token ids of each word as little-endian bytes.

    The vocabulary has no capitals and never joins characters across white space, so a text's ids are
    those of its lower-cased words in turn.  Nor does it join letters and signs, so a word with
    signs behind it needs no search of its own.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.between = self.tokenizer.token_to_id(_BETWEEN)
        ids = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("One,$$ TWO", "one", ",$$", "two")]
        if self.between is None or ids[0] != ids[1] + ids[2] + ids[3]:
            raise ValueError(f"{path} tells capitals apart or joins words, so texts can't be encoded word by word")
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def learn(self, words: set[bytes]) -> None:
        """Makes the ids of all ``words`` known."""
        if len(self) + len(words) > self.most_words:
            self.clear()
        new = {w for w in words if w not in self}
        stems = {w: stem for w in new if (stem := w.rstrip(_SIGNS)) != w and stem.decode("utf-8", "replace").lower().isalpha()}
        parts = {part for w, stem in stems.items() for part in (stem, w[len(stem) :])}
        plain = [w for w in new.difference(stems) | parts if w not in self]
        for at in range(0, len(plain), 5000):
            self._encode(plain[at : at + 5000])
        self.update((w, self[stem] + self[w[len(stem) :]]) for w, stem in stems.items())

    def forget(self, keep: int = 200_000) -> None:
        """Keeps the words learned first, which are the frequent ones, and frees the memory of the others."""
        if len(self) > keep:
            first = list(islice(self.items(), keep))
            self.clear()
            self.update(first)

    def _encode(self, words: list[bytes]) -> None:
        if self.closing.any():
            self._encode_letters(words)
            words = [w for w in words if w not in self]
        special = [w for w in words if _SPECIAL in w]
        words = [w for w in words if _SPECIAL not in w]
        for group in (words, *([w] for w in special)):
            ids = self._ids(_BETWEEN.join(w.decode("utf-8", "replace") for w in group))
            cuts = np.flatnonzero(ids == self.between) if len(group) > 1 else np.zeros(0, np.int64)
            raw = ids.tobytes()
            starts, ends = [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(raw)]
            self.update(zip(group, (raw[a:b] for a, b in zip(starts, ends))))

    def _encode_letters(self, words: list[bytes]) -> None:
        """Learns the words of letters alone, which need nothing between them: the last token of each closes it.

        A few letters turn into signs in lower case and split their word.  Then there are more closing
        tokens than words, and none of the words is learned here.
        """
        texts = {w: text for w in words if (text := w.decode("utf-8", "replace")).isalpha()}
        ids = self._ids(" ".join(texts.values()))
        ends = (4 * np.flatnonzero(self.closing[ids]) + 4).tolist()
        if len(ends) == len(texts):
            raw = ids.tobytes()
            self.update(zip(texts, (raw[a:b] for a, b in zip([0, *ends], ends))))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    """The frequent words that a Python worker has learned stay for its next task."""
    return WordTokens(path)


def _split(text: bytes | None) -> list[bytes]:
    text = text or b""
    return (text if _SPECIAL in text else text.lower()).split()


def token_pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, with_ids: bool = True) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids``: the documents' tokens.

    Every document ends with id 0.  One longer than a sequence is cut into pieces that fill one, and
    the rest.  ``ids`` holds unsigned 32-bit little-endian numbers.
    """

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _word_tokens(tokenizer_path)
        columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if with_ids else 5]
        for batch in batches:
            for block in blocks([len(t or b"") for t in batch["text"]], _BLOCK):
                texts = [_split(t) for t in batch["text"].iloc[block]]
                tokens.learn(set(chain.from_iterable(texts)))
                rows = []
                for doc_id, words in zip(batch["doc_id"].iloc[block], texts):
                    ids = b"".join(map(tokens.__getitem__, words)) + bytes(4)
                    for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                        part = ids[at : at + 4 * sequence_tokens]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(columns)])
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": batch["doc_id"].dtype})
        tokens.forget()

    docs = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(
        tokenize, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    )


def _sums(counts: np.ndarray, capacity: int) -> list[int]:
    """For each length, a bit for every sum that lengths up to it can make."""
    sums, found = [], 1
    for length, n in enumerate(counts.tolist()):
        times = 1
        while length and n and times * length <= capacity:
            found |= found << times * length & (2 << capacity) - 1
            times *= 2
        sums.append(found)
    return sums


def _completions(
    lengths: list[int], sums: list[int], left: list[int], room: int, spare: int, steps: Iterator[int], below: int | None = None
) -> Iterator[list[tuple[int, int]]]:
    """Undominated ways to fill ``room`` up to ``spare``: longest lengths first, nothing left out that would fit.

    Each is a list of lengths with their numbers.  It ends early when ``steps`` does.
    """
    at = len(lengths) if below is None else below
    while next(steps, None) is not None:
        at = min(at, bisect_right(lengths, room))
        while at and not left[lengths[at - 1]]:
            at -= 1
        if not at:
            if room <= spare:
                yield []
            return
        at -= 1
        length = lengths[at]
        if not sums[length] >> max(0, room - spare) & (2 << min(room, spare)) - 1:
            return
        for n in range(min(left[length], room // length), 0, -1):
            # What is left out must not fit behind the others.
            most = spare if n == left[length] else min(spare, length - 1)
            for rest in _completions(lengths, sums, left, room - n * length, most, steps, at):
                yield [(length, n), *rest]
        spare = min(spare, length - 1)


def _with(top: int, rest: list[tuple[int, int]]) -> dict[int, int]:
    """The numbers of each length in a sequence of ``rest`` and one piece of length ``top``."""
    number = {top: 1}
    for length, n in rest:
        number[length] = number.get(length, 0) + n
    return number


def _search(counts: np.ndarray, capacity: int, tries: int, most_waste: float) -> tuple[list[Filling], int]:
    """Fillings around the longest length left, the least waste of ``tries`` ways; stops beyond ``most_waste``."""
    left = [int(n) for n in counts]
    lengths = [n for n in range(1, capacity + 1) if left[n]]
    sums = _sums(counts, capacity)
    plan, waste = [], 0
    while lengths:
        top = lengths[-1]
        left[top] -= 1
        best, least = [], capacity + 1
        fillings = _completions(lengths, sums, left, capacity - top, capacity, iter(range(1000 * tries)))
        for tried, rest in enumerate(fillings, 1):
            if (spare := capacity - top - sum(length * n for length, n in rest)) < least:
                best, least = rest, spare
            if not spare or tried >= tries:
                break
        left[top] += 1
        number = _with(top, best)
        times = min(left[length] // n for length, n in number.items())
        for length, n in number.items():
            left[length] -= n * times
        if any(not left[n] for n in number):
            lengths = [n for n in lengths if left[n]]
        plan.append((times, list(number.items())))
        waste += times * least
        if most_waste and waste >= most_waste:
            return [], waste
    return plan, waste


def _branch(counts: np.ndarray, capacity: int, most_waste: int, most_steps: int, split: bool) -> list[Filling]:
    """A plan that wastes at most ``most_waste``, by trying every filling of the longest length left in turn.

    A filling is taken as often as the counts allow.  With ``split`` it is then taken half as often,
    and so on down to once, which reaches every mix of fillings.  A branch ends where its waste
    exceeds ``most_waste``.  Empty if there is no such plan, or none within ``most_steps``.
    """
    sums, steps = _sums(counts, capacity), iter(range(most_steps))
    seen: set[bytes] = set()

    def ways(left: list[int], spare: int) -> Iterator[tuple[int, dict[int, int], list[int], int]]:
        lengths = [n for n in range(1, capacity + 1) if left[n]]
        top, share = lengths[-1], 1
        others = left.copy()
        others[top] -= 1
        while share <= (left[top] if split else 1):
            for rest in _completions(lengths, sums, others, capacity - top, min(spare, capacity), steps):
                number = _with(top, rest)
                times = min(left[length] // n for length, n in number.items()) // share
                then = spare - times * (capacity - sum(length * n for length, n in number.items()))
                if times and then >= 0:
                    after = left.copy()
                    for length, n in number.items():
                        after[length] -= n * times
                    state = xxhash.xxh3_128_digest(np.array([then, *after]).tobytes())
                    if state not in seen:
                        seen.add(state)
                        yield times, number, after, then
            share *= 2

    plan, open_ways = [], [ways([int(n) for n in counts], most_waste)]
    while open_ways:
        way = next(open_ways[-1], None)
        if way is None:
            open_ways.pop()
            del plan[-1:]
            continue
        times, number, left, spare = way
        plan.append((times, list(number.items())))
        if not any(left):
            return plan
        open_ways.append(ways(left, spare))
    return []


def fill_sequences(
    counts: np.ndarray, capacity: int, tries: tuple[int, ...] = (50, 400, 3000), most_steps: int = 1_000_000
) -> list[Filling]:
    """How to spread ``counts[length]`` pieces of each length over as few sequences as it can find.

    Pieces of one length are alike, so the search works on their numbers and takes equally filled
    sequences at once: its size depends on ``capacity``, not on the number of pieces.  The best-fit
    plan stands until a wider search wastes less; each search is cut off once its waste reaches that
    of the plan that stands, and none is made once no plan can take fewer sequences.  Last comes a
    search that goes back to other fillings of each longest length.  The problem is NP-hard: after
    ``most_steps`` this search ends and the best plan found stands.
    """
    total = int((np.arange(len(counts)) * counts).sum())
    least = -(-total // capacity)
    plan, _ = _search(counts, capacity, 1, 0)
    used = sum(times for times, _ in plan)
    for width in tries:
        if used == least:
            break
        other, _ = _search(counts, capacity, width, used * capacity - total)
        if other and sum(times for times, _ in other) < used:
            plan, used = other, sum(times for times, _ in other)
    for split in (False, True):
        while used > least and (other := _branch(counts, capacity, (used - 1) * capacity - total, most_steps, split)):
            plan, used = other, sum(times for times, _ in other)
    return plan


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = 2048,
    with_ids: bool = True,
    group_rows: int = 50_000,
) -> DataFrame:
    """``token_pieces`` with the ``sequence_id`` and the ``offset`` at which each piece stands.

    Sequences are gapless from offset 0 and hold at most ``sequence_tokens``.  Pieces are numbered
    within their length in groups of about ``group_rows``, so that a frequent length is spread over
    many tasks.  Null and empty texts are a lone end token; null ids and repeated rows are packed
    like all others.  ``tokenizer_path`` defaults to word_bpe_49k.json in ``$TOKENIZER_DIR``.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(token_pieces(documents, tokenizer_path, sequence_tokens, with_ids), "pieces")
    groups = max(1, pieces.count() // group_rows)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "bucket").count()
    before = W.partitionBy("length").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))

    counts = np.zeros(sequence_tokens + 1, np.int64)
    for row in sizes.groupBy("length").sum("count").collect():
        counts[row["length"]] = row["sum(count)"]
    places = documents.sparkSession.sparkContext.broadcast(_places(fill_sequences(counts, sequence_tokens)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, first_rank, each, first_sequence, offset = places.value
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
        within = rank - first_rank[at]
        return pd.DataFrame(
            {"sequence_id": first_sequence[at] + within // each[at], "offset": offset[at] + within % each[at] * length}
        )

    number = F.row_number().over(W.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    columns = [c for c in pieces.columns if c != "bucket"]
    return (
        pieces.withColumn("number", number)
        .join(starts, ["length", "bucket"])
        .withColumn("place", place("length", F.col("before") + F.col("number")))
        .select(*columns, "place.*")
    )


def _places(plan: list[Filling]) -> tuple[np.ndarray, ...]:
    """For each length and kind of sequence: key, first rank, number in each, first sequence, offset."""
    rows, ranks, sequence = [], {}, 0
    for times, filling in plan:
        offset = 0
        for length, each in filling:
            first = ranks.get(length, 0)
            rows.append(((length << 48) + first, first, each, sequence, offset))
            ranks[length] = first + times * each
            offset += length * each
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T.copy())
