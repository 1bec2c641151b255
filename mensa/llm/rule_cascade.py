"""Quality rules as a short-circuit cascade, in order of rejections per cost."""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.words import WordHashes, run_hashes

_SPACE = b" \t\n\v\f\r"
_NOT_LETTERS = string.digits.encode() + string.punctuation.encode()
_NOT_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))


class Text:
    """One text and what the rules measure of it, each measure taken when first asked for."""

    def __init__(self, raw: bytes | None, hashes: WordHashes):
        self.raw, self._hashes = raw or b"", hashes
        self.words = self.raw.split()

    @cached_property
    def word_chars(self) -> int:
        joined = np.frombuffer(self.raw.translate(None, _SPACE), np.uint8)
        return int(((joined & 0xC0) != 0x80).sum())

    @cached_property
    def symbols(self) -> int:
        return len(self.raw.translate(None, _NOT_SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip(_SPACE)]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside runs of eight words that the text holds more than once."""
        if len(self.words) <= 8:
            return 0
        runs = run_hashes(self._hashes.of(self.words), 8)
        _, place, count = np.unique(runs, return_inverse=True, return_counts=True)
        steps = np.zeros(len(self.words) + 1, np.int64)
        repeated = np.flatnonzero(count[place] > 1)
        np.add.at(steps, repeated, 1)
        np.add.at(steps, repeated + 8, -1)
        return int((np.cumsum(steps) > 0).sum())


def too_few_or_repeated_words(text: Text) -> bool:
    return len(text.words) < 20 or 100 * text.repeated_words > 30 * len(text.words)


#: Further rules; each is true for a text to reject.
RULES: dict[str, Callable[[Text], bool]] = {
    "symbols": lambda t: 10 * t.symbols > 3 * len(t.words),
    "word_length": lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words),
    "repeated_lines": lambda t: 2 * t.repeated_lines > len(t.lines),
    "capitals": lambda t: 2 * sum(w.isupper() for w in t.words) > len(t.words),
    "one_word": lambda t: 2 * max(Counter(t.words).values(), default=0) > len(t.words),
    "letters": lambda t: 10 * sum(w.translate(None, _NOT_LETTERS) != b"" for w in t.words) < 7 * len(t.words),
}


def rule_order(sample: DataFrame, rules: dict[str, Callable[[Text], bool]]) -> list[str]:
    """The rules by texts rejected per second, measured on every row of ``sample(text)``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        spent, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for batch in batches:
            for raw in batch["text"]:
                for name, rule in rules.items():
                    text = Text(raw, hashes)
                    began = time.perf_counter()
                    rejected[name] += bool(rule(text))
                    spent[name] += time.perf_counter() - began
        yield pd.DataFrame({"rule": list(rules), "spent": spent.values(), "rejected": rejected.values()})

    rows = sample.mapInPandas(measure, "rule string, spent double, rejected long").groupBy("rule").sum().collect()
    worth = {r["rule"]: r["sum(rejected)"] / max(r["sum(spent)"], 1e-9) for r in rows}
    return sorted(rules, key=lambda name: -worth.get(name, 0))


def judge_texts(
    documents: DataFrame,
    rules: dict[str, Callable[[Text], bool]] = RULES,
    sample_rows: int = 1000,
) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    A text fails at the base with under 20 words, or with over 30 percent of its words in runs of
    eight that it repeats.  Each text that passes meets the further rules one by one until one
    rejects it.  They stand in order of rejections per second on about ``sample_rows`` random rows;
    the order changes how long the work takes, never the verdict.

    Null and empty texts have no words and fail.  Null ids and repeated rows stay; other columns are
    left out.
    """
    docs = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = docs.count()
    order = rule_order(docs.select("text").sample(min(1.0, sample_rows / max(rows, 1)), seed=7), rules)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        cascade = [rules[name] for name in order]
        for batch in batches:
            found = []
            for raw in batch.pop("text"):
                text = Text(raw, hashes)
                failed = too_few_or_repeated_words(text)
                kept = not failed and not any(rule(text) for rule in cascade)
                found.append((len(text.words), text.word_chars, text.symbols, text.repeated_lines, text.repeated_words, failed, kept))
            columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(found, columns=columns)], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(
        judge,
        f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean",
    )
