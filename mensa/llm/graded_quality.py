"""Ordinal cumulative-link regression of graded ratings on hashed text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.words import WordHashes

#: A word's letters without the signs around them, and the signs behind it.
_CORE = re.compile(rb"^[!-/:-@\[-`{-~]*(.*?)([!-/:-@\[-`{-~]*)$", re.S)
_BITS = 18


@dataclass(frozen=True)
class GradeModel:
    """P(grade > k) = logistic(weights of the text's features - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -60, 60)))


class TextFeatures:
    """Distinct hashed features of a text: its words, and how they are written.

    A word gives its lower-cased letters, the signs that follow it, and marks for capitals and
    for repeating the word before.  The marks count in steps of their share of the text, so that
    a long text does not gather them by its length.
    """

    def __init__(self):
        self._hashes = WordHashes()
        self._cores: dict[bytes, tuple[bytes, bytes]] = {}

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").split()
        if not words:
            return np.zeros(0, np.int32)
        if len(self._cores) > 400_000:
            self._cores.clear()
        distinct = set(words)
        for word in distinct:
            if word not in self._cores:
                self._cores[word] = _CORE.match(word).groups()
        found = {self._cores[w][0].lower() for w in distinct}
        signed = sum(len(self._cores[w][1]) > 1 for w in words)
        capital = sum(w.isupper() and len(w) > 1 for w in words)
        repeated = sum(a == b for a, b in zip(words, words[1:]))
        for name, count in ((b"signs", signed), (b"capitals", capital), (b"repeats", repeated), (b"new", len(distinct))):
            found.update(b"\0%s %d" % (name, step) for step in range(1, 10 * count // len(words) + 1))
        found.update(b"\0length %d" % step for step in range(len(words).bit_length()))
        hashed = self._hashes.of(list(found)) >> np.uint64(64 - _BITS)
        return np.unique(hashed).astype(np.int32)


def fit_grades(rated: DataFrame, grades: int, most_rows: int = 20_000, least_evidence: float = 4.5, steps: int = 150) -> GradeModel:
    """The model fitted to at most ``most_rows`` rows of ``rated(text, grade)``, grades from 0.

    The rows are those with the smallest text hashes, so the same table gives the same model.  A
    feature takes part if its texts exceed some grade more or less often than all texts do, by
    ``least_evidence`` standard errors; the thousands of chance words of a long text so add nothing to its score.
    Rows without a grade are left out; without any row, or with one grade only, every text gets
    the grades' shares among the rows.
    """
    rated = rated.where(F.col("grade").isNotNull()).select(F.col("text").cast("binary").alias("text"), "grade")
    total = rated.count()
    sample = rated.where(F.abs(F.xxhash64("text") % 1_000_003) < 1_000_003 * min(1.0, most_rows / max(total, 1)))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = TextFeatures()
        for batch in batches:
            yield pd.DataFrame({"ids": [features(t).tobytes() for t in batch["text"]], "grade": batch["grade"]})

    rows = sample.mapInPandas(extract, "ids binary, grade int").toPandas()
    rows = rows.sort_values(["ids", "grade"], ignore_index=True)  # sums in one order, whatever the partitions
    ids = np.concatenate([np.frombuffer(x, np.int32) for x in rows["ids"]] or [np.zeros(0, np.int32)])
    text = np.repeat(np.arange(len(rows)), [len(x) // 4 for x in rows["ids"]])
    grade = rows["grade"].to_numpy(np.int64)
    size = 1 << _BITS

    above = grade[:, None] > np.arange(grades - 1)[None, :]
    share = (above.sum(0) + 0.5) / (len(rows) + 1)
    thresholds = np.maximum.accumulate(-np.log(share / (1 - share)))
    weights = np.zeros(size)
    if len(np.unique(grade)) < 2:
        return GradeModel(weights.astype(np.float32), thresholds)

    error = np.sqrt(np.maximum(np.bincount(ids, minlength=size), 4))
    telling = np.zeros(size, bool)
    for over in above.T[above.any(0) & ~above.all(0)]:
        apart = (over - over.mean()) / over.std()
        telling |= np.abs(np.bincount(ids, apart[text], size)) >= least_evidence * error
    text, ids = text[telling[ids]], ids[telling[ids]]

    moments = [np.zeros(size), np.zeros(size), np.zeros(grades - 1), np.zeros(grades - 1)]
    for step in range(1, steps + 1):
        score = np.bincount(text, weights[ids], len(rows))
        tail = GradeModel(weights, thresholds).tails(score)
        # With P(k) = tail[k-1] - tail[k], d log P / d score = 1 - tail[k-1] - tail[k].
        padded = np.hstack([np.ones((len(rows), 1)), tail, np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        upper, lower = padded[at, grade], padded[at, grade + 1]
        slope = 1 - upper - lower
        held = np.maximum(upper - lower, 1e-9)
        to_threshold = np.zeros((len(rows), grades + 1))
        to_threshold[at, grade] -= upper * (1 - upper) / held
        to_threshold[at, grade + 1] += lower * (1 - lower) / held
        for k, (value, gradient) in enumerate(
            (
                (weights, np.bincount(ids, slope[text], size) / len(rows) - 1e-5 * weights),
                (thresholds, to_threshold[:, 1:-1].mean(0)),
            )
        ):
            mean, square = moments[2 * k], moments[2 * k + 1]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        thresholds.sort()
    return GradeModel(weights.astype(np.float32), thresholds)


def grade_documents(documents: DataFrame, model: GradeModel, text_column: str = "text", least_tail: float = 0.4) -> DataFrame:
    """``documents`` with ``expected_grade``, ``tail_probability`` (of the highest grade) and ``kept``.

    A document is kept if it has the highest grade with probability ``least_tail`` or more.  Null
    and empty texts have no features and are graded by the thresholds alone.  Columns of these
    names that the table already has are replaced; repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        features = TextFeatures()
        model = shared.value
        tails = model.tails(np.array([model.weights[features(t)].sum(dtype=np.float64) for t in texts]))
        return pd.DataFrame({"expected_grade": tails.sum(1), "tail_probability": tails[:, -1]})

    names = [c for c in documents.columns if c.lower() not in ("expected_grade", "tail_probability", "kept")]
    graded = documents.select(*(F.col(f"`{c}`") for c in names), grade(F.col(f"`{text_column}`").cast("binary")).alias("_graded"))
    return graded.select(*(F.col(f"`{c}`") for c in names), "_graded.*").withColumn(
        "kept", F.col("tail_probability") >= least_tail
    )
