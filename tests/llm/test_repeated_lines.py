"""Line counts, filters and cleaned texts against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from mensa.llm.cuckoo import CuckooFilter
from mensa.llm.repeated_lines import LineIndex, add_documents, index_lines, remove_documents, without_repeated_lines


def texts(seed: int, n: int) -> list[tuple[int, str | None]]:
    draw = random.Random(seed)
    lines = [f"Line {i} of many" for i in range(400)]
    pad = ["", " ", "\t", "\r", " "]
    made = ["\n".join(draw.choice(pad) + draw.choice(lines[: draw.choice([5, 50, 400])]) + draw.choice(pad) for _ in range(draw.randint(1, 30))) for _ in range(n)]
    return list(enumerate([*made, None, "", "\n", " \n ", "LINE 1 OF MANY", made[0], made[0]]))


def cleaned(rows, indexed, least):
    def key(line):
        return line.encode().strip(b" \t\n\v\f\r").lower()

    found = Counter(k for _, t in indexed for k in {key(x) for x in (t or "").split("\n")})
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or found[key(x)] < least]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("bits", [4, 32])
def test_adding_and_removing_documents(spark, scratch, bits):
    first, second = texts(1, 80), texts(2, 200)
    a, b = (spark.createDataFrame(rows, "doc_id long, text string").repartition(3) for rows in (first, second))
    index = index_lines(a, f"{scratch}/first", min_documents=6, bits=bits)
    both = add_documents(index, b, f"{scratch}/both")
    back = remove_documents(both, b, f"{scratch}/back")

    def got(index, docs):
        return sorted(map(tuple, without_repeated_lines(index, docs).select("doc_id", "text", "n_lines", "n_dropped").collect()))

    assert got(index, a) == got(back, a) == cleaned(first, first, 6)
    assert got(both, a) == cleaned(first, first + second, 6) != got(index, a)
    assert got(both, b) == cleaned(second, first + second, 6)
    counts = [sorted(map(tuple, i.counts.select("high", "low", "documents").where("documents > 0").collect())) for i in (index, back)]
    assert counts[0] == counts[1]
    assert LineIndex.load(spark, f"{scratch}/both") == both


def test_filters_sent_in_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr("mensa.llm.repeated_lines._SHARD_KEYS", 20)
    rows = texts(3, 150)
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_lines int")
    index = index_lines(docs, f"{scratch}/index", min_documents=4)
    assert index.shards > 4
    got = without_repeated_lines(index, docs, most_bytes=4000)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect())) == cleaned(rows, rows, 4)


def test_no_documents(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_lines(index_lines(none, f"{scratch}/none"), none).count() == 0


def test_cuckoo_filter_keeps_what_was_added():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 50_000).astype(np.uint64) * np.uint64(2))
    held = CuckooFilter.with_room(len(keys), 12)
    held.add(keys)
    assert held.test(keys).all() and held.test(keys + np.uint64(1)).mean() < 0.01
    held.remove(keys[::2])
    assert held.test(keys[1::2]).all() and held.test(keys[::2]).mean() < 0.01
    held.remove(keys[1::2])
    assert not held.table.any()
    with pytest.raises(KeyError):
        held.remove(keys[:1])
