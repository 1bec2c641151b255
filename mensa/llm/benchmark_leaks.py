"""Test items that occur in documents, whole and with few edits: pigeonhole pieces, then Myers' distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.storage import saved


def normal_text(text: str | None) -> str:
    """Lower case, white space as single spaces, one space at either end."""
    words = (text or "").lower().split()
    return f" {' '.join(words)} " if words else ""


def best_match(pattern: str, text: str, most_edits: int) -> tuple[int, int] | None:
    """``(edits, end)`` of the substring of ``text`` nearest to ``pattern``, by Myers' bit vectors.

    None if every substring needs more than ``most_edits`` insertions, deletions and replacements.
    """
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        where[char] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, edits = full, 0, len(pattern)
    best = None
    for end, char in enumerate(text, 1):
        equal = where.get(char, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (~(across | plus) & full), plus & across
        edits += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        equal |= minus
        plus, minus = down | (~(equal | up) & full), up & equal
        if edits <= most_edits and (best is None or edits < best[0]):
            best = (edits, end)
    return best


class LeakFinder:
    """Finds the items of one block in texts."""

    def __init__(self, items: Iterable[tuple[int, str]], edits_per_100: int, least_piece: int):
        self.ids: dict[str, list[int]] = defaultdict(list)
        for item_id, text in items:
            self.ids[normal_text(text)].append(item_id)
        self.ids.pop("", None)
        pieces: dict[str, list[tuple[str, int, int]]] = defaultdict(list)
        for item in self.ids:
            edits = min(len(item) * edits_per_100 // 100, len(item) // least_piece - 1) if len(item) >= least_piece else 0
            edits = max(edits, 0)
            cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[item[start:end]].append((item, start, edits))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def __call__(self, text: str | None) -> list[tuple[int, int]]:
        """``(item id, edits)`` of every item that the text holds."""
        text = normal_text(text)
        if not text or not self.ids:
            return []
        found: dict[str, int] = {}
        tested: set[tuple[str, int]] = set()
        for last, (length, uses) in self.pieces.iter(text):
            for item, offset, edits in uses:
                if found.get(item) == 0:
                    continue
                start = last + 1 - length - offset
                if start >= 0 and text.startswith(item, start):
                    found[item] = 0
                elif edits and start >= -edits:
                    # One window serves the starts from ``first`` to ``first + edits``, each with its whole budget.
                    first = start // (edits + 1) * (edits + 1)
                    if (item, first) in tested:
                        continue
                    tested.add((item, first))
                    window = text[max(0, first - edits) : first + len(item) + 2 * edits]
                    if match := best_match(item, window, edits):
                        found[item] = min(match[0], found.get(item, match[0]))
        return [(item_id, edits) for item, edits in found.items() for item_id in self.ids[item]]


def _item_blocks(benchmark: DataFrame, id_column: str, text_column: str, most_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    items = benchmark.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    for item_id, text in items.select(id_column, text_column).toLocalIterator():
        if block and size + len(text) > most_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    edits_per_100: int = 4,
    least_piece: int = 12,
    most_chars: int = 4_000_000,
) -> DataFrame:
    """``(doc_id, item_id, edits)``: the test items that each document holds.

    An item counts as held if some passage of the document differs from it by at most
    ``edits_per_100`` edits for 100 characters, case and runs of white space aside.  The item is cut
    into one piece more than that; one piece at least then stands in the passage unchanged.  Items
    too short for pieces of ``least_piece`` characters get fewer edits, the shortest none.

    The items go out to the documents in blocks of ``most_chars`` characters.  Null and empty texts
    hold nothing and are held by nothing, as are items without an id.  Documents with a null id are
    reported under it.  Repeated documents and items each give their own rows.
    """
    found = None
    docs = documents.select("doc_id", "text")
    for block in _item_blocks(benchmark, "item_id", "text", most_chars):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = LeakFinder(shared.value, edits_per_100, least_piece)
            for batch in batches:
                rows = [(i, *hit) for i, text in zip(batch["doc_id"], batch["text"]) for hit in finder(text)]
                part = pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])
                yield part.astype({"doc_id": batch["doc_id"].dtype})

        types = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, edits int"
        part = docs.mapInPandas(search, types)
        found = part if found is None else saved(found, "leaks").union(part)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The rows of ``documents`` that hold no test item; see ``benchmark_leaks`` for what counts.

    All columns are kept, also further ones.  A null id is treated as one document.
    """
    leaks = saved(benchmark_leaks(documents, benchmark, **limits).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, documents["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")
