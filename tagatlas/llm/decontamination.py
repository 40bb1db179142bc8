"""Finding benchmark items in documents, also with small edits.

If an item occurs in a document with at most k edits and is cut into k + 1
pieces, one piece occurs unchanged (pigeonhole). An Aho-Corasick automaton finds
all pieces of all items in one pass over each text, and only around a hit does
Myers' bit-parallel algorithm compute the edit distance. Short items are only
found unchanged and as whole words, since they resemble much clean text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagatlas.llm.rows import filter_by_text, read_texts, sliced

EDIT_SHARE = 0.08  # edits allowed per character of an item
SHORTEST_EDITED = 20  # items of fewer characters must occur unchanged, between word borders
BLOCK_CHARS = 20_000_000  # characters of items that one pass over the documents searches for

Item = tuple[int, str]


def plain(text: str) -> str:
    """Lower-cased text with every run of white space as one space."""
    return " ".join(text.lower().split())


def distance_within(item: str, text: str, most: int) -> tuple[int, int] | None:
    """The least edit distance of ``item`` to any substring of ``text`` and where that ends, if at most ``most``."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score, best = full, 0, len(item), None
    for at, c in enumerate(text):
        match = places.get(c, 0)
        zero = (((match & up) + up) ^ up) | match | down
        more, fewer = down | (full & ~(zero | up)), up & zero
        score += bool(more & top) - bool(fewer & top)
        more, fewer = (more << 1) & full, (fewer << 1) & full
        up, down = fewer | (full & ~(zero | more)), more & zero
        if score <= most and (best is None or score < best[0]):
            best = score, at + 1
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] neither begins nor ends inside a run of letters and digits."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class ItemFinder:
    """Finds every given item in a text within its error budget; items without any characters are left out."""

    def __init__(self, items: list[Item], edit_share: float = EDIT_SHARE):
        self.items = [(i, p, int(len(p) * edit_share) if len(p) >= SHORTEST_EDITED else 0)
                      for i, t in items if (p := plain(t))]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = np.linspace(0, len(text), budget + 2).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, (len(piece), where))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, edits, end) of the best occurrence of each item; end counts characters of plain(text)."""
        if not self.items:
            return []
        text, best = plain(text), {}
        exact: dict[int, bool] = {}
        checked: dict[int, tuple[int, int]] = {}  # per item, the window last searched
        for end, (size, where) in self.automaton.iter(text):
            for n, offset in where:
                item_id, item, budget = self.items[n]
                if exact.get(n):
                    continue
                start = end + 1 - size - offset
                if len(item) < SHORTEST_EDITED and not whole_words(text, start, end + 1):
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[n], exact[n] = (0, start + len(item)), True
                    continue
                low, high = max(0, start - budget), start + len(item) + budget
                before = checked.get(n, (0, -1))
                if before[0] <= low and high <= before[1]:
                    continue  # another piece led to the same window
                found = distance_within(item, text[low:high + budget], budget)
                checked[n] = low, high
                if found and (n not in best or found[0] < best[n][0]):
                    best[n] = found[0], low + found[1]
        return [(self.items[n][0], edits, end) for n, (edits, end) in sorted(best.items())]


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[Item]]:
    """The benchmark's items in blocks of bounded size; null texts and repeated rows are left out."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        block.append((row["item_id"], row["text"]))
        held += len(row["text"])
        if held >= block_chars:
            yield block
            block, held = [], 0
    if block:
        yield block


def _finder(docs: DataFrame, items: list[Item]) -> Callable[[], ItemFinder]:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    return lambda: ItemFinder(shared.value)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits, end.

    ``edits`` is the edit distance after lower-casing and joining white space,
    at most EDIT_SHARE of the item's length, and 0 for items under SHORTEST_EDITED
    characters, which only count as whole words; ``end`` is where the occurrence
    ends in the text treated likewise. Clean documents give no row. Null texts hold
    nothing. Each block of items takes one pass over the documents.
    """
    schema = "doc_id bigint, item_id bigint, edits int, end bigint"
    texts = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        finder = _finder(docs, items)

        def run(batches: Iterator[pa.RecordBatch], finder=finder) -> Iterator[pa.RecordBatch]:
            find = finder().find
            for batch in batches:
                for part in sliced(batch):
                    hits = [(d, *hit) for d, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                            for hit in find(t or "")]
                    columns = list(zip(*hits)) or [[], [], [], []]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(columns[0], pa.int64()), "item_id": pa.array(columns[1], pa.int64()),
                        "edits": pa.array(columns[2], pa.int32()), "end": pa.array(columns[3], pa.int64())})

        found = found.unionByName(texts.mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    for items in item_blocks(benchmark):
        finder = _finder(docs, items)

        def accept(finder=finder):
            find = finder().find
            return lambda texts: np.array([not find(t) for t in texts], bool)

        docs = filter_by_text(docs, accept)
    return docs


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(read_texts(spark, tables_dir), read_texts(spark, tables_dir, "benchmark"))
