"""Finding documents that contain benchmark items: greedy string tiling.

Runs of five words that a document shares with a benchmark item are seeds.
Seeds that continue each other form matches.  The longest match is marked
first, then the longest among what is still unmarked, and so on, so that an
item is recognised even if its passages stand in another order.  A document
is contaminated if enough of an item's words are marked.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import flat, shingles, word_hashes

# Words of benchmark items that are sent to every task at once.
BLOCK_WORDS = 2_000_000
TABLE_BITS = 22


def tiled_words(in_item: np.ndarray, in_doc: np.ndarray, item_size: int, width: int) -> int:
    """The item's words that greedy tiling marks.

    ``in_item`` and ``in_doc`` give, for each seed, the position of its first
    word on either side.
    """
    order = np.lexsort((in_item, in_doc - in_item))
    i, shift = in_item[order], (in_doc - in_item)[order]
    breaks = np.flatnonzero((np.diff(i) != 1) | (np.diff(shift) != 0)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(i)]])
    matches = [(-int(b - a + width - 1), int(i[a]), int(i[a] + shift[a])) for a, b in zip(first, last)]
    heapq.heapify(matches)
    free_item, used_doc = np.ones(item_size, bool), set()
    while matches:
        size, at, there = heapq.heappop(matches)
        free = [free_item[at + k] and there + k not in used_doc for k in range(-size)]
        if all(free):
            free_item[at:at - size] = False
            used_doc.update(range(there, there - size))
            continue
        start = 0
        for k, is_free in enumerate([*free, False]):
            if not is_free:
                if k - start >= width:
                    heapq.heappush(matches, (start - k, at + start, there + start))
                start = k + 1
    return item_size - int(free_item.sum())


class BenchmarkSeeds:
    """The seeds of a bounded block of benchmark items, ready for lookup."""

    def __init__(self, items: list[tuple[int, list[int]]], width: int):
        items = [x for x in items if len(x[1]) >= width]
        self.ids = np.array([x[0] for x in items], np.int64)
        self.sizes = np.array([len(x[1]) for x in items], np.int64)
        values = np.array([h for x in items for h in x[1]], np.int64).view(np.uint64)
        hashes, ends = shingles(values, np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64), width)
        counts = np.diff(ends)
        item, at = np.repeat(np.arange(len(items)), counts), np.arange(len(hashes)) - np.repeat(ends[:-1], counts)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.at, self.width = hashes[order], item[order], at[order], width

    def coverage(self, batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
        mask = np.uint64(2**TABLE_BITS - 1)
        known = np.zeros(2**TABLE_BITS, bool)
        known[self.hashes & mask] = True
        for batch in batches:
            found = {"doc_id": [], "item_id": [], "coverage": []}
            ids = batch.column("doc_id")
            hashes, ends = shingles(*flat(batch.column("words")), self.width)
            places = np.flatnonzero(known[hashes & mask])
            low, high = (np.searchsorted(self.hashes, hashes[places], side) for side in ("left", "right"))
            counts = high - low
            seeds = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            places = np.repeat(places, counts)
            doc = np.searchsorted(ends, places, "right") - 1
            order = np.lexsort((self.item[seeds], doc))
            doc, item, seeds, places = doc[order], self.item[seeds][order], seeds[order], places[order]
            breaks = np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0)) + 1
            for a, b in zip([0, *breaks] if len(doc) else [], [*breaks, len(doc)]):
                size = int(self.sizes[item[a]])
                share = tiled_words(self.at[seeds[a:b]], places[a:b] - ends[doc[a]], size, self.width) / size
                if share >= least:
                    found["doc_id"].append(ids[int(doc[a])].as_py())
                    found["item_id"].append(int(self.ids[item[a]]))
                    found["coverage"].append(share)
            yield pa.RecordBatch.from_pydict(found, pa.schema(
                [("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64())]))


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, coverage: float = 0.5) -> DataFrame:
    """The benchmark items that documents contain: ``doc_id``, ``item_id`` and ``coverage``.

    ``coverage`` is the share of the item's words that the document repeats in
    runs of ``width`` words or more, each word counted once.  Pairs below the
    asked share are left out.  Benchmark items (``item_id``, ``text``) are
    handled in blocks of bounded size, so any number of them is compared with
    every document.  Items with fewer than ``width`` words, and null or empty
    texts on either side, match nothing.  Repeated documents give repeated rows.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null").distinct().select(
        "item_id", word_hashes(F.col("text")).alias("words"))
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1
    words = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        seeds = BenchmarkSeeds([(row["item_id"], row["words"]) for row in rows], width)
        part = words.mapInArrow(lambda batches, seeds=seeds: seeds.coverage(batches, coverage),
                                "doc_id long, item_id long, coverage double")
        found = part if found is None else found.union(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 5, coverage: float = 0.5) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.  Rows without ``doc_id`` stay."""
    leaks = contaminated(docs, benchmark, width, coverage).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
