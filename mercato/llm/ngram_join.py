"""Documents whose word n-grams overlap: a MinHash LSH forest, checked exactly.

Each document gets one signature per tree of the forest.  Documents meet in
a tree when their signatures share a prefix; the prefix is shortened, level
by level, until the forest is expected to bring together the wanted share of
the pairs that are exactly at the threshold.  What met is then compared by
the true Jaccard similarity of the n-gram sets.

Equal texts are one item with a number of copies.  Items that met are linked
in stars, not pairs, and the connected groups are compared block by block:
a large group is spread over many tasks, each of which reports link counts
and one root per item instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import matrix_sets, smallest_reachable
from mercato.llm.text import flat, mixed, shingles, word_hashes
from mercato.session import checkpoint_root

# Words that one side of a comparison task holds on average.
BLOCK_WORDS = 400_000
LONGEST_PREFIX = 16


def prefix_length(threshold: float, trees: int, recall: float) -> int:
    """The longest prefix at which ``trees`` trees still bring together ``recall`` of the pairs at the threshold."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _forest_nodes(batches: Iterator[pa.RecordBatch], width: int, trees: int, length: int) -> Iterator[pa.RecordBatch]:
    """For every text, the node it reaches in each tree after ``length`` steps."""
    random = np.random.default_rng(20)
    factors = random.integers(0, 2**63, (trees, length), np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        hashes, ends = shingles(*flat(batch.column("words")), width)
        filled = np.flatnonzero(np.diff(ends) > 0)
        nodes = np.zeros((len(filled), trees), np.uint64)
        for tree in range(trees if len(filled) else 0):
            for factor in factors[tree]:
                low = np.minimum.reduceat(hashes * factor, ends[filled])
                nodes[:, tree] = mixed(nodes[:, tree] * np.uint64(31) + low + np.uint64(tree))
        rows = batch.take(pa.array(filled))
        lists = pa.ListArray.from_arrays(np.arange(0, nodes.size + 1, trees, dtype=np.int32),
                                         nodes.view(np.int64).ravel())
        sizes = pa.array(np.diff(ends)[filled])
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("content"), sizes, lists],
                                         ["doc_id", "content", "size", "nodes"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each on the right."""
    values, place = np.unique(np.concatenate(left + right), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    split = len(left)
    on_left = np.bincount(place[owner < split], minlength=len(values)) > 0
    on_right = np.bincount(place[owner >= split], minlength=len(values)) > 0
    shared = on_left & on_right
    column = np.cumsum(shared) - 1
    keep = shared[place]
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((split, len(right)), np.float32)
    step = max(1, 16_000_000 // (len(left) + len(right)))
    for start in range(0, int(shared.sum()), step):
        part = slice(*np.searchsorted(column, [start, start + step]))
        table = np.zeros((len(left) + len(right), min(step, int(shared.sum()) - start)), np.float32)
        table[owner[part], column[part] - start] = 1
        total += table[:split] @ table[split:].T
    return total


def _linked_in_block(rows: pd.DataFrame, width: int, threshold: float) -> pd.DataFrame:
    """Compare the two sides of a block exactly; each linked item gets its link count and the smallest item it reaches."""
    rows = rows.drop_duplicates("item").reset_index(drop=True)
    ends = np.concatenate([[0], np.cumsum(rows["words"].map(len))]).astype(np.int64)
    hashes, ends = shingles(np.concatenate(rows["words"].to_list()).view(np.uint64), ends, width)
    sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    one_side = rows["low"].iat[0] == rows["high"].iat[0]
    left = np.arange(len(rows)) if one_side else np.flatnonzero(rows["side"] == rows["low"])
    right = left if one_side else np.flatnonzero(rows["side"] == rows["high"])
    if not len(left) or not len(right):
        return pd.DataFrame({"item": [], "links": [], "root": []})
    shared = _overlaps([sets[i] for i in left], [sets[i] for i in right])
    sizes = np.array([len(x) for x in sets])
    linked = shared >= threshold * (sizes[left][:, None] + sizes[right][None] - shared) - 1e-6
    copies = rows["copies"].to_numpy()
    counts = np.zeros(len(rows), np.int64)
    if one_side:
        np.fill_diagonal(linked, False)
        counts[left] = linked @ copies[right]
        np.fill_diagonal(linked, True)
    else:
        counts[left] = linked @ copies[right]
        counts[right] = linked.T @ copies[left]
    of_rows, of_columns = matrix_sets(linked)
    number = np.full(len(rows), -1)
    number[right], number[left] = of_columns, of_rows
    out = pd.DataFrame({"item": rows["item"], "links": counts, "number": number})[counts > 0]
    return out.assign(root=out.groupby("number")["item"].transform("min"))[["item", "links", "root"]]


def similar_documents(docs: DataFrame, width: int = 5, threshold: float = 0.8, trees: int = 20,
                      recall: float = 0.995) -> DataFrame:
    """For every document, how many others are similar, and the class of documents it belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document: ``doc_id``, ``content`` (a digest of the text), ``n_links``
    (other documents whose sets of ``width``-word runs have a Jaccard
    similarity of ``threshold`` or more, copies included) and ``class_id``,
    the smallest ``doc_id`` reachable over such links.  Texts shorter than
    ``width`` words count as one run.  A null text, or one without words, is
    similar to nothing and is its own class.
    """
    checkpoint_root(docs.sparkSession)
    digest = F.md5(F.coalesce("text", F.lit("")))
    length = prefix_length(threshold, trees, recall)
    signed = (docs.select("doc_id", digest.alias("content"), word_hashes(F.col("text")).alias("words"))
              .mapInArrow(lambda batches: _forest_nodes(batches, width, trees, length),
                          "doc_id long, content string, size long, nodes array<long>")
              .checkpoint())
    # The numbers are read back from the checkpoint, so they never change.
    items = (signed.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                           F.first("size").alias("size"), F.first("nodes").alias("nodes"))
             .withColumn("item", F.monotonically_increasing_id()).checkpoint())

    at_nodes = items.select("item", F.explode("nodes").alias("node"))
    heads = at_nodes.groupBy("node").agg(F.min("item").alias("head"), F.count("*").alias("n")).where("n > 1")
    groups = smallest_reachable(at_nodes.join(heads, "node"), "item", "head").toDF("item", "group")
    groups = groups.union(groups.select("group", "group").distinct()).toDF("item", "group")
    members = groups.join(items.drop("nodes"), "item").checkpoint()

    blocks = members.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_WORDS).alias("blocks"))
    sides = members.join(blocks, "group").withColumn("side", F.pmod(F.xxhash64("item"), "blocks"))
    texts = docs.select(F.col("doc_id").alias("first_id"), digest.alias("content"), "text")
    compared = (
        texts.join(sides, (texts.content == sides.content) & texts.first_id.eqNullSafe(sides.first_id))
        .select("item", "group", "copies", "blocks", "side", word_hashes(F.col("text")).alias("words"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("item", "group", "copies", "side", F.least("side", "other").alias("low"),
                F.greatest("side", "other").alias("high"), "words")
        .groupBy("group", "low", "high")
        .applyInPandas(lambda rows: _linked_in_block(rows, width, threshold), "item long, links long, root long")
        .checkpoint())

    classes = smallest_reachable(compared, "item", "root").toDF("item", "class")
    linked = compared.groupBy("item").agg(F.sum("links").alias("links"))
    placed = (items.select("item", "content", "first_id", "copies").join(linked, "item", "left")
              .join(classes, "item", "left").withColumn("class", F.coalesce("class", "item")))
    first = placed.groupBy("class").agg(F.min("first_id").alias("class_id"))
    placed = placed.join(first, "class").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "class_id")
    all_docs = docs.select("doc_id", digest.alias("content"))
    return all_docs.join(placed, "content", "left").select(
        "doc_id", "content", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "doc_id").alias("class_id"))
