"""All pairs of vectors above a cosine, found through a cover tree.

On the unit sphere a cosine threshold is a distance.  A tree with halving
radii over a bounded sample divides the space; every vector goes to its
nearest node, and the node's true covering radius is measured.  Walking the
tree against itself drops the node pairs that are too far apart for any
link.  The vectors of the remaining pairs are compared exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import matrix_sets, smallest_reachable
from mercato.session import checkpoint_root

BLOCK_VECTORS = 4096
SAMPLE = 2048
MOST_NODES = 64


class CoverTree:
    """Nested levels of centres; those of level n lie more than 2 / 2**n apart, and each has a parent within twice that.

    Levels are added until one would need more than ``most_nodes`` centres.
    """

    def __init__(self, points: np.ndarray, most_nodes: int = MOST_NODES, most_levels: int = 8):
        self.centres = [points[:1]]
        self.parents = [np.zeros(1, int)]
        for level in range(1, most_levels):
            centres = self._spread(points, 2.0 / 2**level, most_nodes)
            if centres is None:
                break
            self.parents.append(distances(centres, self.centres[-1]).argmin(axis=1))
            self.centres.append(centres)

    def _spread(self, points: np.ndarray, radius: float, most: int) -> np.ndarray | None:
        """Points of which every other point is within ``radius``, those of the level above first."""
        chosen = list(self.centres[-1])
        far = distances(points, self.centres[-1]).min(axis=1)
        while far.max() > radius:
            chosen.append(points[far.argmax()])
            if len(chosen) > most:
                return None
            far = np.minimum(far, distances(points, chosen[-1][None])[:, 0])
        return np.array(chosen)

    @property
    def leaves(self) -> np.ndarray:
        return self.centres[-1]

    def near_leaves(self, radii: np.ndarray, reach: float) -> list[tuple[int, int]]:
        """Pairs of leaves (a <= b) that may hold vectors within ``reach``, given the leaves' covering radii.

        Starts with the root against itself and opens both nodes of each pair
        that their covering radii don't rule out.
        """
        covers = [radii]
        for level in range(len(self.centres) - 1, 0, -1):
            parents = self.parents[level]
            gap = np.linalg.norm(self.centres[level] - self.centres[level - 1][parents], axis=1)
            cover = np.full(len(self.centres[level - 1]), -np.inf)
            np.maximum.at(cover, parents, gap + covers[0])
            covers.insert(0, cover)
        pairs = np.zeros((1, 2), int)
        for level, cover in enumerate(covers):
            if level:
                children = [np.flatnonzero(self.parents[level] == n) for n in range(len(self.centres[level - 1]))]
                pairs = np.array([(x, y) for a, b in pairs for x in children[a] for y in children[b] if a != b or x <= y]).reshape(-1, 2)
                pairs = np.unique(np.sort(pairs, axis=1), axis=0)
            a, b = pairs.T
            gap = np.linalg.norm(self.centres[level][a] - self.centres[level][b], axis=1)
            pairs = pairs[gap - cover[a] - cover[b] <= reach + 1e-9]
        return [(int(a), int(b)) for a, b in pairs]


def unit(vectors: list) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    rows = np.array([np.asarray(v, float) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _nearest(batches: Iterator[pd.DataFrame], trees: dict[int, CoverTree]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for dims, part in rows.groupby(rows["vector"].map(len)):
            far = distances(unit(part["vector"].to_list()), trees[dims].leaves)
            yield part.assign(dims=dims, leaf=far.argmin(axis=1), far=far.min(axis=1))


def _linked_in_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare the two sides of a block; each linked vector gets its link count and the smallest id of its linked set."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    ids, vectors = rows["vec_id"].to_numpy(), unit(rows["vector"].to_list())
    left = np.flatnonzero((rows["leaf"] == rows["leaf_a"]) & (rows["side"] == rows["side_a"]))
    right = np.flatnonzero((rows["leaf"] == rows["leaf_b"]) & (rows["side"] == rows["side_b"]))
    same = np.array_equal(left, right)
    linked = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(left), 512):
        linked[start:start + 512] = vectors[left[start:start + 512]] @ vectors[right].T >= threshold
    counts = np.zeros(len(rows), np.int64)
    if same:
        np.fill_diagonal(linked, False)
        counts[left] = linked.sum(axis=1)
        np.fill_diagonal(linked, counts[left] > 0)
    else:
        counts[left], counts[right] = linked.sum(axis=1), linked.sum(axis=0)
    number = np.full(len(rows), -1)
    of_rows, of_columns = matrix_sets(linked)
    number[right], number[left] = of_columns, of_rows
    out = pd.DataFrame({"vec_id": ids, "links": counts, "number": number})[counts > 0]
    return out.assign(root=out.groupby("number")["vec_id"].transform("min"))[["vec_id", "links", "root"]]


def linked_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """For every vector, how many others have a cosine of ``threshold`` or more with it, and its linked set.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links``,
    ``component_id`` (the smallest ``vec_id`` reachable over links) and
    ``kept`` (whether that is the vector itself).  Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing,
    nor do vectors of different lengths.  Rows that repeat a ``vec_id`` with
    the same vector are one vector and give one row each.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = ~odd & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.where(usable).select("vec_id", F.col("embedding").alias("vector"))
    kind = rows.schema["vector"].dataType.simpleString()

    # The tree is fitted on a sample of bounded size for each vector length; every vector is placed in it.
    trees = {}
    for (dims,) in rows.select(F.size("vector")).distinct().collect():
        sample = rows.where(F.size("vector") == dims).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
        trees[dims] = CoverTree(unit([row["vector"] for row in sample]))
    placed = rows.mapInPandas(lambda batches: _nearest(batches, trees),
                              f"vec_id long, vector {kind}, dims int, leaf int, far double").dropDuplicates(["vec_id"]).checkpoint()

    # One row per leaf, and one per pair of leaves: at most MOST_NODES squared for each vector length.
    found = placed.groupBy("dims", "leaf").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect()
    near = []
    for dims, tree in trees.items():
        radii = np.full(len(tree.leaves), -np.inf)
        blocks = {row["leaf"]: -(-row["n"] // BLOCK_VECTORS) for row in found if row["dims"] == dims}
        for row in found:
            if row["dims"] == dims:
                radii[row["leaf"]] = row["far"]
        for a, b in tree.near_leaves(radii, float(np.sqrt(2 - 2 * threshold))):
            near += [(dims, x, a, b, blocks[x], blocks[y]) for x, y in {(a, b), (b, a)}]
    pairs = spark.createDataFrame(near, "dims int, leaf int, leaf_a int, leaf_b int, own int, other int")

    side = F.pmod(F.xxhash64("vec_id"), F.col("own")).cast("int")
    met = (placed.drop("far").join(F.broadcast(pairs), ["dims", "leaf"]).withColumn("side", side)
           .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("other") - 1))))
    same_leaf, is_first = F.col("leaf_a") == F.col("leaf_b"), F.col("leaf") == F.col("leaf_a")
    compared = (
        met.select("vec_id", "vector", "dims", "leaf", "side", "leaf_a", "leaf_b",
                   F.when(same_leaf, F.least("side", "against")).when(is_first, F.col("side")).otherwise(F.col("against")).alias("side_a"),
                   F.when(same_leaf, F.greatest("side", "against")).when(is_first, F.col("against")).otherwise(F.col("side")).alias("side_b"))
        .groupBy("dims", "leaf_a", "side_a", "leaf_b", "side_b")
        .applyInPandas(lambda block: _linked_in_block(block, threshold), "vec_id long, links long, root long").checkpoint())
    linked = compared.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    sets = smallest_reachable(compared, "vec_id", "root").toDF("vec_id", "root")
    component = F.coalesce("root", "vec_id")
    return (vectors.select("vec_id").join(linked, "vec_id", "left").join(sets, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                    component.eqNullSafe(F.col("vec_id")).alias("kept")))
