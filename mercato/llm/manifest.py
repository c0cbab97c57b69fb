"""A hash tree over a corpus: one root for all documents, and for each the hashes that prove it belongs.

Documents are the leaves.  Those of one language stand by ``doc_id`` and form
a tree of their own; the tops of these trees form the last one.  A node is
the hash of up to eight neighbours, so a few hashes prove a document, and two
copies of a corpus are equal if their roots are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.numbering import numbered
from mercato.session import checkpoint_root

FANOUT = 8
# Neighbours are looked up within blocks of this many nodes; no run of siblings crosses a block.
BLOCK_NODES = FANOUT ** 5
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hashed(*parts: Column) -> Column:
    """SHA-256 of all parts in a row, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document: every field as its length in bytes, a colon and its value, or ``-`` for null.

    ``changed`` gives fields that differ from the stored ones.
    """
    def written(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return hashed(*[written(name) for name in FIELDS])


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``: the hashes of a node's siblings before and after it, in a row.

    ``nodes`` has ``tree``, ``index``, ``size`` (nodes of the tree at this
    level) and ``digest``.  A node without siblings has empty ones.
    """
    near = Window.partitionBy("tree", F.floor(F.col("index") / BLOCK_NODES)).orderBy("index")
    slot = F.col("index") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("index") + slot)
    before = [F.when(slot >= n, F.lag("digest", n).over(near)) for n in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + n < run, F.lead("digest", n).over(near)) for n in range(1, FANOUT)]
    return nodes.withColumn("left", F.concat_ws("", *before)).withColumn("right", F.concat_ws("", *after))


def parents(nodes: DataFrame) -> DataFrame:
    """The next level: the first node of each run hashes it.  The only node of a tree stays as it is."""
    return nodes.where(F.col("index") % FANOUT == 0).select(
        "tree", (F.col("index") / FANOUT).cast("bigint").alias("index"), F.ceil(F.col("size") / FANOUT).alias("size"),
        F.when(F.col("size") == 1, F.col("digest")).otherwise(hashed(F.col("digest"), F.col("right"))).alias("digest"))


def own_step() -> Column:
    """A node's step towards the root, as a list: its siblings, or nothing for the only node of a tree."""
    step = F.array(F.struct("left", "right"))
    return F.when(F.col("size") == 1, F.slice(step, 1, 0)).otherwise(step)


def levels_above(leaves: DataFrame) -> list[DataFrame]:
    """All levels above the leaves, each written to the checkpoint folder, up to where every tree has one node."""
    levels, below = [], with_siblings(leaves)
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1 or not levels:
        below = with_siblings(parents(below)).checkpoint()
        levels.append(below)
        widest = -(-widest // FANOUT)
    return levels


def paths_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """For each node of the lowest level, all steps from there to the root: ``tree``, ``index``, ``path`` and tops' columns.

    ``tops`` has, for each tree, the ``path`` from its top on.
    """
    above = tops.withColumn("index", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        here = level.select("tree", "index", own_step().alias("step"))
        higher = above.withColumnRenamed("index", "above")
        above = (here.withColumn("above", (F.col("index") / FANOUT).cast("bigint")).join(higher, ["tree", "above"])
                 .withColumn("path", F.concat("step", "path")).drop("above", "step"))
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def hash_tree(docs: DataFrame, *kept: str) -> DataFrame:
    """The place of each document in the hash tree: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path`` and columns ``kept``.

    ``subroot`` is the top of the document's language, with null as a language
    of its own that comes first.  ``path`` lists the siblings to the left and
    to the right at every level; :func:`folded` turns a leaf and its path into
    the root.  Repeated rows are leaves next to each other; rows with one
    ``doc_id`` stand by their hashes.  A null ``doc_id`` comes first.  No
    documents give no rows.  Columns other than the hashed ones and ``kept``
    are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    # Null sorts before every language, and the empty text before all others.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = numbered(docs.select("doc_id", tree.alias("tree"), leaf_hash().alias("digest"), *kept),
                      [F.col("doc_id"), F.col("digest")], F.col("tree"))
    levels = levels_above(leaves)
    subroots = levels[-1].select(F.col("tree").alias("of"), F.col("digest").alias("subroot"), F.lit("").alias("tree"))
    tops = numbered(subroots.withColumn("digest", F.col("subroot")), [F.col("of")])
    top_levels = levels_above(tops)
    root = top_levels[-1].select("tree", F.col("digest").alias("root"),
                                 F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    to_root = attach(tops, paths_down(top_levels, root)).select(F.col("of").alias("tree"), "subroot", "root", "path")
    return attach(leaves, paths_down(levels, to_root)).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *kept)


def attach(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Leaves with their whole path, from the paths of the level above them."""
    placed = with_siblings(leaves).withColumn("above", (F.col("index") / FANOUT).cast("bigint"))
    return (placed.join(above.withColumnRenamed("index", "above"), ["tree", "above"])
            .withColumn("path", F.concat(own_step(), "path")))
