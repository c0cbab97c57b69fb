"""Connected sets of linked rows, found by Spark joins or, inside one task, on a link matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import checkpoint_root


def smallest_reachable(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest value that each linked value reaches: ``(member, root)``.

    Every round hangs each value's larger neighbours, then its smaller ones,
    under the smallest value it is linked with.  Chains shorten by a factor
    in each round, and the table never holds more rows than there are links.
    Rounds go on until every value hangs directly under its root.  Rows that
    link a value with itself or with null are left out, as are values without
    other links.
    """
    checkpoint_root(links.sparkSession)
    pairs = (links.select(F.greatest(left, right).alias("member"), F.least(left, right).alias("root"))
             .where(f"{left} is not null and {right} is not null and {left} != {right}")
             .distinct().checkpoint())
    while not _settled(pairs):
        both = pairs.union(pairs.select("root", "member")).toDF("at", "near")
        lowest = both.groupBy("at").agg(F.least("at", F.min("near")).alias("root"))
        hung = both.join(lowest, "at").where("near > at").select(F.col("near").alias("member"), "root")
        lowest = hung.groupBy("member").agg(F.min("root").alias("low"))
        pairs = (hung.join(lowest, "member")
                 .select(F.explode(F.array(F.struct("member", F.col("low").alias("root")),
                                           F.struct(F.col("root").alias("member"), F.col("low").alias("root")))))
                 .select("col.*").where("member != root").distinct().checkpoint())
    return pairs


def _settled(pairs: DataFrame) -> bool:
    """Whether every member has one root and no root is a member itself."""
    ends = pairs.select(F.explode(F.array(F.struct(F.col("member").alias("at"), F.lit(1).alias("times")),
                                          F.struct(F.col("root").alias("at"), F.lit(0).alias("times"))))).select("col.*")
    seen = ends.groupBy("at").agg(F.sum("times").alias("roots"), F.min("times").alias("least"))
    return seen.where("roots > 1 or roots = 1 and least = 0").isEmpty()


def matrix_sets(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the connected sets of a two-sided link matrix: one number per row and per column.

    Rows and columns without links get -1.
    """
    rows = np.full(linked.shape[0], -1)
    columns = np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if rows[start] >= 0:
            continue
        new_rows = np.array([start])
        while len(new_rows):
            rows[new_rows] = start
            new_columns = np.flatnonzero(linked[new_rows].any(axis=0) & (columns < 0))
            columns[new_columns] = start
            new_rows = np.flatnonzero(linked[:, new_columns].any(axis=1) & (rows < 0))
    return rows, columns
