"""Comparing two copies of a table: hashes find the parts that differ, and only their rows are compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts per copy; a difference makes one part of this many be read again.
PARTS = 4096


def _part(key: str, parts: int):
    return F.pmod(F.xxhash64(key), F.lit(parts))


def part_hashes(table: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """A hash of the distinct rows of each part, whatever their order: ``part``, ``rows``, ``hash``.

    The part of a row follows from its key.
    """
    columns = sorted(table.columns)
    # A null is told from the text before it by hashing which columns are null, too.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    once = table.select(_part(key, parts).alias("part"), row.alias("row"), F.xxhash64(F.lit(1), *reversed(columns)).alias("check")).distinct()
    total = F.sum(F.col("row").cast("decimal(20,0)")) + F.sum(F.col("check").cast("decimal(20,0)")) * 3
    return once.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), total.alias("hash"))


def differing_parts(first: DataFrame, second: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """The parts whose rows aren't the same in both copies: ``part``."""
    both = part_hashes(first, key, parts).unionByName(part_hashes(second, key, parts))
    return both.groupBy("part").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("rows", "hash")).alias("low"),
                                    F.max(F.struct("rows", "hash")).alias("high")).where("copies = 1 or low != high").select("part")


def agreement(first: DataFrame, second: DataFrame, key: str, parts: int = PARTS, unequal: DataFrame | None = None) -> DataFrame:
    """One row that tells whether two copies agree, without comparing their rows: ``agrees``, ``differing_parts``.

    ``unequal`` are their differing parts, if known already.
    """
    count = F.count(F.lit(1))
    return (unequal or differing_parts(first, second, key, parts)).agg((count == 0).alias("agrees"), count.alias("differing_parts"))


def table_differences(first: DataFrame, second: DataFrame, key: str, parts: int = PARTS, unequal: DataFrame | None = None) -> DataFrame:
    """Every lost, added or changed row: ``row_key``, ``change``, ``column_name`` (for each changed column).

    LOST rows are only in the first copy, ADDED ones only in the second.
    Values are compared exactly, and two nulls are equal.  The order of rows
    and repeated rows make no difference.  Both copies have the same columns.
    ``unequal`` are their differing parts, if known already.
    """
    # At most one row for each part, so it is small whatever the tables hold.
    unequal = unequal or differing_parts(first, second, key, parts).checkpoint()

    def rows(table: DataFrame, name: str) -> DataFrame:
        near = table.withColumn("_part", _part(key, parts)).join(F.broadcast(unequal), F.col("_part") == F.col("part"), "left_semi")
        # Dealt by key first, so that removing repeated rows and joining the copies use the same shuffle.
        return near.drop("_part").repartition(key).distinct().select(F.col(key).alias(f"{name}_key"), F.struct(*table.columns).alias(name))

    joined = rows(first, "old").join(rows(second, "new"), F.col("old_key") == F.col("new_key"), "full_outer")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                        for c in first.columns if c != key]))
    none = F.array(F.lit(None).cast("string"))
    change = F.when(F.col("new").isNull(), "LOST").when(F.col("old").isNull(), "ADDED").otherwise("CHANGED")
    return joined.select(F.coalesce("old_key", "new_key").cast("string").alias("row_key"), change.alias("change"),
                         F.explode(F.when(change == "CHANGED", changed).otherwise(none)).alias("column_name"))
