"""Numbering the rows of a large table in order, without moving them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpoint_root


def numbered(rows: DataFrame, order: list[Column], group: Column | None = None) -> DataFrame:
    """Add ``index``, each row's place from 0 in the given order, and ``size``, the number of rows counted.

    With ``group``, a value that is never null, every group is counted by
    itself.  Rows are dealt to tasks by ranges of the order, so a group that
    holds most rows spreads over many tasks.  The dealt rows are written to the
    checkpoint folder, which keeps their places when an executor is lost.  Rows
    that are equal in the order get places next to each other.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.withColumn("_group", F.lit(0) if group is None else group)
    keys = ([] if group is None else [F.col("_group")]) + order
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = (rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
             .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
             .withColumn("_task", F.shiftright("_at", 33)))
    # A task holds one range, so there are at most as many rows here as tasks and groups together.
    held = dealt.groupBy("_task", "_group").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_held"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    places = held.select("_task", "_group", "_first", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_held").over(whole).alias("size"))
    return (dealt.join(F.broadcast(places), ["_task", "_group"])
            .withColumn("index", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_task", "_group", "_first", "_before"))
