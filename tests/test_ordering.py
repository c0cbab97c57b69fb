"""The bucketed global order equals the plain window functions, hot tie values included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators.ordering import global_order, ntile_from_position, percent_rank_from_rank


@pytest.mark.parametrize("partition_by", [[], ["t"]])
@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_global_order_equals_windows(spark, partition_by, buckets):
    rng = random.Random(7)
    # Made-up rows: 40% share the value 5 (a hot tie), the rest spread out; three partitions of unequal size.
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), 5 if rng.random() < 0.4 else rng.randint(-20, 50)) for i in range(2500)]
    df = spark.createDataFrame(rows, "id long, t long, v long")
    got = global_order(df, [("v", True), ("id", False)], partition_by=partition_by, sum_column="v", buckets=buckets)
    got = got.withColumn("tile", ntile_from_position(5)).withColumn("pr", percent_rank_from_rank())
    full = Window.partitionBy(*partition_by).orderBy(F.col("v").desc(), "id")
    ties = Window.partitionBy(*partition_by).orderBy(F.col("v").desc())
    expected = df.select(
        "id", F.row_number().over(full).alias("rn"), F.rank().over(ties).alias("rk"),
        F.dense_rank().over(ties).alias("dr"),
        F.sum("v").over(full.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.ntile(5).over(full).alias("nt"), F.percent_rank().over(ties).alias("p"))
    joined = got.join(expected, "id")
    assert joined.count() == len(rows)
    bad = joined.filter(
        (F.col("_rn") != F.col("rn")) | (F.col("_rank") != F.col("rk")) | (F.col("_dense") != F.col("dr"))
        | (F.col("_running") != F.col("run")) | (F.col("tile") != F.col("nt")) | (F.abs(F.col("pr") - F.col("p")) > 1e-12))
    assert bad.count() == 0
