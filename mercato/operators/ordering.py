"""Exact global row numbers, ranks and running sums without a one-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.
Instead the rows are range-partitioned on the *full* sort key (tie-break
included, so a value shared by a third of the rows is still spread over many
buckets), each bucket is windowed locally, and per-bucket counts and sums --
a table with at most one row per bucket and partition value -- are turned
into offsets and broadcast back.  The bucketed rows are checkpointed to the
shared checkpoint folder so that every branch sees the same bucket of each
row even after an executor is lost and a stage recomputed.

Results are exact: ``_rn`` equals ``row_number()``, ``_rank`` equals
``rank()`` and ``_dense`` ``dense_rank()`` on the tie columns, ``_running`` equals a ``ROWS UNBOUNDED
PRECEDING`` running sum, over the same (optional) partition columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpoint_root

BUCKET = "_bucket"


def _sort_expr(name: str, descending: bool) -> Column:
    return F.col(name).desc() if descending else F.col(name).asc()


def global_order(
    df: DataFrame,
    order_by: Sequence[tuple[str, bool]],
    partition_by: Sequence[str] = (),
    tie_columns: Sequence[str] | None = None,
    sum_column: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``_rn``, ``_n``, ``_rank``, ``_dense`` and (with ``sum_column``) ``_running``, ``_total``.

    ``order_by`` is a list of ``(column, descending)`` pairs that must make
    the order total within a partition (end it with a unique id).
    ``tie_columns`` is the leading part of the order that decides ranks
    (defaults to all but the last order column).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    pcols = list(partition_by)
    order_exprs = [_sort_expr(c, d) for c, d in order_by]
    ties = list(tie_columns) if tie_columns is not None else [c for c, _ in order_by[:-1]]
    descending = dict(order_by)
    tie_exprs = [_sort_expr(c, descending[c]) for c in ties]
    n_buckets = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    ranged = (
        df.repartitionByRange(n_buckets, *[F.col(c) for c in pcols], *order_exprs)
        .withColumn(BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    local = Window.partitionBy(BUCKET, *pcols).orderBy(*order_exprs)
    tie_key = F.struct(*[F.col(c) for c in ties]) if ties else F.lit(0)
    rows = ranged.withColumn("_rn_b", F.row_number().over(local)).withColumn("_tie", tie_key)
    if ties:
        tie_window = Window.partitionBy(BUCKET, *pcols).orderBy(*tie_exprs)
        rows = rows.withColumn("_rank_b", F.rank().over(tie_window)) \
                   .withColumn("_dense_b", F.dense_rank().over(tie_window))
    else:
        rows = rows.withColumn("_rank_b", F.col("_rn_b")).withColumn("_dense_b", F.col("_rn_b"))
    if sum_column:
        rows = rows.withColumn(
            "_run_b", F.sum(sum_column).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    aggs = [
        F.count(F.lit(1)).alias("_cnt"),
        F.min_by("_tie", "_rn_b").alias("_first_tie"),
        F.max_by("_tie", "_rn_b").alias("_last_tie"),
        F.max("_rank_b").alias("_last_run_local"),
        F.max("_dense_b").alias("_distinct"),
    ]
    if sum_column:
        aggs.append(F.sum(sum_column).alias("_sum"))
    stats = rows.groupBy(BUCKET, *pcols).agg(*aggs)

    before = Window.partitionBy(*pcols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*pcols)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))) \
                 .withColumn("_n", F.sum("_cnt").over(whole))
    if sum_column:
        stats = stats.withColumn("_sum_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0))) \
                     .withColumn("_total", F.sum("_sum").over(whole))
    stats = stats.withColumn("_last_run_start", F.col("_offset") + F.col("_last_run_local"))
    # Distinct tie values before each bucket, counting a value that runs
    # across a bucket boundary once.
    in_order = Window.partitionBy(*pcols).orderBy(BUCKET)
    stats = stats.withColumn(
        "_cont", F.coalesce((F.lag("_last_tie").over(in_order) == F.col("_first_tie")).cast("int"), F.lit(0)))
    stats = stats.withColumn(
        "_dense_offset",
        F.coalesce(F.sum(F.col("_distinct") - F.col("_cont")).over(before), F.lit(0)) - F.col("_cont"))

    # A run of equal tie values may start in an earlier bucket: the earliest
    # bucket whose last run has this bucket's first value holds its start.
    prev = stats.select(
        *[F.col(c).alias(f"_p_{c}") for c in pcols],
        F.col(BUCKET).alias("_p_bucket"), F.col("_last_tie").alias("_p_last_tie"),
        F.col("_last_run_start").alias("_p_start"))
    cond = [stats[BUCKET] > prev["_p_bucket"], stats["_first_tie"] == prev["_p_last_tie"]]
    cond += [stats[c].eqNullSafe(prev[f"_p_{c}"]) for c in pcols]
    carried = (
        stats.join(prev, cond, "inner").groupBy(BUCKET, *pcols).agg(F.min("_p_start").alias("_carry_start"))
    )
    stats = stats.join(carried, [BUCKET, *pcols], "left").withColumn(
        "_carry_start", F.coalesce(F.col("_carry_start"), F.col("_offset") + 1))

    keep = ["_offset", "_n", "_first_tie", "_carry_start", "_dense_offset"]
    keep += ["_sum_offset", "_total"] if sum_column else []
    small = stats.select(BUCKET, *pcols, *keep)
    # One row per bucket and partition value: bounded by the bucket count
    # plus the number of partition values, so broadcasting it is safe.
    joined = rows.join(F.broadcast(small), [BUCKET, *pcols], "inner")
    out = joined.withColumn("_rn", F.col("_offset") + F.col("_rn_b")).withColumn(
        "_rank",
        F.when(F.col("_tie") == F.col("_first_tie"), F.col("_carry_start"))
        .otherwise(F.col("_offset") + F.col("_rank_b"))
    ).withColumn("_dense", F.col("_dense_offset") + F.col("_dense_b"))
    if sum_column:
        out = out.withColumn("_running", F.col("_sum_offset") + F.col("_run_b"))
    drop = [BUCKET, "_rn_b", "_rank_b", "_dense_b", "_tie", "_offset", "_first_tie", "_carry_start",
            "_dense_offset"]
    drop += ["_run_b", "_sum_offset"] if sum_column else []
    return out.drop(*drop)


def ntile_from_position(k: int, position: str = "_rn", count: str = "_n") -> Column:
    """NTILE(k) from a 1-based position and the row count: the first
    ``n mod k`` tiles hold one row more, tile 1 holds the first rows."""
    i, n = F.col(position), F.col(count)
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(i <= big, F.ceil(i / (q + 1))).otherwise(r + F.ceil((i - big) / q)).cast("int")


def percent_rank_from_rank(rank: str = "_rank", count: str = "_n") -> Column:
    """PERCENT_RANK: (rank - 1) / (n - 1), and 0 for a single row."""
    return F.when(F.col(count) <= 1, F.lit(0.0)).otherwise(
        (F.col(rank) - 1).cast("double") / (F.col(count) - 1).cast("double"))
