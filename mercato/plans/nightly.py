"""The nightly job: load raw extracts, apply the day's commands, refresh the snapshot, publish quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import analytics, quality
from mercato.plans.checks import raw_tables
from mercato.session import work_path
from mercato.sources import loaders
from mercato.sources.sinks import replace_partitions
from mercato.sources.tables import Tables
from mercato.streaming.commands import OrderState, apply_commands


def nightly_refresh(spark: SparkSession, root: str, out_root: str | None = None, run_id: int = 0) -> DataFrame:
    """Run the night's steps and return a summary: one row per step and measure.

    ``run_id`` counts the nights; a night that is run again replaces its own
    results.

    1. Load customers, products and order lines into conformed tables
       (quarantining rule breakers).
    2. Apply the commands that no earlier night applied: creations, then
       payments, then cancellations.
    3. Refresh the daily snapshot, stored by month: all of it on the first
       night, later the months whose orders were created or changed status.
    4. Publish the quality report over the raw tables.
    """
    out = (out_root or work_path(spark, "nightly")).rstrip("/")
    t = Tables(spark, root)
    summary = []

    for name, (kept, quarantined) in {
        "customers": loaders.load_customers(t.shopper),
        "products": loaders.load_products(t.product, t.category),
        "order_lines": loaders.load_order_lines(t.sales_order, t.order_item),
    }.items():
        loaders.write_load(kept, quarantined, f"{out}/conformed", name)
        summary.append(spark.read.parquet(f"{out}/conformed/{name}_quarantine").agg(
            F.lit("load").alias("step"), F.lit(f"{name}_quarantined").alias("measure"),
            F.count(F.lit(1)).alias("value")))

    state_root = f"{out}/state"
    earlier = OrderState(spark, root, state_root, before=f"{run_id:012d}").changes("decisions")
    is_first = earlier is None or earlier.isEmpty()
    new = t.order_command if is_first else t.order_command.join(
        earlier.select("request_seq").distinct(), "request_seq", "left_anti")
    apply_commands(new, run_id, root, state_root)
    decisions = spark.read.parquet(f"{state_root}/decisions").filter(F.col("batch_id").startswith(f"{run_id:012d}-"))
    summary.append(decisions.groupBy(F.lit("commands").alias("step"),
                                     F.concat_ws(":", "command_type", "outcome").alias("measure")).agg(
        F.count(F.lit(1)).alias("value")))

    state = OrderState(spark, root, state_root)
    month = F.trunc(F.to_date("order_date"), "MM")
    orders = state.orders().withColumn("snapshot_month", month)
    changed = decisions.filter(F.col("outcome").isin("CREATED", "ACCEPTED", "CANCELLED")).select("order_id").distinct()
    touched = (orders if is_first else orders.join(changed, "order_id", "left_semi")).select("snapshot_month").distinct().checkpoint()
    scoped = orders.join(touched, "snapshot_month", "left_semi").drop("snapshot_month")
    rows = analytics.daily_sales(scoped, state.items().join(scoped.select("order_id"), "order_id", "left_semi")).select(
        "*", F.trunc("snapshot_date", "MM").alias("snapshot_month"),
        F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)).alias("loaded_at"))
    replace_partitions(rows.checkpoint(), f"{out}/daily_sales_snapshot", ("snapshot_month",), touched)
    summary.append(touched.agg(F.lit("snapshot").alias("step"), F.lit("months_refreshed").alias("measure"),
                               F.count(F.lit(1)).alias("value")))

    report = quality.quality_report(raw_tables(spark, root))
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/quality_report")
    summary.append(spark.read.parquet(f"{out}/quality_report").select(
        F.lit("quality").alias("step"), F.col("rule").alias("measure"), F.col("violation_count").alias("value")))

    result = summary[0]
    for part in summary[1:]:
        result = result.unionByName(part)
    return result
