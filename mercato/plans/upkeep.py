"""Upkeep jobs: each writes new tables below its output folder and leaves the given ones as they are.

A job that stopped midway is run again: it reads the same input and overwrites what it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import tenant_or_default
from mercato.operators import upkeep
from mercato.session import work_path
from mercato.sources.tables import Tables

AS_OF = dt.datetime(2027, 1, 1)
KEEP_FROM = dt.datetime(2025, 1, 1)
FIRST_MONTH, LAST_MONTH = dt.date(2023, 1, 1), dt.date(2026, 12, 1)


def archive_closed_orders(spark: SparkSession, root: str, out_root: str | None = None, keep_from: dt.datetime = KEEP_FROM) -> DataFrame:
    """Split orders and their rows into ``archive`` and ``live`` tables; returns the archived orders with their row counts."""
    out = (out_root or work_path(spark, "order_archive")).rstrip("/")
    t = Tables(spark, root)
    closed = upkeep.closed_orders(t.sales_order.distinct(), t.order_item, t.payment, keep_from)
    closed.write.mode("overwrite").parquet(f"{out}/archive/sales_order")
    archived = spark.read.parquet(f"{out}/archive/sales_order")
    ids = archived.select("order_id").distinct()
    t.sales_order.distinct().join(ids, "order_id", "left_anti").write.mode("overwrite").parquet(f"{out}/live/sales_order")
    result = archived.select("order_id", tenant_or_default("tenant_id").alias("tenant_id"), "order_date", "status")
    for name, key, count in (("order_item", "order_item_id", "line_count"), ("payment", "payment_id", "payment_count"),
                             ("stock_movement", "movement_id", "movement_count")):
        rows = getattr(t, name).dropDuplicates([key])
        rows.join(ids, "order_id", "left_semi").write.mode("overwrite").parquet(f"{out}/archive/{name}")
        rows.join(ids, "order_id", "left_anti").write.mode("overwrite").parquet(f"{out}/live/{name}")
        moved = spark.read.parquet(f"{out}/archive/{name}").groupBy("order_id").agg(F.count("*").alias(count))
        result = result.join(moved, "order_id", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return result


def merge_duplicate_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write customers without those merged into another, and orders with the remaining customer; returns what moved."""
    out = (out_root or work_path(spark, "merged_customers")).rstrip("/")
    t = Tables(spark, root)
    merged = upkeep.merged_customers(t.shopper).checkpoint()
    leaving = merged.where("customer_id != remaining_id")
    t.shopper.join(leaving, "customer_id", "left_anti").write.mode("overwrite").parquet(f"{out}/shopper")
    orders = t.sales_order
    moved = orders.join(leaving.distinct(), "customer_id", "left").withColumn("customer_id", F.coalesce("remaining_id", "customer_id"))
    moved.select(orders.columns).write.mode("overwrite").parquet(f"{out}/sales_order")
    # Orders are counted per customer before the join, so a customer with many of them is one row.
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("n"))
    return merged.join(counts, "customer_id", "left").select("customer_id", "remaining_id", F.when(
        F.col("customer_id") != F.col("remaining_id"), F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("moved_orders"))


def drain_outbox(spark: SparkSession, root: str, out_root: str | None = None, now: dt.datetime = AS_OF) -> DataFrame:
    """Deliver all pending events (to the table ``delivered``) and write the outbox as it is afterwards."""
    out = (out_root or work_path(spark, "drained_outbox")).rstrip("/")
    after = upkeep.drained_outbox(Tables(spark, root).outbox_event, now).checkpoint()
    # Deliver first: if the job stops in between, the events are delivered again rather than lost.
    after.where("delivered").drop("delivered").write.mode("overwrite").parquet(f"{out}/delivered")
    after.drop("delivered").write.mode("overwrite").parquet(f"{out}/outbox_event")
    return after.select("event_id", F.col("tenant_id").cast("bigint").alias("tenant_id"), "retry_count", "processed_at", "last_error")


def month_end_stock_value(spark: SparkSession, root: str) -> DataFrame:
    """Stock and its value at list price for every product and month."""
    t = Tables(spark, root)
    return upkeep.month_end_stock_value(t.product, t.stock_movement, t.product_price_history, FIRST_MONTH, LAST_MONTH)
