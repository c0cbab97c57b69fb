"""Streaming jobs run to completion over the tables of a folder (``availableNow``).

Each run uses a fresh folder below the checkpoint root for its checkpoint
and output, then returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.reports import REPORT_FROM, REPORT_TO
from mercato.session import work_path
from mercato.sources.tables import Tables
from mercato.streaming import commands, jobs, keys, prices, stock_cover
from mercato.streaming.sources import read_table_stream


def stream_stock_levels(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running movement totals per product from the movement log stream."""
    base = work or work_path(spark, "stream_stock_levels")
    jobs.run_stock_levels(read_table_stream(spark, root, "stock_movement"), f"{base}/stock_levels",
                          f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/stock_levels")


def stream_outbox_relay(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Relay pending outbox events; returns the outcome per event."""
    base = work or work_path(spark, "stream_outbox_relay")
    jobs.run_outbox_relay(read_table_stream(spark, root, "outbox_event"), f"{base}/out", f"{base}/checkpoint")
    return jobs.read_outcomes(spark, f"{base}/out")


def stream_daily_sales(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily sales snapshot kept current from the order and line streams."""
    base = work or work_path(spark, "stream_daily_sales")
    jobs.run_daily_sales(read_table_stream(spark, root, "sales_order"), read_table_stream(spark, root, "order_item"),
                         f"{base}/snapshot", f"{base}/bronze", f"{base}/checkpoint")
    return jobs.read_daily_snapshot(spark, f"{base}/snapshot")


def stream_idempotency(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Idempotency labels from the command log stream; requests without a key are always new."""
    base = work or work_path(spark, "stream_idempotency")
    keys.run_key_labels(read_table_stream(spark, root, "order_command"), None, f"{base}/keys", f"{base}/checkpoint")
    columns = ["request_seq", "tenant_id", "idempotency_key"]
    unkeyed = Tables(spark, root).order_command.where("command_type = 'CREATE' and idempotency_key is null")
    return keys.read_labels(spark, f"{base}/keys").select(*columns, "label").unionByName(
        unkeyed.dropDuplicates(["request_seq"]).select(*columns, F.lit("NEW").alias("label")))


def stream_key_reuse(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keys that clients send again, watched on the command log stream."""
    base = work or work_path(spark, "stream_key_reuse")
    keys.run_key_labels(read_table_stream(spark, root, "order_command"), Tables(spark, root).idempotency_key,
                        f"{base}/keys", f"{base}/checkpoint")
    return keys.key_reuse(keys.read_labels(spark, f"{base}/keys"))


def stream_stock_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Days on which a product's stock cover changes its label, kept current from the movement log stream."""
    base = work or work_path(spark, "stream_stock_alerts")
    stock_cover.run_stock_alerts(read_table_stream(spark, root, "stock_movement"), Tables(spark, root).product,
                                 f"{base}/cover", f"{base}/checkpoint", REPORT_FROM, REPORT_TO)
    return stock_cover.read_stock_alerts(spark, f"{base}/cover")


def stream_price_deviations(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Lines sold above or below list price, kept current from the streams of orders, lines and price versions."""
    base = work or work_path(spark, "stream_price_deviations")
    prices.run_price_deviations(*[read_table_stream(spark, root, name) for name in ("sales_order", "order_item", "product_price_history")],
                                f"{base}/prices", f"{base}/checkpoint")
    return prices.read_price_deviations(spark, f"{base}/prices")


def stream_order_commands(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Apply the command log per micro-batch; returns every decision made."""
    base = work or work_path(spark, "stream_order_commands")
    commands.run_order_commands(read_table_stream(spark, root, "order_command"), root, f"{base}/state",
                                f"{base}/checkpoint")
    return commands.read_decisions(spark, f"{base}/state").withColumn("order_id", F.col("order_id").cast("bigint"))
