"""Stock cover of every product, kept current as movements arrive, with each day on which its health label changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators.analytics import inventory_health
from mercato.sources.sinks import append_batch
from mercato.streaming.sources import run_available

DAILY = "product_id bigint, day date, in_quantity bigint, out_quantity bigint"
ALERTS = "product_id bigint, day date, previous_health string, inventory_health string, closing_stock bigint, demand bigint"


def daily_movements(movements: DataFrame) -> DataFrame:
    """Quantities in and out per product and day over distinct movements."""
    def total(kind: str):
        return F.sum(F.when(F.col("movement_type") == kind, F.col("quantity")).otherwise(0)).cast("bigint")

    return (movements.where(F.col("movement_type").isin("IN", "OUT")).dropDuplicates(["movement_id"])
            .groupBy("product_id", F.to_date("occurred_at").alias("day"))
            .agg(total("IN").alias("in_quantity"), total("OUT").alias("out_quantity")))


def health_changes(products: DataFrame, daily: DataFrame, first: dt.date, last: dt.date, days: int = 30) -> DataFrame:
    """Days from ``first`` to ``last`` on which a product's health label differs from that of the day before.

    ``stock_quantity`` is the stock before the first movement.  Demand counts
    the ``days`` days that end with the day.  Stock and demand can change only
    on a day with movements and when such a day drops out of the demand, so
    only these days are looked at.
    """
    moves = daily.select("product_id", "day", (F.col("in_quantity") - F.col("out_quantity")).alias("net"), F.col("out_quantity").alias("out"))
    leaves = daily.where("out_quantity != 0").select("product_id", F.date_add("day", days).alias("day"), F.lit(0).cast("bigint").alias("net"),
                                                     (-F.col("out_quantity")).alias("out"))
    steps = moves.unionByName(leaves).groupBy("product_id", "day").agg(F.sum("net").alias("net"), F.sum("out").alias("out"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stock = F.col("stock_quantity").cast("bigint")
    states = (steps.join(products.select("product_id", "stock_quantity"), "product_id")
              .withColumn("closing_stock", stock + F.sum("net").over(so_far)).withColumn("demand", F.sum("out").over(so_far))
              .withColumn("inventory_health", inventory_health(F.col("closing_stock"), F.col("demand"), days))
              .withColumn("previous_health", F.coalesce(F.lag("inventory_health").over(by_day),
                                                        inventory_health(stock, F.lit(0), days))))
    return states.where((F.col("inventory_health") != F.col("previous_health")) & F.col("day").between(F.lit(first), F.lit(last))).select(
        "product_id", "day", "previous_health", "inventory_health", "closing_stock", "demand")


def run_stock_alerts(movements: DataFrame, products: DataFrame, out_root: str, checkpoint: str, first: dt.date, last: dt.date) -> None:
    """Follow the movement log and work out the alerts of every product that a micro-batch touches.

    State holds the totals per product and day.  ``daily`` gets the totals that
    changed; from those of the touched products, late movements included, their
    ``alerts`` are written anew.
    """
    root = out_root.rstrip("/")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, str(batch_id)
        append_batch(batch, f"{root}/daily", name)
        daily = spark.read.schema(f"{DAILY}, batch_id bigint").parquet(f"{root}/daily").where(F.col("batch_id") <= batch_id)
        touched = daily.where(F.col("batch_id") == batch_id).select("product_id").distinct()
        append_batch(touched, f"{root}/touched", name)
        current = (daily.join(touched, "product_id", "left_semi").groupBy("product_id", "day")
                   .agg(F.max_by(F.struct("in_quantity", "out_quantity"), "batch_id").alias("total")).select("product_id", "day", "total.*"))
        append_batch(health_changes(products, current, first, last), f"{root}/alerts", name)

    run_available(daily_movements(movements).writeStream.outputMode("update").foreachBatch(refresh), checkpoint)


def read_stock_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The alerts as of the last micro-batch that touched each product."""
    root = out_root.rstrip("/")
    last = spark.read.schema("product_id bigint, batch_id bigint").parquet(f"{root}/touched").groupBy("product_id").agg(
        F.max("batch_id").alias("batch_id"))
    alerts = spark.read.schema(f"{ALERTS}, batch_id bigint").parquet(f"{root}/alerts")
    return alerts.join(last, ["product_id", "batch_id"], "left_semi").drop("batch_id")
