"""Order lines sold above or below list price, as orders, lines and price versions arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import line_total, tenant_or_default
from mercato.operators.governance import list_price_at
from mercato.sources.sinks import append_batch
from mercato.streaming.sources import run_available

PARTS = {
    "orders": "order_id bigint, order_date timestamp_ntz, tenant_id bigint",
    "lines": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(19,4)",
    "versions": "price_history_id bigint, product_id bigint, price decimal(19,4), valid_from timestamp_ntz, valid_to timestamp_ntz",
}
DEVIATION = ("order_item_id bigint, tenant_id bigint, product_id bigint, order_date timestamp_ntz, unit_price decimal(19,4), "
             "list_price decimal(19,4), difference decimal(19,4)")


def price_deviations(lines: DataFrame, orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Every line with an order, its list price at the order time (null without one) and the money given away by it."""
    placed = lines.join(orders.select("order_id", "order_date", tenant_or_default("tenant_id").alias("tenant_id")), "order_id")
    return list_price_at(placed, versions).select(
        "order_item_id", "tenant_id", "product_id", "order_date", "unit_price", F.col("list_price").cast("decimal(19,4)").alias("list_price"),
        line_total("quantity", F.col("list_price") - F.col("unit_price")).alias("difference"))


def run_price_deviations(orders: DataFrame, lines: DataFrame, versions: DataFrame, out_root: str, checkpoint: str) -> None:
    """Follow all three logs and price again every line that a micro-batch affects.

    These are the new lines, the lines of new orders, and the lines of products
    with new price versions.  The rows received so far are kept under
    ``orders``, ``lines`` and ``versions``; ``priced`` gets the affected lines.
    """
    root = out_root.rstrip("/")
    received = None
    for name, rows in (("orders", orders), ("lines", lines), ("versions", versions)):
        columns = [column.split()[0] for column in PARTS[name].split(", ")]
        part = rows.select(F.struct(*columns).alias(name))
        received = part if received is None else received.unionByName(part, allowMissingColumns=True)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        for name in PARTS:
            append_batch(batch.where(F.col(name).isNotNull()).select(f"{name}.*"), f"{root}/{name}", str(batch_id))
        batch.unpersist()
        now = F.col("batch_id") == batch_id
        kept = {name: spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{root}/{name}").where(F.col("batch_id") <= batch_id)
                for name, schema in PARTS.items()}
        known = kept["lines"]
        affected = (known.where(now)
                    .unionByName(known.join(kept["orders"].where(now).select("order_id").distinct(), "order_id", "left_semi"))
                    .unionByName(known.join(kept["versions"].where(now).select("product_id").distinct(), "product_id", "left_semi")))
        priced = price_deviations(affected.drop("batch_id").dropDuplicates(["order_item_id"]),
                                  kept["orders"].drop("batch_id").dropDuplicates(["order_id"]), kept["versions"].drop("batch_id"))
        append_batch(priced, f"{root}/priced", str(batch_id))

    run_available(received.writeStream.foreachBatch(refresh), checkpoint)


def read_price_deviations(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines whose price differs from the list price, as last worked out."""
    priced = spark.read.schema(f"{DEVIATION}, batch_id bigint").parquet(f"{out_root.rstrip('/')}/priced")
    columns = [column.split()[0] for column in DEVIATION.split(", ")]
    return (priced.groupBy("order_item_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("line")).select("line.*")
            .where("unit_price != list_price"))
