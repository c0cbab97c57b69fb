"""Ledger derivations: payments and stock movements implied by orders, and
the stock that results from applying movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import is_recognized
from mercato.operators.orders import distinct_lines, order_totals


def derive_payments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One settling payment per recognized order with lines (for loading demo or migrated data).

    Paid 30 minutes after the order for its net amount; CARD for even order
    ids, otherwise PIX; external reference ``PAY-<order id>``.
    """
    return order_totals(orders, items).select(
        "order_id",
        F.timestamp_add("MINUTE", F.lit(30), F.col("order_date")).alias("paid_at"),
        F.col("net").alias("amount"),
        F.when(F.col("order_id") % 2 == 0, "CARD").otherwise("PIX").alias("method"),
        F.concat(F.lit("PAY-"), F.col("order_id").cast("string")).alias("external_reference"),
    )


def derive_stock_movements(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One OUT movement per distinct line of a recognized order, dated at the order."""
    rec = orders.filter(is_recognized("status")).select("order_id", "order_date")
    return distinct_lines(items).join(rec, "order_id").select(
        "order_item_id", "product_id", "order_id", F.lit("OUT").alias("movement_type"), "quantity",
        F.col("order_date").alias("occurred_at"))


def movement_totals(movements: DataFrame) -> DataFrame:
    """IN and OUT quantity per product over distinct movements (other types ignored)."""
    return (
        movements.dropDuplicates(["movement_id"])
        .groupBy("product_id")
        .agg(
            F.sum(F.when(F.col("movement_type") == "IN", F.col("quantity")).otherwise(0)).cast("bigint")
            .alias("in_quantity"),
            F.sum(F.when(F.col("movement_type") == "OUT", F.col("quantity")).otherwise(0)).cast("bigint")
            .alias("out_quantity"),
        )
    )


def apply_stock_movements(products: DataFrame, movements: DataFrame) -> DataFrame:
    """New stock per product: stock minus OUT plus IN; others keep their stock.

    Movements are totalled per product first (map-side partial aggregation
    absorbs a best-selling product) and then joined one-to-one.
    """
    totals = movement_totals(movements)
    return products.select("product_id", F.col("stock_quantity").alias("stock_before")).join(
        totals, "product_id", "left"
    ).select(
        "product_id", "stock_before",
        (F.col("stock_before").cast("bigint") - F.coalesce(F.col("out_quantity"), F.lit(0))
         + F.coalesce(F.col("in_quantity"), F.lit(0))).alias("stock_after"),
    )
