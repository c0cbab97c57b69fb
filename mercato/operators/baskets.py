"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.orders import recognized_orders


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products in the same recognized order, per tenant, with their lift.

    ``lift`` above 1 means that the two meet more often than by chance.  A
    product counts once per order.  Pairs are listed inside each order, so a
    best-selling product is never a join key, and are counted before they are
    shuffled.
    """
    products = items.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    baskets = recognized_orders(orders).select("order_id", "tenant_id").join(products, "order_id")
    # A product also meets itself: that row counts the orders that have it.
    counts = (
        baskets.select("tenant_id", "products", F.posexplode("products").alias("at", "product_a"))
        .select("tenant_id", "product_a", F.explode(F.slice("products", F.col("at") + 1, F.size("products"))).alias("product_b"))
        .groupBy("tenant_id", "product_a", "product_b").agg(F.count("*").alias("orders_together")))
    alone = counts.where("product_a = product_b")
    in_a = alone.select("tenant_id", "product_a", F.col("orders_together").alias("orders_a"))
    in_b = alone.select("tenant_id", "product_b", F.col("orders_together").alias("orders_b"))
    totals = baskets.groupBy("tenant_id").agg(F.count("*").alias("n"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        counts.where("product_a < product_b")
        .join(in_a, ["tenant_id", "product_a"]).join(in_b, ["tenant_id", "product_b"]).join(totals, "tenant_id")
        .select("tenant_id", "product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * F.col("n") / chance).alias("lift")))
