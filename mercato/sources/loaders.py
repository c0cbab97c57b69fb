"""Loading raw extracts into conformed tables, quarantining rows that break rules.

Every loader returns ``(kept, quarantined)``; quarantined rows carry the
first rule they break in ``reason``.  Kept plus quarantined equals the
distinct input rows.  :func:`write_load` writes both with overwrite, so a
rerun replaces the previous output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import email_key, line_total, tenant_or_default


def _first_reason(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def load_order_lines(orders: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conformed order lines with line totals; orphans, bad quantities or prices and
    repeated products (all but the lowest line id of an order and product) are quarantined."""
    lines = items.dropDuplicates(["order_item_id"])
    first = lines.groupBy("order_id", "product_id").agg(F.min("order_item_id").alias("_first_id"))
    o = orders.select("order_id", tenant_or_default("tenant_id").alias("tenant_id"), "order_date", "status",
                      F.lit(True).alias("_order_found"))
    j = lines.join(o, "order_id", "left").join(first, ["order_id", "product_id"], "left")
    reason = _first_reason(
        (F.col("_order_found").isNull(), "ORPHAN_ORDER"),
        (~(F.col("quantity") > 0), "BAD_QUANTITY"),
        (~(F.col("unit_price") > 0), "BAD_PRICE"),
        (F.col("order_item_id") != F.col("_first_id"), "DUPLICATE_PRODUCT"),
    )
    j = j.withColumn("reason", reason)
    kept = j.filter(F.col("reason").isNull()).select(
        "order_item_id", "order_id", "product_id", "tenant_id", "order_date", "status", "quantity", "unit_price",
        line_total().alias("line_total"))
    quarantined = j.filter(F.col("reason").isNotNull()).select(*items.columns, "reason")
    return kept, quarantined


def load_customers(customers: DataFrame, max_name: int = 150, max_email: int = 254) -> tuple[DataFrame, DataFrame]:
    """Conformed customers: tenant backfilled, normalized email key; over-long names or
    emails and repeated email keys (all but the lowest customer id, across tenants) quarantined."""
    c = customers.withColumn("email_key", email_key("email"))
    first = c.groupBy("email_key").agg(F.min("customer_id").alias("_first_id"))
    j = c.join(first, "email_key", "left")
    reason = _first_reason(
        (F.char_length("full_name") > max_name, "NAME_TOO_LONG"),
        (F.char_length("email") > max_email, "EMAIL_TOO_LONG"),
        (F.col("customer_id") != F.col("_first_id"), "DUPLICATE_EMAIL"),
    )
    j = j.withColumn("reason", reason)
    kept = j.filter(F.col("reason").isNull()).select(
        "customer_id", tenant_or_default("tenant_id").alias("tenant_id"), "full_name", "email", "email_key",
        "is_active")
    quarantined = j.filter(F.col("reason").isNotNull()).select(*customers.columns, "reason")
    return kept, quarantined


def load_products(products: DataFrame, categories: DataFrame, max_sku: int = 40,
                  max_name: int = 160) -> tuple[DataFrame, DataFrame]:
    """Conformed products: tenant backfilled; bad price, stock or reorder level, unknown
    category, over-long SKU or name, and repeated SKUs (case and trailing blanks ignored,
    across tenants; all but the lowest product id) quarantined."""
    p = products.withColumn("_sku_key", email_key("sku"))
    first = p.groupBy("_sku_key").agg(F.min("product_id").alias("_first_id"))
    cats = categories.select("category_id", F.lit(True).alias("_cat_found")).dropDuplicates(["category_id"])
    j = p.join(first, "_sku_key", "left").join(cats, "category_id", "left")
    reason = _first_reason(
        (~(F.col("unit_price") > 0), "BAD_PRICE"),
        (F.col("stock_quantity") < 0, "NEGATIVE_STOCK"),
        (F.col("reorder_level") < 0, "NEGATIVE_REORDER_LEVEL"),
        (F.col("_cat_found").isNull(), "UNKNOWN_CATEGORY"),
        (F.char_length("sku") > max_sku, "SKU_TOO_LONG"),
        (F.char_length("name") > max_name, "NAME_TOO_LONG"),
        (F.col("product_id") != F.col("_first_id"), "DUPLICATE_SKU"),
    )
    j = j.withColumn("reason", reason)
    kept = j.filter(F.col("reason").isNull()).select(
        "product_id", tenant_or_default("tenant_id").alias("tenant_id"), "category_id", "sku", "name", "unit_price",
        "stock_quantity", "reorder_level")
    quarantined = j.filter(F.col("reason").isNotNull()).select(*products.columns, "reason")
    return kept, quarantined


def write_load(kept: DataFrame, quarantined: DataFrame, out_root: str, name: str) -> None:
    """Write the conformed table and its quarantine; a rerun replaces both."""
    root = out_root.rstrip("/")
    kept.write.mode("overwrite").parquet(f"{root}/{name}")
    quarantined.write.mode("overwrite").parquet(f"{root}/{name}_quarantine")
