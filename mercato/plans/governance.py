"""Tenant scoping, write guard, legacy-tenant backfill, list prices at order time and the effect of price changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import governance, price_changes
from mercato.session import work_path
from mercato.sources.tables import Tables

SCOPED_TENANT = 2
SESSION_TENANT = 3


def tenant_scope(spark: SparkSession, root: str, tenant_id: int | None = SCOPED_TENANT) -> DataFrame:
    """Orders of one tenant, as the row filter shows them (error 54001 for a bad tenant)."""
    t = Tables(spark, root)
    scoped = governance.tenant_scope({"sales_order": t.sales_order, "shopper": t.shopper, "product": t.product,
                                      "order_item": t.order_item, "payment": t.payment}, tenant_id, t.tenant)
    return scoped["sales_order"].select("order_id", "customer_id", "order_date", "status", "discount_amount",
                                        "tenant_id")


def tenant_write_guard(spark: SparkSession, root: str, tenant_id: int = SESSION_TENANT) -> DataFrame:
    """Which customer rows the session tenant may write."""
    return governance.write_guard_flags(Tables(spark, root).shopper, "customer_id", tenant_id)


def backfill_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Orders with legacy NULL tenants assigned to tenant 1."""
    return governance.backfill_tenant(Tables(spark, root).sales_order).select("order_id", "tenant_id", "was_null")


def price_as_of(spark: SparkSession, root: str) -> DataFrame:
    """List price valid at each order line's order time."""
    t = Tables(spark, root)
    return governance.price_as_of(t.product_price_history, t.order_item, t.sales_order)


def price_timeline(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the repaired price history, one list price for a product at any time, and return it."""
    path = out_path or work_path(spark, "price-timeline")
    price_changes.price_timeline(Tables(spark, root).product_price_history).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """Sales of the 30 days before and after each price change from 2023 to 2026."""
    t = Tables(spark, root)
    return price_changes.price_change_effect(price_timeline(spark, root), t.sales_order, t.order_item,
                                             dt.datetime(2023, 1, 1), dt.datetime(2027, 1, 1))
