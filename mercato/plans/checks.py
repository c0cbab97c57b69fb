"""Data-quality jobs over the raw tables, and the published report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import ledger, orders, quality
from mercato.session import work_path
from mercato.sources.tables import Tables

CHECKED_TABLES = ("tenant", "category", "shopper", "product", "product_price_history", "sales_order",
                  "order_item", "payment", "stock_movement", "idempotency_key", "outbox_event")


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: t.table(name) for name in CHECKED_TABLES}


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns and over-long text, every table."""
    return quality.check_columns(raw_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Primary and unique key values held by more than one row."""
    return quality.check_unique(raw_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References that point to no parent row."""
    return quality.check_foreign_keys(raw_tables(spark, root))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Range, list and JSON rule breaches."""
    return quality.check_rules(raw_tables(spark, root))


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_emails(Tables(spark, root).shopper)


def invalid_products(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_products(Tables(spark, root).product)


def overpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.overpaid_orders(t.sales_order, t.order_item, t.payment)


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_order_lines(Tables(spark, root).order_item)


def finalized_without_payment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.finalized_without_payment(t.sales_order, t.payment)


def cross_tenant_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.cross_tenant_orders(t.sales_order, t.shopper)


def duplicate_idempotency_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_idempotency_keys(Tables(spark, root).idempotency_key)


def invalid_outbox_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_outbox_events(Tables(spark, root).outbox_event)


def missing_lifecycle_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.missing_lifecycle_events(t.sales_order, t.outbox_event)


def order_balances(spark: SparkSession, root: str) -> DataFrame:
    """Due, paid and outstanding per order."""
    t = Tables(spark, root)
    return orders.order_balances(t.sales_order, t.order_item, t.payment)


def derive_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger.derive_payments(t.sales_order, t.order_item)


def derive_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger.derive_stock_movements(t.sales_order, t.order_item)


def apply_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger.apply_stock_movements(t.product, t.stock_movement)


def quality_report(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Run every check, write the report table and return it as written."""
    path = out_path or work_path(spark, "quality_report")
    quality.quality_report(raw_tables(spark, root)).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reconcile_stock(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock change in a creation-and-cancellation run differs from the
    run's net movements (none when the run is consistent)."""
    from mercato.operators import lifecycle

    t = Tables(spark, root)
    created = lifecycle.create_orders(t.order_command, t.shopper, t.product, t.sales_order, t.order_item,
                                      t.stock_movement)
    after_create = created.products.checkpoint(eager=True)
    # Cancellation numbers its movements above every movement so far, the
    # run's own creations included.
    cancelled = lifecycle.cancel_orders(t.order_command, t.sales_order, t.order_item, after_create,
                                        t.stock_movement.unionByName(created.movements))
    run_movements = created.movements.unionByName(cancelled.movements)
    return quality.reconcile_stock(t.product, cancelled.products, run_movements)
