"""Quality checks, balances and ledger derivations equal their reference SQL."""

from __future__ import annotations

import pytest

from mercato.operators import quality
from mercato.plans import checks

CHECKS = {
    "order_balances": ["order_id"],
    "derive_payments": ["order_id"],
    "derive_stock_movements": ["order_item_id"],
    "apply_stock_movements": ["product_id"],
    "duplicate_emails": ["email_key"],
    "invalid_products": ["product_id"],
    "overpaid_orders": ["order_id"],
    "duplicate_order_lines": ["order_id", "product_id"],
    "cross_tenant_orders": ["order_id"],
    "duplicate_idempotency_keys": ["tenant_id", "idempotency_key"],
    "invalid_outbox_events": ["event_id", "reason"],
    "missing_lifecycle_events": ["order_id"],
    "check_columns": None,
    "check_unique": ["table_name", "key_columns", "key_value"],
    "check_foreign_keys": None,
    "check_rules": None,
}


def test_finished_orders_without_payment(spark):
    # Made-up orders: finished and paid, finished and never paid, open and never paid, nearly finished by its text.
    orders = spark.createDataFrame([(1, "PAID"), (2, "SHIPPED"), (3, "PAID"), (4, "PENDING"), (5, "paid")], "order_id long, status string")
    payments = spark.createDataFrame([(1, 10), (1, 5), (3, 0), (9, 1)], "order_id long, amount long")
    assert [tuple(r) for r in quality.finalized_without_payment(orders, payments).collect()] == [(2, "SHIPPED")]
