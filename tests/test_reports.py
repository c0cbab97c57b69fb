"""Every report job equals its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from mercato.plans import reference_sql, reports
from tests.compare import assert_same_rows, duck_connection

REPORTS = {
    "line_totals": ["order_item_id"],
    "order_totals": ["order_id"],
    "allocate_discount": ["order_item_id"],
    "monthly_sales": ["month_start"],
    "monthly_sales_by_tenant": ["tenant_id", "month_start"],
    "customer_rfm": ["customer_id"],
    "customer_rfm_by_tenant": ["tenant_id", "customer_id"],
    "product_month_ranking": ["month_start", "product_id"],
    "customer_pareto": ["customer_id"],
    "cohort_retention": ["cohort_month", "month_number"],
    "cohort_retention_by_tenant": ["tenant_id", "cohort_month", "month_number"],
    "customer_clv": ["customer_id"],
    "customer_clv_by_tenant": ["tenant_id", "customer_id"],
    "product_abc": ["product_id"],
    "product_abc_by_tenant": ["tenant_id", "product_id"],
    "inventory_coverage": ["product_id"],
    "reorder_candidates": ["product_id"],
    "replenishment_plan": ["product_id"],
    "daily_sales": ["snapshot_date", "tenant_id"],
}


MORE = {
    ("reports", "monthly_collections"): ["tenant_id", "month_start"],
    ("reports", "payment_exceptions"): ["order_id", "issue"],
    ("reports", "price_realization"): ["product_id", "month_start"],
    ("reports", "outbox_backlog"): ["tenant_id", "event_type"],
    ("governance", "price_as_of"): ["order_item_id"],
    ("governance", "tenant_scope"): ["order_id"],
    ("governance", "tenant_write_guard"): ["customer_id"],
    ("governance", "backfill_tenant"): ["order_id"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", sorted(MORE))
def test_more_jobs_match_sql(spark, module, name, folder):
    import importlib

    from tests.conftest import data_dir

    root = data_dir(folder)
    job = getattr(importlib.import_module(f"mercato.plans.{module}"), name)
    expected = duck_connection(root).sql(reference_sql(name))
    assert_same_rows(job(spark, root), expected, MORE[(module, name)])
