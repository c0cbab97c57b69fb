"""Tenant scoping errors, write guard and price history versions."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from mercato.operators import finance, governance, upkeep
from mercato.plans import governance as jobs
from mercato.sources.tables import Tables
from mercato.streaming.prices import price_deviations
from tests.conftest import data_dir


def test_unknown_or_inactive_tenant_is_error_54001(spark):
    root = data_dir("sf0.01")
    with pytest.raises(governance.TenantNotAllowed):
        jobs.tenant_scope(spark, root, tenant_id=999)
    inactive = [r.tenant_id for r in spark.read.parquet(f"{root}/tenant.parquet").collect() if not r.is_active]
    assert inactive
    with pytest.raises(governance.TenantNotAllowed):
        jobs.tenant_scope(spark, root, tenant_id=inactive[0])


def test_no_tenant_sees_nothing_and_tenants_cover_every_order(spark):
    root = data_dir("odd")
    assert jobs.tenant_scope(spark, root, tenant_id=None).count() == 0
    tenants = spark.read.parquet(f"{root}/tenant.parquet").filter("is_active").collect()
    total = sum(jobs.tenant_scope(spark, root, tenant_id=t.tenant_id).count() for t in tenants)
    orders = spark.read.parquet(f"{root}/sales_order.parquet")
    in_active = orders.filter(
        "coalesce(tenant_id, 1) in (%s)" % ",".join(str(t.tenant_id) for t in tenants)).count()
    assert total == in_active


def test_price_change_closes_open_versions_and_time_at_change_gets_new_price(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1)
    history = spark.createDataFrame(
        [(1, 10, decimal.Decimal("5.0000"), t0, None), (2, 11, decimal.Decimal("7.0000"), t0, None),
         (3, 11, decimal.Decimal("8.0000"), t0, None)],
        "price_history_id bigint, product_id bigint, price decimal(19,4), valid_from timestamp_ntz, "
        "valid_to timestamp_ntz")
    changes = spark.createDataFrame(
        [(10, decimal.Decimal("6.0000"), t1), (11, None, t1)],
        "product_id bigint, new_price decimal(19,4), changed_at timestamp_ntz")
    out = {(r.product_id, r.price_history_id): (r.price, r.valid_from, r.valid_to)
           for r in governance.price_history_versions(history, changes).collect()}
    assert out[(10, 1)][2] == t1 and out[(11, 2)][2] == t1 and out[(11, 3)][2] == t1
    assert out[(10, None)] == (decimal.Decimal("6.0000"), t1, None)
    assert len(out) == 4
    new_history = governance.price_history_versions(history, changes).fillna({"price_history_id": 4})
    lines = spark.createDataFrame([(100, 10, t1), (101, 10, t1 - dt.timedelta(seconds=1))],
                                  "order_item_id bigint, product_id bigint, order_date timestamp_ntz")
    prices = {r.order_item_id: r.list_price for r in governance.list_price_at(lines, new_history).collect()}
    assert prices == {100: decimal.Decimal("6.0000"), 101: decimal.Decimal("5.0000")}


PRICED = {
    "month_end_stock_value": lambda t: upkeep.month_end_stock_value(
        t.product, t.stock_movement, t.product_price_history, dt.date(2026, 1, 1), dt.date(2026, 12, 1)),
    "price_as_of": lambda t: governance.price_as_of(t.product_price_history, t.order_item, t.sales_order),
    "price_realization": lambda t: finance.price_realization(t.sales_order, t.order_item, t.product_price_history),
    "price_deviations": lambda t: price_deviations(t.order_item, t.sales_order, t.product_price_history),
}


@pytest.mark.parametrize("name", PRICED)
def test_price_versions_are_shuffled_rather_than_broadcast(spark, small_root, name):
    plan = PRICED[name](Tables(spark, small_root))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_pid" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
