"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from mercato.plans import reports
from tests.compare import duck_connection
from tests.conftest import data_dir

TOTALS = """
WITH lines AS (SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_item),
per_order AS (SELECT order_id, SUM(quantity * unit_price) AS gross FROM lines GROUP BY order_id)
SELECT o.order_id, o.customer_id, COALESCE(o.tenant_id, 1) AS tenant_id, o.order_date, p.gross - o.discount_amount AS net
FROM sales_order o JOIN per_order p ON p.order_id = o.order_id WHERE o.status IN ('PAID', 'SHIPPED')
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_customer_estimates_within_error(spark, folder):
    root = data_dir(folder)
    exact = {
        (str(d), t): n for d, t, n in duck_connection(root).execute(
            f"SELECT CAST(order_date AS DATE), tenant_id, COUNT(DISTINCT customer_id) FROM ({TOTALS}) GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(str(r.snapshot_date), r.tenant_id): r.customers_estimate
           for r in reports.approx_daily_customers(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1
        assert abs(got[k] - n) <= max(0.05 * n, 2), k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_quantiles_within_rank_error(spark, folder):
    root = data_dir(folder)
    con = duck_connection(root)
    revenue: dict[int, list] = {}
    for tenant, value in con.execute(
        f"""SELECT t.tenant_id, SUM(t.net) FROM ({TOTALS}) t JOIN shopper c
            ON c.customer_id = t.customer_id AND COALESCE(c.tenant_id, 1) = t.tenant_id
            GROUP BY t.tenant_id, t.customer_id"""
    ).fetchall():
        revenue.setdefault(tenant, []).append(value)
    rows = reports.approx_customer_revenue_quantiles(spark, root).collect()
    assert {r.tenant_id for r in rows} == set(revenue)
    assert len(rows) == 5 * len(revenue)
    for r in rows:
        values = revenue[r.tenant_id]
        n, q, v = len(values), r.quantile, r.revenue_estimate
        assert sum(x < v for x in values) <= q * n + 0.01 * n
        assert sum(x <= v for x in values) >= q * n - 0.01 * n
