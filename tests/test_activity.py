"""Rolling customer counts against exact ones, also for other ranges and after a day is refreshed."""

from __future__ import annotations

import datetime as dt

from mercato.operators import activity
from mercato.plans import reference_sql, reports
from tests.compare import duck_connection


def test_rolling_customers_are_close_to_exact_counts(spark, small_root, tmp_path):
    path = str(tmp_path / "summaries")
    got = {tuple(r)[:3]: r.customers_estimate for r in reports.rolling_active_customers(spark, small_root, path).collect()}
    exact = {tuple(r[:3]): r[3] for r in duck_connection(small_root).sql(reference_sql("rolling_active_customers")).fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(0.05 * n, 2) and got[k] >= 1 for k, n in exact.items())
    # Any other range comes from the stored summaries, and refreshing some days changes nothing else.
    reports.refresh_customer_summaries(spark, small_root, path, dt.date(2026, 3, 1), dt.date(2026, 3, 5))
    stored = spark.read.schema("tenant_id bigint, customers binary, snapshot_date date").parquet(path)
    year = {r.tenant_id: r.customers_estimate for r in activity.customers_between(stored, dt.date(2026, 1, 1), dt.date(2026, 12, 31)).collect()}
    assert year == {t: n for (t, day, days), n in got.items() if day == dt.date(2026, 12, 31) and days == 365}
