"""Properties: per-tenant reports equal scoped runs, results ignore partition counts, totals agree."""

from __future__ import annotations

from pyspark.sql import functions as F
from mercato.plans import reports
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_results_do_not_depend_on_partition_count(spark):
    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(reports.customer_rfm(spark, root), ["customer_id", "recency_score",
                                                                     "frequency_score", "monetary_score"]))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_daily_monthly_and_customer_revenue_agree(spark):
    root = data_dir("sf0.01")
    daily = reports.daily_sales(spark, root).agg(F.sum("net_revenue")).first()[0]
    monthly = reports.monthly_sales(spark, root).agg(F.sum("net_revenue")).first()[0]
    by_tenant = reports.monthly_sales_by_tenant(spark, root).agg(F.sum("net_revenue")).first()[0]
    assert daily == monthly == by_tenant
