"""Approximate reports: cheap distinct counts and quantiles with stated error.

Both use mergeable sketches (HyperLogLog++ and quantile summaries), so they
aggregate map-side and never sort or shuffle raw rows by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import MONEY, tenant_or_default
from mercato.operators.orders import order_totals

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_daily_customers(orders: DataFrame, items: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per day and tenant (HyperLogLog++, ~1% standard error)."""
    return (
        order_totals(orders, items)
        .groupBy(F.to_date("order_date").alias("snapshot_date"), "tenant_id")
        .agg(F.approx_count_distinct("customer_id", relative_sd).alias("_est"))
        .select("snapshot_date", "tenant_id", F.greatest(F.col("_est"), F.lit(1)).cast("bigint").alias(
            "customers_estimate"))
    )


def approx_customer_revenue_quantiles(
    orders: DataFrame, items: DataFrame, customers: DataFrame,
    quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of customer net revenue per tenant (rank error about n/accuracy)."""
    totals = order_totals(orders, items)
    cust = customers.select("customer_id", tenant_or_default("tenant_id").alias("_ctenant"))
    per_customer = (
        totals.join(cust, (totals.customer_id == cust.customer_id) & (totals.tenant_id == cust._ctenant))
        .groupBy("tenant_id", totals.customer_id).agg(F.sum("net").alias("revenue"))
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return (
        per_customer.groupBy("tenant_id")
        .agg(F.percentile_approx("revenue", qs, accuracy).alias("_v"))
        .select("tenant_id", F.posexplode("_v").alias("_i", "_value"))
        .select("tenant_id", qs[F.col("_i")].alias("quantile"), F.col("_value").cast(MONEY).alias("revenue_estimate"))
    )
