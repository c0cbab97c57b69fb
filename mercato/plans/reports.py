"""Report jobs: sales, customers, products and stock, read from raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import activity, analytics, approx, baskets, finance, forecast, orders, retention
from mercato.session import work_path
from mercato.sources.sinks import replace_date_range
from mercato.sources.tables import Tables

AS_OF = dt.datetime(2027, 1, 1)
REPORT_FROM = dt.date(2023, 1, 1)
REPORT_TO = dt.date(2026, 12, 31)
BY_TENANT = ("tenant_id",)


def line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact line total for every distinct order line."""
    return orders.line_totals(Tables(spark, root).order_item)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Gross, discount, net, units and line count per recognized order."""
    t = Tables(spark, root)
    return orders.order_totals(t.sales_order, t.order_item)


def allocate_discount(spark: SparkSession, root: str) -> DataFrame:
    """Equal per-line share of each recognized order's discount."""
    t = Tables(spark, root)
    return orders.allocate_discount(t.sales_order, t.order_item)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, net revenue and units per month, all tenants."""
    t = Tables(spark, root)
    return analytics.monthly_sales(t.sales_order, t.order_item)


def monthly_sales_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per tenant in one pass."""
    t = Tables(spark, root)
    return analytics.monthly_sales(t.sales_order, t.order_item, by=BY_TENANT).select(
        "tenant_id", "month_start", "orders", "customers", "net_revenue", "units_sold")


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """RFM values and scores over all customers."""
    t = Tables(spark, root)
    return analytics.customer_rfm(t.sales_order, t.order_item, t.shopper, AS_OF)


def customer_rfm_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """RFM values and scores inside each tenant."""
    t = Tables(spark, root)
    return analytics.customer_rfm(t.sales_order, t.order_item, t.shopper, AS_OF, by=BY_TENANT)


def product_month_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Monthly product revenue rank, share and growth."""
    t = Tables(spark, root)
    return analytics.product_month_ranking(t.sales_order, t.order_item, t.product)


def customer_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Customers making up the first 80% of net revenue."""
    t = Tables(spark, root)
    return analytics.customer_pareto(t.sales_order, t.order_item, t.shopper)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-purchase cohort retention."""
    return analytics.cohort_retention(Tables(spark, root).sales_order)


def cohort_retention_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohort retention inside each tenant."""
    return analytics.cohort_retention(Tables(spark, root).sales_order, by=BY_TENANT)


def customer_clv(spark: SparkSession, root: str) -> DataFrame:
    """Customer lifetime value and revenue percentile."""
    t = Tables(spark, root)
    return analytics.customer_clv(t.sales_order, t.order_item, t.shopper)


def customer_clv_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Customer lifetime value and percentile inside each tenant."""
    t = Tables(spark, root)
    return analytics.customer_clv(t.sales_order, t.order_item, t.shopper, by=BY_TENANT)


def product_abc(spark: SparkSession, root: str) -> DataFrame:
    """ABC class per sold product over all tenants."""
    t = Tables(spark, root)
    return analytics.product_abc(t.sales_order, t.order_item, t.product)


def product_abc_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """ABC class per sold product inside each tenant."""
    t = Tables(spark, root)
    return analytics.product_abc(t.sales_order, t.order_item, t.product, by=BY_TENANT)


def inventory_coverage(spark: SparkSession, root: str) -> DataFrame:
    """30-day demand, days of cover and health label per product."""
    t = Tables(spark, root)
    return analytics.inventory_coverage(t.product, t.stock_movement, AS_OF).drop("reorder_level")


def reorder_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Products at or below their reorder level."""
    return analytics.reorder_candidates(Tables(spark, root).product)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """Products needing stock by cover or reorder level."""
    t = Tables(spark, root)
    return analytics.replenishment_plan(t.product, t.stock_movement, AS_OF)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per tenant over the reporting range."""
    t = Tables(spark, root)
    return analytics.daily_sales(t.sales_order, t.order_item, REPORT_FROM, REPORT_TO)


def monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue against collections per tenant and month."""
    t = Tables(spark, root)
    return finance.monthly_collections(t.sales_order, t.order_item, t.payment)


def payment_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments disagree with status or amount."""
    t = Tables(spark, root)
    return finance.payment_exceptions(t.sales_order, t.order_item, t.payment)


def price_realization(spark: SparkSession, root: str) -> DataFrame:
    """Sale against list revenue per product and month."""
    t = Tables(spark, root)
    return finance.price_realization(t.sales_order, t.order_item, t.product_price_history)


def outbox_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Outbox state per tenant and event type."""
    return finance.outbox_backlog(Tables(spark, root).outbox_event)


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per day and tenant."""
    t = Tables(spark, root)
    return approx.approx_daily_customers(t.sales_order, t.order_item)


def approx_customer_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate customer revenue quantiles per tenant."""
    t = Tables(spark, root)
    return approx.approx_customer_revenue_quantiles(t.sales_order, t.order_item, t.shopper)


def forecast_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Learned daily demand per product and the stock cover it implies."""
    t = Tables(spark, root)
    return forecast.forecast_product_demand(t.product, t.stock_movement, AS_OF)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in the same order, with how much more often than by chance."""
    t = Tables(spark, root)
    return baskets.products_bought_together(t.sales_order, t.order_item)


def predict_next_quarter_buyers(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each customer buys in the last quarter of 2026, learned from the quarter before."""
    return retention.next_quarter_buyers(Tables(spark, root).sales_order, dt.datetime(2026, 7, 1), dt.datetime(2026, 10, 1), AS_OF)


def refresh_customer_summaries(spark: SparkSession, root: str, path: str, first: dt.date, last: dt.date) -> None:
    """Write the customer summaries of the days from ``first`` to ``last`` anew and leave all other days as they are."""
    t = Tables(spark, root)
    orders = t.sales_order.where(F.to_date("order_date").between(F.lit(first), F.lit(last)))
    replace_date_range(activity.daily_customer_summaries(orders, t.order_item).repartition("snapshot_date"), path, "snapshot_date",
                       first, last, ("snapshot_date",))


def rolling_active_customers(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """Distinct customers per tenant over the last 7, 30, 90 and 365 days, from daily summaries that it stores."""
    path = summaries or work_path(spark, "customer-summaries")
    refresh_customer_summaries(spark, root, path, REPORT_FROM, REPORT_TO)
    stored = spark.read.schema("tenant_id bigint, customers binary, snapshot_date date").parquet(path)
    return activity.rolling_customers(stored, REPORT_FROM, REPORT_TO)
