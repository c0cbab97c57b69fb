"""Upkeep jobs and the newer reports against plain SQL, and what they leave in their tables."""

from __future__ import annotations

import importlib

import pytest

from mercato.plans import reference_sql, reports, upkeep
from mercato.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection
from tests.conftest import data_dir

JOBS = {
    ("upkeep", "archive_closed_orders"): ["order_id"],
    ("upkeep", "merge_duplicate_customers"): ["customer_id"],
    ("upkeep", "drain_outbox"): ["event_id"],
    ("upkeep", "month_end_stock_value"): ["product_id", "month_start"],
    ("reports", "products_bought_together"): ["tenant_id", "product_a", "product_b"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", sorted(JOBS))
def test_job_matches_sql(spark, module, name, folder):
    root = data_dir(folder)
    job = getattr(importlib.import_module(f"mercato.plans.{module}"), name)
    assert assert_same_rows(job(spark, root), duck_connection(root).sql(reference_sql(name)), JOBS[module, name]) > 0


def test_archive_and_live_tables_hold_every_row_once(spark, tmp_path):
    root = data_dir("odd")
    for _ in range(2):
        upkeep.archive_closed_orders(spark, root, str(tmp_path))
    tables = Tables(spark, root)
    for name, key in (("sales_order", "order_id"), ("order_item", "order_item_id"), ("payment", "payment_id"),
                      ("stock_movement", "movement_id")):
        parts = [[r[0] for r in spark.read.parquet(f"{tmp_path}/{part}/{name}").select(key).collect()] for part in ("archive", "live")]
        assert parts[0] and not set(parts[0]) & set(parts[1])
        assert sorted(parts[0] + parts[1]) == sorted(r[0] for r in getattr(tables, name).select(key).distinct().collect())


def test_second_merge_and_second_delivery_find_nothing(spark, tmp_path):
    root = data_dir("odd")
    upkeep.merge_duplicate_customers(spark, root, f"{tmp_path}/shopper")
    left = upkeep.upkeep.merged_customers(spark.read.parquet(f"{tmp_path}/shopper/shopper"))
    assert left.count() and left.where("customer_id != remaining_id").isEmpty()
    upkeep.drain_outbox(spark, root, f"{tmp_path}/outbox")
    again = upkeep.upkeep.drained_outbox(spark.read.parquet(f"{tmp_path}/outbox/outbox_event"), upkeep.AS_OF)
    assert again.count() and again.where("delivered").isEmpty()


def test_buyer_scores_beat_a_constant_and_keep_the_order_of_frequency(spark):
    root = data_dir("sf0.1")
    rows = reports.predict_next_quarter_buyers(spark, root).toPandas()
    orders = Tables(spark, root).sales_order.where("status in ('PAID', 'SHIPPED') and order_date < '2026-10-01'")
    per_customer = orders.groupBy("customer_id").count().toPandas().set_index("customer_id")["count"]
    base = orders.where("order_date < '2026-07-01'").select("customer_id").distinct()
    constant = base.join(orders.where("order_date >= '2026-07-01'"), "customer_id", "left_semi").count() / base.count()

    def ranked_right(score) -> float:
        ranks, n = score.rank(), rows.bought.sum()
        return (ranks[rows.bought].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))

    assert len(rows) == len(per_customer) and rows.score.between(0, 1).all()
    assert ranked_right(rows.score) >= ranked_right(rows.customer_id.map(per_customer)) - 0.02
    assert ((rows.score - rows.bought) ** 2).mean() < ((constant - rows.bought) ** 2).mean()
