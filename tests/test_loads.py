"""Loaders keep exactly the rows their rules allow and quarantine the rest."""

from __future__ import annotations

import pytest

from mercato.plans import loads, reference_sql
from mercato.sources import loaders
from mercato.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection
from tests.conftest import data_dir

KEYS = {"load_order_lines": ["order_item_id"], "load_customers": ["customer_id"], "load_products": ["product_id"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_kept_rows_match_sql(spark, tmp_path, name, folder):
    root = data_dir(folder)
    kept = getattr(loads, name)(spark, root, out_root=str(tmp_path))
    assert_same_rows(kept, duck_connection(root).sql(reference_sql(name)), KEYS[name])


def test_kept_plus_quarantined_is_every_distinct_line(spark):
    t = Tables(spark, data_dir("odd"))
    kept, quarantined = loaders.load_order_lines(t.sales_order, t.order_item)
    distinct = t.order_item.select("order_item_id").distinct().count()
    assert kept.count() + quarantined.count() == distinct
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"ORPHAN_ORDER", "BAD_QUANTITY", "BAD_PRICE", "DUPLICATE_PRODUCT"}
    assert "DUPLICATE_PRODUCT" in reasons


def test_rerun_replaces_output(spark, tmp_path):
    root = data_dir("odd")
    first = loads.load_customers(spark, root, out_root=str(tmp_path)).count()
    second = loads.load_customers(spark, root, out_root=str(tmp_path)).count()
    assert first == second == spark.read.parquet(str(tmp_path / "customers")).count()
