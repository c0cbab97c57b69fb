"""Price periods and the effect of price changes against SQL and the price at any time."""

from __future__ import annotations

import pytest

from mercato.plans import governance, reference_sql
from tests.compare import assert_same_rows, duck_connection
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_changes_match_sql(spark, folder):
    root = data_dir(folder)
    con = duck_connection(root)
    assert assert_same_rows(governance.price_timeline(spark, root), con.sql(reference_sql("price_timeline")), ["product_id", "starts_at"])
    con.execute(f"CREATE VIEW price_timeline AS {reference_sql('price_timeline')}")
    assert_same_rows(governance.price_change_effect(spark, root), con.sql(reference_sql("price_change_effect")), ["product_id", "changed_at"])
