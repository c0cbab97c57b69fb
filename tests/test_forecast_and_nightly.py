"""Demand forecast on a held-out horizon, stock reconciliation and the nightly job."""

from __future__ import annotations

import datetime as dt
import os

from mercato.operators import forecast
from mercato.plans import checks, nightly, reports
from mercato.sources.tables import Tables
from tests.conftest import data_dir

AS_OF = dt.datetime(2027, 1, 1)


def test_learned_demand_beats_or_equals_flat_average_on_held_out_days(spark):
    t = Tables(spark, data_dir("sf0.01"))
    best, errors = forecast.choose_half_life(t.stock_movement, AS_OF)
    assert errors[best] <= errors[forecast.FLAT]
    rows = reports.forecast_product_demand(spark, data_dir("sf0.01")).collect()
    assert len(rows) == t.product.count()
    assert all(r.forecast_daily_demand >= 0 and r.half_life_days == best for r in rows)
    assert all((r.days_of_cover is None) == (r.inventory_health == "NO_DEMAND") for r in rows)


def test_forecast_matches_a_hand_computed_weighted_average(spark):
    # Made-up movements for the test: product 1 sells 2 units yesterday and 4 units 8 days ago.
    rows = [(1, 1, None, "OUT", 2, dt.datetime(2026, 12, 31, 12), None),
            (2, 1, None, "OUT", 4, dt.datetime(2026, 12, 24, 9), None),
            (2, 1, None, "OUT", 4, dt.datetime(2026, 12, 24, 9), None),
            (3, 1, None, "IN", 9, dt.datetime(2026, 12, 30, 9), None)]
    movements = spark.createDataFrame(rows, "movement_id bigint, product_id bigint, order_id bigint, "
                                            "movement_type string, quantity int, occurred_at timestamp_ntz, "
                                            "reason string")
    daily = forecast.daily_out_demand(movements, AS_OF)
    got = forecast.weighted_forecast(daily, AS_OF, 7.0).collect()[0].forecast
    total = sum(0.5 ** (a / 7.0) for a in range(2000))
    assert abs(got - (2 * 1.0 + 4 * 0.5 ** (7 / 7.0)) / total) < 1e-12
    flat = forecast.weighted_forecast(daily, AS_OF, forecast.FLAT).collect()[0].forecast
    assert abs(flat - 6 / 30) < 1e-12


def test_creation_and_cancellation_run_reconciles(spark):
    assert checks.reconcile_stock(spark, data_dir("sf0.01")).count() == 0
    assert checks.reconcile_stock(spark, data_dir("odd")).count() == 0
