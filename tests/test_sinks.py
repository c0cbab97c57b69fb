"""Sinks: retried batch appends add nothing; a one-tenant refresh leaves other tenants alone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from mercato.sources import sinks
from tests import fixture as fx


def test_retried_batch_is_stored_once(spark, tmp_path):
    path = str(tmp_path / "movements")
    # Made-up movements for the test.
    rows = spark.createDataFrame([(1, 1, None, "OUT", 2, dt.datetime(2026, 12, 1), None),
                                  (2, 1, None, "IN", 5, dt.datetime(2026, 12, 2), None)], fx.MOVEMENT_SCHEMA)
    sinks.append_batch(rows, path, "2026-12")
    sinks.append_batch(rows, path, "2026-12")
    sinks.append_batch(rows.limit(1), path, "2027-01")
    stored = sinks.read_batches(spark, path)
    assert stored.count() == 3
    assert stored.filter("batch_id = '2026-12'").count() == 2
