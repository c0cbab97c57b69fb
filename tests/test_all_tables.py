"""The monitored load accounts for every row and names the rules as the checks do."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mercato.operators import quality
from mercato.plans import loads
from mercato.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_row_is_accounted_for(spark, tmp_path, folder):
    root, out = data_dir(folder), str(tmp_path)
    loads.load_all_tables(spark, root, out)
    counts = defaultdict(dict)
    for row in loads.load_all_tables(spark, root, out).collect():
        counts[row.table_name][row.measure] = row.row_count
    assert len(counts) == 11
    t = Tables(spark, root)
    for name, n in counts.items():
        rows = t.table(name).distinct()
        if "tenant_id" in rows.columns:
            rows = rows.fillna({"tenant_id": 1})
        assert n["READ"] == t.table(name).count() == n["REPEATED"] + n["SET_ASIDE"] + n["LOADED"]
        assert n["REPEATED"] == n["READ"] - t.table(name).distinct().count()
        broken = quality.check_columns({name: rows}).select("row_key", "rule")
        if name in quality.table_rules():
            broken = broken.unionByName(quality.check_rules({name: rows}).select("row_key", "rule"))
        if rows.select(rows.columns[0]).distinct().count() == rows.count():
            assert n["SET_ASIDE"] == broken.select("row_key").distinct().count()
            assert {k: v for k, v in n.items() if not k.isupper() or k in ("NOT_NULL", "MAX_LENGTH")} == {
                r.rule: r["count"] for r in broken.distinct().groupBy("rule").count().collect()}
        written = spark.read.parquet(f"{out}/{name}")
        assert [written.where(F.col("set_aside") == aside).count() for aside in ("true", "false")] == [n["SET_ASIDE"], n["LOADED"]]
