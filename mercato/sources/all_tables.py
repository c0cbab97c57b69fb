"""Loading every raw table in one run, with a count for everything that happened to its rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mercato.functions.columns import tenant_or_default
from mercato.operators.quality import table_rules
from mercato.sources.schemas import TABLES

COUNTS = "table_name string, measure string, row_count bigint"


def row_rules(name: str) -> dict[str, Column]:
    """For each rule on single rows of a table, the condition under which a row breaks it."""
    spec, broken = TABLES[name], {}
    if spec.required:
        broken["NOT_NULL"] = F.array_contains(F.array(*[F.col(c).isNull() for c in spec.required]), True)
    if spec.max_length:
        too_long = [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in spec.max_length.items()]
        broken["MAX_LENGTH"] = F.array_contains(F.array(*too_long), True)
    return broken | {rule: ~F.coalesce(holds, F.lit(True)) for rule, holds in table_rules().get(name, [])}


def load_table(raw: DataFrame, name: str, path: str) -> list[tuple[str, str, int]]:
    """Write the distinct rows of a raw table and return what was counted: ``(table, measure, rows)``.

    Rows lie under ``path`` in ``set_aside=false`` and ``set_aside=true``, these
    with all the rules that they break in ``broken_rules``.  The counts are
    taken while the rows are written, so the table is read once.  Loading a
    table again replaces it.
    """
    rules = row_rules(name)
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if "tenant_id" in raw.columns and name != "tenant":
        rows = rows.withColumn("tenant_id", tenant_or_default("tenant_id"))
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in rules.items()]).cast("array<string>"))
    rows = rows.withColumn("broken_rules", broken).withColumn("set_aside", F.size("broken_rules") > 0)
    seen = Observation(name)
    by_rule = [F.count_if(F.array_contains("broken_rules", rule)).alias(f"rule_{n}") for n, rule in enumerate(rules)]
    counted = rows.observe(seen, F.coalesce(F.sum("_copies"), F.lit(0)).alias("read"), F.count(F.lit(1)).alias("kept"),
                           F.count_if("set_aside").alias("aside"), *by_rule)
    counted.drop("_copies").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("set_aside").parquet(path)
    n = seen.get
    measures = {"READ": n["read"], "REPEATED": n["read"] - n["kept"], "SET_ASIDE": n["aside"], "LOADED": n["kept"] - n["aside"]}
    measures |= {rule: n[f"rule_{i}"] for i, rule in enumerate(rules) if n[f"rule_{i}"]}
    return [(name, measure, rows) for measure, rows in measures.items()]


def load_tables(tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Load all tables below ``out_root``, write the counts of the run to ``counts`` and return them."""
    spark = next(iter(tables.values())).sparkSession
    root = out_root.rstrip("/")
    counts = [row for name, raw in tables.items() for row in load_table(raw, name, f"{root}/{name}")]
    spark.createDataFrame(counts, COUNTS).coalesce(1).write.mode("overwrite").parquet(f"{root}/counts")
    return spark.read.schema(COUNTS).parquet(f"{root}/counts")
