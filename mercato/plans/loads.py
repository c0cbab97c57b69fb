"""Loading jobs: read raw extracts with declared schemas, write conformed tables and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.session import work_path
from mercato.sources import loaders
from mercato.sources.all_tables import load_tables
from mercato.sources.schemas import TABLES
from mercato.sources.tables import Tables


def _load(spark: SparkSession, name: str, kept: DataFrame, quarantined: DataFrame, out_root: str | None) -> DataFrame:
    root = out_root or work_path(spark, "loads")
    loaders.write_load(kept, quarantined, root, name)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def load_order_lines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Conformed order lines with line totals (quarantine written beside them)."""
    t = Tables(spark, root)
    kept, quarantined = loaders.load_order_lines(t.sales_order, t.order_item)
    return _load(spark, "order_lines", kept, quarantined, out_root)


def load_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Conformed customers (quarantine written beside them)."""
    kept, quarantined = loaders.load_customers(Tables(spark, root).shopper)
    return _load(spark, "customers", kept, quarantined, out_root)


def load_products(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Conformed products (quarantine written beside them)."""
    t = Tables(spark, root)
    kept, quarantined = loaders.load_products(t.product, t.category)
    return _load(spark, "products", kept, quarantined, out_root)


def load_all_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load every raw table but the command log, set rule-breaking rows aside and report the counts."""
    t = Tables(spark, root)
    return load_tables({name: t.table(name) for name in TABLES if name != "order_command"}, out_root or work_path(spark, "all-tables"))
