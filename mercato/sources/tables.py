"""Scanning the raw tables with their declared schemas (and conforming them)."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.schemas import NOW, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Cast to the declared types; fill columns the extract lacks with defaults.

    Only an *absent* column takes its default (or NULL when it has none); an
    explicit NULL in a present column stays NULL, as with a column default.
    """
    spec = TABLES[name]
    present = set(df.columns)
    cols: list[Column] = []
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        default = spec.defaults.get(f.name)
        if default is NOW:
            value = F.lit(as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
        else:
            value = F.lit(default)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` conformed to its declared schema.

    The file's own schema is read from the footer (no data scan), so column
    pruning and filter pushdown still reach the Parquet reader.
    """
    raw = spark.read.parquet(table_path(root, name))
    return conform(raw, name, as_of)


class Tables:
    """Lazily scanned raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.as_of)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            df = self.table(name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def customers(self) -> DataFrame:
        """The shopper table (the shop's customers)."""
        return self.shopper
