"""Writing results: batch appends that can be retried, and date-range replacement.

Parquet tables have no UPDATE or multi-table commit, so every write is an
*overwrite of a deterministic slice*: a batch's own folder, or the day and
tenant partitions of a date range.  Rerunning a write therefore repairs a
partial one and never duplicates rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.analytics import check_range


def batch_path(path: str, batch_id: str) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def append_batch(df: DataFrame, path: str, batch_id: str) -> None:
    """Append ``df`` to the table at ``path`` as batch ``batch_id``.

    The batch owns its folder and is written in overwrite mode, so writing
    the same batch again (a retry after a failure) replaces it: each row is
    stored exactly once.
    """
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches of a table written by :func:`append_batch` (with ``batch_id``)."""
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _partition_dir(path: str, columns: Sequence[str], values: Sequence[object]) -> str:
    parts = "/".join(f"{c}={_as_text(v)}" for c, v in zip(columns, values))
    return f"{path.rstrip('/')}/{parts}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _list_partitions(spark: SparkSession, path: str, columns: Sequence[str], keep) -> list[tuple[str, ...]]:
    """Partition values present under ``path`` (as text), descending only into
    directories whose value prefix satisfies ``keep(values_so_far)``."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    found: list[tuple[str, ...]] = []

    def walk(jpath, depth: int, values: tuple[str, ...]) -> None:
        if depth == len(columns):
            found.append(values)
            return
        prefix = f"{columns[depth]}="
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                value = values + (name[len(prefix):],)
                if keep(value):
                    walk(status.getPath(), depth + 1, value)

    walk(root, 0, ())
    return found


def _as_text(value: object) -> str:
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def _write_partitions(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Dynamic-overwrite the partitions present in ``rows``, one file per partition.

    An explicit repartition by a hash of the partition columns, with a fixed
    count, spreads the partitions over tasks.  (A plain ``repartition(cols)``
    matching the upstream aggregate would be removed, and adaptive execution
    would then coalesce a small result into a single writing task.)
    """
    n = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = rows.repartition(n, F.xxhash64(*[F.col(c) for c in columns]))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def _empty_partitions(rows: DataFrame, path: str, columns: Sequence[str], emptied: list[tuple[str, ...]]) -> None:
    """Overwrite each emptied partition directory with an empty file of the table's schema."""
    from pyspark.sql.types import StructType

    spark = rows.sparkSession
    empty = spark.createDataFrame([], StructType([f for f in rows.schema.fields if f.name not in columns]))
    for values in emptied:
        empty.write.mode("overwrite").parquet(_partition_dir(path, columns, values))


def replace_date_range(
    rows: DataFrame,
    path: str,
    date_column: str,
    from_date: dt.date,
    to_date: dt.date,
    partition_by: Sequence[str] = ("snapshot_date", "tenant_id"),
    scope: dict[str, object] | None = None,
) -> None:
    """Replace the inclusive range ``[from_date, to_date]`` of a partitioned table.

    ``rows`` are the new rows of the range (rows outside it are ignored).
    Partitions of the range that receive rows are overwritten (dynamic
    partition overwrite); partitions of the range that no longer have rows
    are overwritten with an empty file, so they read as empty.  Partitions
    outside the range, or outside ``scope`` (e.g. ``{"tenant_id": 3}``), are
    never touched.  A reversed range raises error 53001.  Only the
    directories of the range are listed, never the whole table.
    """
    check_range(from_date, to_date)
    spark = rows.sparkSession
    cols = list(partition_by)
    scoped = F.col(date_column).between(F.lit(from_date), F.lit(to_date))
    wanted = {c: _as_text(v) for c, v in (scope or {}).items()}
    for c, v in (scope or {}).items():
        scoped = scoped & (F.col(c) == F.lit(v))
    new = rows.filter(scoped)
    lo, hi = from_date.isoformat(), to_date.isoformat()
    date_pos = cols.index(date_column)

    def keep(values: tuple[str, ...]) -> bool:
        i = len(values) - 1
        if i == date_pos and not lo <= values[i] <= hi:
            return False
        return cols[i] not in wanted or values[i] == wanted[cols[i]]

    existing = set(_list_partitions(spark, path, cols, keep))
    # Partition values of the new rows: bounded by days x tenants of the range.
    written = {tuple(_as_text(v) for v in r) for r in new.select(*cols).distinct().collect()}
    _write_partitions(new, path, cols)
    _empty_partitions(rows, path, cols, sorted(existing - written))


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str], touched: DataFrame) -> None:
    """Rewrite the ``touched`` partitions (a DataFrame of partition values) from ``rows``.

    Touched partitions that receive rows are overwritten; touched partitions
    that exist but receive none are overwritten with an empty file.  Other
    partitions are left alone.  The touched set comes from one micro-batch,
    so collecting its partition values is bounded by that batch.
    """
    spark = rows.sparkSession
    cols = list(partition_by)
    candidates = [tuple(_as_text(v) for v in r)
                  for r in touched.select(*cols).distinct().join(rows.select(*cols).distinct(), cols, "left_anti")
                  .collect()]
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    emptied = [v for v in candidates if fs.exists(jvm.org.apache.hadoop.fs.Path(_partition_dir(path, cols, v)))]
    _write_partitions(rows, path, cols)
    _empty_partitions(rows, path, cols, emptied)
