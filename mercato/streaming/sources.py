"""Reading a table of a folder as a stream of its files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.schemas import TABLES


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with its declared schema.

    ``<name>.parquet`` may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(TABLES[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, because a stream can't start from the path of a single file.
    return reader.parquet(f"{root}/{name}[.]parquet")


# State with a lifetime needs the disk-backed store.  It asks for one batch
# after the other to drop what has expired; here it waits for new data.
EXPIRING_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def expiring_state(spark: SparkSession) -> Iterator[None]:
    """Streams of this session may use state with a lifetime; afterwards the session has its own settings again."""
    before = {name: spark.conf.get(name) for name in EXPIRING_STATE}
    try:
        for name, value in EXPIRING_STATE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_available(query_builder, checkpoint: str):
    """Start a query that processes everything available, wait for it and return it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
