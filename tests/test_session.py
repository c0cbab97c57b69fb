"""Session helpers."""

from __future__ import annotations

import time

from mercato.session import checkpointed


def test_checkpointed_rows_leave_no_shuffled_data_behind(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {name for name in disk.getAllFiles().mkString("\n").splitlines() if name.endswith(".data")}

    before = shuffled()
    rows = checkpointed(spark.range(100_000).repartition(8, "id"))
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert rows.count() == 100_000
