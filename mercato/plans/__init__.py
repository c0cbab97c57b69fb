"""Jobs over a folder of raw tables: each takes ``(spark, root)``.

``root`` holds one Parquet file per table (``<root>/<table>.parquet``).
Every job returns a DataFrame; jobs that maintain tables also write them
below the session's checkpoint folder.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Plain SQL stating what the job of the same name returns.

    It runs on any SQL engine that has the raw tables as views under their
    own names; the tests compare each job with it.
    """
    return resources.files("mercato.plans").joinpath("sql", f"{name}.sql").read_text()
