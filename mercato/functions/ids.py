"""Identifiers that are stable across task retries and reruns.

Random UUIDs would differ each time a stage is recomputed after a lost
executor; these are hashes of the request's identity instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, *parts: Column | str) -> Column:
    """A lower-case UUID-shaped text derived from ``namespace`` and ``parts``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws(":", F.lit(namespace), *[c.cast("string") for c in cols]))
    return F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
