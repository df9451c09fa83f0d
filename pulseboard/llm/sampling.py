"""Bounded samples for models and split points; results never depend on their luck."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` of the rows, those whose `key` has the smallest hashes. The same rows
    come back each time, and each task keeps its share only."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
