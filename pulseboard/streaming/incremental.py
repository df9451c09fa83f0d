"""Running aggregates merged batch by batch, exact under repeats, late rows and restarts.

State lives in a folder with one version per batch, `batch-<n>-<attempt>/`. It holds the
units that the batch saw first (`seen/`) and the new totals of the days it touched
(`totals/`). A version counts only once its `_COMMITTED` marker exists, written last, so a
batch interrupted mid-write is invisible and is simply processed again. Replaying a batch that
already committed is a no-op.

A *unit* is what must count once (a payment id, a visit id, or a (day, member) pair for
distinct members). A batch's units are de-duplicated, anti-joined against the units seen
before (null-safe), aggregated to the group keys and added to the previous totals. No row
is dropped as late: a late unit simply updates its own group.

A unit's day never changes (repeats are exact copies), and units are stored in the order of
their days. So a batch reads the seen units and the totals of its own days only, and writes
these totals anew: its work follows the days it touches, not the length of the history.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseboard.sources.io import list_dir, mark_committed, path_exists

MARKER = "_COMMITTED"
# Every running total is grouped by a day column, and a unit's day never changes.
DAY = "day"
BATCH = "batch"


@dataclass(frozen=True)
class RunningTotal:
    """What to count: unit key columns, group key columns (including `day`), and the
    summed value column."""

    units: tuple[str, ...]
    groups: tuple[str, ...]
    value: str
    value_type: str = "bigint"


def _versions(spark: SparkSession, state: str) -> list[tuple[int, str]]:
    """Committed versions as (batch number, path), one per batch, ascending."""
    out: dict[int, str] = {}
    for v in list_dir(spark, state):
        if not v.startswith("batch-"):
            continue
        n = int(v.split("-")[1])
        if n not in out and path_exists(spark, f"{state}/{v}/{MARKER}"):
            out[n] = f"{state}/{v}"
    return sorted(out.items())


def _read_parts(spark: SparkSession, state: str, part: str, schema: StructType) -> DataFrame | None:
    """What all committed batches wrote as `part`, with the number of the `batch`."""
    paths = [f"{p}/{part}" for _n, p in _versions(spark, state)]
    if not paths:
        return None
    # A batch without new units has no data files, so the schema is given.
    return spark.read.schema(schema).parquet(*paths)


def read_totals(spark: SparkSession, state: str, spec: RunningTotal, days: list | None = None) -> DataFrame | None:
    """The running totals after the last committed batch (None before the first), of all days
    or of `days`. Each day's are those of the last batch that touched it."""
    versions = _versions(spark, state)
    if not versions:
        return None
    found = spark.read.parquet(*[f"{p}/totals" for _n, p in versions])
    if days is not None:
        found = found.where(F.col(DAY).isin(days))
    last = found.groupBy(DAY).agg(F.max(BATCH).alias(BATCH))
    return found.join(last, [DAY, BATCH]).select(*spec.groups, spec.value)


def last_batch(spark: SparkSession, state: str) -> tuple[int, object] | None:
    """The number and the mark of the last committed batch (None before the first)."""
    versions = _versions(spark, state)
    if not versions:
        return None
    number, path = versions[-1]
    mark = f"{path}/mark"
    return number, spark.read.parquet(mark).first()["mark"] if path_exists(spark, mark) else None


def _null_safe_anti(df: DataFrame, seen: DataFrame, cols: Sequence[str]) -> DataFrame:
    s = seen.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    cond: Column | None = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        cond = term if cond is None else cond & term
    return df.join(s, cond, "left_anti")


def merge_batch(spark: SparkSession, state: str, spec: RunningTotal, batch: DataFrame,
                batch_no: int, mark: object = None) -> bool:
    """Merge one batch of unit rows (units + groups + value columns) into the state.

    Returns False when this batch number had already committed (nothing is done).
    Batches must be merged in increasing batch number. `mark` is kept with the batch: how
    far the caller has read its source (see `last_batch`).
    """
    if any(n == batch_no for n, _p in _versions(spark, state)):
        return False
    cols = list(dict.fromkeys([*spec.units, *spec.groups, spec.value]))
    fresh = batch.select(*cols).where(F.col(DAY).isNotNull()).dropDuplicates(list(spec.units))
    seen = _read_parts(spark, state, "seen", fresh.schema)
    if seen is not None:
        days = [r[DAY] for r in fresh.select(DAY).distinct().collect()]
        fresh = _null_safe_anti(fresh, seen.where(F.col(DAY).isin(days)).select(*spec.units), spec.units)
    # The batch's new units are written first and read back, which cuts the lineage to
    # the source and makes the increments below read stable data, sorted by day.
    path = f"{state}/batch-{batch_no:012d}-{uuid.uuid4().hex[:12]}"
    fresh.repartitionByRange(DAY, *spec.units).sortWithinPartitions(DAY).write.parquet(f"{path}/seen")
    fresh = spark.read.schema(fresh.schema).parquet(f"{path}/seen")
    value = F.sum(spec.value).cast(spec.value_type).alias(spec.value)
    totals = fresh.groupBy(*spec.groups).agg(value)
    if seen is not None:
        touched = [r[DAY] for r in totals.select(DAY).distinct().collect()]
        totals = (read_totals(spark, state, spec, touched).unionByName(totals)
                  .groupBy(*spec.groups).agg(value))
    totals.withColumn(BATCH, F.lit(batch_no).cast("bigint")).write.parquet(f"{path}/totals")
    if mark is not None:
        spark.createDataFrame([(mark,)], "mark timestamp_ntz").write.parquet(f"{path}/mark")
    mark_committed(spark, path, MARKER)
    return True
