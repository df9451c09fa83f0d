"""A folder of loaded tables that survives restarts.

Each load of a batch writes one labelled set of rows,
`<store>/<table>/batch=<id>/a=<attempt>/outcome=<accepted|rejected|skipped>/`, in a single
pass: the accepted rows are the table, the rejected rows (with their reason) are the
quarantine. An attempt is visible once Spark's commit marker `_SUCCESS` exists, and only
the first committed attempt of a batch counts, so a load interrupted mid-write is ignored
and redone in a new attempt folder (nothing is overwritten or deleted). Tables of events are
partitioned by their day as well, so that a new batch is compared with the stored rows of its
own days only, and its cost does not grow with the history. Each finished batch records its counts in `<store>/_counts/<table>/batch=<id>/a=<attempt>/`. Loading the
same batch id again is a no-op, so a rerun after a failure resumes where it stopped
without loading any row twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pulseboard.operators.tables import conform
from pulseboard.plans.load import ACCEPTED, OUTCOME, REJECTED, validate_batch
from pulseboard.sources.io import empty_table, list_dir, path_exists
from pulseboard.sources.schema import table

DAY = "stored_day"
COUNTS_SCHEMA = ("table_name string, rows_read bigint, accepted bigint, rejected bigint, "
                 "skipped bigint")


def _first_committed(spark: SparkSession, batch_dir: str) -> str | None:
    for a in list_dir(spark, batch_dir):
        if a.startswith("a=") and path_exists(spark, f"{batch_dir}/{a}/_SUCCESS"):
            return f"{batch_dir}/{a}"
    return None


def _committed_batches(spark: SparkSession, base: str) -> list[str]:
    out = []
    for b in list_dir(spark, base):
        if b.startswith("batch="):
            path = _first_committed(spark, f"{base}/{b}")
            if path:
                out.append(path)
    return out


def _outcome_paths(spark: SparkSession, store: str, name: str, outcome: str) -> list[str]:
    paths = [f"{p}/{OUTCOME}={outcome}" for p in _committed_batches(spark, f"{store}/{name}")]
    return [p for p in paths if path_exists(spark, p)]


def read_store_table(spark: SparkSession, store: str, name: str, days: list | None = None) -> DataFrame:
    """The committed rows of `name` in the store (an empty typed frame if none). With `days`,
    only rows of these days, of which null is one; other partitions are not read."""
    paths = _outcome_paths(spark, store, name, ACCEPTED)
    spec = table(name)
    if not paths:
        return empty_table(spark, name)
    if not spec.day_column:
        return spark.read.schema(spec.schema).parquet(*paths)
    rows = (spark.read.schema(StructType([*spec.schema, StructField(DAY, DateType())]))
            .option("basePath", f"{store}/{name}").parquet(*paths))
    if days is not None:
        rows = rows.where(F.col(DAY).isin([d for d in days if d is not None]) | (F.lit(None in days) & F.col(DAY).isNull()))
    return rows.select(*spec.columns)


def _days(raw: DataFrame, name: str) -> list | None:
    """The days of a batch's rows; null for tables that are not kept by day."""
    column = table(name).day_column
    if column is None:
        return None
    return [r[0] for r in conform(raw, name).select(F.to_date(column)).distinct().collect()]


def read_quarantine(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """Rejected rows of `name` with their reason, or None when nothing was rejected."""
    paths = _outcome_paths(spark, store, name, REJECTED)
    return spark.read.parquet(*paths) if paths else None


def load_into_store(spark: SparkSession, store: str, name: str, raw: DataFrame, batch_id: str,
                    parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Validate `raw` against the store's current table and append the accepted rows.

    Returns the batch's counts row. If this batch already finished, nothing is written
    and the recorded counts are returned; if its rows committed but its counts did not,
    the committed rows are kept and only the counts are recorded.
    """
    counts_dir = f"{store}/_counts/{name}/batch={batch_id}"
    done = _first_committed(spark, counts_dir)
    if done:
        return spark.read.parquet(done)
    batch_dir = f"{store}/{name}/batch={batch_id}"
    path = _first_committed(spark, batch_dir)
    if path is None:
        path = f"{batch_dir}/a={uuid.uuid4().hex}"
        # Nothing stored yet means nothing to conflict with: skip the target joins.
        stored = bool(_outcome_paths(spark, store, name, ACCEPTED))
        target = read_store_table(spark, store, name, _days(raw, name)) if stored else None
        labelled = validate_batch(raw, name, target, parents).labelled
        by, column = [OUTCOME], table(name).day_column
        if column:
            by.append(DAY)
            labelled = labelled.withColumn(DAY, F.to_date(column)).hint("rebalance", DAY)
        written = Observation()
        labelled = labelled.observe(written, *[F.count_if(F.col(OUTCOME) == o).alias(o) for o in (ACCEPTED, REJECTED)])
        labelled.write.mode("errorifexists").partitionBy(*by).parquet(path)
        by_outcome = written.get
    else:
        by_outcome = {r[OUTCOME]: r["count"] for r in spark.read.parquet(path).groupBy(OUTCOME).count().collect()}
    accepted, rejected = by_outcome.get(ACCEPTED, 0), by_outcome.get(REJECTED, 0)
    read = raw.count()
    counts = spark.createDataFrame([(name, read, accepted, rejected, read - accepted - rejected)],
                                   COUNTS_SCHEMA)
    out = f"{counts_dir}/a={uuid.uuid4().hex}"
    counts.coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def store_counts(spark: SparkSession, store: str, names: list[str]) -> DataFrame:
    """Summed load counts per table over all finished batches."""
    frames = [spark.read.parquet(p) for n in names
              for p in _committed_batches(spark, f"{store}/_counts/{n}")]
    if not frames:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return (union_all(frames).groupBy("table_name")
            .agg(*[F.sum(c).cast("long").alias(c)
                   for c in ("rows_read", "accepted", "rejected", "skipped")]))
