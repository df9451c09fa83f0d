"""Streaming ingestion and running metrics over the marketplace event tables.

Every flow reads its source with Structured Streaming (`readStream` with the declared
schema) and handles each micro-batch in `foreachBatch`. The stream's checkpoint records the
consumed source files; the batch handlers are idempotent per batch id (see
`pulseboard.plans.store` and `pulseboard.streaming.incremental`), so a restart that replays the
last batch neither loses nor double-counts rows.

Repeats may come days after the first delivery, and late rows must still count, so neither a
watermark nor the stream's own de-duplication would do: its state would keep every key for
ever. Instead a batch is compared with what is stored of the same days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.core import CHECKIN, PAID, day_of
from pulseboard.plans.common import payments_by_partner
from pulseboard.plans.platform import FUNNEL_STEPS
from pulseboard.plans.store import load_into_store, read_store_table
from pulseboard.sources.io import is_file
from pulseboard.sources.schema import table
from pulseboard.streaming.incremental import RunningTotal, last_batch, merge_batch, read_totals

CHECKINS_PER_PARTNER_DAY = RunningTotal(units=("id",), groups=("partner_id", "day"),
                                        value="total_checkins")
ACTIVE_MEMBERS_PER_DAY = RunningTotal(units=("day", "user_id"), groups=("day",), value="dau")
FUNNEL_PER_DAY = RunningTotal(units=("day", "step", "key"), groups=("day", "step"), value="total")
REVENUE_PER_PARTNER_DAY = RunningTotal(units=("id",), groups=("partner_id", "day"),
                                       value="total_revenue", value_type="decimal(20,2)")


def run_stream(spark: SparkSession, source: str, name: str, checkpoint: str,
               handler: Callable[[DataFrame, int], None], max_files: int | None = None) -> None:
    """Consume everything available in `source` now, one micro-batch at a time, then stop."""
    reader = spark.readStream.schema(table(name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, source):
        # A single Parquet file is given as a one-name glob ("<dir>/{name}"): for a plain
        # file path the file source would use the file itself as the partition base.
        folder, file_name = source.rstrip("/").rsplit("/", 1)
        source = f"{folder}/{{{file_name}}}"
    query = (reader.parquet(source).writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# --- unit rows of each running metric ----------------------------------------

def checkin_units(visits: DataFrame) -> DataFrame:
    return (visits.where((F.col("type") == CHECKIN) & F.col("partner_id").isNotNull()
                         & F.col("created_at").isNotNull())
                  .select("id", "partner_id", day_of("created_at").alias("day"),
                          F.lit(1).cast("long").alias("total_checkins")))


def active_member_units(visits: DataFrame) -> DataFrame:
    """(day, member) pairs; a day with only null members keeps one pair worth 0."""
    return (visits.where(F.col("created_at").isNotNull())
                  .select(day_of("created_at").alias("day"), "user_id",
                          F.when(F.col("user_id").isNotNull(), F.lit(1)).otherwise(F.lit(0))
                           .cast("long").alias("dau")))


def funnel_units(site_events: DataFrame) -> DataFrame:
    step = F.lit(None).cast("int")
    key = F.lit(None).cast("string")
    for n, event, _label, col in FUNNEL_STEPS:
        hit = F.col("event_name") == event
        step = F.when(hit, F.lit(n)).otherwise(step)
        key = F.when(hit, F.col(col).cast("string")).otherwise(key)
    return (site_events.where(F.col("created_at").isNotNull())
            .select(day_of("created_at").alias("day"), step.alias("step"), key.alias("key"))
            .where(F.col("step").isNotNull() & F.col("key").isNotNull())
            .withColumn("total", F.lit(1).cast("long")))


def revenue_units(payments: DataFrame, bookings: DataFrame, slots: DataFrame) -> DataFrame:
    paid = (payments.where((F.col("status") == PAID) & F.col("created_at").isNotNull())
                    .select("id", "amount_due", "created_at", "user_scheduling_id"))
    return (payments_by_partner(paid, bookings, slots)
            .select("id", "partner_id", day_of("created_at").alias("day"),
                    F.col("amount_due").cast("decimal(20,2)").alias("total_revenue")))


def funnel_table(totals: DataFrame | None, spark: SparkSession) -> DataFrame:
    """Running funnel totals as one row per day: visited, started, completed."""
    if totals is None:
        return spark.createDataFrame([], "day date, visited bigint, started bigint, completed bigint")
    names = {1: "visited", 2: "started", 3: "completed"}
    return totals.groupBy("day").agg(*[
        F.coalesce(F.sum(F.when(F.col("step") == n, F.col("total"))), F.lit(0)).cast("long").alias(c)
        for n, c in names.items()])


# --- flows ---------------------------------------------------------------------

def ingest_stream(spark: SparkSession, source: str, name: str, store: str,
                  parents: dict[str, DataFrame], max_files: int | None = None) -> DataFrame:
    """Stream raw rows of table `name` into the store with the table's load rules.

    Every batch is checked against the stored table, which may hold rows that other loads
    brought. Its batch ids are its own.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        load_into_store(spark, store, name, batch, f"stream-{batch_id:012d}", parents)

    run_stream(spark, source, name, f"{store}/_streams/{name}", handle, max_files)
    return read_store_table(spark, store, name)


def running_total_stream(spark: SparkSession, source: str, name: str, state: str,
                         spec: RunningTotal, units: Callable[[DataFrame], DataFrame],
                         max_files: int | None = None) -> DataFrame | None:
    """Keep a running total current from a stream of rows of table `name`.

    Each unit counts once, however often and late it is delivered again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, state, spec, units(batch), batch_id)

    run_stream(spark, source, name, f"{state}/_stream", handle, max_files)
    return read_totals(spark, state, spec)


def upsert_daily_revenue(payments: DataFrame, bookings: DataFrame, slots: DataFrame,
                         state: str, batch_days: int = 91) -> DataFrame:
    """Merge payments into per-(partner, day) paid revenue in arrival batches.

    Batches are consecutive `batch_days` spans of `updated_at` (arrival time). The state
    keeps the latest arrival merged, and a run takes every payment from there on; those
    of that very moment are taken again and dropped by their ids. So the job can be rerun
    after a stop or when more payments have arrived, and the final table is the same
    whatever the batch size.
    """
    spark = payments.sparkSession
    number, mark = last_batch(spark, state) or (-1, None)
    if mark is not None:
        payments = payments.where(F.col("updated_at") >= F.lit(mark).cast("timestamp_ntz"))
    span = payments.agg(F.min("updated_at").alias("lo"), F.max("updated_at").alias("hi")).first()
    lo = span["lo"]
    while lo is not None and lo <= span["hi"]:
        hi = dt.datetime.combine(lo.date(), dt.time()) + dt.timedelta(days=batch_days)
        part = payments.where((F.col("updated_at") >= F.lit(lo).cast("timestamp_ntz"))
                              & (F.col("updated_at") < F.lit(hi).cast("timestamp_ntz")))
        number += 1
        merge_batch(spark, state, REVENUE_PER_PARTNER_DAY, revenue_units(part, bookings, slots),
                    number, mark=min(hi, span["hi"]))
        lo = hi
    out = read_totals(spark, state, REVENUE_PER_PARTNER_DAY)
    if out is None:
        return spark.createDataFrame([], "partner_id bigint, day date, total_revenue decimal(20,2)")
    return out.select("partner_id", "day", "total_revenue")
