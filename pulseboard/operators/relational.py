"""Reusable relational operators built from DataFrame primitives.

All of them are lazy transformations. None collects rows to the driver; where a small
side table is needed (partition offsets), its size is bounded by a parameter, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.sources.io import materialize
from pulseboard.sources.schema import table as table_spec


def one_per_id(df: DataFrame, table: str | None = None, key: str = "id") -> DataFrame:
    """Keep one row per id.

    Tables whose ids may repeat hold exact copies under a repeated id, so keeping any one
    of them is exact. Spark de-duplicates within each task before the shuffle on the id,
    so even an id delivered millions of times sends at most one row per task. Tables
    whose ids are declared unique pass through without a shuffle.
    """
    if table is not None and not table_spec(table).repeats_ids:
        return df
    return df.dropDuplicates([key])


def latest_k_per_group(df: DataFrame, group: Sequence[str], order: Column, k: int) -> DataFrame:
    """Keep the first `k` rows of each group by `order` (e.g. a group's latest k dates).

    Spark plans `row_number() <= k` as a window group limit, which trims each group
    before the window's shuffle. Apply it to already aggregated rows so that a group is
    bounded (dates per partner), never to raw facts.
    """
    w = Window.partitionBy(*group).orderBy(order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") <= k)
              .drop("_rank"))


def share_of_total(df: DataFrame, value: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """Each row's share of its group's total of `value`, as a double (0 for a zero total).

    The group totals are computed by an aggregate and joined back, so a large group is
    summed with partial aggregation instead of being gathered into one window task.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    share = F.coalesce(
        F.when(F.col("_total") != 0, F.col(value).cast("double") / F.col("_total").cast("double")),
        F.lit(0.0))
    return df.join(totals, list(by), "left").withColumn(name, share).drop("_total")


def to_series(df: DataFrame, by: Sequence[str], label: Column, value: Column,
              order: Column) -> DataFrame:
    """Pack each group's rows into parallel `labels` and `values` arrays sorted by `order`.

    Use on bounded groups only (for instance a partner's latest 30 dates); the arrays of
    one group are built in one task.
    """
    packed = df.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(order.alias("o"), label.alias("l"),
                                             value.alias("v")))).alias("_items"))
    return packed.select(
        *by,
        F.transform("_items", lambda x: x["l"]).alias("labels"),
        F.transform("_items", lambda x: x["v"]).alias("values"),
    )


def keys_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def since_latest_dates(rows: DataFrame, ts: str, days: int) -> DataFrame:
    """The rows from the first of the latest `days` dates on which there are any.

    Finding the dates needs no de-duplication, as copies share theirs, and the bound then
    reaches the scan: the work that follows reads recent rows only.
    """
    dates = rows.select(F.to_date(ts).alias("day")).distinct().orderBy(F.desc("day")).limit(days)
    first = dates.agg(F.min("day")).first()[0]
    return rows.where(F.col(ts) >= F.lit(first).cast("timestamp_ntz")) if first else rows


def dense_index(df: DataFrame, order_cols: Sequence[str], partitions: int,
                index_col: str = "idx") -> DataFrame:
    """Number rows 0..n-1 in the order of `order_cols` (a unique key), without a
    single-task sort.

    Rows are range-partitioned on the order (Spark samples the keys, so partitions are
    balanced whatever the key distribution), sorted within each partition and numbered
    by position there; each partition's offset is the running total of the sizes of the
    partitions before it, computed over the small table of partition sizes (one row per
    partition, so its broadcast is bounded by `partitions`). The numbered rows are
    materialized once, so every later use sees the same numbers.
    """
    ranged = (df.repartitionByRange(max(1, partitions), *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_part", F.spark_partition_id().cast("long")))
    # Within a sorted partition, the generated id is (partition << 33) + row position.
    numbered = materialize(ranged.withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part"), 33)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                    .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("long"))
                    .drop("_part", "_local", "_offset"))
