"""Table operations of the loaders, as set operations on whole batches.

- `conform`: give a batch the declared columns and types, filling omitted columns with
  their declared defaults (explicit nulls stay null).
- `insert_if_absent`: `INSERT ... ON CONFLICT DO NOTHING` on a key: rows whose key is
  already in the target are rejected, then the first arrival per key wins.
- `assign_ids`: new unique, increasing ids continuing after the target's largest id.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.relational import dense_index, keys_not_null
from pulseboard.sources.schema import NOW, table

ROWS_PER_PARTITION = 1_000_000


def conform(batch: DataFrame, name: str, load_time: dt.datetime | None = None) -> DataFrame:
    """`batch` with exactly the declared columns of table `name`, in order and cast to the
    declared types. A column the batch omits takes its declared default (the load time
    for timestamps defaulting to now), or null; columns the batch has keep their values,
    nulls included."""
    spec = table(name)
    present = set(batch.columns)
    stamp = (F.lit(load_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
             if load_time else F.localtimestamp())
    cols: list[Column] = []
    for f in spec.schema.fields:
        if f.name in present:
            c = F.col(f.name).cast(f.dataType)
        elif f.name in spec.defaults:
            value = spec.defaults[f.name]
            c = (stamp if value == NOW else F.lit(value)).cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return batch.select(*cols)


def flag_present(df: DataFrame, other: DataFrame, keys: Sequence[str], flag: str,
                 order: str = "id") -> DataFrame:
    """`df` with a boolean `flag`: whether its non-null `keys` occur in `other`.

    Rows without a key match nothing. They are dealt out by their `order` column, as equal
    (null) keys would bring all of them to one task."""
    keys = list(keys)
    dealt = f"{flag}_dealt"
    by_key = F.xxhash64(*keys)
    present = (other.select(*keys).where(keys_not_null(keys)).distinct()
               .withColumns({dealt: by_key, flag: F.lit(True)}))
    rows = df.withColumn(dealt, F.when(keys_not_null(keys), by_key).otherwise(F.xxhash64(order)))
    return (rows.join(present, [*keys, dealt], "left").drop(dealt)
                .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def flag_first(df: DataFrame, candidates: Column, keys: Sequence[str], flag: str,
               order: str = "id") -> DataFrame:
    """`df` with `flag`: whether the row has the smallest `order` among candidate rows
    equal in `keys` (non-null keys only). A grouped minimum joined back, so one very
    common key is reduced by partial aggregation."""
    keys = list(keys)
    winners = (df.where(candidates & keys_not_null(keys))
               .groupBy(*keys).agg(F.min(order).alias(order))
               .withColumn(flag, F.lit(True)))
    return (df.join(winners, [*keys, order], "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: str = "id") -> tuple[DataFrame, DataFrame]:
    """Split `batch` into (inserted, rejected) under a unique `keys` constraint.

    Existing rows win: a batch row whose key is in `target` is rejected. Among the rest,
    the row with the smallest `order` per key is inserted. Rows with a null in the key
    never conflict and are inserted. Inserting the result and running again inserts
    nothing more.
    """
    cols = batch.columns
    keys = list(keys)
    flagged = flag_present(batch, target, keys, "_taken", order)
    flagged = flag_first(flagged, ~F.col("_taken"), keys, "_first", order)
    ok = ~keys_not_null(keys) | (~F.col("_taken") & F.col("_first"))
    return flagged.where(ok).select(*cols), flagged.where(~ok).select(*cols)


def index_by_key(df: DataFrame, key: str, index_col: str = "idx",
                 rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Number rows 0..n-1 in ascending order of the unique column `key`."""
    n = df.count()
    return dense_index(df, [key], math.ceil(max(1, n) / rows_per_partition), index_col)


def assign_ids(batch: DataFrame, order: str, target: DataFrame | None = None,
               id_col: str = "id") -> DataFrame:
    """Give each batch row a new id: the target's largest id (0 if none) plus the row's
    1-based position in ascending `order` (a unique column). Ids are unique and increase
    with `order`, like a database sequence."""
    start = 0
    if target is not None:
        start = target.agg(F.max("id")).collect()[0][0] or 0
    return (index_by_key(batch, order, "_idx")
            .withColumn(id_col, F.lit(int(start)).cast("long") + F.col("_idx") + 1)
            .drop("_idx"))
