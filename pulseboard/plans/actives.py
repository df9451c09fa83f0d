"""Exact numbers of active members for any range of dates, from one small table.

The table holds, per day and partner, who came, as bitmaps of member ids: one bitmap for
each 32,768 consecutive ids. Bitmaps of several days are combined by "or", so a member who
comes on many days counts once, and no visit has to be read again. A day that gets late
visits is written anew; all other days stay.

Bitmaps are small where ids are dense, as those given by `operators.tables.assign_ids`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.core import day_of
from pulseboard.sources.partitions import read_partitions, replace_partitions

TABLE = "active_members_by_day"
SCHEMA = "partner_id bigint, whole_platform boolean, bucket bigint, members binary, day date"


def member_bitmaps(visits: DataFrame) -> DataFrame:
    """(partner_id, whole_platform, bucket, members, day): who came to each partner, and to any
    of them or none, on each day. Visits of any type and status count; those without time or
    member do not."""
    seen = visits.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull()).select(
        day_of("created_at").alias("day"), "partner_id", "user_id")
    rows = seen.where(F.col("partner_id").isNotNull()).withColumn("whole_platform", F.lit(False)).unionByName(
        seen.withColumns({"partner_id": F.lit(None).cast("bigint"), "whole_platform": F.lit(True)}))
    return (rows.withColumn("bucket", F.bitmap_bucket_number("user_id"))
            .groupBy("day", "partner_id", "whole_platform", "bucket")
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("members"))
            .select("partner_id", "whole_platform", "bucket", "members", "day"))


def update_bitmaps(visits: DataFrame, root: str, days: DataFrame | None = None) -> None:
    """Write the bitmaps of all visits or, with `days` (one column `day`), those of these days
    only, for which `visits` must hold every visit."""
    if days is not None:
        visits = visits.join(F.broadcast(days.distinct()), day_of("created_at") == F.col("day"), "left_semi")
    replace_partitions(member_bitmaps(visits), root, TABLE, "day", days)


def count_active(spark: SparkSession, root: str, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """(partner_id, first, last, active_members) for each of the `ranges` (first and last date)
    and each partner with an active member in it. Rows without partner_id give the whole
    platform.

    Days between which no range begins or ends are combined first. After that, all that is
    known of a partner's ids lies in one partition, so that overlapping ranges take their
    parts there without another shuffle.
    """
    ranges = sorted(set(ranges))
    starts = sorted({first for first, _ in ranges} | {last + dt.timedelta(days=1) for _, last in ranges})
    parts = spark.createDataFrame([(s, first, last) for first, last in ranges for s in starts if first <= s <= last],
                                  "start date, first date, last date")
    start = F.array_max(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("day")))
    keys = ("partner_id", "whole_platform", "bucket")
    held = read_partitions(spark, root, TABLE, SCHEMA).where(F.col("day").between(starts[0], starts[-1]))
    spans = (held.groupBy(start.alias("start"), *keys).agg(F.bitmap_or_agg("members").alias("members"))
             .repartition(*keys))
    return (spans.join(F.broadcast(parts), "start")
            .groupBy("first", "last", *keys).agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("n"))
            .groupBy("partner_id", "whole_platform", "first", "last").agg(F.sum("n").alias("active_members"))
            .select("partner_id", "first", "last", "active_members"))


def month_ranges(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Every run of one or more whole months from that of `first` to that of `last`."""
    months = [dt.date(m // 12, m % 12 + 1, 1)
              for m in range(12 * first.year + first.month - 1, 12 * last.year + last.month + 1)]
    return [(a, b - dt.timedelta(days=1)) for a in months for b in months if a < b]
