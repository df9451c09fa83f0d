"""Active members of any range of dates, from daily bitmaps, against counts of the visits."""

import datetime as dt
import pathlib

import numpy as np
from pyspark.sql import functions as F

from pulseboard.plans import actives
from pulseboard.sources.partitions import partition_folders, read_partitions, replace_partitions

VISITS = "id bigint, user_id bigint, partner_id bigint, created_at timestamp_ntz"


def some_visits(spark, n, seed):
    r = np.random.default_rng(seed)
    rows = [(i, None if i % 17 == 0 else int(r.integers(1, 90_000) if i % 3 else r.integers(1, 9)),
             None if i % 7 == 0 else int(r.integers(1, 5)),
             None if i % 23 == 0 else dt.datetime(2025, 1, 1) + dt.timedelta(hours=int(r.integers(0, 24 * 40)))) for i in range(n)]
    return rows, spark.createDataFrame(rows, VISITS)


def plain_count(rows, ranges):
    found = {}
    for _, user, partner, at in rows:
        for first, last in ranges:
            if user is not None and at is not None and first <= at.date() <= last:
                for key in {partner, None}:
                    found.setdefault((key, first, last), set()).add(user)
    return {k: len(v) for k, v in found.items()}


def test_ranges_match_the_visits_and_late_days_are_replaced_alone(spark, scratch):
    rows, visits = some_visits(spark, 3000, 1)
    d = dt.date(2025, 1, 1)
    ranges = [(d, d), (d, dt.date(2025, 2, 9)), (dt.date(2025, 1, 5), dt.date(2025, 1, 20)), (dt.date(2025, 1, 20), dt.date(2025, 1, 21)),
              (dt.date(2026, 1, 1), dt.date(2026, 2, 1))]
    actives.update_bitmaps(visits, scratch)
    found = actives.count_active(spark, scratch, ranges)
    assert {tuple(r)[:3]: r[3] for r in found.collect()} == plain_count(rows, ranges)

    before = partition_folders(spark, scratch, actives.TABLE)
    late = [(9000, 77, 3, dt.datetime(2025, 1, 20, 5)), (9001, 78, None, dt.datetime(2025, 1, 21, 5))]
    rows = [r for r in rows if r[3] is None or r[3].date() != dt.date(2025, 1, 2)] + late       # one day loses all visits
    days = spark.createDataFrame([(dt.date(2025, 1, n),) for n in (2, 20, 21)], "day date")
    actives.update_bitmaps(spark.createDataFrame(rows, VISITS), scratch, days)
    found = actives.count_active(spark, scratch, ranges)
    assert {tuple(r)[:3]: r[3] for r in found.collect()} == plain_count(rows, ranges)
    after = partition_folders(spark, scratch, actives.TABLE)
    assert {k for k in before if before[k] != after.get(k)} == {"day=2025-01-02", "day=2025-01-20", "day=2025-01-21"}


def test_an_unfinished_update_is_not_read(spark, scratch):
    rows = spark.range(100).withColumn("part", F.col("id") % 4)
    replace_partitions(rows, scratch, "t", "part")
    replace_partitions(rows.where("part = 1").withColumn("id", F.col("id") + 1000), scratch, "t", "part")
    newest = sorted(pathlib.Path(scratch, "t", "replaced").iterdir())[-1]
    found = read_partitions(spark, scratch, "t", "id bigint, part bigint")
    assert {r["id"] for r in found.collect()} == {i + 1000 * (i % 4 == 1) for i in range(100)}
    (newest / "_SUCCESS").rename(newest / "stopped")
    assert {r["id"] for r in read_partitions(spark, scratch, "t", "id bigint, part bigint").collect()} == set(range(100))
    assert read_partitions(spark, scratch, "none", "id bigint, part bigint").count() == 0


def test_month_ranges():
    found = actives.month_ranges(dt.date(2024, 12, 5), dt.date(2025, 2, 1))
    assert len(found) == 6 and (dt.date(2025, 2, 1), dt.date(2025, 2, 28)) in found and (dt.date(2024, 12, 1), dt.date(2025, 1, 31)) in found
