"""Results stay exact when one key holds a large share of the rows: one partner with over
a third of all visits and bookings, and one payment id repeated thousands of times."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from pulseboard.plans import sql
from pulseboard.sources.io import read_table
from pulseboard.sources.schema import APP_TABLES, REPORT_ORDER

JOBS = ["daily_checkins_by_partner", "daily_revenue_by_partner", "dau_by_day",
        "partner_daily_activity", "reservation_status", "occupation_by_hour",
        "revenue_monthly", "platform_overview", "find_duplicate_keys", "partner_scorecard"]


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed-tables"))
    src = data_dir("odd")
    for name in (*REPORT_ORDER, *APP_TABLES):
        df = read_table(spark, src, name)
        if name == "visits":
            # Copies of every visit moved to partner 1 under new ids: partner 1 holds most rows.
            hot = df.withColumn("id", F.col("id") + 10_000_000).withColumn("partner_id", F.lit(1))
            df = df.unionByName(hot).unionByName(
                hot.withColumn("id", F.col("id") + 10_000_000))
        if name == "bookings":
            slot = read_table(spark, src, "partner_slots").where("partner_id = 1") \
                .agg(F.min("id")).collect()[0][0]
            hot = (df.withColumn("id", F.col("id") + 10_000_000)
                     .withColumn("partner_schedule_id", F.lit(slot)))
            df = df.unionByName(hot)
        if name == "payments":
            # One paid payment delivered 5,000 times (exact copies of one id).
            one = df.where("status = 'PAID' AND user_scheduling_id IS NOT NULL").limit(1)
            copies = one.withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_c")
            df = df.unionByName(copies)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def shuffled_joins(spark):
    """Joins of small tables run as those of large ones do."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _largest_task(rows):
    tasks = Counter(r["task"] for r in rows.withColumn("task", F.spark_partition_id()).collect())
    return max(tasks.values())


def test_rows_without_a_key_are_dealt_over_tasks(spark, shuffled_joins):
    from pulseboard.operators.tables import flag_present
    rows = spark.range(8000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).alias("k"))
    parents = spark.range(0, 8000, 20).select(F.col("id").alias("k"))
    found = flag_present(rows, parents, ["k"], "ok")
    assert {r["id"] for r in found.where("ok").collect()} == set(range(0, 8000, 20)) and found.count() == 8000
    assert _largest_task(found) < 2000      # 7,200 rows have no key


def test_payments_without_references_are_checked_by_all_tasks(spark, shuffled_joins):
    from pulseboard.plans.load import validate_batch
    raw = spark.range(8000).selectExpr("id", "'PAID' AS status", "10 AS amount_due")
    parents = {name: spark.range(8000) for name in ("members", "visits", "bookings")}
    labelled = validate_batch(raw, "payments", None, parents).labelled
    assert labelled.where("outcome = 'accepted'").count() == 8000
    assert _largest_task(labelled) < 2000
