"""Plan checks: metric jobs stay in the JVM and push their filters to the Parquet scan."""

import pytest

from conftest import data_dir
from pulseboard import jobs
from pulseboard.plans import platform
from pulseboard.sources.io import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")

METRICS = [
    "daily_active_users", "daily_checkins", "daily_checkins_by_partner", "daily_revenue",
    "daily_revenue_by_partner", "daily_reservations", "daily_reservations_by_partner",
    "platform_overview", "new_members_by_day", "active_users", "retention_d1_d7_d30",
    "revenue_by_zip", "conversion_funnel", "ltv_cac", "active_days_histogram",
    "reservation_status", "occupation_by_hour", "partner_overview", "client_engagement",
    "cost_per_collaborator", "risk_score_delta", "engagement_split", "member_activity",
    "activity_calendar", "member_gamification_stats", "revenue_series_arrays",
]

# Jobs whose trailing window must reach the scan as a pushed created_at bound.
WINDOWED = ["daily_active_users", "active_users", "active_days_histogram",
            "member_activity", "client_engagement", "partner_overview"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", METRICS)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", WINDOWED)
def test_window_bound_is_pushed_to_scan(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    text = formatted(spark, df)
    assert "GreaterThanOrEqual(created_at" in text, text


def test_scan_reads_only_needed_columns(spark):
    df = jobs.daily_revenue(spark, data_dir("sf0.001"))
    text = formatted(spark, df)
    assert "ReadSchema: struct<id:bigint,status:string,amount_due:decimal(10,2)," \
           "created_at:timestamp_ntz>" in text, text


def test_bookings_are_counted_by_hashing(spark):
    plan = jobs.reservation_status(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_bucketed_payments_meet_bookings_without_a_shuffle(spark):
    folder = data_dir("sf0.001")
    jobs.clustered_partner_revenue(spark, folder, buckets=5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)      # as with large tables
    try:
        plan = plan_of(platform.partner_revenue_per_day(
            spark.table("clustered.payments"), spark.table("clustered.bookings"), read_table(spark, folder, "partner_slots")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below = plan[plan.index("SortMergeJoin [user_scheduling_id"):]
    below = below[:below.index("partner_slots.parquet")].rsplit("+- Sort", 1)[0]
    assert below.count("Bucketed: true") == 2 and "Exchange" not in below, plan
