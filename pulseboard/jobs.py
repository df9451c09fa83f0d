"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls. Each reads the tables it needs with their
declared schemas and returns the job's result as a lazy DataFrame; jobs whose purpose is
to publish a table also write it (see `pulseboard.sources.io.publish_table`) before
returning what they wrote. Jobs that take `**params` accept the parameters of the plan they
run: the reporting date `as_of`, the number of `days`, or the id of one partner, client or
member.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.core import to_date_value
from pulseboard.gamification import campaigns
from pulseboard.plans import (
    actives, attendance, churn, client, dashboard, history, indicators, member, operations, partner, platform,
    properties, reporting,
)
from pulseboard.sources.catalog import store_by_booking
from pulseboard.sources.io import output_root, read_table, table_path

log = logging.getLogger("pulseboard")


def _r(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- platform ---------------------------------------------------------------

def daily_active_users(spark: SparkSession, root: str, **params) -> DataFrame:
    """Distinct visiting members per day over the last 30 days, newest first."""
    return platform.daily_active_users(_r(spark, root, "visits"), **params)


def daily_checkins(spark: SparkSession, root: str, **params) -> DataFrame:
    """Platform check-ins per day for the latest 30 days that have any."""
    return platform.daily_checkins(_r(spark, root, "visits"), **params)


def daily_checkins_by_partner(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each partner's check-ins per day over its latest 30 days with check-ins."""
    return platform.daily_checkins_by_partner(_r(spark, root, "visits"), **params)


def daily_revenue(spark: SparkSession, root: str, **params) -> DataFrame:
    """Platform paid revenue per payment day for the latest 30 days with revenue."""
    return platform.daily_revenue(_r(spark, root, "payments"), **params)


def daily_revenue_by_partner(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each partner's paid revenue per day over its latest 30 days with revenue."""
    return platform.daily_revenue_by_partner(
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "partner_slots"), **params)


def daily_reservations(spark: SparkSession, root: str, **params) -> DataFrame:
    """Platform bookings per creation day for the latest 30 days with bookings."""
    return platform.daily_reservations(_r(spark, root, "bookings"), **params)


def daily_reservations_by_partner(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each partner's bookings per creation day over its latest 30 such days."""
    return platform.daily_reservations_by_partner(
        _r(spark, root, "bookings"), _r(spark, root, "partner_slots"), **params)


def platform_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row of platform totals: members, all-time paid revenue, partners."""
    return platform.platform_overview(
        _r(spark, root, "members"), _r(spark, root, "payments"), _r(spark, root, "partners"))


def new_members_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups per calendar day."""
    return platform.new_members(_r(spark, root, "members"), "day")


def new_members_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups per calendar month."""
    return platform.new_members(_r(spark, root, "members"), "month")


def new_members_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups per hour of day over all history."""
    return platform.new_members(_r(spark, root, "members"), "hour")


def active_users(spark: SparkSession, root: str, **params) -> DataFrame:
    """Distinct visiting members over the last 1, 7 and 30 days."""
    return platform.active_users(_r(spark, root, "visits"), **params)


def retention_d1_d7_d30(spark: SparkSession, root: str, **params) -> DataFrame:
    """Day-1, day-7 and day-30 sign-up cohorts and how many of them visited today."""
    return platform.retention(_r(spark, root, "members"), _r(spark, root, "visits"), **params)


def revenue_by_zip(spark: SparkSession, root: str, **params) -> DataFrame:
    """The ten postcodes with the most all-time paid revenue."""
    return platform.revenue_by_zip(
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "members"), **params)


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """All-time sign-up funnel: sessions that visited, started, and members who completed."""
    return platform.conversion_funnel(_r(spark, root, "site_events"))


def ltv_cac(spark: SparkSession, root: str, **params) -> DataFrame:
    """Lifetime revenue per member and recent ad spend per recently signed-up member."""
    return platform.ltv_cac(
        _r(spark, root, "payments"), _r(spark, root, "members"), _r(spark, root, "ad_spend"), **params)


def active_days_histogram(spark: SparkSession, root: str, **params) -> DataFrame:
    """Members by number of distinct check-in days in the last 7 days."""
    return platform.active_days_histogram(_r(spark, root, "visits"), **params)


# --- partner ----------------------------------------------------------------

def list_partners(spark: SparkSession, root: str) -> DataFrame:
    """Active partners by name."""
    return partner.list_partners(_r(spark, root, "partners"))


def reservation_status(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each partner's all-time bookings per status."""
    return partner.reservation_status(_r(spark, root, "bookings"), _r(spark, root, "partner_slots"), **params)


def reservation_status_share(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each booking status's share of its partner's bookings."""
    return partner.reservation_status_share(
        _r(spark, root, "bookings"), _r(spark, root, "partner_slots"), **params)


def occupation_by_hour(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each partner's all-time bookings per class hour."""
    return partner.occupation_by_hour(_r(spark, root, "bookings"), _r(spark, root, "partner_slots"), **params)


def partner_overview(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each partner's mean rating and paid transfers of the last 30 days."""
    return partner.partner_overview(
        _r(spark, root, "partners"), _r(spark, root, "feedback"), _r(spark, root, "payments"),
        _r(spark, root, "bookings"), _r(spark, root, "partner_slots"), **params)


# --- corporate clients ------------------------------------------------------

def list_clients(spark: SparkSession, root: str) -> DataFrame:
    """Active corporate clients by name."""
    return client.list_clients(_r(spark, root, "companies"))


def client_engagement(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each client's collaborators, those active in 30 days, and the uptake percentage."""
    return client.client_engagement(
        _r(spark, root, "companies"), _r(spark, root, "company_staff"), _r(spark, root, "visits"), **params)


def cost_per_collaborator(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each client's collaborators' all-time paid revenue per recently active collaborator."""
    return client.cost_per_collaborator(
        _r(spark, root, "companies"), _r(spark, root, "company_staff"),
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "members"),
        _r(spark, root, "visits"), **params)


def risk_score_variation(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each client's mean earliest and latest risk score over the last 35 days."""
    return client.risk_score_variation(
        _r(spark, root, "companies"), _r(spark, root, "company_staff"),
        _r(spark, root, "risk_scores"), **params)


def risk_score_delta(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each client's change of mean risk score over the last 35 days."""
    return client.risk_score_delta(
        _r(spark, root, "companies"), _r(spark, root, "company_staff"),
        _r(spark, root, "risk_scores"), **params)


def engagement_split(spark: SparkSession, root: str, **params) -> DataFrame:
    """Active and inactive collaborators of each client with any."""
    return client.engagement_split(
        _r(spark, root, "companies"), _r(spark, root, "company_staff"), _r(spark, root, "visits"), **params)


# --- members ----------------------------------------------------------------

def list_members(spark: SparkSession, root: str, **params) -> DataFrame:
    """The first 100 active members by name."""
    return member.list_members(_r(spark, root, "members"), **params)


def member_activity(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each member's check-ins per day over the last 30 days."""
    return member.member_activity(_r(spark, root, "visits"), **params)


def activity_calendar(spark: SparkSession, root: str, **params) -> DataFrame:
    """A zero-filled 30-day check-in calendar for each recently active member."""
    return member.activity_calendar(_r(spark, root, "visits"), **params)


def _progress(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    achievements = _r(spark, root, "achievements")
    return {"stamps": campaigns.stamps(achievements), "ranks": campaigns.ranks(achievements),
            "health": campaigns.measurements(_r(spark, root, "health_readings"))}


def member_gamification_stats(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each member's stamps, rank points, active minutes and calories."""
    return member.member_gamification_stats(
        _r(spark, root, "members"), _r(spark, root, "visits"), **_progress(spark, root), **params)


def member_scorecard(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each member's recent check-ins, weekly mean and gamification totals."""
    return member.member_scorecard(
        _r(spark, root, "members"), _r(spark, root, "visits"), **_progress(spark, root), **params)


def mission_completions(spark: SparkSession, root: str) -> DataFrame:
    """Members who completed each mission, by its name."""
    return campaigns.mission_completions(campaigns.missions(_r(spark, root, "challenges")),
                                         campaigns.completions(_r(spark, root, "achievements")))


def campaign_participation(spark: SparkSession, root: str, **params) -> DataFrame:
    """Participants of each client's campaigns, by their name."""
    return campaigns.campaign_participation(campaigns.client_campaigns(_r(spark, root, "challenges")),
                                            campaigns.participants(_r(spark, root, "achievements")), **params)


def member_churn_scores(spark: SparkSession, root: str, **params) -> DataFrame:
    """How likely each member is to stay away; how well that ranked them is published too."""
    scores = reporting.publish_and_read(churn.member_churn_scores(_r(spark, root, "visits"), **params),
                                        output_root(spark), "member_churn_scores")
    quality = reporting.publish_and_read(churn.ranking_quality(scores), output_root(spark), "churn_ranking_quality")
    log.info("churn ranking: %s", quality.first())
    return scores


# --- reporting tables and scorecards (published) ----------------------------

def dau_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily active members table over all history."""
    return reporting.publish_and_read(
        reporting.dau_by_day(_r(spark, root, "visits")), output_root(spark), "dau_by_day")


def checkins_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily check-ins table over all history."""
    return reporting.publish_and_read(
        reporting.checkins_per_day(_r(spark, root, "visits")), output_root(spark),
        "checkins_per_day")


def revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly paid revenue table."""
    return reporting.publish_and_read(
        reporting.revenue_monthly(_r(spark, root, "payments")), output_root(spark),
        "revenue_monthly")


def refresh_reporting_views(spark: SparkSession, root: str) -> DataFrame:
    """Republish the four reporting tables and report their row counts."""
    return reporting.refresh_reporting_views(
        _r(spark, root, "visits"), _r(spark, root, "payments"), _r(spark, root, "site_events"),
        output_root(spark))


def partner_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Publish check-ins, bookings and paid revenue per partner and day."""
    df = reporting.partner_daily_activity(
        _r(spark, root, "visits"), _r(spark, root, "bookings"), _r(spark, root, "payments"),
        _r(spark, root, "partner_slots"))
    return reporting.publish_and_read(df, output_root(spark), "partner_daily_activity")


def revenue_series_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each partner's latest daily revenue as parallel label and value arrays."""
    return reporting.revenue_series_arrays(
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "partner_slots"))


def partner_scorecard(spark: SparkSession, root: str, **params) -> DataFrame:
    """Publish one scorecard row per partner."""
    df = reporting.partner_scorecard(
        _r(spark, root, "partners"), _r(spark, root, "visits"), _r(spark, root, "payments"),
        _r(spark, root, "bookings"), _r(spark, root, "partner_slots"), _r(spark, root, "feedback"), **params)
    return reporting.publish_and_read(df, output_root(spark), "partner_scorecard")


def client_scorecard(spark: SparkSession, root: str, **params) -> DataFrame:
    """Publish one scorecard row per corporate client."""
    df = reporting.client_scorecard(
        _r(spark, root, "companies"), _r(spark, root, "company_staff"), _r(spark, root, "visits"),
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "members"),
        _r(spark, root, "risk_scores"), **params)
    return reporting.publish_and_read(df, output_root(spark), "client_scorecard")


def consolidate_client_indicators(spark: SparkSession, root: str, first_month: str = "2025-01",
                                  last_month: str = "2025-12") -> DataFrame:
    """Every figure of the client scorecard at the end of each month, kept as a table."""
    names = ("companies", "company_staff", "visits", "payments", "bookings", "members", "risk_scores")
    return indicators.consolidate({n: _r(spark, root, n) for n in names}, output_root(spark), first_month, last_month)


def publish_dashboard(spark: SparkSession, root: str, **params) -> DataFrame:
    """Publish every chart series of the dashboard as one table."""
    names = ("visits", "payments", "bookings", "partner_slots", "members", "site_events", "companies",
             "company_staff", "challenges", "achievements")
    series = dashboard.dashboard_series({n: _r(spark, root, n) for n in names}, **params)
    return reporting.publish_and_read(series, output_root(spark), "dashboard")


def backfill_platform_kpis(spark: SparkSession, root: str, first: dt.date | str = dt.date(2025, 1, 1),
                           last: dt.date | str = dt.date(2025, 12, 31)) -> DataFrame:
    """Write the platform's key figures of every date from `first` to `last`.

    The table keeps its other dates. The rows of this range are returned.
    """
    kpis = history.platform_kpis(_r(spark, root, "visits"), _r(spark, root, "payments"),
                                 _r(spark, root, "members"), _r(spark, root, "ad_spend"), first, last)
    table = reporting.replace_dates(kpis, output_root(spark), "platform_kpis", first, last)
    return table.where(F.col("day").between(F.lit(to_date_value(first)), F.lit(to_date_value(last))))


# --- operational reports ------------------------------------------------------

def partner_monthly_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Each partner's monthly paid revenue split into platform share and transfer."""
    return operations.partner_monthly_settlement(
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "partner_slots"))


def duplicate_member_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Members sharing an e-mail once spaces and case are ignored."""
    return operations.duplicate_member_accounts(_r(spark, root, "members"))


def visit_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Visits per day by how late they reached the tables."""
    return operations.visit_arrival_lateness(_r(spark, root, "visits"))


def simultaneous_visits(spark: SparkSession, root: str) -> DataFrame:
    """Members who were at two partners at once, to look at before partners are paid."""
    return attendance.simultaneous_visits(_r(spark, root, "visits"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sign-up cohorts and their share active in each later month."""
    return operations.cohort_retention(_r(spark, root, "members"), _r(spark, root, "visits"))


def partner_revenue_per_day(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each partner's paid revenue per payment day over all history."""
    return platform.partner_revenue_per_day(
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "partner_slots"), **params)


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Paid payments to check before partners are paid out, with the reason."""
    return operations.reconcile_payments(
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "partner_slots"))


def booking_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Whether the member of each booking really checked in."""
    return attendance.booking_attendance(
        _r(spark, root, "bookings"), _r(spark, root, "partner_slots"), _r(spark, root, "visits"))


def class_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """How full each class was on each date."""
    return attendance.class_occupancy(_r(spark, root, "bookings"), _r(spark, root, "partner_slots"))


def clustered_partner_revenue(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Store payments and bookings bucketed by booking, for all reports that join them, and give
    each partner's paid revenue per day from there."""
    stored = store_by_booking(_r(spark, root, "payments"), _r(spark, root, "bookings"), buckets)
    return platform.partner_revenue_per_day(stored["payments"], stored["bookings"], _r(spark, root, "partner_slots"))


# --- events and ranges of dates ------------------------------------------------

def profile_event_properties(spark: SparkSession, root: str) -> DataFrame:
    """Which JSON properties each type of event carries, and with which types of value."""
    return properties.profile_properties(spark.read.parquet(table_path(root, "events")).select("event_type", "props"))


def active_members_any_range(spark: SparkSession, root: str, first_month: dt.date | str = "2025-01-01",
                             last_month: dt.date | str = "2025-12-01") -> DataFrame:
    """Exact active members of every run of whole months, per partner and for the platform,
    from the table of daily bitmaps, which is written first."""
    out = output_root(spark)
    actives.update_bitmaps(_r(spark, root, "visits"), out)
    ranges = actives.month_ranges(to_date_value(first_month), to_date_value(last_month))
    return actives.count_active(spark, out, ranges).select(
        "partner_id", F.col("first").alias("first_month"), F.trunc("last", "month").alias("last_month"), "active_members")
