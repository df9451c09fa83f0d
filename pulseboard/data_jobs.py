"""Runnable jobs that load, check, maintain and stream the marketplace tables.

Like `pulseboard.jobs`, each takes a SparkSession and the folder holding the raw tables.
Jobs that write do so under the session's output folder (`spark.pulseboard.output.dir`,
else the warehouse), each run in a fresh sub-folder unless it is meant to resume.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard import jobs
from pulseboard.gamification import campaigns as camp
from pulseboard.plans import accounts, approx, codes, lifecycle, quality
from pulseboard.plans.store import load_into_store, read_store_table, store_counts
from pulseboard.sources.io import (
    mark_committed, new_version, output_root, publish_current, publish_table, publish_tables, read_published,
    read_table, table_path,
)
from pulseboard.sources.schema import APP_TABLES, REPORT_ORDER, load_order, table
from pulseboard.streaming import flows

log = logging.getLogger("pulseboard")


def _r(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _reader(spark: SparkSession, root: str):
    return lambda name: read_table(spark, root, name)


def _fresh_dir(spark: SparkSession, kind: str) -> str:
    return f"{output_root(spark)}/{kind}/run-{int(time.time())}-{uuid.uuid4().hex[:8]}"


# --- quality and integrity ---------------------------------------------------

def data_population_check(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every table and two key columns; unreadable tables are recorded."""
    checks = quality.data_population_check(spark, _reader(spark, root))
    verdict = quality.population_verdict(checks)
    publish_table(checks.withColumn("verdict", F.lit(verdict)), output_root(spark), "population_check")
    log.log(logging.INFO if verdict else logging.WARNING, "population check %s",
            "passed" if verdict else "FAILED")
    return checks


def table_inventory_export(spark: SparkSession, root: str) -> DataFrame:
    """Export per table its row count and three sample rows as JSON, credentials masked."""
    inv = quality.table_inventory(spark, _reader(spark, root))
    publish_table(inv.coalesce(1), output_root(spark), "table_inventory", fmt="json")
    return inv.select("table_name", "row_count", "sample")


def find_invalid_values(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each declared not-null column and text limit."""
    return quality.find_invalid_values(_reader(spark, root))


def find_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Values of declared unique keys found in more than one row."""
    return quality.find_duplicate_keys(_reader(spark, root))


def find_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference points at no parent row."""
    return quality.find_orphan_references(_reader(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Publish one violation count per declared rule."""
    audit = quality.integrity_audit(spark, _reader(spark, root))
    publish_table(audit, output_root(spark), "integrity_audit")
    return read_published(spark, output_root(spark), "integrity_audit")


def unattributable_payments(spark: SparkSession, root: str) -> DataFrame:
    """Paid payments that cannot be attributed to a partner, with the reason."""
    return quality.unattributable_payments(
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "partner_slots"))


# --- loading -----------------------------------------------------------------

def declare_tables(spark: SparkSession, root: str) -> DataFrame:
    """Declare the tables in the catalog with the types of their raw files; list the columns."""
    from pulseboard.sources.catalog import declare_tables as declare
    files = {name: spark.read.parquet(table_path(root, name)).schema for name in REPORT_ORDER}
    return declare(spark, f"{output_root(spark)}/declared", files=files)


def _load_one(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load the raw table into a new, empty store; return the accepted rows."""
    store = _fresh_dir(spark, "loads")
    parents = {p: _r(spark, root, p) for p in {r.parent for r in table(name).references}}
    load_into_store(spark, store, name, _r(spark, root, name), "000000000000", parents)
    return read_store_table(spark, store, name)


def load_members(spark: SparkSession, root: str) -> DataFrame:
    """Load the members batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "members")


def load_partners(spark: SparkSession, root: str) -> DataFrame:
    """Load the partners batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "partners")


def load_partner_slots(spark: SparkSession, root: str) -> DataFrame:
    """Load the partner slots batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "partner_slots")


def load_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Load the bookings batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "bookings")


def load_payments(spark: SparkSession, root: str) -> DataFrame:
    """Load the payments batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "payments")


def load_visits(spark: SparkSession, root: str) -> DataFrame:
    """Load the visits batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "visits")


def load_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Load the feedback batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "feedback")


def load_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Load the risk scores batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "risk_scores")


def load_companies(spark: SparkSession, root: str) -> DataFrame:
    """Load the companies batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "companies")


def load_company_staff(spark: SparkSession, root: str) -> DataFrame:
    """Load the company staff batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "company_staff")


def load_site_events(spark: SparkSession, root: str) -> DataFrame:
    """Load the site events batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "site_events")


def load_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    """Load the ad spend batch into a new store; returns the accepted rows."""
    return _load_one(spark, root, "ad_spend")


def load_all(spark: SparkSession, root: str, store: str, batch_id: str | None = None
             ) -> tuple[DataFrame, DataFrame, bool]:
    """Load every raw table into `store`, parents first, checking references against the
    rows accepted into each parent. Rows that the store already holds are skipped, so a
    rerun after a failure loads nothing twice. With a `batch_id` of its own, a batch that has
    finished is not even read again. Returns (counts, population checks, verdict).
    """
    batch_id = batch_id or f"load-{new_version()[2:]}"
    order = load_order()
    for name in order:
        parents = {p: read_store_table(spark, store, p)
                   for p in {r.parent for r in table(name).references}}
        load_into_store(spark, store, name, _r(spark, root, name), batch_id, parents)
    counts = store_counts(spark, store, order)
    checks = quality.data_population_check(
        spark, lambda n: read_store_table(spark, store, n), REPORT_ORDER)
    verdict = quality.population_verdict(checks)
    publish_table(checks.withColumn("verdict", F.lit(verdict)), store, "_population_check")
    log.info("loaded %s; population check %s", store, "passed" if verdict else "FAILED")
    return counts, checks, verdict


def load_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load every table in foreign-key order into a new store; returns load counts."""
    counts, _population, _verdict = load_all(spark, root, _fresh_dir(spark, "loads"))
    return counts


# --- maintenance ---------------------------------------------------------------

def get_or_create_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company ids for the cnpjs of the new batch, creating missing companies."""
    companies = _r(spark, root, "companies")
    mapping, created = lifecycle.get_or_create_companies(companies)
    # The new version of the table holds the companies known before and the created ones.
    known, _batch = lifecycle.known_and_new_companies(companies)
    publish_table(known.unionByName(created), output_root(spark), "companies")
    return mapping


def deactivate_members(spark: SparkSession, root: str) -> DataFrame:
    """Publish members with dormant accounts (never visited) deactivated."""
    out = lifecycle.deactivate_members(_r(spark, root, "members"), _r(spark, root, "visits"))
    publish_table(out, output_root(spark), "members")
    return read_published(spark, output_root(spark), "members")


def sample_members_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 40% of members, seeded."""
    picked = lifecycle.sample_exact(_r(spark, root, "members"), 0.4, seed=7)
    return picked.where(F.col("chosen")).select("id")


def assign_staff_round_robin(spark: SparkSession, root: str) -> DataFrame:
    """Every member assigned to a client in round-robin order."""
    return lifecycle.assign_round_robin(_r(spark, root, "members"), _r(spark, root, "companies"))


def split_payment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each payment split into platform share and partner transfer."""
    return lifecycle.split_revenue(_r(spark, root, "payments"))


def active_collaborators(spark: SparkSession, root: str) -> DataFrame:
    """Member-client links whose member account is active."""
    return lifecycle.active_collaborators(_r(spark, root, "company_staff"), _r(spark, root, "members"))


def band_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every risk score with its band."""
    return lifecycle.band_risk(_r(spark, root, "risk_scores"))


def enrol_in_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign per client and seeded enrolment of its active collaborators."""
    campaigns, participation = camp.enrol_in_campaigns(
        _r(spark, root, "company_staff"), _r(spark, root, "members"))
    return participation.join(
        campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name")),
        "campaign_id")


def merge_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Merge members who signed up twice and move what they did to the account that is kept.

    Writes a whole new set of tables, which `current_tables` finds once all are complete.
    """
    tables = {n: _r(spark, root, n) for n in (*REPORT_ORDER, *APP_TABLES)}
    report, new = accounts.merge_members(tables)
    publish_current({**tables, **new}, output_root(spark))
    return report


def clean_up_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge members who signed up twice, deactivate those who never visited, and publish the
    client scorecards of the result.

    The new tables become current together, with `account_changes` beside them, which lists
    the merged and deactivated accounts.
    """
    tables = {n: _r(spark, root, n) for n in (*REPORT_ORDER, *APP_TABLES)}
    changes, new = accounts.clean_up(tables)
    current = publish_current({**tables, **new, "account_changes": changes}, output_root(spark))
    jobs.client_scorecard(spark, current)
    return accounts.members_after_clean_up(_r(spark, current, "members"), _r(spark, current, "visits"),
                                           spark.read.parquet(table_path(current, "account_changes")))


def standardise_codes(spark: SparkSession, root: str) -> DataFrame:
    """Correct misspelt status and type codes and list what was corrected.

    Writes a whole new set of tables, which `current_tables` finds once all are complete.
    """
    tables = {n: _r(spark, root, n) for n in (*REPORT_ORDER, *APP_TABLES)}
    report, corrected = codes.standardise_codes(tables)
    publish_current({**tables, **corrected}, output_root(spark))
    return report


def delete_members_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete dormant members with every delete action; returns the per-table report."""
    names = ("members", "bookings", "visits", "payments", "feedback", "risk_scores",
             "company_staff", "site_events")
    report, new = lifecycle.delete_members_cascade(*[_r(spark, root, n) for n in names])
    report = report.cache()
    blocked = report.agg(F.sum("blocking")).collect()[0][0]
    if not blocked:
        # All new tables go into one run folder, marked committed only after the last one
        # is written, so readers never see some tables deleted and others not.
        out = _fresh_dir(spark, "after_delete")
        changed = {r["table_name"] for r in report.where("deleted + nulled > 0").collect()}
        publish_tables({name: df for name, df in new.items() if name in changed}, out)
        mark_committed(spark, out)
        log.info("member delete committed to %s", out)
    return report


# --- approximate counts ------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visiting members per day (HLL sketches)."""
    return approx.approx_daily_active_users(_r(spark, root, "visits"))


def approx_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visiting members over the last 1, 7 and 30 days."""
    return approx.approx_active_users(_r(spark, root, "visits"))


def approx_funnel_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Estimated sign-up funnel counts."""
    return approx.approx_funnel_sessions(_r(spark, root, "site_events"))


# --- incremental and streaming -----------------------------------------------

def upsert_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Merge payments in arrival batches into paid revenue per partner and day."""
    return flows.upsert_daily_revenue(
        _r(spark, root, "payments"), _r(spark, root, "bookings"), _r(spark, root, "partner_slots"),
        _fresh_dir(spark, "daily_revenue_state"))


def _source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_visits_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream visits into a store with the load rules."""
    return flows.ingest_stream(
        spark, _source(root, "visits"), "visits", _fresh_dir(spark, "streams"),
        {"members": _r(spark, root, "members"), "partners": _r(spark, root, "partners")})


def stream_site_events_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream site events into a store with the load rules."""
    return flows.ingest_stream(
        spark, _source(root, "site_events"), "site_events", _fresh_dir(spark, "streams"),
        {"members": _r(spark, root, "members")})


def stream_daily_checkins(spark: SparkSession, root: str) -> DataFrame:
    """Running check-ins per partner and day from the visits stream."""
    out = flows.running_total_stream(
        spark, _source(root, "visits"), "visits", _fresh_dir(spark, "streams"),
        flows.CHECKINS_PER_PARTNER_DAY, flows.checkin_units)
    return out.select("partner_id", "day", "total_checkins")


def stream_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct visiting members per day from the visits stream."""
    out = flows.running_total_stream(
        spark, _source(root, "visits"), "visits", _fresh_dir(spark, "streams"),
        flows.ACTIVE_MEMBERS_PER_DAY, flows.active_member_units)
    return out.select("day", "dau")


def stream_site_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Running funnel counts per day from the site events stream."""
    out = flows.running_total_stream(
        spark, _source(root, "site_events"), "site_events", _fresh_dir(spark, "streams"),
        flows.FUNNEL_PER_DAY, flows.funnel_units)
    return flows.funnel_table(out, spark)


def stream_partner_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running paid revenue per partner and day from the payments stream."""
    bookings, slots = _r(spark, root, "bookings"), _r(spark, root, "partner_slots")
    out = flows.running_total_stream(
        spark, _source(root, "payments"), "payments", _fresh_dir(spark, "streams"),
        flows.REVENUE_PER_PARTNER_DAY, lambda b: flows.revenue_units(b, bookings, slots))
    return out.select("partner_id", "day", "total_revenue")
