"""Platform-wide metrics: activity, revenue, sign-ups, retention, funnel and unit economics.

Each function takes the input tables as DataFrames and returns a lazy DataFrame. `as_of`
is the reporting date ("today"); windows start at its midnight minus N days and are open
ended. `days` in the daily series is a count of dates that have data, not a calendar span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import (
    CHECKIN, DEFAULT_AS_OF, PAID, day_of, on_date, ratio, since, to_date_value, zero_dec,
)
from pulseboard.operators.relational import latest_k_per_group, one_per_id, since_latest_dates
from pulseboard.plans.common import (
    bookings_per_partner, checkins, for_entity, paid_payments, payments_by_member,
)

# Sign-up funnel steps: (step, event name, label shown, counted key).
FUNNEL_STEPS = (
    (1, "visitou_site", "Visitou o Site", "session_id"),
    (2, "iniciou_cadastro", "Iniciou Cadastro", "session_id"),
    (3, "completou_cadastro", "Completou Cadastro", "user_id"),
)


def daily_active_users(visits: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30
                       ) -> DataFrame:
    """Distinct visiting members per date of visits in the trailing window, newest first."""
    as_of = to_date_value(as_of)
    return (visits.where(since("created_at", as_of, days))
                  .groupBy(day_of("created_at").alias("day"))
                  .agg(F.count_distinct("user_id").alias("dau"))
                  .orderBy(F.desc("day")))


def daily_checkins(visits: DataFrame, days: int = 30) -> DataFrame:
    """Platform check-ins per date, for the latest `days` dates that have check-ins."""
    found = since_latest_dates(visits.where((F.col("type") == CHECKIN) & F.col("created_at").isNotNull()),
                               "created_at", days)
    per_day = (checkins(found, "created_at")
               .groupBy(day_of("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("total_checkins")))
    return per_day.orderBy(F.desc("day")).limit(days)


def daily_checkins_by_partner(visits: DataFrame, days: int = 30, partner_id: int | None = None
                              ) -> DataFrame:
    """Per partner, check-ins per date over the partner's latest `days` dates with data.

    With `partner_id`, only that partner's rows are read (the filter reaches the scan).
    """
    per_day = (checkins(for_entity(visits, "partner_id", partner_id), "partner_id", "created_at",
                        where=F.col("partner_id").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("partner_id", day_of("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("total_checkins")))
    return latest_k_per_group(per_day, ["partner_id"], F.desc("day"), days)


def daily_revenue(payments: DataFrame, days: int = 30) -> DataFrame:
    """Platform paid revenue per payment date for the latest `days` dates with revenue.

    No attribution join is made, so payments without a booking count here too.
    """
    found = since_latest_dates(payments.where((F.col("status") == PAID) & F.col("created_at").isNotNull()),
                               "created_at", days)
    per_day = (paid_payments(found, "amount_due", "created_at")
               .groupBy(day_of("created_at").alias("day"))
               .agg(F.sum("amount_due").alias("total_revenue")))
    return per_day.orderBy(F.desc("day")).limit(days)


def partner_revenue_per_day(payments: DataFrame, bookings: DataFrame, slots: DataFrame,
                            partner_id: int | None = None, attributed: DataFrame | None = None
                            ) -> DataFrame:
    """Paid revenue per (partner, payment date) over all history.

    `attributed` may carry already attributed paid payments to share with other jobs.
    """
    day = day_of("created_at").alias("day")
    if attributed is not None:
        return (attributed.where(F.col("created_at").isNotNull())
                .groupBy("partner_id", day).agg(F.sum("amount_due").alias("total_revenue")))
    # Summed per slot first, so that few rows meet the slots and no partner's payments meet in one task.
    paid = paid_payments(payments, "amount_due", "created_at", "user_scheduling_id",
                         where=F.col("created_at").isNotNull() & F.col("user_scheduling_id").isNotNull(),
                         along="user_scheduling_id")
    booked = (bookings.where(F.col("partner_schedule_id").isNotNull())
              .select(F.col("id").alias("user_scheduling_id"), "partner_schedule_id").distinct())
    per_slot = (paid.join(booked, "user_scheduling_id").groupBy("partner_schedule_id", day)
                .agg(F.sum("amount_due").alias("_sum")))
    partner_of = for_entity(slots, "partner_id", partner_id).select(
        F.col("id").alias("partner_schedule_id"), "partner_id")
    return (per_slot.join(partner_of, "partner_schedule_id").groupBy("partner_id", "day")
            .agg(F.sum("_sum").cast("decimal(20,2)").alias("total_revenue")))


def daily_revenue_by_partner(payments: DataFrame, bookings: DataFrame, slots: DataFrame,
                             days: int = 30, partner_id: int | None = None,
                             attributed: DataFrame | None = None) -> DataFrame:
    """Per partner, paid revenue per date over the partner's latest `days` dates with revenue.

    With `partner_id`, only that partner's slots are joined.
    """
    per_day = partner_revenue_per_day(payments, bookings, slots, partner_id, attributed)
    return latest_k_per_group(per_day,
                              ["partner_id"], F.desc("day"), days)


def daily_reservations(bookings: DataFrame, days: int = 30) -> DataFrame:
    """Platform bookings per creation date for the latest `days` dates with bookings."""
    found = since_latest_dates(bookings.where(F.col("created_at").isNotNull()), "created_at", days)
    per_day = (one_per_id(found.select("id", "created_at"), "bookings")
               .groupBy(day_of("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("total_reservations")))
    return per_day.orderBy(F.desc("day")).limit(days)


def daily_reservations_by_partner(bookings: DataFrame, slots: DataFrame, days: int = 30,
                                  partner_id: int | None = None) -> DataFrame:
    """Per partner, bookings per creation date over its latest `days` dates with bookings."""
    per_day = bookings_per_partner(
        bookings.where(F.col("created_at").isNotNull()), for_entity(slots, "partner_id", partner_id),
        "total_reservations", day_of("created_at").alias("day"))
    return latest_k_per_group(per_day, ["partner_id"], F.desc("day"), days)


def combine_scalars(*rows: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each aggregate contributes its own columns (nulls for the others); the union of these
    rows is reduced by one global aggregation.
    """
    columns = [(f.name, f.dataType) for r in rows for f in r.schema.fields]
    parts = None
    for r in rows:
        own = set(r.columns)
        part = r.select(*[F.col(n) if n in own else F.lit(None).cast(t).alias(n)
                          for n, t in columns])
        parts = part if parts is None else parts.unionByName(part)
    return parts.agg(*[F.max(n).alias(n) for n, _t in columns])


def platform_overview(members: DataFrame, payments: DataFrame, partners: DataFrame
                      ) -> DataFrame:
    """One row: members, all-time paid revenue (0.00 when none) and partners."""
    users = one_per_id(members.select("id"), "members").agg(F.count("id").alias("total_users"))
    revenue = paid_payments(payments, "amount_due").agg(F.sum("amount_due").alias("total_revenue"))
    n_partners = one_per_id(partners.select("id"), "partners").agg(
        F.count("id").alias("total_partners"))
    row = combine_scalars(users, revenue, n_partners)
    return row.select("total_users",
                      F.coalesce("total_revenue", zero_dec(20, 2)).alias("total_revenue"),
                      "total_partners")


def new_members(members: DataFrame, group_by: str = "day") -> DataFrame:
    """Sign-ups grouped by calendar `day`, `month` (its first day) or `hour` of day."""
    grain = {
        "day": day_of("created_at"),
        "month": F.trunc(day_of("created_at"), "month"),
        "hour": F.hour("created_at"),
    }
    if group_by not in grain:
        raise ValueError(f"group_by must be one of {sorted(grain)}, not {group_by!r}")
    return (one_per_id(members.select("id", "created_at"), "members")
            .where(F.col("created_at").isNotNull())
            .groupBy(grain[group_by].alias("time_group"))
            .agg(F.count(F.lit(1)).alias("new_users"))
            .orderBy("time_group"))


def active_users(visits: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row of distinct visiting members over the last 1, 7 and 30 days.

    Each member is reduced to their latest visit first, so the three windows cost one
    aggregation instead of three distinct counts.
    """
    as_of = to_date_value(as_of)
    last = (visits.where(since("created_at", as_of, 30) & F.col("user_id").isNotNull())
                  .groupBy("user_id").agg(F.max("created_at").alias("last_visit")))
    return last.agg(
        F.count_if(since("last_visit", as_of, 1)).alias("dau"),
        F.count_if(since("last_visit", as_of, 7)).alias("wau"),
        F.count(F.lit(1)).alias("mau"),
    )


def retention(members: DataFrame, visits: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
              horizons: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each horizon k: members who signed up exactly k days before `as_of`, and how
    many of them visited on `as_of`. Always one row per horizon."""
    as_of = to_date_value(as_of)
    spark = members.sparkSession
    spine = spark.createDataFrame([(int(k),) for k in horizons], "horizon int")
    cohort_days = [as_of - dt.timedelta(days=k) for k in horizons]
    in_cohort = F.lit(False)
    for d in cohort_days:
        in_cohort = in_cohort | on_date("created_at", d)
    cohort = (one_per_id(members.select("id", "created_at"), "members").where(in_cohort)
              .select(F.col("id").alias("user_id"),
                      F.datediff(F.lit(as_of), day_of("created_at")).cast("int").alias("horizon")))
    today = (visits.where(on_date("created_at", as_of) & F.col("user_id").isNotNull())
                   .select("user_id").distinct().withColumn("_seen", F.lit(1)))
    counts = (cohort.join(today, "user_id", "left")
                    .groupBy("horizon")
                    .agg(F.count(F.lit(1)).alias("total"), F.count("_seen").alias("retained")))
    return (spine.join(counts, "horizon", "left")
                 .select("horizon",
                         F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                         F.coalesce("retained", F.lit(0)).cast("long").alias("retained"))
                 .withColumn("pct", F.coalesce(
                     F.when(F.col("total") != 0,
                            F.col("retained").cast("double") / F.col("total").cast("double")
                            * F.lit(100.0)), F.lit(0.0)))
                 .orderBy("horizon"))


def revenue_by_zip(payments: DataFrame, bookings: DataFrame, members: DataFrame,
                   top: int = 10) -> DataFrame:
    """Top postcodes by all-time paid revenue of the member who made the booking.

    Revenue is summed per member before the postcode join, so the join carries one row
    per paying member rather than one per payment.
    """
    paid = paid_payments(payments, "amount_due", "user_scheduling_id",
                         where=F.col("user_scheduling_id").isNotNull())
    zips = members.where(F.col("zip_code").isNotNull()).select(
        F.col("id").alias("user_id"), "zip_code")
    per_member = (payments_by_member(paid, bookings)
                  .groupBy("user_id").agg(F.sum("amount_due").alias("amount_due")))
    return (per_member.join(zips, "user_id")
            .groupBy("zip_code")
            .agg(F.sum("amount_due").cast("decimal(20,2)").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), F.asc("zip_code"))
            .limit(top))


def conversion_funnel(site_events: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Three independent all-time funnel counts: sessions that visited, sessions that
    started sign-up, and members who completed it. Always one row per step."""
    spark = site_events.sparkSession
    key = F.lit(None).cast("string")
    step = F.lit(None).cast("int")
    for n, event, _label, col in steps:
        hit = F.col("event_name") == event
        step = F.when(hit, F.lit(n)).otherwise(step)
        key = F.when(hit, F.col(col).cast("string")).otherwise(key)
    names = [event for _n, event, _l, _c in steps]
    counted = (site_events.where(F.col("event_name").isin(names))
               .select(step.alias("step"), key.alias("key"))
               .where(F.col("key").isNotNull())
               .groupBy("step").agg(F.count_distinct("key").alias("total")))
    spine = spark.createDataFrame([(n, label) for n, _e, label, _c in steps],
                                  "step int, label string")
    return (spine.join(counted, "step", "left")
                 .select("step", "label", F.coalesce("total", F.lit(0)).cast("long").alias("total"))
                 .orderBy("step"))


def ltv_cac(payments: DataFrame, members: DataFrame, ad_spend: DataFrame,
            as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Lifetime paid revenue per member, and recent ad spend per member signed up recently."""
    as_of = to_date_value(as_of)
    revenue = paid_payments(payments, "amount_due").agg(F.sum("amount_due").alias("_rev"))
    users = one_per_id(members.select("id", "created_at"), "members").agg(
        F.count("id").alias("_users"),
        F.count_if(since("created_at", as_of, days)).alias("_new"))
    spend = (one_per_id(ad_spend.select("id", "cost", "date"), "ad_spend")
             .where(F.col("date") >= F.lit(as_of - dt.timedelta(days=days)))
             .agg(F.sum("cost").alias("_spend")))
    return (combine_scalars(revenue, users, spend)
            .select(ratio(F.col("_rev"), F.col("_users")).alias("ltv"),
                    ratio(F.col("_spend"), F.col("_new")).alias("cac_30d")))


def active_days_histogram(visits: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 7
                          ) -> DataFrame:
    """How many members checked in on 1, 2, ... distinct dates in the trailing window."""
    as_of = to_date_value(as_of)
    per_user = (visits.where((F.col("type") == CHECKIN) & since("created_at", as_of, days)
                             & F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count_distinct(day_of("created_at")).alias("active_days_last_7d")))
    return (per_user.groupBy("active_days_last_7d")
                    .agg(F.count(F.lit(1)).alias("total_users"))
                    .orderBy(F.desc("active_days_last_7d")))
