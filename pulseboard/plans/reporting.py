"""Reporting tables and scorecards: all-history series, per-entity scorecards, and the
refresh job that republishes the reporting tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.core import DEFAULT_AS_OF, day_of, to_date_value, zero_dec
from pulseboard.operators.relational import to_series
from pulseboard.plans import client, partner, platform
from pulseboard.plans.common import (
    attributed_paid_payments, bookings_per_partner, checkins, paid_payments,
)
from pulseboard.sources.catalog import show_as_view
from pulseboard.sources.io import latest_version, publish_table, publish_tables, read_published


def dau_by_day(visits: DataFrame) -> DataFrame:
    """Distinct visiting members per date of visit, over all history."""
    return (visits.where(F.col("created_at").isNotNull())
                  .groupBy(day_of("created_at").alias("day"))
                  .agg(F.count_distinct("user_id").alias("dau")))


def checkins_per_day(visits: DataFrame) -> DataFrame:
    """Platform check-ins per date, over all history."""
    return (checkins(visits, "created_at", where=F.col("created_at").isNotNull())
            .groupBy(day_of("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("total_checkins")))


def revenue_monthly(payments: DataFrame) -> DataFrame:
    """Paid revenue per calendar month of payment (the month's first day)."""
    return (paid_payments(payments, "amount_due", "created_at",
                          where=F.col("created_at").isNotNull())
            .groupBy(F.trunc(day_of("created_at"), "month").alias("month"))
            .agg(F.sum("amount_due").alias("total_revenue")))


def refresh_reporting_views(visits: DataFrame, payments: DataFrame, site_events: DataFrame,
                            root: str) -> DataFrame:
    """Publish the four reporting tables as new versions and report rows written.

    The four tables are written concurrently; each becomes visible only when its own
    write has committed, so a failure leaves every earlier version readable. Once all are
    written, the views of the same names in the catalog's `reports` are pointed at them.
    """
    spark = visits.sparkSession
    tables = {
        "dau_by_day": dau_by_day(visits),
        "checkins_per_day": checkins_per_day(visits),
        "revenue_monthly": revenue_monthly(payments),
        "user_funnel": platform.conversion_funnel(site_events),
    }
    paths = publish_tables(tables, root)
    for name, path in paths.items():
        show_as_view(spark, name, f"parquet.`{path}`")
    counts = [(name, spark.read.parquet(paths[name]).count()) for name in tables]
    return spark.createDataFrame(counts, "view string, row_count bigint")


def partner_daily_activity(visits: DataFrame, bookings: DataFrame, payments: DataFrame,
                           slots: DataFrame) -> DataFrame:
    """Check-ins, bookings and paid revenue per (partner, day) over all history.

    The three facts are aggregated separately to (partner, day) and then combined by a
    union and one more aggregation, which is cheaper than two full outer joins.
    """
    c = (checkins(visits, "partner_id", "created_at",
                  where=F.col("partner_id").isNotNull() & F.col("created_at").isNotNull())
         .groupBy("partner_id", day_of("created_at").alias("day"))
         .agg(F.count(F.lit(1)).alias("checkins")))
    r = bookings_per_partner(bookings.where(F.col("created_at").isNotNull()), slots, "reservations",
                             day_of("created_at").alias("day"))
    v = platform.partner_revenue_per_day(payments, bookings, slots) \
        .withColumnRenamed("total_revenue", "revenue")
    z = zero_dec(20, 2)
    parts = (c.select("partner_id", "day", "checkins", F.lit(0).cast("long").alias("reservations"),
                      z.alias("revenue"))
             .unionByName(r.select("partner_id", "day", F.lit(0).cast("long").alias("checkins"),
                                   "reservations", z.alias("revenue")))
             .unionByName(v.select("partner_id", "day", F.lit(0).cast("long").alias("checkins"),
                                   F.lit(0).cast("long").alias("reservations"),
                                   F.col("revenue").cast("decimal(20,2)"))))
    out = (parts.groupBy("partner_id", "day")
           .agg(F.sum("checkins").cast("long").alias("checkins"),
                F.sum("reservations").cast("long").alias("reservations"),
                F.sum("revenue").cast("decimal(20,2)").alias("revenue")))
    return out.where((F.col("checkins") != 0) | (F.col("reservations") != 0)
                     | (F.col("revenue") != 0))


def revenue_series_arrays(payments: DataFrame, bookings: DataFrame, slots: DataFrame,
                          days: int = 30) -> DataFrame:
    """Per partner: its latest daily revenue series as parallel label and value arrays,
    newest first (labels 'YYYY-MM-DD', values as doubles)."""
    series = platform.daily_revenue_by_partner(payments, bookings, slots, days)
    return to_series(series, ["partner_id"],
                     label=F.date_format("day", "yyyy-MM-dd"),
                     value=F.col("total_revenue").cast("double"),
                     order=F.datediff(F.lit(dt.date(9999, 12, 31)), F.col("day")))


def partner_scorecard(partners: DataFrame, visits: DataFrame, payments: DataFrame,
                      bookings: DataFrame, slots: DataFrame, feedback: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One row per partner: totals of its latest revenue and check-in series, its mean
    rating and its recent transfers."""
    as_of = to_date_value(as_of)
    # Payments are attributed to partners once; the revenue series and the recent
    # transfers are both read from the same attributed rows.
    attributed = attributed_paid_payments(payments, bookings, slots)
    rev = (platform.daily_revenue_by_partner(payments, bookings, slots, days,
                                             attributed=attributed)
           .groupBy("partner_id").agg(F.sum("total_revenue").alias("total_revenue")))
    chk = (platform.daily_checkins_by_partner(visits, days)
           .groupBy("partner_id").agg(F.sum("total_checkins").alias("total_checkins")))
    overview = partner.partner_overview(partners, feedback, payments, bookings, slots, as_of, days,
                                        attributed=attributed)
    return (overview.join(rev, "partner_id", "left").join(chk, "partner_id", "left")
            .select("partner_id",
                    F.coalesce("total_revenue", zero_dec(20, 2)).cast("decimal(20,2)")
                     .alias("total_revenue"),
                    F.coalesce("total_checkins", F.lit(0)).cast("long").alias("total_checkins"),
                    "nps_avg", "total_repassado_30d"))


def client_scorecard(companies: DataFrame, company_staff: DataFrame, visits: DataFrame,
                     payments: DataFrame, bookings: DataFrame, members: DataFrame,
                     risk_scores: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per client: engagement, cost per active collaborator and risk-score change."""
    as_of = to_date_value(as_of)
    # The 30-day engagement counts feed both parts; compute them once.
    counts = client.engagement_counts(company_staff, visits, as_of)
    eng = client.client_engagement(companies, company_staff, visits, as_of, counts=counts)
    cost = client.cost_per_collaborator(companies, company_staff, payments, bookings, members,
                                        visits, as_of, counts=counts)
    risk = client.risk_score_delta(companies, company_staff, risk_scores, as_of)
    return (eng.join(cost.select("client_id", "total_revenue_cliente",
                                 "custo_por_colaborador_ativo"), "client_id")
               .join(risk, "client_id")
               .select("client_id", "total_colaboradores", "total_ativos_30d", "taxa_adesao_pct",
                       "total_revenue_cliente", "custo_por_colaborador_ativo", "old_score",
                       "new_score", "delta"))


def replace_dates(rows: DataFrame, root: str, name: str, first: dt.date | str, last: dt.date | str
                  ) -> DataFrame:
    """Publish `rows`, which have a `day`, in place of the dates from `first` to `last` of
    table `name`; its other dates stay. The table has one row per date, so it is small."""
    spark = rows.sparkSession
    if latest_version(spark, root, name):
        in_range = F.col("day").between(F.lit(to_date_value(first)), F.lit(to_date_value(last)))
        rows = rows.unionByName(read_published(spark, root, name).where(~in_range))
    return publish_and_read(rows.coalesce(1), root, name)


def publish_and_read(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish `df` as a new version of table `name` and return the committed table."""
    spark: SparkSession = df.sparkSession
    publish_table(df, root, name)
    return read_published(spark, root, name)


REPORTING_TABLES = ("dau_by_day", "checkins_per_day", "revenue_monthly", "user_funnel")


def register_reporting_views(spark: SparkSession, root: str,
                             names: tuple[str, ...] = REPORTING_TABLES) -> list[str]:
    """Expose the latest committed version of each published reporting table as a temporary
    view of the same name, so BI tools and `spark.sql` can query them. Tables never
    published are skipped; returns the names registered."""
    registered = []
    for name in names:
        try:
            read_published(spark, root, name).createOrReplaceTempView(name)
        except FileNotFoundError:
            continue
        registered.append(name)
    return registered
