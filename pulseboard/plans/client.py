"""Corporate-client metrics, computed for every client in one job.

A client's collaborators are the distinct members its staff rows link to. A member linked
to two clients counts fully for both, so client totals are not additive. Every client
gets a row (zeros where it has no collaborators), built on the companies table as spine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import (
    DEFAULT_AS_OF, pct, ratio, round_half_even_ratio, since, to_date_value, zero_dec,
)
from pulseboard.plans.common import (
    entity_spine, for_entity, name_order, paid_payments, payments_by_member,
)

# Labels of the engagement split rows: collaborators active in the window, and the rest.
ACTIVE_LABEL = "Ativos (30d)"
INACTIVE_LABEL = "Inativos"


def list_clients(companies: DataFrame, collation: str | None = None) -> DataFrame:
    """Active clients, ordered by name as stored (bytewise, or by `collation`), ties by id."""
    return (companies.where(F.col("active")).select("id", "name")
                     .orderBy(name_order(collation), F.asc("id")))


def collaborators(company_staff: DataFrame, client_id: int | None = None) -> DataFrame:
    """Distinct (client_id, user_id) links; a link sent twice counts once."""
    return (for_entity(company_staff, "client_id", client_id).where(F.col("client_id").isNotNull() & F.col("user_id").isNotNull())
                         .select("client_id", "user_id").distinct())


def recently_active(visits: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Distinct members with any visit in the trailing window."""
    return (visits.where(since("created_at", as_of, days) & F.col("user_id").isNotNull())
                  .select("user_id").distinct())


def _spine(companies: DataFrame, client_id: int | None = None) -> DataFrame:
    return entity_spine(companies, "client_id", client_id, "companies")


def engagement_counts(company_staff: DataFrame, visits: DataFrame, as_of: dt.date,
                      days: int = 30, client_id: int | None = None) -> DataFrame:
    """Per client with collaborators: collaborators, and those active in the window."""
    active = recently_active(visits, as_of, days).withColumn("_active", F.lit(1))
    return (collaborators(company_staff, client_id).join(active, "user_id", "left")
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("total_colaboradores"),
                 F.count("_active").alias("total_ativos_30d")))


def client_engagement(companies: DataFrame, company_staff: DataFrame, visits: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF, days: int = 30,
                      client_id: int | None = None, counts: DataFrame | None = None
                      ) -> DataFrame:
    """Per client: collaborators, those active in the last 30 days and the uptake percent.

    `counts` may carry precomputed `engagement_counts` to share them with other jobs."""
    as_of = to_date_value(as_of)
    if counts is None:
        counts = engagement_counts(company_staff, visits, as_of, days, client_id)
    out = _spine(companies, client_id).join(counts, "client_id", "left").select(
        "client_id",
        F.coalesce("total_colaboradores", F.lit(0)).cast("long").alias("total_colaboradores"),
        F.coalesce("total_ativos_30d", F.lit(0)).cast("long").alias("total_ativos_30d"))
    return out.withColumn("taxa_adesao_pct",
                          pct(F.col("total_ativos_30d"), F.col("total_colaboradores")))


def cost_per_collaborator(companies: DataFrame, company_staff: DataFrame, payments: DataFrame,
                          bookings: DataFrame, members: DataFrame, visits: DataFrame,
                          as_of: dt.date = DEFAULT_AS_OF, days: int = 30,
                          client_id: int | None = None, counts: DataFrame | None = None
                          ) -> DataFrame:
    """Per client: all-time paid revenue of its collaborators over its recently active ones.

    `counts` may carry precomputed `engagement_counts` to share them with other jobs.

    Revenue is summed per member before the member is joined to the clients, so a member
    with many payments is one row in the bridge join and nothing is multiplied.
    """
    as_of = to_date_value(as_of)
    paid = paid_payments(payments, "amount_due", "user_scheduling_id",
                         where=F.col("user_scheduling_id").isNotNull(), along="user_scheduling_id")
    member_ids = members.select(F.col("id").alias("user_id"))
    per_member = (payments_by_member(paid, bookings)
                  .groupBy("user_id").agg(F.sum("amount_due").alias("_rev"))
                  .join(member_ids, "user_id", "left_semi"))
    links = collaborators(company_staff, client_id)
    revenue = (links.join(per_member, "user_id")
                    .groupBy("client_id").agg(F.sum("_rev").alias("_rev")))
    active = counts if counts is not None else engagement_counts(
        company_staff, visits, as_of, days, client_id)
    out = (_spine(companies, client_id).join(revenue, "client_id", "left")
           .join(active.select("client_id", "total_ativos_30d"), "client_id", "left")
           .select("client_id",
                   F.coalesce("_rev", zero_dec(20, 2)).cast("decimal(20,2)")
                    .alias("total_revenue_cliente"),
                   F.coalesce("total_ativos_30d", F.lit(0)).cast("long")
                    .alias("total_colaboradores_ativos")))
    return out.withColumn("custo_por_colaborador_ativo",
                          ratio(F.col("total_revenue_cliente"), F.col("total_colaboradores_ativos")))


def first_and_last_scores(risk_scores: DataFrame, as_of: dt.date, days: int = 35) -> DataFrame:
    """Per member: the earliest and the latest score in the window (ties: smaller id)."""
    recent = risk_scores.where((F.col("calculated_at") >= F.lit(as_of - dt.timedelta(days=days)))
                               & F.col("user_id").isNotNull())
    return recent.groupBy("user_id").agg(
        F.min_by("score", F.struct("calculated_at", "id")).alias("old_score"),
        F.max_by("score", F.struct(F.col("calculated_at"), (-F.col("id")).alias("nid")))
         .alias("new_score"))


def risk_score_variation(companies: DataFrame, company_staff: DataFrame, risk_scores: DataFrame,
                         as_of: dt.date = DEFAULT_AS_OF, days: int = 35,
                         client_id: int | None = None) -> DataFrame:
    """Per client: mean earliest and mean latest score of its collaborators, to 0.1."""
    as_of = to_date_value(as_of)
    per_member = first_and_last_scores(risk_scores, as_of, days)
    means = (collaborators(company_staff, client_id).join(per_member, "user_id")
             .groupBy("client_id")
             .agg(F.sum(F.col("old_score").cast("long")).alias("_old"),
                  F.sum(F.col("new_score").cast("long")).alias("_new"),
                  F.count(F.lit(1)).alias("_n"))
             .select("client_id",
                     round_half_even_ratio(F.col("_old"), F.col("_n"), 1).alias("old_score"),
                     round_half_even_ratio(F.col("_new"), F.col("_n"), 1).alias("new_score")))
    return (_spine(companies, client_id).join(means, "client_id", "left")
            .select("client_id",
                    F.coalesce("old_score", zero_dec(10, 1)).alias("old_score"),
                    F.coalesce("new_score", zero_dec(10, 1)).alias("new_score")))


def risk_score_delta(companies: DataFrame, company_staff: DataFrame, risk_scores: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF, days: int = 35,
                     client_id: int | None = None) -> DataFrame:
    """Per client: new minus old mean score, from the rounded means (lower is better)."""
    v = risk_score_variation(companies, company_staff, risk_scores, as_of, days, client_id)
    return v.withColumn("delta", (F.col("new_score") - F.col("old_score")).cast("decimal(11,1)"))


def engagement_split(companies: DataFrame, company_staff: DataFrame, visits: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF, days: int = 30,
                     client_id: int | None = None) -> DataFrame:
    """Two rows per client with collaborators: active in the window, and the rest."""
    as_of = to_date_value(as_of)
    counts = (engagement_counts(company_staff, visits, as_of, days, client_id)
              .join(_spine(companies), "client_id", "left_semi"))
    return counts.select(
        "client_id",
        F.explode(F.array(
            F.struct(F.lit(ACTIVE_LABEL).alias("status"),
                     F.col("total_ativos_30d").alias("total")),
            F.struct(F.lit(INACTIVE_LABEL).alias("status"),
                     (F.col("total_colaboradores") - F.col("total_ativos_30d")).alias("total")),
        )).alias("_r")).select("client_id", "_r.status", F.col("_r.total").cast("long").alias("total"))
