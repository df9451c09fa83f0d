"""End-user (member) metrics, computed for every member in one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import (
    CHECKIN, DEFAULT_AS_OF, FINISHED, day_of, round_half_even_ratio, since, to_date_value,
)
from pulseboard.operators.relational import one_per_id
from pulseboard.plans.common import checkins, entity_spine, for_entity, name_order

# Name of the health measurement holding calories burned.
CALORIES = "Calorias Queimadas"
# Weeks in the 30-day window, as the member dashboard divides by it.
WEEKS_PER_MONTH = 4.28


def list_members(members: DataFrame, top: int = 100, collation: str | None = None
                 ) -> DataFrame:
    """The first `top` active members by name as stored (bytewise, or by `collation`, such
    as 'UNICODE_CI'), ties by id."""
    return (members.where(F.col("active")).select("id", "name")
                   .orderBy(name_order(collation), F.asc("id")).limit(top))


def member_activity(visits: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30,
                    user_id: int | None = None) -> DataFrame:
    """Per member, check-ins per date in the trailing window; dates without any have no row."""
    as_of = to_date_value(as_of)
    return (checkins(for_entity(visits, "user_id", user_id), "user_id", "created_at",
                     where=since("created_at", as_of, days) & F.col("user_id").isNotNull())
            .groupBy("user_id", day_of("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("checkins")))


def activity_calendar(visits: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30,
                      user_id: int | None = None) -> DataFrame:
    """Per member with check-ins in the trailing window: one row for each of the `days`
    dates ending at `as_of`, with the day's check-ins and 0 for dates without any.

    Each member's day counts (a few dozen dates at most: the window plus any later-dated
    rows) are gathered into a map, and the calendar is generated from it with `sequence`
    and `explode` after the last shuffle, so the 30 rows per member are never shuffled or
    joined.
    """
    as_of = to_date_value(as_of)
    first = as_of - dt.timedelta(days=days - 1)
    per_member = (member_activity(visits, as_of, days, user_id)
                  .groupBy("user_id")
                  .agg(F.map_from_entries(F.collect_list(F.struct("day", "checkins")))
                       .alias("_by_day")))
    calendar = per_member.select(
        "user_id", "_by_day", F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("day"))
    return calendar.select(
        "user_id", "day",
        F.coalesce(F.try_element_at("_by_day", F.col("day")), F.lit(0)).cast("long").alias("checkins"))


def active_minutes(visits: DataFrame, as_of: dt.date, days: int = 30,
                   user_id: int | None = None) -> DataFrame:
    """Per member: minutes from check-in to finish over finished check-ins in the window,
    summed exactly (microseconds) and rounded half-even to whole minutes."""
    done = (for_entity(visits, "user_id", user_id).where((F.col("type") == CHECKIN) & (F.col("status") == FINISHED)
                         & since("created_at", as_of, days) & F.col("finished_at").isNotNull()
                         & F.col("user_id").isNotNull())
            .select("id", "user_id", "created_at", "finished_at"))
    return (one_per_id(done, "visits")
            .groupBy("user_id")
            .agg(F.sum(F.timestamp_diff("MICROSECOND", "created_at", "finished_at")).alias("_us"))
            .select("user_id",
                    _round_half_even_div(F.col("_us"), 60_000_000).alias("total_minutos_ativos_30d")))


def _round_half_even_div(numerator, denominator: int):
    """Whole-number numerator / denominator rounded half-to-even, for any sign."""
    return round_half_even_ratio(numerator, F.lit(denominator), 0, precision=20).cast("long")


def member_gamification_stats(members: DataFrame, visits: DataFrame,
                              stamps: DataFrame | None = None, ranks: DataFrame | None = None,
                              health: DataFrame | None = None,
                              as_of: dt.date = DEFAULT_AS_OF, days: int = 30,
                              user_id: int | None = None) -> DataFrame:
    """Per member: stamps earned, rank points, active minutes and calories in the window.

    `stamps` has (user_id) rows, one per earned stamp; `ranks` has (user_id, points) for
    the member's current rank; `health` has (user_id, name, value, recorded_at)
    measurements. Each fact is aggregated per member before it is joined to the member
    spine, so no fact multiplies another. Missing inputs count as zero.
    """
    as_of = to_date_value(as_of)
    spine = entity_spine(members, "user_id", user_id, "members")
    out = spine
    if stamps is not None:
        out = out.join(stamps.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_conquistas")),
                       "user_id", "left")
    else:
        out = out.withColumn("total_conquistas", F.lit(None).cast("long"))
    if ranks is not None:
        out = out.join(ranks.select("user_id", F.col("points").cast("long").alias("total_pontos")),
                       "user_id", "left")
    else:
        out = out.withColumn("total_pontos", F.lit(None).cast("long"))
    out = out.join(active_minutes(visits, as_of, days, user_id), "user_id", "left")
    if health is not None:
        cal = (health.where((F.col("name") == CALORIES) & since("recorded_at", as_of, days))
               .groupBy("user_id").agg(F.sum("value").alias("_cal")))
        out = out.join(cal, "user_id", "left").withColumn(
            "total_calorias_30d", F.bround(F.col("_cal"), 0).cast("long")).drop("_cal")
    else:
        out = out.withColumn("total_calorias_30d", F.lit(None).cast("long"))
    return out.select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("total_conquistas", "total_pontos", "total_minutos_ativos_30d",
                    "total_calorias_30d")])


def member_scorecard(members: DataFrame, visits: DataFrame, stamps: DataFrame | None = None,
                     ranks: DataFrame | None = None, health: DataFrame | None = None,
                     as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One row per member: check-ins in the window, their weekly mean (total / 4.28) and
    the gamification totals. Members without activity get zeros."""
    as_of = to_date_value(as_of)
    totals = (member_activity(visits, as_of, days).groupBy("user_id")
              .agg(F.sum("checkins").alias("total_checkins_30d")))
    stats = member_gamification_stats(members, visits, stamps, ranks, health, as_of, days)
    return (stats.join(totals, "user_id", "left")
            .withColumn("total_checkins_30d",
                        F.coalesce("total_checkins_30d", F.lit(0)).cast("long"))
            .withColumn("weekly_mean_checkins",
                        F.col("total_checkins_30d").cast("double") / F.lit(WEEKS_PER_MONTH))
            .select("user_id", "total_checkins_30d", "weekly_mean_checkins",
                    "total_conquistas", "total_pontos", "total_minutos_ativos_30d",
                    "total_calorias_30d"))
