"""Approximate distinct counts for dashboards at large scale.

Counts use HyperLogLog sketches (Apache DataSketches through `hll_sketch_agg`): each
group keeps one fixed-size binary sketch, so the shuffle carries sketches rather than
every distinct key, and sketches merge (`hll_union_agg`) so daily sketches can be rolled
up into any window. With lg_config_k = 14 the relative standard error is about 0.8%,
well inside a 5% error band. Repeated rows do not change a sketch; nulls are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import DEFAULT_AS_OF, day_of, since, to_date_value
from pulseboard.plans.platform import FUNNEL_STEPS

LG_CONFIG_K = 14


def daily_member_sketches(visits: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """One HLL sketch of visiting members per date (a reusable, mergeable rollup)."""
    return (visits.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
                  .groupBy(day_of("created_at").alias("day"))
                  .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))


def approx_daily_active_users(visits: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct visiting members per date, over all history."""
    return daily_member_sketches(visits, lg_k).select(
        "day", F.hll_sketch_estimate("sketch").cast("double").alias("dau_estimate"))


def approx_active_users(visits: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                        lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct visiting members over the last 1, 7 and 30 days.

    Daily sketches of the 30-day window are merged for each window; windows start at a
    midnight, so whole days are exactly the window's rows.
    """
    as_of = to_date_value(as_of)
    daily = daily_member_sketches(visits.where(since("created_at", as_of, 30)), lg_k)

    def window(days: int):
        first = as_of - dt.timedelta(days=days)
        return F.hll_sketch_estimate(F.hll_union_agg(
            F.when(F.col("day") >= F.lit(first), F.col("sketch")))).cast("double")

    return daily.agg(window(1).alias("dau"), window(7).alias("wau"), window(30).alias("mau")) \
        .select(*[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("dau", "wau", "mau")])


def approx_funnel_sessions(site_events: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated all-time funnel counts, one row per step."""
    spark = site_events.sparkSession
    step = F.lit(None).cast("int")
    key = F.lit(None).cast("string")
    for n, event, _label, col in FUNNEL_STEPS:
        hit = F.col("event_name") == event
        step = F.when(hit, F.lit(n)).otherwise(step)
        key = F.when(hit, F.col(col).cast("string")).otherwise(key)
    counted = (site_events.where(F.col("event_name").isin([e for _n, e, _l, _c in FUNNEL_STEPS]))
               .select(step.alias("step"), key.alias("key"))
               .groupBy("step")
               .agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k)).cast("double")
                    .alias("total")))
    spine = spark.createDataFrame([(n, label) for n, _e, label, _c in FUNNEL_STEPS],
                                  "step int, label string")
    return (spine.join(counted, "step", "left")
            .select("step", "label", F.coalesce("total", F.lit(0.0)).alias("total"))
            .orderBy("step"))
