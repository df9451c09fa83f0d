"""The platform's key figures as they stood on every date of a range."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.core import day_of, midnight, pct, ratio, to_date_value
from pulseboard.operators.relational import one_per_id
from pulseboard.plans.common import paid_payments

ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}    # name -> days before the date that still count
RETENTION_DAYS = (1, 7, 30)
LOOK_BACK = 30                                      # the longest of all windows


def _active_changes(seen: DataFrame) -> DataFrame:
    """By how much the number of active members changes on each date, per window.

    A member counts from a visit until the window has passed or the next visit takes over,
    so each visit adds 1 on its date and takes 1 away where its own span ends. Running sums
    of these changes are the distinct counts of all sliding windows, without repeating a
    visit for every date it is active on.
    """
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))

    def change(day, **by):
        return F.struct(day.alias("day"), *[F.lit(by.get(n, 0)).cast("long").alias(n) for n in ACTIVE_WINDOWS])

    changes = [change(F.col("day"), **{n: 1 for n in ACTIVE_WINDOWS})]
    changes += [change(F.least(F.date_add("day", days + 1), F.col("_next")), **{n: -1})
                for n, days in ACTIVE_WINDOWS.items()]
    return (seen.withColumn("_next", following).select(F.explode(F.array(*changes)).alias("c")).select("c.*")
            .groupBy("day").agg(*[F.sum(n).alias(n) for n in ACTIVE_WINDOWS]))


def platform_kpis(visits: DataFrame, payments: DataFrame, members: DataFrame, ad_spend: DataFrame,
                  first: dt.date | str, last: dt.date | str) -> DataFrame:
    """One row per date from `first` to `last`: active members over 1, 7 and 30 days, and
    over 30 days paid revenue, sign-ups and spend per sign-up, and retention of those who
    signed up exactly 1, 7 and 30 days before.

    A window of N days holds the date and the N before it; nothing dated later matters.
    Every fact is reduced to one row per date first, so the sliding windows run over as many
    rows as the range has dates.
    """
    spark = visits.sparkSession
    first, last = to_date_value(first), to_date_value(last)
    start = first - dt.timedelta(days=LOOK_BACK)

    def dated(df: DataFrame) -> DataFrame:
        return df.where((F.col("created_at") >= midnight(start))
                        & (F.col("created_at") < midnight(last + dt.timedelta(days=1))))

    seen = (dated(visits.where(F.col("user_id").isNotNull()))
            .select("user_id", day_of("created_at").alias("day")).distinct())
    joined = one_per_id(dated(members.select("id", "created_at")), "members").select(
        F.col("id").alias("user_id"), day_of("created_at").alias("joined"))
    after = F.datediff("day", "joined")
    daily = [
        _active_changes(seen),
        paid_payments(dated(payments), "amount_due", "created_at").groupBy(day_of("created_at").alias("day"))
        .agg(F.sum("amount_due").alias("revenue")),
        joined.groupBy(F.col("joined").alias("day")).agg(F.count(F.lit(1)).alias("joined")),
        one_per_id(ad_spend.where(F.col("date").between(F.lit(start), F.lit(last))).select("id", "date", "cost"),
                   "ad_spend").groupBy(F.col("date").alias("day")).agg(F.sum("cost").alias("spend")),
        seen.join(joined, "user_id").where(after.isin(*RETENTION_DAYS)).groupBy("day")
        .agg(*[F.count_if(after == k).alias(f"back_{k}") for k in RETENTION_DAYS]),
    ]
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day"))
    by_day = reduce(lambda a, b: a.join(b, "day", "left"), daily, dates)

    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    month = Window.orderBy("day").rowsBetween(-LOOK_BACK, 0)
    new = F.coalesce(F.sum("joined").over(month), F.lit(0))
    retained = [pct(F.coalesce(f"back_{k}", F.lit(0)), F.lag("joined", k).over(Window.orderBy("day")))
                .alias(f"retention_d{k}") for k in RETENTION_DAYS]
    return by_day.select(
        "day", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in ACTIVE_WINDOWS],
        F.coalesce(F.sum("revenue").over(month), F.lit(0)).cast("decimal(20,2)").alias("revenue_30d"),
        new.alias("new_members_30d"), ratio(F.sum("spend").over(month), new).alias("cac_30d"),
        *retained).where(F.col("day") >= F.lit(first))
