"""How likely members are to stay away, learned from how members like them behaved before.

Members are grouped by how long ago they last came and how often they came lately. The
share of each group that then stayed away, on earlier dates whose outcome is known, is the
prediction. There are a few dozen groups whatever the number of members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.core import midnight, to_date_value
from pulseboard.sources.io import materialize

EARLIER_DATES = 3       # past dates to learn from, one horizon apart
LATELY = 90             # days over which visits are counted
PRIOR_WEIGHT = 20       # members' worth of the overall share mixed into each group's share


def _doublings(count: Column) -> Column:
    return F.floor(F.log2(count.cast("double") + 1)).cast("int")


def _profiles(visits: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """Per date and member who came before it: the member's group, and whether no visit
    followed within `horizon` days."""
    def on(date: dt.date) -> Column:
        before = F.col("created_at") < midnight(date)
        lately = before & (F.col("created_at") >= midnight(date - dt.timedelta(days=LATELY)))
        after = ~before & (F.col("created_at") < midnight(date + dt.timedelta(days=horizon)))
        last = F.max(F.when(before, F.col("created_at")))
        return F.struct(F.lit(date).alias("date"), F.datediff(F.lit(date), last).alias("away"),
                        F.count_if(lately).alias("lately"), (F.count_if(after) == 0).alias("churned"))

    # Visits of one member at one moment are one visit, however often they were sent.
    once = visits.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", "created_at").distinct()
    return (once.groupBy("user_id").agg(F.array(*[on(d) for d in dates]).alias("p"))
            .select("user_id", F.explode("p").alias("p")).select("user_id", "p.*").where("away IS NOT NULL")
            .select("date", "user_id", "churned", _doublings(F.col("away")).alias("away"),
                    _doublings(F.col("lately")).alias("lately")))


def member_churn_scores(visits: DataFrame, cutoff: dt.date | str = dt.date(2025, 12, 1),
                        horizon: int = 30) -> DataFrame:
    """Per member who came before `cutoff`: the predicted probability that no visit follows
    within `horizon` days, and whether that came true.

    Only visits before `cutoff` shape the prediction. With nothing to learn from it is 0.5.
    """
    cutoff = to_date_value(cutoff)
    past = [cutoff - dt.timedelta(days=horizon * k) for k in range(1, EARLIER_DATES + 1)]
    known = _profiles(visits.where(F.col("created_at") < midnight(cutoff)), past, horizon)
    groups = materialize(known.groupBy("away", "lately").agg(       # a few dozen rows
        F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("gone")))
    overall = groups.agg(F.coalesce(F.sum("gone") / F.sum("n"), F.lit(0.5)).alias("share"))
    share = overall.first()["share"]
    learned = groups.select("away", "lately", ((F.col("gone") + PRIOR_WEIGHT * F.lit(share))
                                               / (F.col("n") + PRIOR_WEIGHT)).alias("p"))
    return (_profiles(visits, [cutoff], horizon).join(learned, ["away", "lately"], "left")
            .select("user_id", "churned", F.coalesce("p", F.lit(share)).alias("churn_probability")))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """One row: members who stayed away, members who came back, and the share of pairs of
    the two in which the former had the higher probability (ties count half; null without
    pairs). Members are first counted per probability, of which there are a few dozen."""
    per_value = scores.groupBy("churn_probability").agg(
        F.count_if("churned").alias("gone"), F.count_if(~F.col("churned")).alias("back"))
    below = F.coalesce(F.sum("back").over(
        Window.orderBy("churn_probability").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = F.col("gone") * (F.col("below") + F.col("back") / 2)
    pairs = F.sum("gone").cast("double") * F.sum("back")
    return per_value.withColumn("below", below).agg(
        F.sum("gone").alias("churned"), F.sum("back").alias("retained"),
        F.when(pairs > 0, F.sum(won) / pairs).alias("ranked_right"))
