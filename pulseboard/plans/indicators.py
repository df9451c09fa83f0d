"""Indicators of every corporate client at the end of each month."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.plans.reporting import client_scorecard
from pulseboard.sources.partitions import read_partitions, replace_partitions

TABLE = "client_indicators"
SCHEMA = "client_id long, indicator string, value decimal(18,2), consolidation_date date"

# Tables that grow, and when their rows came to be. The others are taken as they are.
KNOWN_SINCE = {"visits": "created_at", "payments": "created_at", "company_staff": "created_at",
               "risk_scores": "calculated_at"}


def month_ends(first: str, last: str) -> Iterator[dt.date]:
    """The last day of each month from `first` to `last`, both like "2025-01"."""
    (year, month), end = map(int, first.split("-")), tuple(map(int, last.split("-")))
    while (year, month) <= end:
        yield dt.date(year, month, calendar.monthrange(year, month)[1])
        year, month = year + month // 12, month % 12 + 1


def _ratio(cents: Column, count: Column) -> Column:
    """`cents` / `count` to the nearest whole cent, halves away from zero; 0 for no count.
    Whole numbers keep it exact where a quotient of doubles could fall on the wrong side."""
    twice = F.abs(cents) * 2 + count
    return F.when(count > 0, F.signum(cents).cast("long") * ((twice - F.pmod(twice, count * 2)) / (count * 2)).cast("long")
                  ).otherwise(0).cast("decimal(20,0)") / 100


def indicators_at(tables: Mapping[str, DataFrame], day: dt.date) -> DataFrame:
    """(client_id, indicator, value, consolidation_date): the client scorecards as they were at
    the end of `day`, one row per figure. Rows without a time count as always known."""
    after = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    known = {name: df.where(F.coalesce(F.col(KNOWN_SINCE[name]) < after, F.lit(True))) if name in KNOWN_SINCE else df
             for name, df in tables.items()}
    cards = client_scorecard(**known, as_of=day)
    active = F.col("total_ativos_30d")
    exact = {
        "taxa_adesao_pct": _ratio(active * 10_000, F.col("total_colaboradores")),
        "custo_por_colaborador_ativo": _ratio((F.col("total_revenue_cliente") * 100).cast("long"), active),
    }
    names = [c for c in cards.columns if c != "client_id"]
    figures = F.array(*(F.struct(F.lit(c).alias("indicator"), exact.get(c, F.col(c)).cast("decimal(18,2)").alias("value"))
                        for c in names))
    return cards.select("client_id", F.inline(figures)).withColumn("consolidation_date", F.lit(day))


def consolidate(tables: Mapping[str, DataFrame], root: str, first: str, last: str) -> DataFrame:
    """Write the indicators of the months from `first` to `last` and return them. Each month is
    complete in itself: it replaces only its own rows, and a run that fails keeps the months
    before."""
    spark: SparkSession = next(iter(tables.values())).sparkSession
    for day in month_ends(first, last):
        replace_partitions(indicators_at(tables, day), root, TABLE, "consolidation_date")
    days = list(month_ends(first, last))
    return read_partitions(spark, root, TABLE, SCHEMA).where(F.col("consolidation_date").isin(days)).select(
        "client_id", "consolidation_date", "indicator", "value")
