"""Correcting misspelt status and type codes, which reports would otherwise skip."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import CANCELED, CHECKIN, CONFIRMED, FINISHED, NPS_PARTNER, PAID
from pulseboard.operators.relational import one_per_id

# The codes that reports compare exactly, by table and column.
CODES = {
    "payments": {"status": [PAID]},
    "bookings": {"status": [CONFIRMED, CANCELED, "NO-SHOW"]},
    "visits": {"type": [CHECKIN], "status": [FINISHED]},
    "feedback": {"feedback_type": [NPS_PARTNER]},
    "risk_scores": {"risk_level": ["Baixo", "Médio", "Alto"]},
    "site_events": {"event_name": ["visitou_site", "iniciou_cadastro", "completou_cadastro"]},
    "health_readings": {"health_point": ["Calorias Queimadas"]},
}


def meant_code(column: str, codes: list[str]) -> Column:
    """The code that a value misspells by case or outer white space; null for all others."""
    plain = F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))
    return reduce(lambda found, code: found.when((plain == code.lower()) & (F.col(column) != code), code),
                  codes, F.when(F.lit(False), ""))


def standardise_codes(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(report, corrected tables). The report has a row per misspelt value: table_name,
    column_name, stored_value, code and row_count, for which rows sharing an id count once.
    Values that misspell no code, nulls and all other columns stay as they are."""
    report, corrected = [], {}
    for name, columns in CODES.items():
        rows = tables[name]
        meant = {column: meant_code(column, codes) for column, codes in columns.items()}
        corrected[name] = rows.withColumns({c: F.coalesce(code, F.col(c)) for c, code in meant.items()})
        for column, code in meant.items():
            wrong = one_per_id(rows.select("id", F.col(column).alias("stored_value"), code.alias("code"))
                               .where(F.col("code").isNotNull()), name)
            report.append(wrong.groupBy("stored_value", "code").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "stored_value", "code", "row_count"))
    return reduce(DataFrame.unionByName, report), corrected
