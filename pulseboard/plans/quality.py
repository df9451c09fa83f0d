"""Data quality, profiling and integrity jobs over the marketplace tables.

The declared rules come from the schema registry (`pulseboard.sources.schema`): not-null
columns, text limits, unique keys and references. Each job is a set-based scan: one
conditional aggregation per table for value rules, one grouping-sets count per table for
all its unique keys, and a value-level anti join per reference. Tables are listed in the registry's report order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.operators.relational import keys_not_null, one_per_id
from pulseboard.sources.schema import REPORT_ORDER, table

# Columns holding credentials; they are masked in anything exported.
CREDENTIAL_COLUMNS = frozenset({"password"})
MASK = "***"

# Column checks of the population job: (table, column) that must have a non-null value.
POPULATED_COLUMNS = (("visits", "finished_at"), ("payments", "transferred_value"))

Reader = Callable[[str], DataFrame]


def _error_text(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__


def data_population_check(spark: SparkSession, read: Reader,
                          tables: Sequence[str] = REPORT_ORDER,
                          columns: Sequence[tuple[str, str]] = POPULATED_COLUMNS) -> DataFrame:
    """One row per check: row count per table and non-null count per key column.

    All readable tables are counted in one Spark job (a union of per-table aggregates).
    If that job fails, each table is counted on its own so that one unreadable table is
    recorded with its error while the others still report.
    """
    schema = "table_name string, column_name string, count bigint, ok boolean, error string"
    wanted = {t: [c for tt, c in columns if tt == t] for t in tables}
    frames: dict[str, DataFrame] = {}
    errors: dict[str, str] = {}
    for t in tables:
        try:
            df = read(t)
            aggs = [F.count(F.lit(1)).alias("_rows")] + [
                F.count(F.col(c)).alias(f"_c_{c}") for c in wanted[t]]
            frames[t] = df.agg(*aggs)
        except Exception as exc:  # an unreadable table is a finding, not a stop
            errors[t] = _error_text(exc)

    def rows_of(t: str, agg_row) -> list[tuple]:
        out = [(t, None, int(agg_row["_rows"]), int(agg_row["_rows"]) > 0, None)]
        for c in wanted[t]:
            n = int(agg_row[f"_c_{c}"])
            out.append((t, c, n, n > 0, None))
        return out

    results: dict[str, list[tuple]] = {}
    try:
        if frames:
            union = None
            for t, f in frames.items():
                packed = f.select(F.lit(t).alias("_t"), F.to_json(F.struct("*")).alias("_j"))
                union = packed if union is None else union.unionByName(packed)
            for r in union.collect():  # one small row per table
                results[r["_t"]] = rows_of(r["_t"], json.loads(r["_j"]))
    except Exception:
        for t, f in frames.items():
            try:
                results[t] = rows_of(t, f.collect()[0])
            except Exception as exc:
                errors[t] = _error_text(exc)
    rows: list[tuple] = []
    for t in tables:
        if t in errors:
            rows.append((t, None, None, False, errors[t]))
            rows.extend((t, c, None, False, errors[t]) for c in wanted[t])
        else:
            rows.extend(results[t])
    return spark.createDataFrame(rows, schema)


def population_verdict(checks: DataFrame) -> bool:
    """True only if every check passed."""
    row = checks.agg(F.bool_and(F.coalesce("ok", F.lit(False))).alias("v")).collect()[0]
    return bool(row["v"]) if row["v"] is not None else False


def _json_ready(df: DataFrame, name: str) -> DataFrame:
    """Columns as JSON-ready values: decimals and timestamps as text, credentials masked."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in CREDENTIAL_COLUMNS:
            c = F.when(c.isNotNull(), F.lit(MASK))
        elif isinstance(f.dataType, (T.DecimalType, T.TimestampType, T.TimestampNTZType,
                                     T.DateType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _smallest_ids(df: DataFrame, k: int, total: int) -> list:
    """The k smallest distinct ids.

    First one top-n pass (`orderBy(id).limit(4k)` keeps 4k rows per task and merges
    them, with no full shuffle). If copies of an id crowd those rows, the rest are found
    by global minimum aggregations, one per missing id, so the driver never receives
    more than 4k rows whatever the number of copies.
    """
    ids_col = df.select("id").where(F.col("id").isNotNull())
    rows = ids_col.orderBy("id").limit(max(k, 1) * 4).collect()
    ids = sorted({r["id"] for r in rows})[:k]
    while len(ids) < k and len(rows) < total:
        cond = F.col("id") > F.lit(ids[-1]) if ids else F.lit(True)
        m = ids_col.where(cond).agg(F.min("id")).collect()[0][0]
        if m is None:
            break
        ids.append(m)
    return ids


def table_inventory(spark: SparkSession, read: Reader, tables: Sequence[str] = REPORT_ORDER,
                    sample: int = 3) -> DataFrame:
    """Per table: its row count and up to `sample` distinct rows as JSON objects.

    Decimals and timestamps are written as text, nulls are kept and credential columns
    are masked. A table that cannot be read gets a null count, an empty sample and its
    error message.
    """
    out_schema = "table_name string, row_count bigint, sample array<string>, error string"
    rows = []
    for t in tables:
        try:
            df = read(t)
            n = df.count()
            ids = _smallest_ids(df, sample, n)
            picked = one_per_id(df.where(F.col("id").isin(ids)), t) if ids else df.limit(0)
            js = (_json_ready(picked, t)
                  .select(F.col("id").alias("_id"),
                          F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("j"))
                  .orderBy("_id").collect())
            rows.append((t, n, [r["j"] for r in js], None))
        except Exception as exc:
            rows.append((t, None, [], _error_text(exc)))
    return spark.createDataFrame(rows, out_schema)


def _value_rules(name: str) -> list[tuple[str, str, Column]]:
    spec = table(name)
    rules = [("not_null", c, F.col(c).isNull()) for c in spec.not_null]
    rules += [("max_length", c, F.char_length(F.col(c)) > F.lit(n))
              for c, n in spec.max_length.items()]
    return rules


def find_invalid_values(read: Reader, tables: Sequence[str] = REPORT_ORDER) -> DataFrame:
    """Rows breaking each declared not-null column and text limit, one row per rule.

    Length counts characters, a null breaks no length rule, and rows sharing an id count
    once. Each table is scanned once; only rows breaking some rule are de-duplicated (a
    shuffle of the offending rows, not of the table) and counted per rule.
    """
    parts = []
    for t in tables:
        rules = _value_rules(t)
        if not rules:
            continue
        cols = list(dict.fromkeys(["id", *[c for _k, c, _p in rules]]))
        broken = F.lit(False)
        for _k, _c, p in rules:
            broken = broken | F.coalesce(p, F.lit(False))
        df = one_per_id(read(t).select(*cols).where(broken), t)
        agg = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"{k}:{c}")
                       for k, c, p in rules])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.lit(t).alias("table_name"),
                     F.lit(c).alias("rule"), F.col(f"`{k}:{c}`").alias("violations"))
            for k, c, _p in rules])).alias("r")).select("r.*")
        parts.append(stacked)
    return _union(parts)


def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def find_duplicate_keys(read: Reader, tables: Sequence[str] = REPORT_ORDER) -> DataFrame:
    """Every value of a declared unique key found in more than one row (copies included).

    A key containing a null is exempt. All unique keys of a table are counted in one
    aggregation over grouping sets (one scan and one shuffle per table); `grouping_id`
    tells which key a group belongs to. Partial aggregation keeps a very frequent value
    cheap.
    """
    parts = []
    for t in tables:
        keys = [list(k) for k in table(t).unique_keys]
        cols = list(dict.fromkeys(c for k in keys for c in k))
        counted = (read(t).select(*cols)
                   .groupingSets(keys, *cols)
                   .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")))
        names = F.lit(None).cast("string")
        value = F.lit(None).cast("string")
        complete = F.lit(False)
        for k in keys:
            gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in k)
            hit = F.col("_gid") == F.lit(gid)
            names = F.when(hit, F.lit(",".join(k))).otherwise(names)
            value = F.when(hit, _key_text(k)).otherwise(value)
            complete = F.when(hit, keys_not_null(k)).otherwise(complete)
        parts.append(counted.where(complete & (F.col("n") > 1))
                     .select(F.lit(t).alias("table_name"), names.alias("key_columns"),
                             value.alias("key_value"), F.col("n").alias("occurrences")))
    return _union(parts)


def orphans(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Child rows (each id once) whose non-null `column` matches no parent id.

    The anti join runs on the distinct referenced values first, so a frequently
    referenced parent is one row there; the child rows are then picked by a semi join.
    """
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_v")).distinct()
    missing = values.join(parent.select(F.col("id").alias("_v")), "_v", "left_anti")
    return (child.select("id", F.col(column).alias("_v"))
                 .join(missing, "_v", "left_semi")
                 .dropDuplicates(["id"])
                 .select("id", F.col("_v").alias("value")))


def find_orphan_references(read: Reader, tables: Sequence[str] = REPORT_ORDER) -> DataFrame:
    """Every row whose non-null reference points at no existing parent row."""
    parts = []
    for t in tables:
        for ref in table(t).references:
            o = orphans(read(t), ref.column, read(ref.parent))
            parts.append(o.select(F.lit(t).alias("table_name"), F.lit(ref.column).alias("column_name"),
                                  "id", "value"))
    return _union(parts)


def integrity_audit(spark: SparkSession, read: Reader, tables: Sequence[str] = REPORT_ORDER
                    ) -> DataFrame:
    """One row per declared rule with its number of offending rows (0 when clean)."""
    spine_rows = []
    for t in tables:
        spec = table(t)
        spine_rows += [(k, t, c) for k, c, _p in _value_rules(t)]
        spine_rows += [("unique", t, ",".join(key)) for key in spec.unique_keys]
        spine_rows += [("reference", t, ref.rule) for ref in spec.references]
    spine = spark.createDataFrame(spine_rows, "kind string, table_name string, rule string")
    values = find_invalid_values(read, tables)
    unique = (find_duplicate_keys(read, tables)
              .groupBy("table_name", F.col("key_columns").alias("rule"))
              .agg(F.sum("occurrences").alias("violations"))
              .withColumn("kind", F.lit("unique")))
    rule_of = {(t, ref.column): ref.rule for t in tables for ref in table(t).references}
    ref_rule = F.lit(None).cast("string")
    for (t, c), r in rule_of.items():
        ref_rule = F.when((F.col("table_name") == t) & (F.col("column_name") == c),
                          F.lit(r)).otherwise(ref_rule)
    refs = (find_orphan_references(read, tables)
            .groupBy("table_name", ref_rule.alias("rule"))
            .agg(F.count(F.lit(1)).alias("violations"))
            .withColumn("kind", F.lit("reference")))
    found = _union([values, unique.select("kind", "table_name", "rule", "violations"),
                    refs.select("kind", "table_name", "rule", "violations")])
    return (spine.join(found, ["kind", "table_name", "rule"], "left")
                 .select("kind", "table_name", "rule",
                         F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))


def unattributable_payments(payments: DataFrame, bookings: DataFrame, slots: DataFrame
                            ) -> DataFrame:
    """Paid payments that cannot be attributed to a partner, with the first missing link."""
    paid = one_per_id(payments.where(F.col("status") == "PAID")
                      .select("id", "amount_due", "user_scheduling_id"), "payments")
    b = (one_per_id(bookings.select("id", "partner_schedule_id"), "bookings")
         .select(F.col("id").alias("user_scheduling_id"), "partner_schedule_id",
                 F.lit(True).alias("_booking")))
    s = slots.select(F.col("id").alias("partner_schedule_id"), F.lit(True).alias("_slot"))
    linked = (paid.join(b, "user_scheduling_id", "left")
                  .join(s, "partner_schedule_id", "left"))
    reason = (F.when(F.col("user_scheduling_id").isNull(), "no_booking")
               .when(F.col("_booking").isNull(), "unknown_booking")
               .when(F.col("partner_schedule_id").isNull(), "no_slot")
               .when(F.col("_slot").isNull(), "unknown_slot"))
    return (linked.select("id", "amount_due", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
