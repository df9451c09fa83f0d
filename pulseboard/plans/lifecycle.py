"""Table maintenance operations: ids for new rows, bulk updates, exact samples,
round-robin assignment, revenue splits, risk bands and delete propagation.

All of them return new frames (Parquet tables are immutable); the caller publishes them
as a new version. Dense numbering uses `dense_index`, which numbers rows inside balanced
range partitions and adds partition offsets, so no step sorts the whole table in one task.
"""

from __future__ import annotations

import datetime as dt
import math

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.relational import dense_index, one_per_id
from pulseboard.operators.tables import ROWS_PER_PARTITION, assign_ids, index_by_key
from pulseboard.sources.io import materialize
from pulseboard.sources.schema import load_order, table


# Risk bands: below the threshold a score is 'Baixo', otherwise 'Médio'.
LOW_BAND = "Baixo"
MID_BAND = "Médio"


def get_or_create(existing: DataFrame, batch: DataFrame, natural_key: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Resolve every distinct non-null `natural_key` of `batch` to an id of `existing`,
    creating the missing members of the dimension.

    Returns (mapping, created). The mapping has one row per key: the key, its id (the
    smallest existing id with that key, else a new one) and whether it was created. New
    ids continue after the largest existing id, in ascending order of each new key's
    smallest batch id; `created` holds the new rows (the batch row with that smallest
    id, under its new id). Running again with the created rows added creates nothing.
    """
    known = (existing.where(F.col(natural_key).isNotNull())
             .groupBy(natural_key).agg(F.min("id").alias("known_id")))
    wanted = (batch.where(F.col(natural_key).isNotNull())
              .groupBy(natural_key).agg(F.min("id").alias("first_batch_id")))
    resolved = wanted.join(known, natural_key, "left")
    old = resolved.where(F.col("known_id").isNotNull()).select(
        natural_key, F.col("known_id").alias("id"), F.lit(False).alias("created"))
    new = (assign_ids(resolved.where(F.col("known_id").isNull()), "first_batch_id", existing)
           .select(natural_key, "id", F.lit(True).alias("created"), "first_batch_id"))
    mapping = old.unionByName(new.drop("first_batch_id"))
    created = (batch.join(new.select(F.col("first_batch_id").alias("_src"),
                                     F.col("id").alias("_new_id")),
                          F.col("id") == F.col("_src"))
               .withColumn("id", F.col("_new_id")).drop("_src", "_new_id"))
    return mapping, created.select(*batch.columns)


def known_and_new_companies(companies: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1)
                            ) -> tuple[DataFrame, DataFrame]:
    """Companies created before `cutoff`, and the others (null creation time included)."""
    before = F.coalesce(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    return companies.where(before), companies.where(~before)


def get_or_create_companies(companies: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1)
                            ) -> tuple[DataFrame, DataFrame]:
    """Company ids for the cnpjs of a batch: companies created before `cutoff` exist, the
    rest (null creation time included) are the new batch. See `get_or_create`."""
    return get_or_create(*known_and_new_companies(companies, cutoff), "cnpj")


def dormant_members(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Ids of members that never appear as a visit's user_id."""
    seen = visits.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return members.select("id").join(seen, "id", "left_anti").distinct()


def update_where_in(df: DataFrame, keys: DataFrame, changes: dict, key: str = "id") -> DataFrame:
    """Bulk update: rows whose `key` is in `keys` take the new column values in `changes`.

    Other rows are unchanged. Applying the same update twice gives the same rows.
    """
    flagged = df.join(keys.select(key).distinct().withColumn("_hit", F.lit(True)), key, "left")
    for col, value in changes.items():
        flagged = flagged.withColumn(
            col, F.when(F.col("_hit").isNotNull(), F.lit(value)).otherwise(F.col(col)))
    return flagged.select(*df.columns)


def deactivate_members(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Every member row, with active = false for members that never visited."""
    return update_where_in(members, dormant_members(members, visits), {"active": False})


def sample_exact(df: DataFrame, fraction: float, seed: int, key: str = "id",
                 rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Mark exactly floor(fraction * n) distinct keys as chosen, repeatably by seed.

    Keys are ranked by a seeded 64-bit hash (ties by key) and the lowest ranks are
    chosen, so the result does not depend on partitioning. Returns (key, chosen); the
    complement is the rows with chosen = false.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct() \
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    n = keys.count()
    take = math.floor(fraction * n)
    ranked = dense_index(keys, ["_h", key], math.ceil(max(1, n) / rows_per_partition), "_rank")
    return ranked.select(key, (F.col("_rank") < F.lit(take)).alias("chosen"))


def assign_round_robin(members: DataFrame, companies: DataFrame) -> DataFrame:
    """Members in id order go to companies in id order, member i to company i mod c."""
    m = index_by_key(members.select(F.col("id").alias("user_id")).distinct(), "user_id", "i")
    c = index_by_key(companies.select(F.col("id").alias("client_id")).distinct(), "client_id", "j")
    n_companies = companies.select("id").distinct().count()
    if n_companies == 0:
        return m.select("user_id", F.lit(None).cast("long").alias("client_id")).limit(0)
    return (m.withColumn("j", F.pmod(F.col("i"), F.lit(n_companies)))
             .join(c, "j").select("user_id", "client_id"))


def split_revenue(payments: DataFrame, rate: float = 0.8) -> DataFrame:
    """Platform share = amount_due x rate rounded to cents; the partner gets the rest."""
    p = one_per_id(payments.select("id", "amount_due"), "payments")
    obtained = F.bround(F.col("amount_due") * F.lit(rate).cast("decimal(5,4)"), 2) \
        .cast("decimal(10,2)")
    return p.select("id", "amount_due", obtained.alias("value_obtained")).withColumn(
        "transferred_value", (F.col("amount_due") - F.col("value_obtained")).cast("decimal(10,2)"))


def band_risk(risk_scores: DataFrame, threshold: int = 50) -> DataFrame:
    """Every score labelled 'Baixo' below `threshold`, otherwise 'Médio'."""
    r = one_per_id(risk_scores.select("id", "user_id", "score", "calculated_at"), "risk_scores")
    return r.withColumn("risk_level", F.when(F.col("score") < threshold, F.lit(LOW_BAND))
                        .otherwise(F.lit(MID_BAND)))


def active_collaborators(company_staff: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (user_id, client_id) links whose member account is active."""
    active = members.where(F.col("active")).select(F.col("id").alias("user_id"))
    return (company_staff.where(F.col("client_id").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", "client_id").distinct()
            .join(active, "user_id", "left_semi"))


def propagate_delete(tables: Mapping[str, DataFrame], root: str, ids: DataFrame
                     ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete rows of table `root` (their ids in `ids`) and apply every declared delete
    action of the references that lead to them, transitively.

    Tables are visited parents first (foreign-key order). A child row referring to a
    deleted row is deleted (`cascade`), gets the reference set to null (`set_null`), or
    blocks the delete (`restrict` and `no_action`) unless it is deleted itself. Returns
    (report, new_tables): the report has one row per affected table with the rows
    deleted, nulled and blocking; write the new tables only when nothing blocks.

    Each table is labelled once by left joins to the deleted ids of its parents; the
    deleted ids of a table are materialized once because its children all read them.
    """
    spark = ids.sparkSession
    deleted: dict[str, DataFrame] = {
        root: materialize(ids.select("id").where(F.col("id").isNotNull()).distinct())}
    new: dict[str, DataFrame] = {}
    rows: list[DataFrame] = []

    def report(name: str, labelled: DataFrame, gone: Column, nulled: Column, block: Column):
        rows.append(labelled.agg(F.lit(name).alias("table_name"),
                                 F.count_if(gone).cast("long").alias("deleted"),
                                 F.count_if(~gone & nulled).cast("long").alias("nulled"),
                                 F.count_if(~gone & block).cast("long").alias("blocking")))

    base = one_per_id(tables[root], root)
    hit = deleted[root].select("id", F.lit(True).alias("_del"))
    r = base.join(hit, "id", "left").withColumn("_del", F.coalesce("_del", F.lit(False)))
    new[root] = r.where(~F.col("_del")).select(*base.columns)
    report(root, r, F.col("_del"), F.lit(False), F.lit(False))
    for name in load_order():
        refs = [ref for ref in table(name).references if ref.parent in deleted]
        if name == root or not refs or name not in tables:
            continue
        df = one_per_id(tables[name], name)
        cols = df.columns
        gone, block, nulled = F.lit(False), F.lit(False), F.lit(False)
        for k, ref in enumerate(refs):
            flag = f"_ref{k}"
            parent_ids = deleted[ref.parent].select(F.col("id").alias(ref.column),
                                                    F.lit(True).alias(flag))
            df = (df.join(parent_ids, ref.column, "left")
                    .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
            if ref.on_delete == "cascade":
                gone = gone | F.col(flag)
            elif ref.on_delete == "set_null":
                nulled = nulled | F.col(flag)
            else:
                block = block | F.col(flag)
        kept = df.where(~gone)
        for k, ref in enumerate(refs):
            if ref.on_delete == "set_null":
                kept = kept.withColumn(ref.column, F.when(~F.col(f"_ref{k}"), F.col(ref.column)))
        new[name] = kept.select(*cols)
        report(name, df, gone, nulled, block)
        if any(ref.on_delete == "cascade" for ref in refs):
            deleted[name] = materialize(df.where(gone).select("id"))
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out, new


# Tables touched when members are deleted, in report order.
MEMBER_DELETE_TABLES = ("members", "bookings", "visits", "payments", "feedback", "risk_scores",
                        "company_staff", "site_events")


def delete_members_cascade(members: DataFrame, bookings: DataFrame, visits: DataFrame,
                           payments: DataFrame, feedback: DataFrame, risk_scores: DataFrame,
                           company_staff: DataFrame, site_events: DataFrame,
                           doomed: DataFrame | None = None):
    """Delete members (by default those who never visited) with every declared delete
    action: bookings, visits, feedback, risk scores and staff links of a deleted member
    are deleted, site events lose the member, payments lose a deleted booking or visit,
    and a payment whose payer (partner_id) is a deleted member blocks the delete.
    Returns (report in table order, new tables); see `propagate_delete`."""
    frames = dict(zip(MEMBER_DELETE_TABLES, (members, bookings, visits, payments, feedback,
                                             risk_scores, company_staff, site_events)))
    if doomed is None:
        doomed = dormant_members(members, visits)
    report, new = propagate_delete(frames, "members", doomed)
    order = F.array_position(F.array(*[F.lit(t) for t in MEMBER_DELETE_TABLES]),
                             F.col("table_name"))
    return report.orderBy(order).select("table_name", "deleted", "nulled", "blocking"), new
