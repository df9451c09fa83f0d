"""Merging members who signed up more than once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.plans.lifecycle import dormant_members, update_where_in
from pulseboard.sources.io import materialize
from pulseboard.sources.schema import table


def repeated_sign_ups(members: DataFrame) -> DataFrame:
    """(removed_id, kept_id) of members whose e-mail, without outer spaces and case, is that
    of a member with a smaller id. Members without an e-mail are nobody's copy."""
    m = (members.select("id", F.lower(F.trim("email")).alias("email")).where(F.col("email") != ""))
    kept = m.groupBy("email").agg(F.min("id").alias("kept_id"), F.max("id").alias("_last"))
    return (m.join(kept.where("kept_id != _last"), "email").where("id != kept_id")
            .select(F.col("id").alias("removed_id"), "kept_id"))


def merge_members(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge repeated sign-ups into the account with the smallest id.

    `tables` holds the members and every table with declared references to them. Returns
    (report, new tables): the report has one row per removed member with the number of rows
    that named it, each id counted once. In the new tables those rows name the kept member;
    none is dropped or changed otherwise.
    """
    merged = materialize(repeated_sign_ups(tables["members"]))
    new = {"members": tables["members"].join(
        merged.select(F.col("removed_id").alias("id")), "id", "left_anti").select(*tables["members"].columns)}
    moved = []
    for name, df in tables.items():
        for column in (r.column for r in table(name).references if r.parent == "members"):
            renamed = merged.select(F.col("removed_id").alias(column), F.col("kept_id").alias("_kept"))
            new[name] = (new.get(name, df).join(renamed, column, "left").withColumn(column, F.coalesce("_kept", column))
                         .select(*df.columns))
            moved.append(df.select("id", F.col(column).alias("removed_id")).join(merged, "removed_id")
                         .dropDuplicates(["id"]).groupBy("removed_id").agg(F.count(F.lit(1)).alias("_rows")))
    counts = reduce(DataFrame.unionByName, moved).groupBy("removed_id").agg(F.sum("_rows").alias("_rows"))
    report = merged.join(counts, "removed_id", "left").select(
        "removed_id", "kept_id", F.coalesce("_rows", F.lit(0)).alias("moved_rows"))
    return report, new


def clean_up(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge repeated sign-ups, then deactivate the remaining members who never visited under
    any of their accounts.

    Takes the tables of `merge_members` and returns (changes, new tables). `changes` has a row
    per member `user_id` that was merged into `kept_id`, with the rows moved there, or that
    was deactivated. Cleaning up the new tables again changes nothing.
    """
    merged, new = merge_members(tables)
    members = new["members"]
    dormant = materialize(dormant_members(members, new["visits"]))
    new["members"] = update_where_in(members, dormant, {"active": False})
    stopped = members.where(F.coalesce("active", F.lit(True))).join(dormant, "id", "left_semi")
    changes = merged.select(F.col("removed_id").alias("user_id"), F.lit("merged").alias("change"), "kept_id",
                            "moved_rows").unionByName(
        stopped.select(F.col("id").alias("user_id"), F.lit("deactivated").alias("change")), allowMissingColumns=True)
    return changes, new


def members_after_clean_up(members: DataFrame, visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Per member of the cleaned tables: the active flag, the accounts it now stands for,
    itself included, and its visits, each id counted once."""
    others = (changes.where("change = 'merged'").groupBy(F.col("kept_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("_others")))
    seen = visits.groupBy(F.col("user_id").alias("id")).agg(F.countDistinct(visits["id"]).alias("_visits"))
    return members.join(others, "id", "left").join(seen, "id", "left").select(
        F.col("id").alias("user_id"), "active", (F.coalesce("_others", F.lit(0)) + 1).alias("accounts"),
        F.coalesce("_visits", F.lit(0)).alias("visits"))
