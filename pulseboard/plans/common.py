"""Building blocks shared by the metric jobs: filtered facts and their attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import CHECKIN, PAID
from pulseboard.operators.relational import one_per_id


def name_order(collation: str | None = None) -> Column:
    """Ascending name order: bytewise as stored (the default), or under a Spark collation
    such as 'UNICODE' or 'UNICODE_CI' for a language-aware order."""
    name = F.col("name") if collation is None else F.collate(F.col("name"), collation)
    return name.asc()


def for_entity(df: DataFrame, column: str, value: int | None) -> DataFrame:
    """`df` restricted to one entity when `value` is given; all entities otherwise."""
    return df if value is None else df.where(F.col(column) == F.lit(value))


def entity_spine(entities: DataFrame, name: str, value: int | None, table: str | None = None
                 ) -> DataFrame:
    """The ids a record result has one row for: every entity of `table`, or just the
    requested id (so an unknown id still gets its row of zeros)."""
    spark = entities.sparkSession
    if value is None:
        return one_per_id(entities.select("id"), table).select(F.col("id").alias(name))
    return spark.createDataFrame([(int(value),)], f"{name} bigint")


def paid_payments(payments: DataFrame, *cols: str, where: Column | None = None, along: str | None = None) -> DataFrame:
    """Payments with status exactly 'PAID' (and `where`), one row per id, projected to `cols`.

    With `along`, one of `cols`, copies are found by this column and the id. As copies agree in
    it, the result is the same, but a table bucketed by that column needs no shuffle.

    Filters run before the de-duplication: copies share every column, so a filter keeps or
    drops all copies of an id alike, and it then reaches the Parquet scan and shrinks the
    shuffle on the id.
    """
    keep = list(dict.fromkeys(["id", *cols]))
    cond = F.col("status") == PAID
    if where is not None:
        cond = cond & where
    paid = payments.where(cond).select(*keep)
    return one_per_id(paid, "payments") if along is None else paid.dropDuplicates([along, "id"])


def checkins(visits: DataFrame, *cols: str, where: Column | None = None) -> DataFrame:
    """Visits whose type is exactly 'CHECKIN' (and `where`), one row per id."""
    keep = list(dict.fromkeys(["id", *cols]))
    cond = F.col("type") == CHECKIN
    if where is not None:
        cond = cond & where
    return one_per_id(visits.where(cond).select(*keep), "visits")


def bookings_per_partner(bookings: DataFrame, slots: DataFrame, name: str, by: Column | None = None,
                         slot_col: str | None = None) -> DataFrame:
    """Bookings counted as `name` per partner and either `by` or a column of the slot.

    They are counted per slot first: the join then carries few rows, and a busy partner's
    bookings never meet in one task. Copies of a booking are equal in every column.
    """
    per_slot = [] if by is None else [by]
    counted = (bookings.where(F.col("partner_schedule_id").isNotNull())
               .select("id", "partner_schedule_id", *per_slot).distinct().drop("id"))
    counted = counted.groupBy(*counted.columns).agg(F.count(F.lit(1)).alias("_n"))
    slot = slots.select(F.col("id").alias("partner_schedule_id"), "partner_id", *([slot_col] if slot_col else []))
    joined = counted.join(slot, "partner_schedule_id").drop("partner_schedule_id")
    keys = ["partner_id", *[c for c in joined.columns if c not in ("partner_id", "_n")]]
    return joined.groupBy(*keys).agg(F.sum("_n").alias(name))


def payments_by_partner(paid: DataFrame, bookings: DataFrame, slots: DataFrame) -> DataFrame:
    """Attach to each payment the partner of its booking's slot.

    A payment belongs to the partner of the slot of the booking it pays for. Payments
    whose booking or slot is missing are left out. Bookings are reduced to the two
    columns of the path before the join.
    """
    b = one_per_id(bookings.select("id", "partner_schedule_id")
                   .where(F.col("partner_schedule_id").isNotNull()), "bookings")
    s = slots.select(F.col("id").alias("partner_schedule_id"), "partner_id")
    path = b.join(s, "partner_schedule_id").select(
        F.col("id").alias("user_scheduling_id"), "partner_id")
    return paid.where(F.col("user_scheduling_id").isNotNull()).join(path, "user_scheduling_id")


def payments_by_member(paid: DataFrame, bookings: DataFrame) -> DataFrame:
    """Attach to each payment the member who made its booking (bookings.user_id)."""
    b = one_per_id(bookings.select("id", "user_id").where(F.col("user_id").isNotNull()),
                   "bookings").select(
        F.col("id").alias("user_scheduling_id"), "user_id")
    return paid.where(F.col("user_scheduling_id").isNotNull()).join(b, "user_scheduling_id")


def attributed_paid_payments(payments: DataFrame, bookings: DataFrame, slots: DataFrame,
                             where: Column | None = None) -> DataFrame:
    """Paid payments (one per id) with the partner of their booking's slot, carrying the
    amount, the transfer and the payment time; payments without a booking or slot drop.

    Jobs that need several views of partner revenue (all-time series, recent transfers)
    can attribute once and filter the result, instead of joining payments twice.
    """
    paid = paid_payments(payments, "amount_due", "transferred_value", "created_at",
                         "user_scheduling_id",
                         where=F.col("user_scheduling_id").isNotNull()
                         if where is None else where & F.col("user_scheduling_id").isNotNull())
    return payments_by_partner(paid, bookings, slots)

