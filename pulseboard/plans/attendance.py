"""Bookings against what happened: who really came, and how full each class was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import CHECKIN, CONFIRMED, day_of
from pulseboard.operators.relational import one_per_id

HOUR = 3_600_000_000    # in microseconds


def booking_attendance(bookings: DataFrame, slots: DataFrame, visits: DataFrame) -> DataFrame:
    """Per booking: whether its member checked in at the slot's partner on the booked date.

    Shows no-shows that did come and confirmed members who did not. Check-ins are reduced to
    one row per member, partner and date before the join, so bookings never multiply; one
    check-in confirms every booking it fits. A missing member or partner fits nothing.
    """
    came = (visits.where((F.col("type") == CHECKIN) & F.col("user_id").isNotNull()
                         & F.col("partner_id").isNotNull() & F.col("created_at").isNotNull())
            .select("user_id", "partner_id", day_of("created_at").alias("scheduled_at"))
            .distinct().withColumn("_came", F.lit(True)))
    booked = one_per_id(bookings.select("id", "user_id", "partner_schedule_id", "scheduled_at", "status"),
                        "bookings")
    partner_of = slots.select(F.col("id").alias("partner_schedule_id"), "partner_id")
    return (booked.join(partner_of, "partner_schedule_id", "left")
            .join(came, ["user_id", "partner_id", "scheduled_at"], "left")
            .select(F.col("id").alias("booking_id"), "user_id", "partner_id", "scheduled_at", "status",
                    F.coalesce("_came", F.lit(False)).alias("attended")))


def class_occupancy(bookings: DataFrame, slots: DataFrame) -> DataFrame:
    """Per class slot and date with confirmed bookings: members booked against its places.

    A member takes one place however often the booking was sent. Without a limit there is
    no fill rate and nothing to overbook; with a limit of 0 there is no fill rate.
    """
    booked = (bookings.where((F.col("status") == CONFIRMED) & F.col("user_id").isNotNull()
                             & F.col("partner_schedule_id").isNotNull())
              .select(F.col("partner_schedule_id").alias("slot_id"), F.col("scheduled_at").alias("day"), "user_id")
              .distinct().groupBy("slot_id", "day").agg(F.count(F.lit(1)).alias("booked")))
    fill = F.when(F.col("slot_limit") != 0, F.col("booked").cast("double") / F.col("slot_limit") * 100)
    return (booked.join(slots.select(F.col("id").alias("slot_id"), "partner_id", "slot_limit"), "slot_id")
            .select("slot_id", "day", "partner_id", "slot_limit", "booked", fill.alias("fill_pct"),
                    (F.col("booked") > F.col("slot_limit")).alias("overbooked")))


def simultaneous_visits(visits: DataFrame) -> DataFrame:
    """Pairs of visits of one member at two partners at the same time, with the minutes shared.

    Of two such visits the later one starts during the other. So each visit is listed under
    the time slots that it covers and looked up under the slot in which it starts, and only
    visits of the same member and slot are compared, however long the member's history is.
    Slots last an hour, or a day for visits of over a day, which keeps their number small.
    """
    start_of_time = F.lit("1970-01-01").cast("timestamp_ntz")
    v = one_per_id(visits.select("id", "user_id", "partner_id", "created_at", "finished_at").where(
        "user_id IS NOT NULL AND partner_id IS NOT NULL AND finished_at > created_at"), "visits").select(
        "id", "user_id", "partner_id", F.timestamp_diff("MICROSECOND", start_of_time, "created_at").alias("start"),
        F.timestamp_diff("MICROSECOND", start_of_time, "finished_at").alias("end"))

    def slot(width: Column) -> Column:
        return F.col("start") - F.pmod("start", width)

    hour, day = F.lit(HOUR), F.lit(24 * HOUR)
    width = F.when(F.col("end") - F.col("start") <= day, hour).otherwise(day)
    first = v.withColumn("width", width).select(
        "user_id", "width", F.explode(F.sequence(slot(F.col("width")), F.col("end") - 1, F.col("width"))).alias("slot"),
        F.struct("start", "id", "end", "partner_id").alias("a"))
    second = v.select("user_id", F.inline(F.array(*(
        F.struct(w.alias("width"), slot(w).alias("slot"), F.struct("start", "id", "end", "partner_id").alias("b"))
        for w in (hour, day)))))
    pairs = first.join(second, ["user_id", "width", "slot"]).where(
        (F.struct("a.start", "a.id") < F.struct("b.start", "b.id")) & (F.col("b.start") < F.col("a.end"))
        & (F.col("a.partner_id") != F.col("b.partner_id")))
    in_order = F.col("a.id") < F.col("b.id")
    one, other = F.when(in_order, F.col("a")).otherwise(F.col("b")), F.when(in_order, F.col("b")).otherwise(F.col("a"))
    return pairs.select(
        one["id"].alias("visit_id"), other["id"].alias("other_visit_id"), "user_id",
        one["partner_id"].alias("partner_id"), other["partner_id"].alias("other_partner_id"),
        ((F.least("a.end", "b.end") - F.col("b.start")) / 60_000_000).alias("minutes"))
