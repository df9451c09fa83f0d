"""Partner (gym) metrics, computed for every partner in one job.

A single partner's answer is the all-partner result filtered to its id; partners without
activity still get a row where the result is a record (zeros), so a dashboard never
sees a missing partner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import (
    DEFAULT_AS_OF, NPS_PARTNER, round_half_even_ratio, since, to_date_value, zero_dec,
)
from pulseboard.operators.relational import share_of_total
from pulseboard.plans.common import (
    attributed_paid_payments, bookings_per_partner, entity_spine, for_entity, name_order,
)


def list_partners(partners: DataFrame, collation: str | None = None) -> DataFrame:
    """Active partners, ordered by name as stored (bytewise, or by `collation`), ties by id."""
    return (partners.where(F.col("active")).select("id", "name")
                    .orderBy(name_order(collation), F.asc("id")))


def reservation_status(bookings: DataFrame, slots: DataFrame, partner_id: int | None = None
                       ) -> DataFrame:
    """All-time bookings per (partner, status as stored); a null status is its own group."""
    return bookings_per_partner(bookings, for_entity(slots, "partner_id", partner_id), "total", F.col("status"))


def reservation_status_share(bookings: DataFrame, slots: DataFrame,
                             partner_id: int | None = None) -> DataFrame:
    """Each status's share of the partner's bookings (shares of a partner sum to 1)."""
    return share_of_total(reservation_status(bookings, slots, partner_id), "total", ["partner_id"])


def occupation_by_hour(bookings: DataFrame, slots: DataFrame, partner_id: int | None = None
                       ) -> DataFrame:
    """All-time bookings per (partner, class hour of the booked slot), cancellations included."""
    s = for_entity(slots, "partner_id", partner_id).where(F.col("hour").isNotNull())
    return bookings_per_partner(bookings, s, "total_reservas", slot_col="hour").orderBy("hour", "partner_id")


def partner_ratings(feedback: DataFrame, partner_id: int | None = None) -> DataFrame:
    """Per partner: the all-time mean partner rating, exact and rounded half-even to 0.1."""
    rated = for_entity(feedback, "related_entity_id", partner_id).where((F.col("feedback_type") == NPS_PARTNER)
                           & F.col("rating").isNotNull()
                           & F.col("related_entity_id").isNotNull())
    return (rated.groupBy(F.col("related_entity_id").alias("partner_id"))
                 .agg(F.sum(F.col("rating").cast("long")).alias("_sum"),
                      F.count(F.lit(1)).alias("_n"))
                 .select("partner_id",
                         round_half_even_ratio(F.col("_sum"), F.col("_n"), 1).alias("nps_avg")))


def partner_transfers(payments: DataFrame, bookings: DataFrame, slots: DataFrame,
                      as_of: dt.date, days: int = 30, partner_id: int | None = None,
                      attributed: DataFrame | None = None) -> DataFrame:
    """Per partner: paid transfers (transferred_value) of payments in the trailing window.

    `attributed` may carry already attributed paid payments (see
    `attributed_paid_payments`); the window is then applied to them.
    """
    if attributed is None:
        attributed = attributed_paid_payments(payments, bookings,
                                              for_entity(slots, "partner_id", partner_id),
                                              where=since("created_at", as_of, days))
    return (attributed.where(since("created_at", as_of, days))
            .groupBy("partner_id")
            .agg(F.sum("transferred_value").alias("total_repassado_30d")))


def partner_overview(partners: DataFrame, feedback: DataFrame, payments: DataFrame,
                     bookings: DataFrame, slots: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     days: int = 30, partner_id: int | None = None,
                     attributed: DataFrame | None = None) -> DataFrame:
    """Per partner: mean partner rating (0.0 without ratings) and recent paid transfers.

    With `partner_id`, one row for that id, zeros when it is unknown or idle.
    """
    as_of = to_date_value(as_of)
    spine = entity_spine(partners, "partner_id", partner_id, "partners")
    return (spine.join(partner_ratings(feedback, partner_id), "partner_id", "left")
                 .join(partner_transfers(payments, bookings, slots, as_of, days, partner_id,
                                         attributed),
                       "partner_id", "left")
                 .select("partner_id",
                         F.coalesce("nps_avg", zero_dec(10, 1)).alias("nps_avg"),
                         F.coalesce("total_repassado_30d", zero_dec(20, 2))
                          .cast("decimal(20,2)").alias("total_repassado_30d")))
