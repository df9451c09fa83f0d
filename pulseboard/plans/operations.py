"""Operational reports for the finance and data teams.

- Monthly partner settlement: what each partner earned in a month and how it splits
  between the platform and the partner, the statement behind each payout.
- Payments to reconcile: repeated charges, canceled bookings and shares that do not add up.
- Candidate duplicate accounts: members whose e-mails match once spaces and case are
  ignored, the usual sign of a second sign-up.
- Visit arrival lateness: how long after the event visits reach the tables, per day, the
  figure that sizes how long streams must wait for late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import CANCELED, PAID, day_of
from pulseboard.operators.relational import one_per_id
from pulseboard.plans.common import paid_payments, payments_by_partner

# Lateness bands of visit arrival, in hours after the event: (label, upper bound).
LATENESS_BANDS = (("under_1h", 1), ("1h_to_24h", 24), ("24h_to_72h", 72))


def partner_monthly_settlement(payments: DataFrame, bookings: DataFrame, slots: DataFrame,
                               rate: float = 0.8) -> DataFrame:
    """Per (partner, month of payment): paid payments, gross revenue, the platform share
    (each payment's amount x rate rounded to cents, then summed) and the partner transfer
    (the rest). The two parts add up exactly to the gross."""
    paid = paid_payments(payments, "amount_due", "created_at", "user_scheduling_id",
                         where=F.col("created_at").isNotNull()
                         & F.col("user_scheduling_id").isNotNull())
    share = F.bround(F.col("amount_due") * F.lit(rate).cast("decimal(5,4)"), 2).cast("decimal(10,2)")
    return (payments_by_partner(paid, bookings, slots)
            .groupBy("partner_id", F.trunc(day_of("created_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount_due").alias("gross_revenue"),
                 F.sum(share).alias("platform_share"))
            .withColumn("partner_transfer",
                        (F.col("gross_revenue") - F.col("platform_share")).cast("decimal(20,2)")))


def reconcile_payments(payments: DataFrame, bookings: DataFrame, slots: DataFrame) -> DataFrame:
    """One row per paid payment and reason to check it before partners are paid out:

    - repeated_charge: its booking was already paid by a payment with a smaller id
    - canceled_booking: its booking was canceled
    - missing_share: the platform's or the partner's share is not known
    - wrong_share: the two shares do not add up to the amount

    `partner_id` is the partner of the booked slot, null if there is none.
    """
    paid = paid_payments(payments, "amount_due", "value_obtained", "transferred_value", "user_scheduling_id")
    first = (payments.where((F.col("status") == PAID) & F.col("user_scheduling_id").isNotNull())
             .groupBy("user_scheduling_id").agg(F.min("id").alias("_first")))
    booked = (one_per_id(bookings.select("id", "status", "partner_schedule_id"), "bookings")
              .join(slots.select(F.col("id").alias("partner_schedule_id"), "partner_id"), "partner_schedule_id", "left")
              .select(F.col("id").alias("user_scheduling_id"), F.col("status").alias("_booking"), "partner_id"))
    shares = F.col("value_obtained") + F.col("transferred_value")
    issues = F.array_compact(F.array(
        F.when(F.col("_first") < F.col("id"), "repeated_charge"),
        F.when(F.col("_booking") == CANCELED, "canceled_booking"),
        F.when(shares.isNull(), "missing_share"),
        F.when(shares != F.col("amount_due"), "wrong_share")))
    return (paid.join(first, "user_scheduling_id", "left").join(booked, "user_scheduling_id", "left")
            .select(F.col("id").alias("payment_id"), F.explode(issues).alias("issue"), "partner_id", "amount_due"))


def duplicate_member_accounts(members: DataFrame) -> DataFrame:
    """One row per member whose e-mail, trimmed and lower-cased, is shared with another
    member: the normalized e-mail, the member id, the smallest id of the group (the
    account to keep) and the group's size. Blank e-mails are nobody's. Groups are counted, never collected."""
    m = (one_per_id(members.select("id", "email"), "members")
         .withColumn("normalized_email", F.lower(F.trim(F.col("email"))))
         .where(F.col("normalized_email") != ""))
    groups = (m.groupBy("normalized_email")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("accounts"))
              .where(F.col("accounts") > 1))
    return m.join(groups, "normalized_email").select("normalized_email", "id", "keep_id",
                                                     "accounts")


def visit_arrival_lateness(visits: DataFrame) -> DataFrame:
    """Per date of visit: visits (each id once) by how long after the event they arrived
    (updated_at - created_at), in bands, and the largest delay in hours."""
    v = one_per_id(visits.select("id", "created_at", "updated_at")
                   .where(F.col("created_at").isNotNull()), "visits")
    hours = (F.timestamp_diff("MICROSECOND", "created_at", "updated_at").cast("double")
             / F.lit(3_600_000_000.0))
    aggs = [F.count(F.lit(1)).alias("visits")]
    lower = None
    for label, upper in LATENESS_BANDS:
        cond = hours < upper if lower is None else (hours >= lower) & (hours < upper)
        aggs.append(F.count_if(cond).alias(label))
        lower = upper
    aggs.append(F.count_if(hours >= lower).alias(f"over_{lower}h"))
    aggs.append(F.max(hours).alias("max_delay_hours"))
    return v.groupBy(day_of("created_at").alias("day")).agg(*aggs)


def cohort_retention(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Monthly sign-up cohorts and their activity in each later month.

    One row per (cohort month, months since sign-up) in which some cohort member visited:
    cohort_month (first day of the sign-up month), months_since (0 = the sign-up month),
    cohort_size, active_members (distinct members of the cohort with any visit that month)
    and retention = active_members / cohort_size. Visits are first reduced to distinct
    (member, month) pairs, so the join to the cohorts carries at most one row per member
    and month.
    """
    cohorts = (one_per_id(members.select("id", "created_at"), "members")
               .where(F.col("created_at").isNotNull())
               .select(F.col("id").alias("user_id"),
                       F.trunc(day_of("created_at"), "month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (visits.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
              .select("user_id", F.trunc(day_of("created_at"), "month").alias("month"))
              .distinct())
    months = (F.year("month") - F.year("cohort_month")) * 12 + \
        (F.month("month") - F.month("cohort_month"))
    counts = (active.join(cohorts, "user_id")
              .where(F.col("month") >= F.col("cohort_month"))
              .groupBy("cohort_month", months.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_members")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_members",
                    (F.col("active_members").cast("double") / F.col("cohort_size").cast("double"))
                    .alias("retention")))
