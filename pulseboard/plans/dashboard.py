"""All chart series of the dashboard as one table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.core import DEFAULT_AS_OF
from pulseboard.gamification import campaigns
from pulseboard.plans import client, member, partner, platform


def dashboard_series(tables: Mapping[str, DataFrame], as_of: dt.date | str = DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    """(series, entity_id, label, value) of every chart, for the platform and for all
    partners, clients and members.

    `entity_id` is null in series of the whole platform. All series come from the frames in
    `tables`, hence from one state of the data.
    """
    visits, payments, bookings, slots, members = (
        tables[n] for n in ("visits", "payments", "bookings", "partner_slots", "members"))
    challenges, achievements = tables["challenges"], tables["achievements"]

    def series(name: str, df: DataFrame, label: str, value: str, entity: str | None = None,
               suffix: str | None = None) -> DataFrame:
        text: Column = F.col(label).cast("string")
        return df.select(F.lit(name).alias("series"),
                         (F.col(entity) if entity else F.lit(None)).cast("long").alias("entity_id"),
                         (F.concat(text, F.lit(suffix)) if suffix else text).alias("label"),
                         F.col(value).cast("double").alias("value"))

    charts = [
        series("daily_active_users", platform.daily_active_users(visits, as_of, days), "day", "dau"),
        series("daily_checkins", platform.daily_checkins(visits, days), "day", "total_checkins"),
        series("daily_revenue", platform.daily_revenue(payments, days), "day", "total_revenue"),
        series("daily_reservations", platform.daily_reservations(bookings, days), "day", "total_reservations"),
        *[series(f"new_members_by_{grain}", platform.new_members(members, grain), "time_group", "new_users")
          for grain in ("day", "month", "hour")],
        series("revenue_by_zip", platform.revenue_by_zip(payments, bookings, members), "zip_code", "total_revenue"),
        series("conversion_funnel", platform.conversion_funnel(tables["site_events"]), "label", "total"),
        series("mission_completions", campaigns.mission_completions(
            campaigns.missions(challenges), campaigns.completions(achievements)), "name", "total_completions"),
        series("active_days_histogram", platform.active_days_histogram(visits, as_of),
               "active_days_last_7d", "total_users", suffix=" dias"),
        series("daily_checkins_by_partner", platform.daily_checkins_by_partner(visits, days),
               "day", "total_checkins", "partner_id"),
        series("daily_revenue_by_partner", platform.daily_revenue_by_partner(payments, bookings, slots, days),
               "day", "total_revenue", "partner_id"),
        series("daily_reservations_by_partner", platform.daily_reservations_by_partner(bookings, slots, days),
               "day", "total_reservations", "partner_id"),
        series("reservation_status", partner.reservation_status(bookings, slots), "status", "total", "partner_id"),
        series("occupation_by_hour", partner.occupation_by_hour(bookings, slots), "hour", "total_reservas",
               "partner_id", ":00"),
        series("engagement_split", client.engagement_split(
            tables["companies"], tables["company_staff"], visits, as_of, days), "status", "total", "client_id"),
        series("campaign_participation", campaigns.campaign_participation(
            campaigns.client_campaigns(challenges), campaigns.participants(achievements)),
            "name", "total_participantes", "client_id"),
        series("activity_calendar", member.activity_calendar(visits, as_of, days), "day", "checkins", "user_id"),
    ]
    return reduce(DataFrame.unionByName, charts)
