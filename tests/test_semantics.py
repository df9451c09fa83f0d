"""Hand-computed answers on tiny tables built here, for the rules that are easy to get
wrong. All rows below are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pulseboard.plans import client, partner, platform
from pulseboard.sources.schema import table

AS_OF = dt.date(2025, 12, 31)


def frame(spark, name, rows):
    """A frame of table `name` from partial dicts; missing columns are null."""
    spec = table(name)
    full = [tuple(r.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(full, spec.schema)


def ts(day, hour=10):
    return dt.datetime(2025, 12, day, hour, 0)


def test_mean_rating_rounds_half_to_even(spark):
    # Partner 1: 7, 8, 7, 7 has mean 7.25, rounded half to even to 7.2. Partner 2: thirteen 7s
    # and seven 8s have mean 7.35 exactly, rounded to 7.4 (a float mean would give 7.3).
    fb = frame(spark, "feedback", [
        {"id": i, "rating": r, "feedback_type": "NPS_PARTNER", "related_entity_id": 1,
         "submitted_at": ts(1)} for i, r in enumerate([7, 8, 7, 7], start=1)] + [
        {"id": 10 + i, "rating": r, "feedback_type": "NPS_PARTNER", "related_entity_id": 2,
         "submitted_at": ts(1)} for i, r in enumerate([7] * 13 + [8] * 7)] + [
        {"id": 99, "rating": 10, "feedback_type": "nps_partner", "related_entity_id": 1,
         "submitted_at": ts(1)}])
    got = {r["partner_id"]: r["nps_avg"] for r in partner.partner_ratings(fb).collect()}
    assert got == {1: Decimal("7.2"), 2: Decimal("7.4")}


def test_funnel_steps_are_independent_and_exact(spark):
    ev = frame(spark, "site_events", [
        {"id": 1, "session_id": "s1", "event_name": "visitou_site", "created_at": ts(1)},
        {"id": 2, "session_id": "s2", "event_name": "iniciou_cadastro", "created_at": ts(1)},
        {"id": 3, "session_id": "s3", "event_name": "iniciou_cadastro", "created_at": ts(1)},
        {"id": 4, "session_id": "s4", "event_name": "Visitou_Site", "created_at": ts(1)},
        {"id": 5, "session_id": "s5", "event_name": "completou_cadastro", "user_id": 7,
         "created_at": ts(1)},
        {"id": 6, "session_id": "s6", "event_name": "completou_cadastro", "user_id": 7,
         "created_at": ts(2)},
        {"id": 7, "session_id": "s7", "event_name": "completou_cadastro", "created_at": ts(2)},
    ])
    got = [(r["step"], r["label"], r["total"]) for r in platform.conversion_funnel(ev).collect()]
    assert got == [(1, "Visitou o Site", 1), (2, "Iniciou Cadastro", 2),
                   (3, "Completou Cadastro", 1)]


def test_active_days_count_distinct_dates_and_later_rows(spark):
    days = [24, 25, 26, 27, 28, 29, 30, 31]
    rows = [{"id": i, "active": True, "user_id": 1, "type": "CHECKIN", "created_at": ts(d),
             "updated_at": ts(d)} for i, d in enumerate(days)]
    rows += [{"id": 100, "active": True, "user_id": 1, "type": "CHECKIN",
              "created_at": dt.datetime(2026, 1, 5, 9), "updated_at": ts(31)},
             {"id": 101, "active": True, "user_id": 2, "type": "CHECKIN ", "created_at": ts(30),
              "updated_at": ts(30)},
             {"id": 102, "active": True, "user_id": 3, "type": "CHECKIN", "created_at": ts(23),
              "updated_at": ts(23)}]
    got = [(r[0], r[1]) for r in platform.active_days_histogram(frame(spark, "visits", rows),
                                                              AS_OF).collect()]
    assert got == [(9, 1)]


def test_lone_score_is_both_old_and_new_and_ties_take_smaller_id(spark):
    staff = frame(spark, "company_staff", [{"id": 1, "client_id": 1, "user_id": 10},
                                           {"id": 2, "client_id": 1, "user_id": 11},
                                           {"id": 3, "client_id": 1, "user_id": 11}])
    companies = frame(spark, "companies", [{"id": 1, "name": "C", "active": True},
                                           {"id": 2, "name": "D", "active": True}])
    scores = frame(spark, "risk_scores", [
        {"id": 1, "user_id": 10, "score": 40, "calculated_at": dt.date(2025, 12, 20)},
        {"id": 5, "user_id": 11, "score": 70, "calculated_at": dt.date(2025, 12, 1)},
        {"id": 3, "user_id": 11, "score": 60, "calculated_at": dt.date(2025, 12, 1)},
        {"id": 4, "user_id": 11, "score": 50, "calculated_at": dt.date(2025, 12, 30)},
        {"id": 2, "user_id": 11, "score": 55, "calculated_at": dt.date(2025, 12, 30)},
        {"id": 9, "user_id": 11, "score": 99, "calculated_at": dt.date(2025, 11, 25)},
    ])
    got = {r["client_id"]: (r["old_score"], r["new_score"], r["delta"])
           for r in client.risk_score_delta(companies, staff, scores, AS_OF).collect()}
    # member 10: 40 / 40; member 11: oldest tie -> id 3 (60), newest tie -> id 2 (55)
    assert got == {1: (Decimal("50.0"), Decimal("47.5"), Decimal("-2.5")),
                   2: (Decimal("0.0"), Decimal("0.0"), Decimal("0.0"))}


def test_paid_and_checkin_compare_exactly_and_copies_count_once(spark):
    pays = frame(spark, "payments", [
        {"id": 1, "active": True, "status": "PAID", "amount_due": Decimal("10.00"),
         "created_at": ts(5)},
        {"id": 1, "active": True, "status": "PAID", "amount_due": Decimal("10.00"),
         "created_at": ts(5)},
        {"id": 2, "active": True, "status": "paid", "amount_due": Decimal("99.00"),
         "created_at": ts(5)},
        {"id": 3, "active": True, "status": "Paid ", "amount_due": Decimal("99.00"),
         "created_at": ts(5)},
        {"id": 4, "active": True, "status": "PAID", "amount_due": Decimal("0.50"),
         "created_at": ts(6)},
    ])
    got = [(r["day"].day, r["total_revenue"]) for r in platform.daily_revenue(pays).collect()]
    assert got == [(6, Decimal("0.50")), (5, Decimal("10.00"))]


def test_retention_always_three_rows_with_zero_pct_for_empty_cohorts(spark):
    members = frame(spark, "members", [
        {"id": 1, "active": True, "name": "a", "email": "a", "password": "x",
         "created_at": dt.datetime(2025, 12, 30, 8)},
        {"id": 2, "active": True, "name": "b", "email": "b", "password": "x",
         "created_at": dt.datetime(2025, 12, 30, 23)}])
    visits = frame(spark, "visits", [{"id": 1, "active": True, "user_id": 1,
                                      "created_at": dt.datetime(2025, 12, 31, 7),
                                      "updated_at": ts(31)}])
    got = [tuple(r) for r in platform.retention(members, visits, AS_OF).collect()]
    assert got == [(1, 2, 1, 50.0), (7, 0, 0, 0.0), (30, 0, 0, 0.0)]
