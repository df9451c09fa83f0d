"""Jobs whose laws SQL does not state: churn scores, the dashboard table, the key figures of
a date range, merged accounts, and job parameters on the command line."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pulseboard import __main__, data_jobs, jobs
from pulseboard.plans import attendance, churn, codes, operations
from pulseboard.sources.io import current_tables, output_root, read_published, read_table
from pulseboard.sources.schema import APP_TABLES, TABLES


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_churn_scores_rank_members_who_stay_away_first(spark):
    visits = read_table(spark, data_dir("sf0.01"), "visits")
    scores = churn.member_churn_scores(visits).cache()
    cutoff = dt.datetime(2025, 12, 1)
    seen = visits.where("user_id IS NOT NULL AND created_at IS NOT NULL").toPandas()
    before = set(seen[seen.created_at < cutoff].user_id)
    after = set(seen[(seen.created_at >= cutoff) & (seen.created_at < cutoff + dt.timedelta(days=30))].user_id)
    got = {r.user_id: r for r in scores.collect()}
    assert set(got) == before
    assert {u for u, r in got.items() if r.churned} == before - after
    gone = [r.churn_probability for r in got.values() if r.churned]
    back = [r.churn_probability for r in got.values() if not r.churned]
    right = sum((g > b) + (g == b) / 2 for g in gone for b in back) / (len(gone) * len(back))
    assert right >= 0.6
    assert churn.ranking_quality(scores).first()["ranked_right"] == pytest.approx(right)


def test_churn_scores_ignore_later_and_repeated_visits(spark):
    visits = read_table(spark, data_dir("sf0.001"), "visits")
    probability = churn.member_churn_scores(visits).drop("churned")
    assert rows(churn.member_churn_scores(visits.where("created_at < '2025-12-01'")).drop("churned")) == rows(probability)
    assert rows(churn.member_churn_scores(visits.union(visits)).drop("churned")) == rows(probability)
    assert churn.member_churn_scores(visits.limit(0)).count() == 0


def test_dashboard_holds_every_series(spark):
    folder = data_dir("odd")
    board = jobs.publish_dashboard(spark, folder).cache()
    assert board.select("series").distinct().count() == 19
    for name in ("daily_revenue_by_partner", "engagement_split", "campaign_participation", "activity_calendar"):
        entity, label, value = (F.col(c) for c in getattr(jobs, name)(spark, folder).columns)
        want = getattr(jobs, name)(spark, folder).select(entity, label.cast("string"), value.cast("double"))
        assert rows(board.where(F.col("series") == name).drop("series")) == rows(want), name
    assert board.where("series = 'occupation_by_hour' AND label NOT RLIKE '^[0-9]+:00$'").isEmpty()
    assert rows(read_published(spark, output_root(spark), "dashboard")) == rows(board)


def test_key_figures_replace_only_their_dates(spark):
    folder = data_dir("sf0.001")
    year = rows(jobs.backfill_platform_kpis(spark, folder))
    week = jobs.backfill_platform_kpis(spark, folder, first="2025-06-01", last="2025-06-07")
    assert week.count() == 7
    assert rows(read_published(spark, output_root(spark), "platform_kpis")) == year


def test_merged_accounts_leave_no_trace(spark, scratch):
    folder = data_dir("odd")
    report = data_jobs.merge_duplicate_members(spark, folder).collect()
    removed = {r.removed_id: r.kept_id for r in report}
    assert removed
    merged = current_tables(spark, output_root(spark), folder)
    assert merged != folder and current_tables(spark, scratch, folder) == folder
    for name, spec in {**TABLES, **APP_TABLES}.items():
        old, new = read_table(spark, folder, name), read_table(spark, merged, name)
        if name == "members":
            old = old.where(~F.col("id").isin(*removed))
        columns = [r.column for r in spec.references if r.parent == "members"]
        index = [old.columns.index(c) for c in columns]
        want = Counter(tuple(removed.get(v, v) if i in index else v for i, v in enumerate(r)) for r in old.collect())
        assert rows(new) == want, name
    assert data_jobs.merge_duplicate_members(spark, merged).isEmpty()


def test_a_job_runs_for_another_date_and_partner(spark, scratch):
    folder = data_dir("sf0.001")
    assert __main__.main(["daily_active_users", folder, f"{scratch}/dau", "--set", "as_of=2025-06-30"]) == 0
    assert spark.read.parquet(f"{scratch}/dau").agg(F.min("day")).first()[0] == dt.date(2025, 5, 31)
    assert __main__.main(["daily_checkins_by_partner", folder, f"{scratch}/one", "--set", "partner_id=1"]) == 0
    assert spark.read.parquet(f"{scratch}/one").select("partner_id").distinct().collect() == [(1,)]


def test_codes_stay_standardised_and_later_jobs_read_them(spark):
    folder = data_dir("odd")
    assert data_jobs.standardise_codes(spark, folder).count() > 5
    corrected = current_tables(spark, output_root(spark), folder)
    assert corrected != folder and data_jobs.standardise_codes(spark, corrected).count() == 0


def test_only_outer_space_and_case_are_corrected(spark):
    values = ["M\u00c9DIO", "\u2003m\u00e9dio\n", "medio", "me\u0301dio", "M\u00e9 dio", None, "M\u00e9dio"]
    rows = spark.createDataFrame([(v,) for v in values], "risk_level string")
    found = rows.select(codes.meant_code("risk_level", codes.CODES["risk_scores"]["risk_level"])).collect()
    assert [r[0] for r in found] == ["M\u00e9dio", "M\u00e9dio", None, None, None, None, None]


def test_blank_emails_are_nobodys(spark):
    members = spark.createDataFrame([(1, " "), (2, ""), (3, "A@b "), (4, "a@b")], "id bigint, email string")
    assert sorted(r["id"] for r in operations.duplicate_member_accounts(members).collect()) == [3, 4]


def test_accounts_are_cleaned_up_once(spark):
    folder = data_dir("odd")
    found = data_jobs.clean_up_accounts(spark, folder).collect()
    assert sum(r.accounts for r in found) == read_table(spark, folder, "members").count()
    assert any(r.accounts > 1 for r in found) and all(r.visits or r.active is False for r in found)
    cleaned = current_tables(spark, output_root(spark), folder)
    cards = read_published(spark, output_root(spark), "client_scorecard")
    changes = {(r.user_id, r.change) for r in spark.read.parquet(f"{cleaned}/account_changes.parquet").collect()}
    was = {r.id: r.active for r in read_table(spark, folder, "members").collect()}
    left = {r.user_id: r.active for r in found}
    assert changes == ({(i, "merged") for i in was if i not in left}
                       | {(i, "deactivated") for i, active in left.items() if active is False and was[i] is not False})
    again = data_jobs.clean_up_accounts(spark, cleaned)
    assert {(r.user_id, r.active, r.visits) for r in again.collect()} == {(r.user_id, r.active, r.visits) for r in found}
    twice = current_tables(spark, output_root(spark), folder)
    assert twice != cleaned and spark.read.parquet(f"{twice}/account_changes.parquet").isEmpty()
    for name in TABLES:
        assert rows(read_table(spark, twice, name)) == rows(read_table(spark, cleaned, name)), name
    assert rows(cards) == rows(read_published(spark, output_root(spark), "client_scorecard"))


def test_simultaneous_visits_of_any_length(spark):
    """Visits made up for the test: long and short ones, some at the same moment."""
    random.seed(4)
    start = dt.datetime(2024, 12, 31, 22)
    visits = []
    for i in range(400):
        begin = start + dt.timedelta(minutes=30 * random.randrange(3000))
        length = random.choice([0, 30, 60, 90, 1440, 1441, 5000, 60_000])
        visits.append((i, i % 3, random.choice([1, 2, None]), begin, begin + dt.timedelta(minutes=length)))
    table = spark.createDataFrame(visits + visits[:50], "id long, user_id long, partner_id long, "
                                  "created_at timestamp_ntz, finished_at timestamp_ntz")
    want = Counter()
    for a, b in itertools.combinations(visits, 2):
        shared = min(a[4], b[4]) - max(a[3], b[3])
        if a[1] == b[1] and a[2] and b[2] and a[2] != b[2] and shared > dt.timedelta(0) and a[4] > a[3] and b[4] > b[3]:
            want[a[0], b[0], a[1], a[2], b[2], shared.total_seconds() / 60] += 1
    assert want and rows(attendance.simultaneous_visits(table)) == want


def test_client_indicators_ignore_later_rows(spark):
    folder = data_dir("odd")
    found = jobs.consolidate_client_indicators(spark, folder, "2025-11", "2026-01").collect()
    names = ("companies", "company_staff", "visits", "payments", "bookings", "members", "risk_scores")
    tables = {n: read_table(spark, folder, n).toPandas() for n in names}
    got = {(r.client_id, r.consolidation_date, r.indicator): r.value for r in found}
    assert len(got) == len(found) == 3 * 8 * len(tables["companies"])
    staff = tables["company_staff"]
    for day in (dt.date(2025, 11, 30), dt.date(2025, 12, 31), dt.date(2026, 1, 31)):
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        known = staff[~(staff.created_at >= end)]
        for client in tables["companies"].id:
            people = set(known[known.client_id == client].user_id.dropna())
            assert got[client, day, "total_colaboradores"] == len(people)
            active = got[client, day, "total_ativos_30d"]
            share = Decimal(100 * int(active)) / len(people) if people else Decimal(0)
            assert got[client, day, "taxa_adesao_pct"] == share.quantize(Decimal("0.01"), ROUND_HALF_UP)
            spent = got[client, day, "total_revenue_cliente"]
            cost = spent / active if active else Decimal(0)
            assert got[client, day, "custo_por_colaborador_ativo"] == cost.quantize(Decimal("0.01"), ROUND_HALF_UP)
    again = jobs.consolidate_client_indicators(spark, folder, "2025-12", "2025-12")
    assert rows(again) == Counter(tuple(r) for r in found if r.consolidation_date == dt.date(2025, 12, 31))
