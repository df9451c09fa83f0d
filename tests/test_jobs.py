"""Checks of the jobs whose result SQL cannot state: brute-force loaders, error bands,
laws of the maintenance jobs, restarts and batch-size independence."""

import pathlib
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pulseboard import data_jobs, jobs
from pulseboard.plans import approx, lifecycle, quality, reporting
from pulseboard.plans.store import load_into_store, read_quarantine, read_store_table
from pulseboard.sources.io import read_table
from pulseboard.sources.schema import REPORT_ORDER, table
from pulseboard.streaming import flows

ODD = "odd"


def brute_force_load(raw: pd.DataFrame, name: str, parent_ids: dict) -> set:
    """Accepted ids of a first load, computed row by row from the load rules."""
    spec = table(name)
    rows = raw.drop_duplicates("id").sort_values("id")
    accepted, keys, codes = [], set(), set()
    for r in rows.to_dict("records"):
        if any(pd.isna(r[c]) for c in spec.not_null):
            continue
        if any(isinstance(r[c], str) and len(r[c]) > n for c, n in spec.max_length.items()):
            continue
        if any(not pd.isna(r[ref.column]) and r[ref.column] not in parent_ids[ref.parent]
               for ref in spec.references if ref.parent in parent_ids):
            continue
        if spec.conflict_key:
            k = tuple(r[c] for c in spec.conflict_key)
            if not any(pd.isna(x) for x in k):
                if k in keys:
                    continue
                keys.add(k)
        if "registry_code" in spec.columns and not pd.isna(r["registry_code"]):
            if r["registry_code"] in codes:
                continue
            codes.add(r["registry_code"])
        accepted.append(r["id"])
    return set(accepted)


@pytest.mark.parametrize("name", REPORT_ORDER)
def test_load_matches_brute_force(spark, name, scratch):
    folder = data_dir(ODD)
    raw = read_table(spark, folder, name)
    parents = {p: read_table(spark, folder, p) for p in {r.parent for r in table(name).references}}
    counts = load_into_store(spark, scratch, name, raw, "0", parents).collect()[0]
    got = {r["id"] for r in read_store_table(spark, scratch, name).select("id").collect()}
    parent_ids = {p: {r["id"] for r in df.select("id").collect()} for p, df in parents.items()}
    want = brute_force_load(raw.toPandas(), name, parent_ids)
    assert got == want
    assert counts["rows_read"] == counts["accepted"] + counts["rejected"] + counts["skipped"]
    quarantine = read_quarantine(spark, scratch, name)
    if counts["rejected"]:
        assert quarantine.count() == counts["rejected"]
        assert quarantine.where("reason IS NULL").count() == 0
    # Loading the same rows again adds nothing.
    again = load_into_store(spark, scratch, name, raw, "1", parents).collect()[0]
    assert again["accepted"] == 0
    assert read_store_table(spark, scratch, name).count() == len(want)


def test_load_all_tables_counts_and_resume(spark, scratch):
    folder = data_dir("sf0.001")
    counts, checks, verdict = data_jobs.load_all(spark, folder, scratch)
    rows = {r["table_name"]: r for r in counts.collect()}
    assert set(rows) == set(REPORT_ORDER)
    for r in rows.values():
        assert r["rows_read"] == r["accepted"] + r["rejected"] + r["skipped"]
    assert verdict is True
    # A rerun on the same store resumes and loads nothing twice.
    counts2, _c, _v = data_jobs.load_all(spark, folder, scratch)
    assert {r["table_name"]: r["accepted"] for r in counts2.collect()} == \
        {k: v["accepted"] for k, v in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.01", ODD])
def test_approximate_counts_within_five_percent(spark, scale):
    folder = data_dir(scale)
    visits = read_table(spark, folder, "visits")
    exact = {r["day"]: r["dau"] for r in reporting.dau_by_day(visits).collect() if r["dau"] > 0}
    est = {r["day"]: r["dau_estimate"] for r in approx.approx_daily_active_users(visits).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    a = approx.approx_active_users(visits).collect()[0]
    e = jobs.active_users(spark, folder).collect()[0]
    for c in ("dau", "wau", "mau"):
        assert abs(a[c] - e[c]) <= 0.05 * e[c]
    f_est = {r["step"]: r["total"] for r in approx.approx_funnel_sessions(
        read_table(spark, folder, "site_events")).collect()}
    f_ex = {r["step"]: r["total"] for r in jobs.conversion_funnel(spark, folder).collect()}
    assert all(abs(f_est[s] - f_ex[s]) <= 0.05 * f_ex[s] for s in f_ex)


def test_get_or_create_companies_law(spark):
    companies = read_table(spark, data_dir(ODD), "companies")
    mapping, created = lifecycle.get_or_create_companies(companies)
    m = mapping.collect()
    assert len({r["cnpj"] for r in m}) == len(m)
    # With the created rows added as existing companies, nothing is created again.
    import datetime as dt
    old = companies.where(F.col("created_at") < F.lit(dt.date(2025, 1, 1)).cast("timestamp_ntz"))
    batch = companies.where(~(F.col("created_at") < F.lit(dt.date(2025, 1, 1)).cast("timestamp_ntz"))
                            | F.col("created_at").isNull())
    as_existing = created.withColumn("created_at", F.lit(dt.date(2024, 12, 31)).cast("timestamp_ntz"))
    again, created2 = lifecycle.get_or_create_companies(old.unionByName(as_existing).unionByName(batch))
    assert created2.count() == 0
    assert {(r["cnpj"], r["id"]) for r in again.collect()} == {(r["cnpj"], r["id"]) for r in m}


def test_delete_members_cascade_leaves_no_dangling_reference(spark):
    folder = data_dir(ODD)
    names = ("members", "bookings", "visits", "payments", "feedback", "risk_scores",
             "company_staff", "site_events")
    frames = [read_table(spark, folder, n) for n in names]
    report, new = lifecycle.delete_members_cascade(*frames)
    rep = {r["table_name"]: r for r in report.collect()}
    assert rep["visits"]["deleted"] == 0
    if sum(r["blocking"] for r in rep.values()) == 0:
        member_ids = new["members"].select("id")
        for name in ("bookings", "feedback", "risk_scores", "company_staff", "site_events"):
            dangling = (new[name].where(F.col("user_id").isNotNull())
                        .join(member_ids, new[name]["user_id"] == member_ids["id"], "left_anti"))
            deleted_ids = lifecycle.dormant_members(frames[0], frames[2])
            assert dangling.join(deleted_ids, dangling["user_id"] == deleted_ids["id"],
                                 "left_semi").count() == 0


def test_inventory_masks_credentials_and_records_unreadable(spark):
    folder = data_dir("sf0.001")

    def read(name):
        if name == "ad_spend":
            return spark.read.parquet(f"{folder}/missing_table_for_test.parquet")
        return read_table(spark, folder, name)

    inv = {r["table_name"]: r for r in quality.table_inventory(spark, read).collect()}
    assert inv["ad_spend"]["row_count"] is None and inv["ad_spend"]["sample"] == []
    assert inv["ad_spend"]["error"]
    assert all('"password":"***"' in s for s in inv["members"]["sample"])
    assert len(inv["members"]["sample"]) == 3 and '"weight":' in inv["members"]["sample"][0]
    checks = quality.data_population_check(spark, read)
    rows = {(r["table_name"], r["column_name"]): r for r in checks.collect()}
    assert rows[("ad_spend", None)]["ok"] is False and rows[("members", None)]["ok"] is True
    assert rows[("visits", "finished_at")]["count"] > 0
    assert quality.population_verdict(checks) is False


def _arrival_chunks(spark, folder, name, parts):
    """A table split into `parts` consecutive chunks in file (arrival) order."""
    pdf = read_table(spark, folder, name).toPandas()
    n = len(pdf)
    return [pdf.iloc[k * n // parts:(k + 1) * n // parts] for k in range(parts)]


def _write_chunks(spark, name, chunks, src, first):
    for k, c in enumerate(chunks, start=first):
        spark.createDataFrame(c, table(name).schema).coalesce(1).write.parquet(f"{src}/part-{k:03d}")


def test_streams_restart_and_match_batch(spark, scratch):
    folder = data_dir("sf0.001")
    src = f"{scratch}/visits_src"
    chunks = _arrival_chunks(spark, folder, "visits", 4)
    _write_chunks(spark, "visits", chunks[:2], src, 0)
    state = f"{scratch}/state"
    store = f"{scratch}/store"
    members = read_table(spark, folder, "members")
    partners = read_table(spark, folder, "partners")
    parents = {"members": members, "partners": partners}
    flows.running_total_stream(spark, f"{src}/*", "visits", state, flows.CHECKINS_PER_PARTNER_DAY,
                               flows.checkin_units, max_files=1)
    flows.ingest_stream(spark, f"{src}/*", "visits", store, parents, max_files=1)
    # The stream stopped; more rows arrive and it is started again on the same state.
    _write_chunks(spark, "visits", chunks[2:], src, 2)
    out = flows.running_total_stream(spark, f"{src}/*", "visits", state,
                                     flows.CHECKINS_PER_PARTNER_DAY, flows.checkin_units,
                                     max_files=1)
    batch = (read_table(spark, folder, "visits")
             .where((F.col("type") == "CHECKIN") & F.col("partner_id").isNotNull()
                    & F.col("created_at").isNotNull())
             .groupBy("partner_id", F.to_date("created_at").alias("day"))
             .agg(F.count_distinct("id").alias("total_checkins")))
    assert sorted(out.collect()) == sorted(batch.collect())
    ingested = flows.ingest_stream(spark, f"{src}/*", "visits", store, parents, max_files=1)
    loaded = data_jobs.load_visits(spark, folder)
    assert sorted(ingested.collect()) == sorted(loaded.collect())


def test_upsert_daily_revenue_independent_of_batch_size(spark, scratch):
    folder = data_dir(ODD)
    p, b, s = (read_table(spark, folder, n) for n in ("payments", "bookings", "partner_slots"))
    a = flows.upsert_daily_revenue(p, b, s, f"{scratch}/a", batch_days=30).collect()
    c = flows.upsert_daily_revenue(p, b, s, f"{scratch}/c", batch_days=400).collect()
    # A rerun on the same state merges nothing twice.
    again = flows.upsert_daily_revenue(p, b, s, f"{scratch}/a", batch_days=30).collect()
    assert sorted(a) == sorted(c) == sorted(again)


def test_enrolment_is_repeatable_and_near_rate(spark):
    folder = data_dir("sf0.01")
    from pulseboard.gamification import campaigns
    staff, members = read_table(spark, folder, "company_staff"), read_table(spark, folder, "members")
    c1, p1 = campaigns.enrol_in_campaigns(staff, members)
    _c2, p2 = campaigns.enrol_in_campaigns(staff.repartition(5), members)
    assert sorted(p1.collect()) == sorted(p2.collect())
    pairs = lifecycle.active_collaborators(staff, members).count()
    assert abs(p1.count() / pairs - 0.7) < 0.1
    assert c1.count() == lifecycle.active_collaborators(staff, members).select("client_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", ODD])
def test_single_entity_equals_filtered_all_entities(spark, scale):
    from pulseboard.plans import client, member, partner, platform
    folder = data_dir(scale)
    t = {n: read_table(spark, folder, n) for n in REPORT_ORDER}

    def same(all_df, one_df, col, value):
        assert Counter(map(tuple, all_df.where(F.col(col) == value).collect())) == \
            Counter(map(tuple, one_df.collect()))

    for pid in (1, 2):
        same(platform.daily_checkins_by_partner(t["visits"]),
             platform.daily_checkins_by_partner(t["visits"], partner_id=pid), "partner_id", pid)
        same(platform.daily_revenue_by_partner(t["payments"], t["bookings"], t["partner_slots"]),
             platform.daily_revenue_by_partner(t["payments"], t["bookings"], t["partner_slots"],
                                               partner_id=pid), "partner_id", pid)
        same(platform.daily_reservations_by_partner(t["bookings"], t["partner_slots"]),
             platform.daily_reservations_by_partner(t["bookings"], t["partner_slots"],
                                                    partner_id=pid), "partner_id", pid)
        same(partner.reservation_status_share(t["bookings"], t["partner_slots"]),
             partner.reservation_status_share(t["bookings"], t["partner_slots"], pid),
             "partner_id", pid)
        same(partner.occupation_by_hour(t["bookings"], t["partner_slots"]),
             partner.occupation_by_hour(t["bookings"], t["partner_slots"], pid), "partner_id", pid)
        args = (t["partners"], t["feedback"], t["payments"], t["bookings"], t["partner_slots"])
        same(partner.partner_overview(*args), partner.partner_overview(*args, partner_id=pid),
             "partner_id", pid)
    for cid in (1, 2):
        same(client.client_engagement(t["companies"], t["company_staff"], t["visits"]),
             client.client_engagement(t["companies"], t["company_staff"], t["visits"], client_id=cid),
             "client_id", cid)
        cargs = (t["companies"], t["company_staff"], t["payments"], t["bookings"], t["members"],
                 t["visits"])
        same(client.cost_per_collaborator(*cargs), client.cost_per_collaborator(*cargs, client_id=cid),
             "client_id", cid)
        rargs = (t["companies"], t["company_staff"], t["risk_scores"])
        same(client.risk_score_delta(*rargs), client.risk_score_delta(*rargs, client_id=cid),
             "client_id", cid)
    for uid in (1, 54):
        same(member.member_activity(t["visits"]), member.member_activity(t["visits"], user_id=uid),
             "user_id", uid)
        same(member.activity_calendar(t["visits"]),
             member.activity_calendar(t["visits"], user_id=uid), "user_id", uid)
        same(member.member_gamification_stats(t["members"], t["visits"]),
             member.member_gamification_stats(t["members"], t["visits"], user_id=uid),
             "user_id", uid)
    # An unknown id gets a row of zeros from record results.
    unknown = partner.partner_overview(t["partners"], t["feedback"], t["payments"], t["bookings"],
                                       t["partner_slots"], partner_id=10 ** 12).collect()
    assert len(unknown) == 1 and unknown[0]["nps_avg"] == 0 and unknown[0]["total_repassado_30d"] == 0
    none = client.client_engagement(t["companies"], t["company_staff"], t["visits"],
                                    client_id=10 ** 12).collect()
    assert len(none) == 1 and none[0]["total_colaboradores"] == 0 and none[0]["taxa_adesao_pct"] == 0.0


@pytest.mark.parametrize("name", ["daily_revenue_by_partner", "revenue_by_zip", "list_members",
                                  "activity_calendar", "cost_per_collaborator",
                                  "sample_members_exact", "assign_staff_round_robin"])
def test_results_do_not_depend_on_partition_count(spark, name):
    job = getattr(jobs, name, None) or getattr(data_jobs, name)
    folder = data_dir(ODD)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Counter(map(tuple, job(spark, folder).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Counter(map(tuple, job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_refresh_then_query_reporting_views(spark, scratch):
    folder = data_dir("sf0.001")
    out = reporting.refresh_reporting_views(read_table(spark, folder, "visits"),
                                            read_table(spark, folder, "payments"),
                                            read_table(spark, folder, "site_events"), scratch)
    counts = {r["view"]: r["row_count"] for r in out.collect()}
    assert counts["user_funnel"] == 3
    assert reporting.register_reporting_views(spark, scratch) == list(reporting.REPORTING_TABLES)
    assert spark.sql("SELECT count(*) FROM dau_by_day").collect()[0][0] == counts["dau_by_day"]


def test_declare_tables_is_idempotent_and_listed(spark, scratch):
    from pulseboard.sources.catalog import declare_tables, list_tables
    cols = declare_tables(spark, scratch, database="declare_test")
    assert cols.where("column_name = 'id' AND nullable").count() == 0
    assert cols.count() == sum(len(table(n).columns) for n in REPORT_ORDER)
    again = declare_tables(spark, scratch, database="declare_test")
    assert sorted(again.collect()) == sorted(cols.collect())
    listed = [r["table"] for r in list_tables(spark, "declare_test").collect()]
    assert listed == sorted(REPORT_ORDER)
    assert spark.table("declare_test.members").count() == 0


def test_inventory_export_round_trips_through_json(spark):
    import json
    folder = data_dir("sf0.001")
    inv = data_jobs.table_inventory_export(spark, folder)
    from pulseboard.sources.io import latest_version, output_root
    path = latest_version(spark, output_root(spark), "table_inventory")
    back = {r["table_name"]: r for r in spark.read.json(path).collect()}
    for r in inv.collect():
        assert back[r["table_name"]]["row_count"] == r["row_count"]
        assert list(back[r["table_name"]]["sample"]) == list(r["sample"])
        for obj in r["sample"]:
            row = json.loads(obj)
            assert set(row) == set(table(r["table_name"]).columns)


def test_site_events_stream_equals_batch_load(spark):
    folder = data_dir(ODD)
    streamed = data_jobs.stream_site_events_ingest(spark, folder)
    loaded = data_jobs.load_site_events(spark, folder)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, loaded.collect()))


def test_active_minutes_and_scorecard_against_brute_force(spark):
    import datetime as dt
    from pulseboard.plans import member
    folder = data_dir(ODD)
    visits, members = read_table(spark, folder, "visits"), read_table(spark, folder, "members")
    got = {r["user_id"]: r["total_minutos_ativos_30d"]
           for r in member.member_gamification_stats(members, visits).collect()}
    pdf = visits.toPandas().drop_duplicates("id")
    bound = dt.datetime(2025, 12, 1)
    sel = pdf[(pdf["type"] == "CHECKIN") & (pdf["status"] == "FINISHED")
              & (pdf["created_at"] >= bound) & pdf["finished_at"].notna() & pdf["user_id"].notna()]
    micros = (sel["finished_at"] - sel["created_at"]).dt.total_seconds() * 1_000_000
    users = sel["user_id"].unique()
    from decimal import ROUND_HALF_EVEN, Decimal
    for uid in users:
        exact = Decimal(int(round(micros[sel["user_id"] == uid].sum()))) / Decimal(60_000_000)
        assert got[int(uid)] == int(exact.quantize(Decimal(1), rounding=ROUND_HALF_EVEN)), uid
    assert all(v == 0 for k, v in got.items() if k not in {int(u) for u in users})
    card = {r["user_id"]: r for r in member.member_scorecard(members, visits).collect()}
    totals = Counter()
    for r in member.member_activity(visits).collect():
        totals[r["user_id"]] += r["checkins"]
    for uid, r in card.items():
        assert r["total_checkins_30d"] == totals.get(uid, 0)
        assert abs(r["weekly_mean_checkins"] - totals.get(uid, 0) / 4.28) < 1e-9


def test_campaign_participation_against_pandas(spark):
    from pulseboard.gamification import campaigns
    folder = data_dir("sf0.01")
    staff, members = read_table(spark, folder, "company_staff"), read_table(spark, folder, "members")
    camp, part = campaigns.enrol_in_campaigns(staff, members)
    got = {(r["client_id"], r["name"]): r["total_participantes"]
           for r in campaigns.campaign_participation(camp, part).collect()}
    c, p = camp.toPandas(), part.toPandas()
    merged = c.merge(p, left_on="id", right_on="campaign_id", how="left")
    want = merged.groupby(["client_id_x", "name"])["user_id"].count().to_dict()
    assert got == {(int(k[0]), k[1]): int(v) for k, v in want.items()}


def test_upsert_daily_revenue_takes_later_arrivals(spark, scratch):
    import datetime as dt
    folder = data_dir("sf0.001")
    p, b, s = (read_table(spark, folder, n) for n in ("payments", "bookings", "partner_slots"))
    early = p.where(F.col("updated_at") < F.lit(dt.date(2025, 11, 15)).cast("timestamp_ntz"))
    flows.upsert_daily_revenue(early, b, s, f"{scratch}/state")
    merged = flows.upsert_daily_revenue(p, b, s, f"{scratch}/state")
    expected = jobs.partner_revenue_per_day(spark, folder).select("partner_id", "day", "total_revenue")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, expected.collect()))


def test_streaming_into_a_filled_store_adds_only_new_rows(spark, scratch):
    folder = data_dir("sf0.001")
    visits = read_table(spark, folder, "visits")
    parents = {n: read_table(spark, folder, n) for n in ("members", "partners")}
    load_into_store(spark, scratch, "visits", visits.where("id % 2 = 0"), "000000000000", parents)
    found = flows.ingest_stream(spark, f"{folder}/visits.parquet", "visits", scratch, parents)
    assert sorted(r["id"] for r in found.collect()) == sorted(
        r["id"] for r in data_jobs.load_visits(spark, folder).collect())


def test_stream_restarts_after_a_stop_between_merge_and_commit(spark, scratch):
    """Without its last commit file, a stream replays a batch that was merged already."""
    import pathlib
    folder = data_dir("sf0.001")
    _write_chunks(spark, "visits", _arrival_chunks(spark, folder, "visits", 2)[:1], f"{scratch}/src", 0)
    args = (spark, f"{scratch}/src/*", "visits", f"{scratch}/state", flows.CHECKINS_PER_PARTNER_DAY,
            flows.checkin_units)
    first = sorted(flows.running_total_stream(*args).collect())
    commits = pathlib.Path(f"{scratch}/state/_stream/commits")
    last = max((f for f in commits.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    assert sorted(flows.running_total_stream(*args).collect()) == first


def test_published_companies_hold_each_created_one_once(spark):
    from pulseboard.sources.io import output_root, read_published
    folder = data_dir("sf0.1")
    created = [r["cnpj"] for r in data_jobs.get_or_create_companies(spark, folder).where("created").collect()]
    table_now = read_published(spark, output_root(spark), "companies")
    counts = Counter(r["cnpj"] for r in table_now.collect())
    assert created and all(counts[c] == 1 for c in created)
    known, _new = lifecycle.known_and_new_companies(table_now)
    _mapping, again = lifecycle.get_or_create_companies(table_now)
    assert sorted(map(str, known.unionByName(again).collect())) == sorted(map(str, table_now.collect()))


def test_a_batch_is_compared_with_its_own_days_only(spark, scratch):
    """A second batch finds its repeats without reading the other days of a filled store."""
    visits = read_table(spark, data_dir("sf0.001"), "visits")
    load_into_store(spark, scratch, "visits", visits, "0")
    stored = read_store_table(spark, scratch, "visits")
    day = visits.where("created_at IS NOT NULL").selectExpr("to_date(created_at) AS d").first()["d"]
    same_day = read_store_table(spark, scratch, "visits", [day])
    plan = same_day._jdf.queryExecution().executedPlan().toString()
    assert f"PartitionFilters: [isnotnull(stored_day" in plan and str(day) in plan
    assert same_day.count() == stored.where(F.to_date("created_at") == day).count()
    assert read_store_table(spark, scratch, "visits", [None]).count() == stored.where("created_at IS NULL").count()

    late = visits.where(F.to_date("created_at") == day)
    new = late.dropDuplicates(["id"]).withColumn("id", F.col("id") + 10**9)
    counts = load_into_store(spark, scratch, "visits", late.unionByName(new), "1").first()
    assert (counts["accepted"], counts["rejected"]) == (new.count(), 0) and counts["skipped"] == late.count()


def test_running_totals_rewrite_touched_days_only(spark, scratch):
    day = "DATE '2025-01-01' + CAST(id % 50 AS INT)"
    units = spark.range(1000).selectExpr("id", "id % 3 AS partner_id", f"{day} AS day", "1L AS total_checkins")
    spec = flows.CHECKINS_PER_PARTNER_DAY
    assert flows.merge_batch(spark, scratch, spec, units, 0)
    late = units.where("id % 50 = 7").unionByName(units.where("id % 50 = 7").withColumn("id", F.col("id") + 5000))
    assert flows.merge_batch(spark, scratch, spec, late, 1) and not flows.merge_batch(spark, scratch, spec, late, 1)
    expected = units.unionByName(late).distinct().groupBy("partner_id", "day").agg(F.sum("total_checkins").alias("n"))
    found = flows.read_totals(spark, scratch, spec)
    assert sorted(map(tuple, found.select("partner_id", "day", "total_checkins").collect())) == sorted(map(tuple, expected.collect()))
    second = sorted(pathlib.Path(scratch).glob("batch-*1-*"))[0]
    assert spark.read.parquet(f"{second}/totals").select("day").distinct().count() == 1


def test_other_sessions_read_reports_by_name(spark, scratch):
    folder = data_dir("sf0.001")
    visits, payments, events = (read_table(spark, folder, n) for n in ("visits", "payments", "site_events"))
    reporting.refresh_reporting_views(visits, payments, events, scratch)
    other = spark.newSession()
    before = {n: other.table(f"reports.{n}").count() for n in reporting.REPORTING_TABLES}
    assert all(before.values())
    broken = payments.withColumn("amount_due", F.raise_error(F.lit("stopped")).cast("decimal(10,2)"))
    with pytest.raises(Exception, match="stopped"):
        reporting.refresh_reporting_views(visits.limit(0), broken, events, scratch)
    assert {n: other.table(f"reports.{n}").count() for n in before} == before
