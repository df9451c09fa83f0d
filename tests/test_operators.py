"""Unit tests of the shared operators on small rows built here, odd rows included."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from pulseboard.functions.core import round_half_even_ratio, since
from pulseboard.operators.relational import (
    dense_index, latest_k_per_group, share_of_total, to_series,
)
from pulseboard.operators.tables import index_by_key
from pulseboard.plans.lifecycle import sample_exact


def test_round_half_even_ratio_matches_decimal_rounding(spark):
    cases = [(s, n) for n in (1, 2, 3, 4, 7, 20, 40) for s in range(-45, 160, 7)]
    df = spark.createDataFrame(cases, "s long, n long")
    got = df.select("s", "n", round_half_even_ratio(F.col("s"), F.col("n"), 1).alias("r")).collect()
    for row in got:
        exact = (decimal.Decimal(row["s"]) / decimal.Decimal(row["n"])).quantize(
            decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN)
        assert row["r"] == exact, (row["s"], row["n"], row["r"], exact)


def test_round_half_even_ratio_zero_count_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "s long, n long")
    assert df.select(round_half_even_ratio(F.col("s"), F.col("n"))).collect()[0][0] is None


def test_since_has_no_upper_bound(spark):
    rows = [(dt.datetime(2025, 11, 30, 23, 59),), (dt.datetime(2025, 12, 1, 0, 0),),
            (dt.datetime(2026, 1, 10, 8, 0),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    kept = df.where(since("t", dt.date(2025, 12, 31), 30)).count()
    assert kept == 2


def test_latest_k_per_group_keeps_latest_dates(spark):
    rows = [(p, dt.date(2025, 1, d)) for p in (1, 2) for d in range(1, 11)] + [(3, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "p long, day date")
    out = latest_k_per_group(df, ["p"], F.desc("day"), 3).collect()
    by_p = {}
    for r in out:
        by_p.setdefault(r["p"], []).append(r["day"].day if r["p"] != 3 else 0)
    assert sorted(by_p[1]) == [8, 9, 10] and sorted(by_p[2]) == [8, 9, 10] and by_p[3] == [0]


def test_share_of_total_sums_to_one_and_handles_zero(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (2, "a", 0)], "p long, s string, n long")
    out = {(r["p"], r["s"]): r["share"] for r in share_of_total(df, "n", ["p"]).collect()}
    assert out[(1, "a")] == 0.75 and out[(1, "b")] == 0.25 and out[(2, "a")] == 0.0


def test_to_series_orders_labels_and_values_together(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 1, d), float(d)) for d in (3, 1, 2)],
                               "p long, day date, v double")
    r = to_series(df, ["p"], F.date_format("day", "yyyy-MM-dd"), F.col("v"),
                  F.datediff(F.lit(dt.date(9999, 1, 1)), F.col("day"))).collect()[0]
    assert r["labels"] == ["2025-01-03", "2025-01-02", "2025-01-01"]
    assert r["values"] == [3.0, 2.0, 1.0]


def test_dense_index_is_dense_and_ordered_across_partitions(spark):
    # Clustered keys with far outliers: partitions must still be balanced and ordered.
    ids = [7, 3, 100, 55, 56, 999, 1000, 4, 250, 10 ** 15, 10 ** 15 + 3, -(10 ** 12)]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    out = dense_index(df, ["id"], 4).collect()
    got = sorted((r["idx"], r["id"]) for r in out)
    assert [g[0] for g in got] == list(range(len(ids)))
    assert [g[1] for g in got] == sorted(ids)


def test_index_by_key_is_independent_of_partitioning(spark):
    df = spark.range(0, 2000).select((F.col("id") * 3 + 1).alias("k"))
    a = {r["k"]: r["idx"] for r in index_by_key(df.repartition(7), "k", rows_per_partition=300).collect()}
    b = {r["k"]: r["idx"] for r in index_by_key(df.repartition(2), "k", rows_per_partition=50).collect()}
    assert a == b and sorted(a.values()) == list(range(2000))


def test_sample_exact_size_seed_and_partitioning(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "id")
    dup = df.unionByName(df.limit(10))  # repeated keys count once
    s1 = sample_exact(dup.repartition(3), 0.4, seed=7, rows_per_partition=100)
    s2 = sample_exact(dup.repartition(8), 0.4, seed=7, rows_per_partition=1000)
    c1 = {r["id"] for r in s1.where("chosen").collect()}
    c2 = {r["id"] for r in s2.where("chosen").collect()}
    assert len(c1) == 401 and c1 == c2
    other = {r["id"] for r in sample_exact(df, 0.4, seed=8).where("chosen").collect()}
    assert other != c1
    assert s1.where("not chosen").count() == 1003 - 401


def test_conform_fills_omitted_columns_and_keeps_explicit_nulls(spark):
    from pulseboard.operators.tables import conform
    batch = spark.createDataFrame([(1, None, "Ana", "a@x", "pw"), (2, False, "Bia", "b@x", "pw")],
                                  "id int, active boolean, name string, email string, password string")
    when = dt.datetime(2025, 5, 1, 12, 0)
    out = {r["id"]: r for r in conform(batch, "members", when).collect()}
    assert out[1]["active"] is None and out[2]["active"] is False   # explicit values stay
    assert out[1]["diabetic"] is False and out[1]["created_at"] == when   # omitted: default
    assert out[1]["zip_code"] is None
    assert conform(batch, "members").schema.simpleString().startswith("struct<id:bigint,active")


def test_insert_if_absent_existing_wins_then_first_arrival_and_is_idempotent(spark):
    from pulseboard.operators.tables import insert_if_absent
    target = spark.createDataFrame([(1, "a")], "id long, k string")
    batch = spark.createDataFrame([(5, "a"), (4, "b"), (3, "b"), (6, None), (7, None)],
                                  "id long, k string")
    ins, rej = insert_if_absent(target, batch, ["k"])
    assert sorted(r["id"] for r in ins.collect()) == [3, 6, 7]
    assert sorted(r["id"] for r in rej.collect()) == [4, 5]
    again, _ = insert_if_absent(target.unionByName(ins), batch, ["k"])
    assert sorted(r["id"] for r in again.collect()) == [6, 7]   # null keys never conflict


def test_assign_ids_continue_after_target(spark):
    from pulseboard.operators.tables import assign_ids
    target = spark.createDataFrame([(10,), (40,)], "id long")
    batch = spark.createDataFrame([(9,), (2,), (5,)], "first long")
    got = {r["first"]: r["id"] for r in assign_ids(batch, "first", target).collect()}
    assert got == {2: 41, 5: 42, 9: 43}


def test_name_order_bytewise_by_default_and_collated_on_request(spark):
    from pulseboard.plans.partner import list_partners
    rows = [(1, True, "beta"), (2, True, "Alpha"), (3, True, " zeta"), (4, False, "aaa")]
    df = spark.createDataFrame(rows, "id long, active boolean, name string")
    assert [r["id"] for r in list_partners(df).collect()] == [3, 2, 1]
    assert [r["id"] for r in list_partners(df, "UNICODE_CI").collect()][1:] == [2, 1]


def test_inventory_samples_distinct_rows_even_when_copies_crowd_the_top(spark):
    from pulseboard.plans.quality import _smallest_ids
    rows = [(1,)] * 40 + [(2,)] * 40 + [(5,)] + [(3,)] * 7 + [(None,)]
    df = spark.createDataFrame(rows, "id long").repartition(3)
    assert _smallest_ids(df, 3, df.count()) == [1, 2, 3]
    assert _smallest_ids(df.where("id = 5"), 3, 1) == [5]
