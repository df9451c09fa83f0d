"""Exact duplicates and spelling variants against plain versions. All texts are made up for
these tests."""

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pulseboard.llm import exact, spelling

ROW = "doc_id long, text string, keep_id string, digest int, row int"


def test_copies_match_plain_grouping(spark):
    long = "Lorem ipsum " * 40
    texts = [None, "", "Same Text", "same text", "SAME TEXT", "É", "é", long + "a", long + "b", long + "A", " ", "solo",
             "same texts", "x" * 100_000, "X" * 100_000]
    rows = [(i, t, "k", 1, 2) for i, t in enumerate(texts)] + [(3, "same text", "k", 1, 2), (None, "solo", "k", 1, 2)]
    docs = spark.createDataFrame(rows, ROW).repartition(4)
    found = exact.mark_copies(docs.withColumn("sha", exact.text_sha256("text")), keep=["sha"]).collect()
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc)
    expected = Counter((doc, max((d for d in own if d is not None), default=None), len(own))
                       for own in groups.values() for doc in own)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups) == len({r["sha"] for r in found})
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])
    assert exact.mark_copies(docs.limit(0)).count() == 0


def test_only_likely_copies_are_hashed_whole(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.pandas_udf(StringType())
    def counting(texts: pd.Series) -> pd.Series:
        seen.add(len(texts))
        return texts
    monkeypatch.setattr(exact, "text_sha256", counting)
    rows = [(i, "a" * i) for i in range(50)] + [(100, "b" * 7), (101, "a" * 9)]
    assert exact.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).count() == 52
    assert seen.value == 2


def plain_variants(texts, letters="abcdefghijklmnopqrstuvwxyzßàéÿ÷"):
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    n = {w: c for w, c in count.items() if c >= 3 and len(w) >= 5}
    near, form = {}, {}
    for w in n:
        edits = ({w[:i] + a + w[i + k:] for i in range(len(w) + 1) for a in letters for k in (0, 1)}
                 | {w[:i] + w[i + 1:] for i in range(len(w))})
        near[w] = sorted((x for x in edits - {w} if x in n), key=lambda x: (-n[x], x))
        form[w] = near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def test_variants_match_plain_search(spark):
    r = np.random.default_rng(5)
    words = ["".join(r.choice(list("aabé÷"), r.integers(4, 8))) for _ in range(400)] + ["Straße", "straßen", "aaaaa", "aaaaaa"]
    often = 0.98 ** np.arange(len(words))
    texts = [" ".join(r.choice(words, 50, p=often / often.sum())) for _ in range(400)] + [None, "", "don't 12", "ÀAAAA, àaaaa; Àaaaa"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    found = sorted((x["word"], x["form"] or "", x["root"], x["n"], x["n_near"], x["form_n"] or 0)
                   for x in spelling.spelling_variants(docs).collect())
    assert found == plain_variants(texts)
    assert any(f[1] and f[1] != f[2] for f in found)      # some forms lead on to others
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_words(spark):
    docs = spark.createDataFrame([("letters " * 300_000 + "end",)], "text string")
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == {"letters": 300_000}
