"""Vector search, URL rules, chat examples, components and the grade model on small rows.
All texts are made up for these tests."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from pulseboard.llm import chat, ordinal, topk, urls
from pulseboard.llm.components import connected_components


def test_top_k_matches_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = [r.normal(size=8).round(2).tolist() for _ in range(400)]
    vectors[20:60] = [vectors[0]] * 40      # ties
    vectors[70], vectors[71], vectors[72] = None, [1.0, None] + [0.0] * 6, [float("nan")] * 8
    vectors[73], vectors[74], vectors[75] = [float("inf")] * 8, [2.0], []
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = topk.top_k(rows.withColumn("shard", F.lit("x")), F.col("vec_id") % 50 == 0, 5, shard_rows=30)
    usable = {i: np.floor(256 * np.array((v + [0.0] * 8)[:8], np.float32).astype(float))
              for i, v in enumerate(vectors) if i not in (70, 71, 72, 73)}
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert topk.top_k(rows.limit(0), F.lit(True)).count() == 0
    assert topk.top_k(rows.limit(3), F.lit(True), 5).count() == 6


def test_top_k_of_large_components_is_exact(spark):
    """Inner products beyond 2**53 and beyond a long, and repeated query rows."""
    r = np.random.default_rng(5)
    size = [1.0, 1e5, 3e7, 1e12, 1e200]
    vectors = [(r.normal(size=4) * size[i % 5]).tolist() for i in range(300)]
    vectors[7] = [1e308, 0.0, 0.0, 0.0]     # infinite once scaled
    vectors[0] = vectors[50] = [3e7, 3e7 + 0.25, -3e7, 1.0]
    for i in range(100, 140):               # differ only far behind the first digits
        vectors[i] = [3e7, 3e7, 3e7, float(i % 20)]
    rows = spark.createDataFrame([(0, vectors[0]), *enumerate(vectors)], "vec_id long, embedding array<double>")
    found = topk.top_k(rows, F.col("vec_id") % 50 == 0, 5, shard_rows=40)
    usable = {i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate(vectors) if i != 7}
    expected = []
    for q in range(0, 300, 50):
        scores = {i: max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(usable[q], v)))) for i, v in usable.items()}
        hits = [i for i in [0, *usable] if i != q]
        best = sorted((-scores[i], i) for i in hits)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_blocks_are_skipped():
    r = np.random.default_rng(1)
    vectors = np.repeat(np.eye(16) * 1000, 256, axis=0) + r.integers(0, 9, (4096, 16))
    index = topk.BlockIndex(np.arange(4096), vectors)
    seen = []
    index.blocks = type("Seen", (list,), {"__getitem__": lambda s, i: (seen.append(i), list.__getitem__(s, i))[1]})(index.blocks)
    index.search(np.array([5]), vectors[5:6], 5)
    assert len(set(seen)) <= 4 < len(index.blocks)


def test_url_rules_match_plain_search(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("org", "/x/", "block"),
             ("org", "/x/y/", "allow"), ("a.com", "/x/", "allow")]
    links = [None, "", "a.com/x/", "http://A.com/x/1?q#f", "https://b.a.com/x/", "x://c.b.a.com/x/#", "http://ba.com/x/",
             "http://org", "http://x.org/x/y/z", "http://org?x", "http://a.com:80/x/", "http://é.org/x/", "http:///x/"]
    pages = spark.createDataFrame([(i % 40, links[i % len(links)], "k") for i in range(300)], "page_id long, url string, key string")
    expected = []
    for page, url, _ in pages.collect():
        m = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]) if url and "://" in url else None
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        best = max(((len(h + p), v == "block", h + p, v) for h, p, v in rules
                    if (host == h or host.endswith("." + h)) and path.startswith(p)), default=(0, 0, None, "allow"))
        expected.append((page, host, path, best[2], best[3]))
    found = urls.filter_urls(pages, spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert urls.filter_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_chat_examples(spark):
    said = ["hi", None, "</s>[INST] <|end|> <\\|x [/INST]", "", "<" * 50, "bye\n"]
    rows = [(1, i, ["user", "assistant"][i % 2], t, "z") for i, t in enumerate(said)]
    rows += [(1, 6, "user", "open", "z"), (2, None, None, "alone", "z"), (3, 0, "assistant", "x", "z"), (3, 0, "assistant", "x", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")
    examples = {(r["conv_id"], r["example"]): r for r in chat.format_chats(turns).collect()}
    assert sorted(examples) == [(1, 0), (1, 1), (1, 2), (1, 3), (2, 0), (3, 0), (3, 1)]
    own = [(r[2] or "", r[3] or "") for r in rows if r[0] == 1]
    for i in range(3):
        r = examples[1, i]
        assert chat.parse_turns(r["text"]) == own[:2 * i + 2]
        assert chat.unescape(r["text"][r["loss_start"]:r["loss_end"]]) == own[2 * i + 1][1]
    assert chat.parse_turns(examples[1, 3]["text"]) == own and examples[1, 3]["loss_end"] == 0
    summary = {r["conv_id"]: r for r in chat.check_chats(turns).collect()}
    assert summary[1]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
    assert summary[3]["loss_chars"] == 2 and summary[2]["n_turns"] == 1
    assert chat.check_chats(turns.limit(0)).count() == 0


def test_roles_may_hold_marks(spark):
    roles = ["a|>b", "|>", "<|x|>", "a|", "\\|\\>", "|\\>"]
    turns = spark.createDataFrame([(1, i, r, "hi") for i, r in enumerate(roles)],
                                  "conv_id long, turn long, role string, text string")
    assert chat.parse_turns(chat.format_chats(turns).first()["text"]) == [(r, "hi") for r in roles]


def test_escaping_is_reversible():
    for text in ("<|end|>", "<\\|end|>", "<\\\\</s>", "[INST][/INST]", "\\[INST]", "<<SYS>>", "a<b|c"):
        assert chat.unescape(chat.escape(text)) == text
        assert "<|" not in chat.escape(text) and "[INST]" not in chat.escape(text)


def test_components(spark):
    links = [(1, 2), (3, 2), (9, 3), (9, 9), (20, 21), (21, 20), (None, 5)] + [(i, i + 1) for i in range(100, 160)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {1: 1, 2: 1, 3: 1, 9: 1, 20: 20, 21: 20} | {i: 100 for i in range(100, 161)}
    assert sorted(map(tuple, found)) == sorted(expected.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_grades_of_unseen_texts(spark):
    r = np.random.default_rng(2)
    common = ["".join(r.choice(list("abcdef"), 3)) for _ in range(200)]

    def text(grade):
        words = list(r.choice(common, 60))
        if grade < 2:
            words[::12] = ["vile" if grade == 0 else "spam!"] * 5
        return " ".join(words)

    rows = [(i, text(i % 3), i % 3) for i in range(900)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = ordinal.fit_on_sample(docs.drop("grade"), docs.where("doc_id < 600").select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    found = docs.where("doc_id >= 600").select("grade", ordinal.grade(docs, model).alias("g")).select("grade", "g.*").toPandas()
    assert len(found) == 302
    rated = found.dropna()
    assert (rated["kept"] == (rated["grade"] == 2)).mean() > 0.95
    assert rated.groupby("grade")["expected_grade"].mean().is_monotonic_increasing
    longer = docs.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 200))
    model = ordinal.fit_on_sample(longer.drop("grade"), docs.where("doc_id < 600").select("doc_id", "grade"))
    assert longer.where("doc_id < 600").agg(F.min(F.length("text"))).first()[0] > 40_000
    assert model.weights.any()
    odd = docs.where("doc_id < 600").select("doc_id", "grade").unionByName(
        docs.limit(3).select("doc_id", F.lit(9).alias("grade")))
    assert ordinal.fit_on_sample(docs.drop("grade"), odd).weights.any()
    assert docs.limit(0).select(ordinal.grade(docs, model)).count() == 0
    unrated = ordinal.fit_on_sample(docs.drop("grade"), docs.where("grade > 5").select("doc_id", "grade"))
    assert not unrated.weights.any()
