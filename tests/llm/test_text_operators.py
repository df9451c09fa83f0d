"""Operators on document texts against plain versions of the same rules, on small rows.
All texts are made up for these tests."""

import collections
import math
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm import jaccard, mixing, packing, pii, quality, token_files, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, size string, rep string"


def prose(seed: int, n: int) -> str:
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(list("abcdefgh"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows; two columns have names that operators could use themselves."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed")
    texts = [base, near, base, base.upper(), prose(2, 90), None, "", " \n\t ", "one two", "One TWO",
             "x" * 3000, prose(3, 30) + "\n" + prose(3, 30) + "\n" + prose(3, 30), prose(4, 60_000),
             "a\xa0b  c \u2003d\r\n e", "né ñ $$ ## <|>", "one <|endoftext|> two"]
    rows = [(i, t, ["en", None, "fr"][i % 3], ["a", "b", None, ""][i % 4], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def test_word_hashes_agree_with_splitting():
    texts = [b"a b  a", b"", None, b" \n", "é ü".encode(), b"w" * 50, prose(5, 300_000).encode()]
    for text, found in zip(texts, words.word_hashes(texts)):
        split = (text or b"").split()
        assert len(found) == len(split) and len(set(found.tolist())) == len(set(split))
    assert words.word_hashes([b"x yy"])[0][1] == words.word_hashes([b"", b"a b c", b"yy"])[2][0]


def shingles(text):
    w = [x.encode().lower() for x in WORD.findall(text or "")]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {i: shingles(t) for i, t in texts_of(docs).items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
    found = {r["doc_id"]: tuple(r)[1:] for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = jaccard.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in group if group[i] == i}
    assert jaccard.near_duplicates(empty).count() == 0


def test_near_duplicates_joined_only_through_others(spark):
    """A chain of small edits: neighbours link, its ends do not, and all are one group."""
    w = prose(7, 200).split()
    rows = []
    for i in range(12):
        rows.append((11 - i, " ".join(w)))
        w[15 * i + 5] = f"edit{i}"
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}


def test_quality_figures(docs, empty):
    found = quality.with_quality(docs, "q").select("doc_id", "q.*").collect()
    texts = texts_of(docs)
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        w = WORD.findall(text)
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
        assert r["n_symbols"] == len(re.findall("[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert quality.with_quality(empty).count() == 0
    assert quality.keep_good(docs).columns == docs.columns


def test_quality_drops_texts_unlike_their_language(spark):
    good = [(i, "the " + " the cat ".join(prose(i, 80).split()), "en") for i in range(60)]
    bad = [(100, " ".join(f"{w}$$%#" for w in good[0][1].split()), "en"), (101, prose(200, 300).upper(), "en")]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == set(range(60))


def distance(p: collections.Counter, q: collections.Counter) -> float:
    def entropy(c):
        return -sum(v / sum(c.values()) * math.log2(v / sum(c.values())) for v in c.values() if v)
    middle = collections.Counter({k: p[k] / sum(p.values()) + q[k] / sum(q.values()) for k in p | q})
    return math.sqrt(max(0, entropy(middle) - (entropy(p) + entropy(q)) / 2))


def test_quality_rules_hold_few_texts_at_once(spark, monkeypatch):
    """Memory must not grow with the number of rows that Spark hands over at once."""
    plain = words.word_hashes

    def few(texts):
        assert len(texts) <= 1000
        return plain(texts)

    monkeypatch.setattr(quality, "word_hashes", few)
    docs = spark.range(2500).select(F.concat_ws(" ", F.lit("text"), "id").alias("text"), F.lit("en").alias("lang"))
    found = quality.with_quality(docs.coalesce(1), "q").select("text", "q.n_words", "q.word_chars").collect()
    assert len(found) == 2500
    assert all(r["n_words"] == 2 and r["word_chars"] == len(r["text"]) - 1 for r in found)


def test_distances_match_plain_counts(spark, monkeypatch):
    """Every language has a reference, however many there are, broadcast or not."""
    rows = [(i, prose(i % 700, 40 + i % 30) + " the a" * (i % 9), None if i % 1500 == 7 else f"l{i % 1500}")
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    chars, cells = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    own = {}
    for i, text, lang in rows:
        own[i] = (collections.Counter("space" if c == " " else "lower" for c in text),
                  collections.Counter((words.word_hashes([text.encode()])[0] >> np.uint64(52)).tolist()))
        chars[lang] += own[i][0]
        cells[lang] += own[i][1]

    def common(counts, lang):
        total = sum(cells[lang].values())
        return sum((collections.Counter({c if cells[lang][c] >= 0.004 * total else "rare": n})
                    for c, n in counts.items()), collections.Counter())

    for limit in (2000, 10):
        monkeypatch.setattr(quality, "BROADCAST_LANGUAGES", limit)
        found = quality.with_quality(docs, "q").select("doc_id", "lang", "q.*").collect()
        assert len(found) == len(rows)
        for r in found:
            mine, lang = own[r["doc_id"]], r["lang"]
            assert r["char_distance"] == pytest.approx(distance(mine[0], chars[lang]), abs=1e-6)
            assert r["word_distance"] == pytest.approx(
                distance(common(mine[1], lang), common(cells[lang], lang)), abs=1e-6)
            assert r["kept"] == (not r["base_failed"] and r["char_distance"] <= 0.3 and r["word_distance"] <= 0.4)


@pytest.mark.parametrize("text, spans", [
    ("write to jo@example.com.", ["email:9:23"]),
    ("write to jo at example dot com now", ["email:9:30"]),
    ("jo [at] mail.example (dot) org", ["email:0:30"]),
    ("j\u043e@ex\u0430mple.com", ["email:0:14"]),
    ("call plus four one five five five five zero one two three", ["phone:5:57"]),
    ("host one two dot three dot four five dot six", ["ip:5:44"]),
    ("10.0.0.256 and 10.0.0.25", ["ip:15:24"]),
    ("4111 1111 1111 1111, 4111 1111 1111 1112", ["card:0:19"]),
    ("meet at noon. dot your letters, one two", []),
    ("@@@ a@b @c.d", []),
])
def test_personal_data_places(text, spans):
    assert [f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in pii.find_all(text)[1]] == spans


def test_long_runs_are_searched_in_linear_time():
    assert pii.find_all("a" * 300_000 + "1" * 300_000 + " " * 300_000 + "@" * 1000)[1] == []


def test_redaction_keeps_rows_and_columns(docs, empty):
    assert texts_of(pii.redact(docs)) == texts_of(docs)
    assert pii.redact(docs).columns == docs.columns
    assert pii.redact_text("+44 20 7946 0958 or jo@example.com") == "[PHONE] or [EMAIL]"
    assert empty.select(pii.personal_data("text")).count() == 0
    null = docs.where("text is null").select(pii.personal_data("text").alias("p")).select("p.*").first()
    assert null["spans"] == "" and null["base_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def plain_ids(tokenizer, text):
    found = Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False)
    return np.array([*found.ids, 1], np.uint32).tobytes()


def test_packing_round_trip(docs, empty, tokenizer):
    pieces = packing.pack(docs, tokenizer).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] in {1 << i for i in range(12)} and len(p["input_ids"]) == 4 * p["length"] for p in pieces)
    for doc, text in texts_of(docs).items():
        own = sorted((p["start"], bytes(p["input_ids"])) for p in pieces if p["doc_id"] == doc)
        assert b"".join(ids for _, ids in own) == plain_ids(tokenizer, text)
    assert packing.pack(empty, tokenizer).count() == 0


def test_token_files_round_trip(spark, docs, empty, tokenizer, scratch):
    more = docs.unionByName(docs.withColumn("doc_id", docs.doc_id + 1000))
    token_files.write_token_files(more, f"{scratch}/files", tokenizer)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect())
    start = 0
    for r, (doc, text) in zip(found, sorted(texts_of(more).items()), strict=True):
        ids = plain_ids(tokenizer, text)
        assert (r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) == (doc, start, len(ids) // 4, ids)
        start += r["n_tokens"]
    some = token_files.read_token_files(spark, f"{scratch}/files", [3, 1004]).collect()
    assert sorted(some) == [r for r in found if r["doc_id"] in (3, 1004)]
    token_files.write_token_files(empty, f"{scratch}/none", tokenizer)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_a_few_dense_texts_share_a_dictionary(spark, tokenizer, scratch):
    """Too few to train on, and hard to compress."""
    dense = ["".join(map(chr, np.random.default_rng(i).integers(0x4e00, 0x9fff, 4000))) for i in range(5)]
    token_files.write_token_files(spark.createDataFrame(list(enumerate(dense)), "doc_id long, text string"),
                                  f"{scratch}/files", tokenizer)
    found = token_files.read_token_files(spark, f"{scratch}/files").collect()
    assert {r["doc_id"]: bytes(r["ids"]) for r in found} == {i: plain_ids(tokenizer, t) for i, t in enumerate(dense)}
    assert len(spark.read.parquet(f"{scratch}/files/dictionary").first()["dictionary"]) > 10_000


def test_files_follow_the_order_of_ids(spark, scratch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.range(5000).selectExpr("id * 7919 % 5000 as doc_id", "'word ' || id as text")
    token_files.write_token_files(rows, f"{scratch}/files", tokenizer)
    files = spark.read.parquet(f"{scratch}/files/segments").groupBy(F.input_file_name().alias("file")).agg(
        F.min("first_id").alias("first"), F.max("last_id").alias("last")).orderBy("file").collect()
    assert len(files) > 1 and all(a["last"] < b["first"] for a, b in zip(files, files[1:]))


def test_mix_meets_its_targets(spark, docs, empty):
    found = mixing.mix(docs).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in texts_of(docs).items()}
    assert {r["doc_id"]: r["size"] for r in found} == size
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target = collections.Counter(), {}
    for r in found:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert sorted(mixing.mix(docs.repartition(5)).collect()) == sorted(found)
    assert mixing.mix(empty).count() == 0
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(taken.values())


def test_excess_over_the_limit_is_shared_again(spark):
    rows = spark.createDataFrame([("a", 10, 1), ("b", 1, 2), ("c", 1, 3)], "source string, source_size long, weight int")
    assert {r["source"]: r["target"] for r in mixing.targets(rows).collect()} == {"a": 6.0, "b": 3.0, "c": 3.0}


def test_repeated_ngrams_are_all_found(spark):
    rows = [(doc, 0, gram) for gram in range(400) for doc in range((1, 1, 2, 3, 900)[gram % 5] if gram < 50 else gram % 4)]
    postings = spark.createDataFrame(rows, "doc long, pos int, gram long").repartition(7)
    count = collections.Counter(gram for _, _, gram in rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = jaccard._repeated(postings).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.doc, r.gram) for r in found} >= {(doc, gram) for doc, _, gram in rows if count[gram] > 1}
    assert all(r.many for r in found if count[r.gram] > 2)
    assert len(found) == len({(r.doc, r.gram) for r in found})
    assert sum(count[r.gram] == 1 for r in found) <= 2 * 8
