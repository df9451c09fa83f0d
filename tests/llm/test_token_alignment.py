"""Alignment of two tokenizers against a plain version, token by token. All texts are made up
for these tests."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm import alignment
from pulseboard.llm.tokens import Encoder, PieceEncoder

TEXTS = ["the cat", "The cat sat on the unbelievable mat.", None, "", " ", "a  b   c ", "▁x", "a▁ b", "<s> <|endoftext|>",
         "naïve café \U0001f600\U0001f600 ﬁ", "a\nb\t\r\n  c", "=" * 700 + "a" * 999, "1234567 3.14159", "the cat", "\x00 z",
         "qzxv" * 500]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string, link int").repartition(3)


def plain_alignment(texts, byte_file, piece_file):
    """Per text the groups ([A ids], [B ids]), found by walking through both token lists."""
    a_tokens, b_tokens = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a_tokens.encode_special_tokens = True
    spelt_a = alignment._byte_level(a_tokens)
    result = []
    for text in texts:
        groups = []
        if text:
            a = a_tokens.encode(" " + text, add_special_tokens=False).ids
            b = b_tokens.encode(text, num_threads=1)
            spelt = [[spelt_a[i] for i in a],
                     [bytes([int(p[3:-1], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in zip(b, map(b_tokens.id_to_piece, b))]]
            if all(b"".join(s) == (" " + text).encode() for s in spelt):
                ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelt]
                start = [0, 0]
                for cut in sorted(set(ends[0]) & set(ends[1])):
                    stop = [e.index(cut) + 1 for e in ends]
                    groups.append((a[start[0]:stop[0]], b[start[1]:stop[1]]))
                    start = stop
        result.append(groups)
    return result


@pytest.mark.parametrize("shared", [1 << 20, 40])
def test_alignment_matches_plain_version(docs, files, monkeypatch, shared):
    monkeypatch.setattr(alignment, "SHARED_LINKS", shared)
    expected = plain_alignment(TEXTS, *files)
    assert sum(not g for g in expected) == 4 and max(len(a) * len(b) for g in expected for a, b in g) > 1
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in expected]
    count = Counter(link for own in links for link in own)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    aligned = alignment.stored(alignment.align(docs, *files))
    found = {r["doc_id"]: r for r in alignment.score_links(aligned, alignment.count_links(aligned)).collect()}
    for i, (groups, own) in enumerate(zip(expected, links)):
        r = found[i]
        assert r["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (r["n_a"], r["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (r["n_groups"], r["n_links"]) == (len(groups), sum(own.values()))
        assert r["n_best"] == sum(n for link, n in own.items() if count[link] == most[link[0]])
        assert r["count_sum"] == sum(n * count[link] for link, n in own.items())


def test_long_groups_are_counted_not_listed():
    """One group of a million A and a million B tokens."""
    n = 10**6
    groups, ids = np.zeros(n, np.int64), np.arange(n) % 3
    owner, links, times = alignment._links(np.zeros(1, np.int64), groups, ids, groups, ids % 2)
    assert len(links) == 6 and times.sum() == n * n and set(owner) == {0}


def test_empty_tables(docs, files):
    aligned = alignment.stored(alignment.align(docs.limit(0), *files))
    assert alignment.score_links(aligned, alignment.count_links(aligned)).count() == 0


@pytest.mark.parametrize("max_words", [5, 10**6])
def test_ids_equal_those_of_the_libraries(files, max_words):
    texts = [t or "" for t in TEXTS] + ["don't, a., 1. é.", "x <|endoftext|> y.", "  a \xa0b", "a \n b ."]
    for special in (True, False):
        library = Tokenizer.from_file(files[0])
        library.encode_special_tokens = not special
        expected = [np.array(library.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in texts]
        assert Encoder(files[0], max_words, special)(texts) == expected
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    assert PieceEncoder(files[1], max_words)(texts) == [
        np.array(model.encode(t, num_threads=1), np.uint32).tobytes() for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_letters_skip_the_library_steps_before_its_model(files, name, monkeypatch):
    """Hundreds of made-up words, some with signs, accents or other scripts behind letters."""
    path = os.path.join(os.path.dirname(files[0]), name)
    words = [f"{a}{b}{c}" for a in ("qua", "Éto", "ße", "x", "Ñandú") for b in ("rel", "ÿx", "IT", "ŉo") for c in (
        "", "no", "ish", "ą", ".", ",\nThe", "***", "'s", "'tis", "9", "_a", "\tb", "-bo")]
    hard = ["İx", "éx", "xé.", "abвг", "вг", "\xaab", "x\xbd", "ǅo", "a‍b",
            "中a", "a中", "", "'ll", "a\x00b", "ab\n"]
    library = Tokenizer.from_file(path)
    encode = Encoder(path)
    handed = []
    monkeypatch.setattr(encode, "_encode", lambda texts, own=encode._encode: handed.extend(texts) or own(texts))
    for texts in ([" ".join(words), *words], [" ".join(hard), *hard, *(f"x {w}  {w}" for w in hard)]):
        assert encode(texts) == [np.array(library.encode(t, add_special_tokens=False).ids, np.uint32).tobytes()
                                 for t in texts]
        assert texts[1] != words[0] or len(handed) < 30     # of 260 words
