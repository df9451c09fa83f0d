"""Aligning the tokens of two tokenizers over the same texts.

Where a token of each tokenizer ends at the same byte, the text is cut; the tokens between
two cuts form a group, and every two of different tokenizers in it are linked. Groups are
found for whole batches at once by pointer jumping: every token points to the token of the
other tokenizer that overlaps it and reaches farthest to the right, and pointers are
followed in doubling steps until each leads to the last token of its group.

How common a link is tells whether it is worth using, for instance to carry embeddings from
one vocabulary to the other. Links are counted by the documents that hold them. To look
these counts up, the most frequent links, up to a fixed number, are sent to all tasks, and
only the rest is joined, so that common links are never shuffled per document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tokens import Encoder, PieceEncoder
from pulseboard.sources.io import ensure_checkpoint_dir, materialize, output_root

GROUP_CHARS = 1_000_000     # of texts aligned at a time
SHARED_LINKS = 1 << 20      # sent to all tasks: 17 MB at most
HELD_LINKS = 1 << 22        # counted by a task at a time
LISTED_LINKS = 256          # in a group before its repeated tokens are counted instead of listed
KEYS = 1 << 32              # a link is one number: first id * KEYS + second id

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links binary, times binary")


class Spellings:
    """A table of byte strings that can be put together in one step."""

    def __init__(self, entries: list[bytes]):
        self.sizes = np.array([len(e) for e in entries], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(entries), np.uint8)

    def joined(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all `codes` in a row, and where each ends."""
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.firsts[codes] - ends + sizes, sizes) + np.arange(sizes.sum())], ends


def _byte_level(tokenizer) -> list[bytes]:
    """The bytes of each token. Byte-level vocabularies write printable bytes of Latin-1 as
    they are and the others, in order, as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        entries[i] = bytes(byte_of[c] for c in token)
    return entries


def _pieces(model) -> list[bytes]:
    return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


@cache
def _tools(byte_tokenizer: str, piece_model: str):
    a, b = Encoder(byte_tokenizer, special=False, before=" "), PieceEncoder(piece_model)
    spelt_a, spelt_b = _byte_level(a.tokenizer), _pieces(b.model)
    listed = Spellings([b"%d%s" % (i, sign) for i in range(max(len(spelt_a), len(spelt_b))) for sign in (b",", b"|", b";")])
    return a, b, Spellings(spelt_a), Spellings(spelt_b), listed


def group_numbers(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group, counted from 0, of each token of two tokenizers whose tokens end at these
    bytes. Both cover the same bytes without gaps."""
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    target = np.concatenate([np.where(b_ends[over_a] > a_ends, n + over_a, np.arange(n)), over_b])
    while True:
        jumped = target[target]
        if np.array_equal(jumped, target):
            break
        target = jumped
    number = np.cumsum(target[:n] == np.arange(n)) - 1
    return number[target[:n]], number[target[n:]]


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive `values`, `counts` at a time."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _counted(groups: np.ndarray, ids: np.ndarray, long: np.ndarray):
    """(groups, ids, times), sorted by group. In `long` groups each id is listed once."""
    times = np.ones(len(ids), np.int64)
    if long.any():
        repeats = long[groups]
        keys, n = np.unique(groups[repeats] * KEYS + ids[repeats], return_counts=True)
        groups, ids = np.append(groups[~repeats], keys // KEYS), np.append(ids[~repeats], keys % KEYS)
        times = np.append(times[~repeats], n)
        order = np.argsort(groups, kind="stable")
        groups, ids, times = groups[order], ids[order], times[order]
    return groups, ids, times


def _links(doc_of: np.ndarray, a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray):
    """Distinct (document, link) with the number of token pairs behind each. `doc_of` gives
    the document of each group; the result is sorted by it."""
    n = len(doc_of)
    long = np.bincount(a_group, minlength=n) * np.bincount(b_group, minlength=n) > LISTED_LINKS
    a_group, a, a_times = _counted(a_group, a, long)
    b_group, b, b_times = _counted(b_group, b, long)
    partners = np.bincount(b_group, minlength=n)
    first = np.cumsum(partners) - partners
    each = partners[a_group]
    left = np.repeat(np.arange(len(a)), each)
    right = np.arange(len(left)) + np.repeat(first[a_group] - np.cumsum(each) + each, each)
    number, links = pd.factorize(a[left] * KEYS + b[right])
    found, distinct = pd.factorize(doc_of[a_group[left]] * len(links) + number)
    times = np.bincount(found, a_times[left] * b_times[right], len(distinct)).astype(np.int64)
    return distinct // max(len(links), 1), links[distinct % max(len(links), 1)], times


def _align(docs: list, texts: list[str], tools) -> pd.DataFrame:
    encode_a, encode_b, spelt_a, spelt_b, listed = tools
    ids = [[np.frombuffer(i, np.uint32) for i in encode(texts)] for encode in (encode_a, encode_b)]
    source = [b" " + t.encode() if t else b"" for t in texts]
    same = np.array([len(s) > 0 and spelt_a.sizes[a].sum() == len(s) == spelt_b.sizes[b].sum()
                     for s, a, b in zip(source, *ids)], bool)
    for found, spelt in zip(ids, (spelt_a, spelt_b)):
        for i in np.flatnonzero(same):
            same[i] = spelt.joined(found[i])[0].tobytes() == source[i]
    held = np.flatnonzero(same)
    result = pd.DataFrame({"doc_id": docs, "groups": "", "links": b"", "times": b""}, dtype=object)
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        result[name] = 0
    if not len(held):
        return result

    a, b = (np.concatenate([found[i] for i in held]).astype(np.int64) for found in ids)
    n_a, n_b = (np.array([len(found[i]) for i in held]) for found in ids)
    a_group, b_group = group_numbers(np.cumsum(spelt_a.sizes[a]), np.cumsum(spelt_b.sizes[b]))
    a_size, b_size = np.bincount(a_group), np.bincount(b_group)
    last = a_group[np.cumsum(n_a) - 1]
    n_groups = np.diff(last, prepend=-1)
    doc_of = np.repeat(np.arange(len(held)), n_groups)

    # "a1,a2|b1;...": a comma behind each id but the last of its side of a group.
    ends_a, ends_b = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + (np.cumsum(b_size) - b_size)[a_group]] = 3 * a + ends_a
    codes[np.arange(len(b)) + np.cumsum(a_size)[b_group]] = 3 * b + 2 * ends_b
    letters, ends = listed.joined(codes)
    stops = ends[np.cumsum(n_a + n_b) - 1]
    groups = [letters[i:j - 1].tobytes().decode() for i, j in zip([0, *stops[:-1]], stops)]

    owner, links, times = _links(doc_of, a_group, a, b_group, b)
    bounds = np.searchsorted(owner, np.arange(1, len(held)))
    found = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": _sums(a_size * b_size, n_groups),
             "groups": groups, "links": [p.tobytes() for p in np.split(links, bounds)],
             "times": [p.tobytes() for p in np.split(times.astype(np.uint32), bounds)]}
    for name, values in found.items():
        result.loc[held, name] = pd.Series(list(values), index=held, dtype=result[name].dtype)
    return result


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per document with the aligned tokens of a byte-level tokenizer of the
    `tokenizers` library (A) and a `sentencepiece` model (B).

    `groups` lists the ids of each group, as in "5,7|12;9|3,4": those of A before the bar,
    those of B behind it. `n_a`, `n_b` and `n_groups` count them, and `n_links` all pairs of
    an A and a B token in one group. `links` holds the distinct pairs of ids, each as the
    64-bit integer A * 2**32 + B, and `times` how often each occurs, as 32-bit integers.

    B puts a space before each text, so A gets one too. Null and empty texts, and those that
    the tokens of A or B do not spell exactly, have no tokens and zeros. Both files must be
    readable by all workers. Repeated rows give one row each; an empty table gives none.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = _tools(byte_tokenizer, piece_model)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            part = np.cumsum([len(t) for t in texts]) // GROUP_CHARS
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1) if texts else ():
                yield _align(batch["doc_id"].iloc[rows].tolist(), [texts[i] for i in rows], tools)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInPandas(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, documents, best) for each link of the rows of `align`: how many of the documents
    hold it, and whether no other link of its first id is held by more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def counted() -> pd.DataFrame:
            links, n = np.unique(np.concatenate(held) if held else np.zeros(0, np.int64), return_counts=True)
            return pd.DataFrame({"link": links, "documents": n})

        for batch in batches:
            for links in batch["links"]:
                held.append(np.frombuffer(links, np.int64))
                size += len(held[-1])
                if size > HELD_LINKS:
                    yield counted()
                    held, size = [], 0
        yield counted()

    totals = materialize(aligned.select("links").mapInPandas(count, "link long, documents long")
                         .groupBy("link").agg(F.sum("documents").alias("documents")))
    first = F.shiftright("link", 32).alias("first")
    most = totals.groupBy(first).agg(F.max("documents").alias("most"))
    return totals.withColumn("first", first).join(most, "first").select(
        "link", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _common(counts: DataFrame) -> int:
    """The smallest power of two so that at most SHARED_LINKS links are in as many documents."""
    level = F.floor(F.log2("documents")).cast("int").alias("level")
    total = 0
    for r in counts.groupBy(level).count().orderBy(F.desc("level")).collect():      # 63 rows at most
        total += r["count"]
        if total > SHARED_LINKS:
            return 2 << r["level"]
    return 1


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The rows of `aligned` without `links` and `times`, but with `n_best`, the number of
    token pairs whose link is the best of its first id, and `count_sum`, the documents that
    hold each pair's link, added up."""
    spark = aligned.sparkSession
    counts = materialize(counts)
    least = _common(counts)
    common = counts.where(F.col("documents") >= least).toPandas().sort_values("link")
    shared = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("link", "documents", "best")])
    plain = [c for c in aligned.columns if c not in ("links", "times")]

    def look_up(links: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, documents, best = shared.value
        rows = []
        for own, n in zip(links, times):
            own, n = np.frombuffer(own, np.int64), np.frombuffer(n, np.uint32).astype(np.int64)
            at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
            hit = known[at] == own if len(known) else np.zeros(len(own), bool)
            rows.append((int(n[hit][best[at[hit]]].sum()), int((n[hit] * documents[at[hit]]).sum()), own[~hit], n[~hit]))
        return pd.DataFrame(rows, columns=["n_best", "count_sum", "rare", "times"])

    found = F.pandas_udf(look_up, "n_best long, count_sum long, rare array<long>, times array<long>")
    scored = materialize(aligned.select(*plain, found("links", "times").alias("found"))
                         .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.inline(F.arrays_zip("found.rare", "found.times"))).toDF("row", "link", "times")
            .join(counts, "link").groupBy("row").agg(
                F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
                F.sum(F.col("times") * F.col("documents")).alias("rare_sum")))
    return scored.join(rare, "row", "left").select(
        *plain, (F.col("found.n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("found.count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))


def stored(rows: DataFrame) -> DataFrame:
    """`rows` written as a compressed table to the shared folder for intermediate results."""
    spark = rows.sparkSession
    path = f"{ensure_checkpoint_dir(spark) or output_root(spark)}/aligned-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
