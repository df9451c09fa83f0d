"""Near duplicates: an exact Jaccard join of documents on their word n-grams.

Two documents link when the n-grams they share are at least 80% of those either has. Such
a pair must share one of the first n - ceil(0.8 n) + 1 n-grams of each document in any
fixed order of all n-grams, so only these prefixes are joined. Rare n-grams come first in
the order, which keeps the joined groups small. Pairs then pass three filters that never
drop a link: on the sizes, on the positions of the shared n-gram, and on the rest of the
sets by 512 parity bits, which differ in no more places than the sets do. What is left is
compared exactly, once per pair.

A text copied with small edits thousands of times would still make millions of pairs. So
documents with equal sets count as one, every joined group is first compared with its
smallest document only, and the other pairs of the group are considered only where the
two are not connected yet. No link between different components can be missed that way,
and components are all that is asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.components import connected_components
from pulseboard.llm.parts import map_parts
from pulseboard.llm.tally import tally
from pulseboard.llm.words import mix, windows, word_hashes
from pulseboard.sources.io import materialize

CELL_BITS = 24      # n-gram frequencies are counted in 2**24 cells: 16 MB, whatever the input
PARITY_WORDS = 8    # 64-bit words of parity bits per document

PARITY = [f"p{i}" for i in range(PARITY_WORDS)]


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; a shorter text is one n-gram."""
    return np.unique(windows(words, min(n, len(words)))) if len(words) else words


def _lowered(texts) -> list[np.ndarray]:
    return word_hashes(None if t is None else t.lower() for t in texts)


def _frequency_levels(hashes: DataFrame, hashes_of: Callable) -> np.ndarray:
    """How often the hashes of a table fall into each cell, as one byte on a logarithmic
    scale. `hashes_of` gives the 64-bit hashes of a batch of rows."""
    return tally(hashes, lambda batch: hashes_of(batch) >> np.uint64(64 - CELL_BITS), 1 << CELL_BITS,
                 lambda n: np.minimum(255, np.ceil(6 * np.log2(1.0 + n))).astype(np.uint8))


def _sets(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: the size of its n-gram set, two checksums that identify the set, its
    parity bits and the prefix to join on."""
    spark = texts.sparkSession

    def grams(batch: pd.DataFrame) -> np.ndarray:
        found = [windows(w, min(n, len(w))) for w in _lowered(batch["text"]) if len(w)]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    levels = spark.sparkContext.broadcast(_frequency_levels(texts.select("text"), grams))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, words in zip(batch["doc"], _lowered(batch["text"])):
                s = _shingles(words, n)
                size = len(s)
                odd = np.bincount((s & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64),
                                  minlength=64 * PARITY_WORDS).astype(np.uint8) & 1
                frequency = levels.value[s >> np.uint64(64 - CELL_BITS)]
                keep = size + (-percent * size) // 100 + 1 if size else 0
                first = s[np.argsort(frequency, kind="stable")[:keep]]
                rows.append((doc, size, int(s.sum().view(np.int64)) if size else 0,
                             int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if size else 0,
                             *np.packbits(odd).view(np.int64).tolist(), first.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc", "size", "sum", "xor", *PARITY, "prefix"])

    return map_parts(
        texts, describe, "doc long, size long, sum long, xor long, "
        + ", ".join(f"{p} long" for p in PARITY) + ", prefix array<long>")


def _repeated(postings: DataFrame) -> DataFrame:
    """The rows (doc, pos, gram) whose gram other rows have too, with `many`: whether these
    may be more than one.

    Most n-grams occur once. Sorting finds them with a single shuffle, and a frequent one
    spreads over several partitions. Where a partition begins or ends, the neighbours are
    not known, so rows there stay and count as many.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, before, waiting = None, None, None       # two rows of context, two that need the next ones

        def label(rows: pd.DataFrame, start: int, stop: int) -> pd.DataFrame:
            gram = rows["gram"].to_numpy()
            pairs, triples = gram[1:] == gram[:-1], gram[2:] == gram[:-2]
            many = gram == first
            for k in range(3):
                many[k:len(gram) - 2 + k] |= triples
            some = many.copy()
            for k in range(2):
                some[k:len(gram) - 1 + k] |= pairs
            return rows.assign(many=many)[start:stop][some[start:stop]]

        for batch in batches:
            if not len(batch):
                continue
            if first is None:
                first, before, waiting = batch["gram"].iloc[0], batch[:0], batch[:0]
            rows = pd.concat([before, waiting, batch], ignore_index=True)
            end = max(len(before), len(rows) - 2)
            yield label(rows, len(before), end)
            before, waiting = rows[max(0, end - 2):end], rows[end:]
        if first is not None:
            yield waiting.assign(many=True)

    return (postings.repartitionByRange("gram", "doc").sortWithinPartitions("gram", "doc")
            .mapInPandas(scan, "doc long, pos int, gram long, many boolean"))


def _shared(percent: int) -> Column:
    """The least number of common n-grams with which sets of x.size and y.size link."""
    return F.ceil((F.col("x.size") + F.col("y.size")) * percent / (100 + percent) - 1e-6)


def _can_reach(percent: int) -> Column:
    """Length and position filter: whether rows x and y, which share an n-gram at 0-based
    places x.pos and y.pos of their ordered sets, can link."""
    before = F.least("x.pos", "y.pos") + 1
    behind = F.least(F.col("x.size") - F.col("x.pos"), F.col("y.size") - F.col("y.pos")) - 1
    return ((F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
            & (before + behind >= _shared(percent)))


def _differ_little(percent: int) -> Column:
    """Suffix filter: whether the parity bits of x and y differ in few enough places."""
    differing = reduce(lambda a, b: a + b, (
        F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITY))
    return differing <= F.col("x.size") + F.col("y.size") - 2 * _shared(percent)


def _perhaps_in(ids: DataFrame) -> Callable[[str], Column]:
    """A test for long columns that holds for every value in the column `doc` of `ids`, and
    by chance for a few others. It spares most texts a shuffle."""
    def hashed(doc: pd.Series) -> np.ndarray:
        return mix(doc.to_numpy(np.int64).view(np.uint64))

    used = ids.sparkSession.sparkContext.broadcast(_frequency_levels(ids, lambda b: hashed(b["doc"])))
    return F.pandas_udf(lambda doc: pd.Series(
        used.value[hashed(doc) >> np.uint64(64 - CELL_BITS)] > 0), "boolean")


def _links(texts: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts really reach the threshold.

    Only texts whose id falls into a cell used by the pairs are shuffled to them.
    """
    is_used = _perhaps_in(pairs.select(F.explode(F.array("a", "b")).alias("doc")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, a = None, None
        for batch in batches:
            keep = []
            others = _lowered(batch["text_b"])
            for doc, text, other in zip(batch["a"], batch["text_a"], others):
                if doc != last:
                    last, a = doc, _shingles(_lowered([text])[0], n)
                b = _shingles(other, n)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.loc[keep, ["a", "b"]]

    held = texts.where(is_used("doc"))
    both = (pairs.join(held.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
            .join(held.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b"))
    return map_parts(both, compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    A word is a run of characters other than the space and \\t \\n \\v \\f \\r; A-Z match
    a-z. A document's set holds its distinct runs of `n` words, or its whole word sequence
    if that is shorter. Documents link at a Jaccard similarity of `percent`/100 or more,
    and `component_id` is the smallest id reachable by links. Null and empty texts have an
    empty set and link with nothing, not even with each other. `id_col` holds unique
    non-null longs; other columns of `docs` are not read. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"),
                        F.col(text_col).cast("binary").alias("text"))
    sets = materialize(_sets(texts, n, percent))
    classes = sets.where("size > 0").groupBy("sum", "xor", "size").agg(F.min("doc").alias("rep"))
    members = materialize(sets.select("doc", "size", "sum", "xor")
                          .join(classes, ["sum", "xor", "size"], "left")
                          .select("doc", "size", "rep"))

    postings = sets.select("doc", F.posexplode("prefix").alias("pos", "gram"))
    reps = members.where("doc = rep").select("doc", "size")
    joined = materialize(_repeated(postings).join(reps, "doc"))
    described = sets.select("doc", "size", *PARITY)

    anchors = joined.groupBy("gram").agg(F.min(F.struct("doc", "size", "pos")).alias("y")).select("gram", "y.*")
    first = (joined.alias("x").join(anchors.alias("y"), "gram")
             .where((F.col("x.doc") != F.col("y.doc")) & _can_reach(percent))
             .select(F.col("y.doc").alias("a"), F.col("x.doc").alias("b")).distinct())
    first = materialize(first.join(described.alias("x"), F.col("a") == F.col("x.doc"))
                        .join(described.alias("y"), F.col("b") == F.col("y.doc"))
                        .where(_differ_little(percent)).select("a", "b"))
    links = materialize(_links(texts, first, n, percent))

    parts = connected_components(links).withColumnsRenamed({"node": "doc"})
    # Where only two documents share an n-gram, their pair has been compared.
    known = joined.where("many").join(parts, "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))
    mixed = known.groupBy("gram").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min(F.struct("doc", "component")).alias("main")).where("low != high")
    open_groups = materialize(known.join(mixed.select("gram", F.col("main.component").alias("main")), "gram")
                              .join(described.drop("size"), "doc"))
    apart = ((F.col("x.component") != F.col("y.component"))
             & ((F.col("y.component") == F.col("y.main")) | (F.col("x.doc") < F.col("y.doc"))))
    second = (open_groups.where("component != main").alias("x")
              .join(open_groups.alias("y"), (F.col("x.gram") == F.col("y.gram")) & apart
                    & _can_reach(percent) & _differ_little(percent))
              .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
              .distinct().join(first, ["a", "b"], "left_anti"))
    more = _links(texts, materialize(second), n, percent)

    parts = connected_components(links.unionByName(more)).withColumnsRenamed({"node": "rep"})
    return members.join(parts, "rep", "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("component", "rep", "doc").alias("component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  n: int = 5, percent: int = 80) -> DataFrame:
    """`docs` without near duplicates: of each group, the document with the smallest id
    stays. All columns are kept; documents without words all stay."""
    groups = near_duplicates(docs, id_col, text_col, n, percent)
    copies = materialize(groups.where("doc_id != component_id").select(F.col("doc_id").alias("doc")))
    perhaps = _perhaps_in(copies)(F.col(id_col).cast("long"))
    return docs.where(~perhaps).unionByName(
        docs.where(perhaps).join(copies.select(F.col("doc").alias(id_col)), id_col, "left_anti")
        .select(*docs.columns))
