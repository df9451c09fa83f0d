"""Exact duplicates, refined step by step: by length, by the beginning, by the whole text.

Texts are equal if they are the same once A-Z are lower-cased. Equal texts have equal
lengths, so a text with a length of its own needs no further look. Of the others, only
those that begin like another text of their length are hashed as a whole, and only these
hashes, never texts, are shuffled to find the groups.

The first two steps count in 2**24 cells, which takes 16 MB whatever the input. Where two
groups share a cell, a text is hashed that need not be; no copy is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pulseboard.llm.tally import tally
from pulseboard.llm.words import mix
from pulseboard.sources.io import materialize

CELL_BITS = 24
HEAD_CHARS = 256    # what counts as the beginning of a text
SALTS = 64          # tasks among which the copies of one text are spread


@F.pandas_udf(StringType())
def text_sha256(texts: pd.Series) -> pd.Series:
    """SHA-256 of each text in UTF-8 with A-Z lower-cased, in hexadecimal; null is empty."""
    return pd.Series([hashlib.sha256((t or "").encode().lower()).hexdigest() for t in texts])


def _held_twice(keys: DataFrame) -> Callable[[str], Column]:
    """A test for long columns that holds for every value found in two rows or more of the
    only column of `keys`, and by chance for a few others."""
    def cells(values: pd.Series) -> np.ndarray:
        return mix(values.to_numpy(np.int64).view(np.uint64)) >> np.uint64(64 - CELL_BITS)

    twice = keys.sparkSession.sparkContext.broadcast(
        tally(keys, lambda rows: cells(rows.iloc[:, 0]), 1 << CELL_BITS, lambda n: (n > 1).astype(np.uint8)))
    return F.pandas_udf(lambda values: pd.Series(twice.value[cells(values)] > 0), "boolean")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, keep_id, group_size, kept) for every row, and the columns `keep` of `docs`.

    Of equal texts the row with the largest id stays, and `keep_id` names it. A null text
    counts as an empty one. Where rows repeat an id, each is counted and one is `kept`; a
    null id stays only if no copy has an id. Columns not named are not read, so they may
    have any name. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    head = F.translate(F.substring(text, 1, HEAD_CHARS), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.struct(*keep).alias("more"),
                        text.alias("text"), F.octet_length(text).cast("long").alias("size"))

    shares_size = _held_twice(texts.select("size"))("size")
    begun = texts.where(shares_size).withColumn("begin", F.xxhash64("size", head))
    shares_begin = _held_twice(begun.select("begin"))("begin")
    alone = (F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    single = texts.where(~shares_size).unionByName(begun.where(~shares_begin).drop("begin")).select(
        "doc_id", *alone, "more")

    perhaps = materialize(begun.where(shares_begin).select("doc_id", "more", text_sha256("text").alias("digest"))
                          .withColumn("row", F.monotonically_increasing_id())
                          .withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS))))
    last = F.max(F.struct("doc_id", "row")).alias("last")
    groups = (perhaps.groupBy("digest", "salt").agg(last, F.count(F.lit(1)).alias("n"))
              .groupBy("digest").agg(F.max("last").alias("last"), F.sum("n").alias("group_size"),
                                     F.collect_list("salt").alias("salts"))      # SALTS of them at most
              .select("digest", "last", "group_size", F.explode("salts").alias("salt")))
    found = perhaps.join(groups, ["digest", "salt"]).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
        "more")
    return single.unionByName(found).select("doc_id", "keep_id", "group_size", "kept", "more.*")
