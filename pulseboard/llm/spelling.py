"""Spelling variants: words that differ by one letter, led back to the most frequent form.

A mark is put behind every word, and the word is turned at each letter, so that the letters
behind a place come first, then the mark, then those before the place: "form" turned at the
r is "rm$fo". Two words that differ in one replaced letter are then equal up to the last
letter of one such rotation, and a word with a letter less equals a whole rotation up to
there. So all words near each other meet as neighbours in the sorted rotations.

Neighbours under one rotation differ in a single letter, so there are no more of them than
letters of the alphabet. Each word takes its number of neighbours and the best one from the
sorted rows; pairs are never listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.components import follow
from pulseboard.sources.io import materialize

LETTERS = "A-Za-zÀ-ÿ"
MARK = "$"
SLICE_CHARS = 1_000_000     # of a text cut into words at a time
HELD_WORDS = 200_000        # counted by a task before it passes them on


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5) -> DataFrame:
    """(word, n): how often each word of at least `min_length` letters occurs in all texts.
    A word is a run of letters, with A-Z lower-cased."""
    run, other = re.compile(f"[{LETTERS}]{{{min_length},}}"), re.compile(f"[^{LETTERS}]")

    def slices(text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            end = other.search(text, start + SLICE_CHARS)
            stop = end.end() if end else len(text)
            yield text[start:stop]
            start = stop

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for part in slices(text or ""):
                    held.update(run.findall(part.encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held = Counter()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _rotations(words: DataFrame) -> DataFrame:
    """One row (rotation, word, n, whole, edge) for each way to turn a word: `whole`, or with
    the letter at the turn left out. Leaving out either of two equal letters gives the same
    word; `edge` marks the first of them."""
    def turned(place, skipped):
        return F.concat(F.substring("word", place + 1 + skipped, F.length("word")), F.lit(MARK),
                        F.substring("word", F.lit(1), place))

    whole = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.struct(
        turned(i, F.lit(0)).alias("rotation"), F.lit(True).alias("whole"), F.lit(False).alias("edge")))
    skipping = F.transform(F.sequence(F.lit(0), F.length("word") - 1), lambda i: F.struct(
        turned(i, F.lit(1)).alias("rotation"), F.lit(False).alias("whole"),
        ((i == 0) | (F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)))).alias("edge")))
    return words.select("word", "n", F.inline(F.concat(whole, skipping)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) for each of the distinct `words` (word, n) that has near
    ones: their number, and the most frequent of them (of equals, the first in code-point
    order)."""
    group = Window.partitionBy("rotation")
    ranked = group.orderBy(F.desc("n"), "word")
    skipping = F.sum(F.when(~F.col("whole"), 1).otherwise(0)).over(group)
    edges = F.sum(F.col("edge").cast("int")).over(group)
    wholes = F.sum(F.col("whole").cast("int")).over(group)
    this = F.struct((-F.col("n")).alias("minus_n"), "word")
    met = (_rotations(words)
           .withColumns({"others": F.when(F.col("whole"), edges)
                         .otherwise(skipping - 1 + F.when(F.col("edge"), wholes).otherwise(0)),
                         "best": F.when(F.row_number().over(ranked) == 1, F.lead(this).over(ranked))
                         .otherwise(F.first(this).over(ranked))})
           .where(F.col("best").isNotNull()))
    return (met.groupBy("word").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", (-F.col("best.minus_n")).alias("best_n"), F.col("best.word").alias("best")))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                      times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least `min_length` letters
    that occurs `min_count` times or more.

    `n_near` counts the words that differ from it by one inserted, deleted or replaced letter.
    The most frequent of these is its `form` if it is at least `times` times as frequent; else
    `form` and `form_n` are null. `root` is where following the forms ends. Null and empty
    texts have no words, texts may repeat, and a table without words gives no rows. Other
    columns are not read. `times` must be above 1, or forms could lead back to themselves.
    """
    words = materialize(count_words(docs, text_col, min_length).where(F.col("n") >= min_count))
    is_form = F.col("best_n") >= times * F.col("n")
    formed = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n")))
    roots = follow(formed.where(F.col("form").isNotNull()).select(
        F.col("word").alias("node"), F.col("form").alias("parent"))).withColumnRenamed("node", "word")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
