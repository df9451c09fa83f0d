"""Mixing sources to target weights.

Every source gets a budget of words. Its documents are put in a random order that depends
on their ids only, and the order is followed until the budget is spent: whole rounds first
where the budget exceeds the source, then up to the exact word.

The order is the order of a hash, cut into 4,096 equal ranges per source. Words are summed
per range, then over the ranges before it, then inside it, so that even a source that
holds most of the corpus is spread over the cluster. All of it is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.sources.io import materialize

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12
CYCLE = (1, 2, 3)


def cycling_weights(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """`sources` with a `weight`: the values of `cycle` in turn, by the code points of the
    source's name, a null one last. `sources` has a row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), place % len(cycle) + 1))


def targets(weighted: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """`weighted` (source, source_size, weight) with the `target` of each source.

    The targets add up to all sizes and follow the weights, but none exceeds `max_epochs`
    times its source; what is cut off there is shared again among the others by weight.
    In the order of size per weight, the sources that hit the limit come first, so one
    pass of running sums finds where the limit stops mattering.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_first())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    found = weighted.withColumn("_level", level).withColumn("_free", F.col("_level") * F.col("weight") <= cap)
    share = F.min(F.when(F.col("_free"), F.struct(cap / F.col("weight"), "_level"))).over(everything)
    return found.withColumn("_share", share["_level"] * F.col("weight")).select(
        *weighted.columns, F.coalesce(F.least(cap, "_share"), cap).alias("target"))


def mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", seed: int = 0,
        max_epochs: float = 3.0) -> DataFrame:
    """How many words to take from each document: doc_id, size, source_size, target, taken.

    Sizes count words, runs of characters other than the space and \\t \\n \\v \\f \\r; a null
    text has none. `weights` (source, weight) gives positive weights; without it they cycle
    through 1, 2, 3. A null source is a source of its own. `taken` is the size times the
    whole rounds taken from the source, plus the document's part of the last, partial
    round; its sum over a source is the target rounded to a word. The same documents, ids
    and seed give the same mix, in any order or partitioning. Repeated rows count each.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("place")))
    # Null-safe and cheap to compare: a null source becomes an empty key, others get a prefix.
    sized = sized.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                         F.shiftrightunsigned("place", 64 - RANGE_BITS).alias("range"), "*")

    ranges = sized.groupBy("key", "range", "source").agg(F.sum("size").alias("range_size"))
    sources = ranges.groupBy("key", "source").agg(F.sum("range_size").alias("source_size"))
    if weights is None:
        weighted = cycling_weights(sources)
    else:
        named = weights.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "weight")
        weighted = sources.join(named, "key")
    budgets = targets(weighted, max_epochs).select("key", "source_size", "target")
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("key", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))
                            .alias("before")).join(budgets, "key")

    inside = (Window.partitionBy("key", "range").orderBy(F.shiftleft("place", RANGE_BITS) , "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("before") + F.coalesce(F.col("inside"), F.lit(0))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    partial = F.greatest(F.lit(0), F.least("size", budget - rounds * F.col("source_size") - start))
    return (sized.withColumn("inside", F.sum("size").over(inside)).join(offsets, ["key", "range"])
            .select("doc_id", "size", "source_size", "target",
                    (rounds * F.col("size") + partial).cast("long").alias("taken")))


def _first_words(text: Column, n: Column) -> Column:
    """The text up to its n-th word, white space as it was."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.rtrim(F.array_join(F.slice(pieces, 1, (n + leading).cast("int")), ""))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", **options) -> DataFrame:
    """The rows of `docs` as `mix` takes them, all columns kept: documents taken more than
    once are repeated, and the one in which a source's budget ends is cut there. Ids are
    unique and not null. Documents without words are left out."""
    taken = mix(docs, None, id_col, text_col, source_col, **options).where("taken > 0").select(
        F.col("doc_id").alias(id_col), F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("__taken") / F.col("__size")))
    left = F.col("__taken") - (F.col("__copy") - 1) * F.col("__size")
    text = F.when(left >= F.col("__size"), F.col(text_col)).otherwise(_first_words(F.col(text_col), left))
    return (docs.join(taken, id_col).withColumn("__copy", F.explode(copies))
            .withColumn(text_col, text).select(*docs.columns))
