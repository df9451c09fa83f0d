"""URL filters: allow and block rules for hosts and paths, as a sort-merge range join.

A host's labels are reversed ("www.example.com" becomes "com.example.www."), so that all
subdomains of a rule's host form one interval of the sorted keys. Pages and rules are dealt
to the same key ranges, a rule to every range its interval touches. A sweep over a sorted
range keeps the rules whose interval is open on a stack; they are nested, so a page is
compared with the few rules on the stack only.

The split points come from a bounded sample of the pages. They only balance the tasks: the
result is the same for any split points. A page's id extends its key, so the pages of one
busy host, or of one URL, can be split as well.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.sampling import hashed_sample

SAMPLE = 20_000
KEY_CHARS = 200     # of a sampled key; split points need not be whole keys
LAST = "\U0010ffff"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column.

    The host is what follows the first "://" up to "/", "?", "#" or the end, the path what
    follows it up to "?", "#" or the end. Both are empty for a null URL or one without "://".
    """
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(
        F.substring(url, F.instr(url, "://") + 3, F.length(url)), "#", 1)).otherwise("")
    rest = F.substring_index(rest, "?", 1)
    host = F.substring_index(rest, "/", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.substring(rest, F.length(host) + 1, F.length(rest))


def _key(host: str | Column) -> Column:
    """Reversed labels, each followed by a dot; a page's key goes on with its id."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ranges(points: list[str], schema: str, rules: bool):
    """Add to each row the key range it lies in; a rule is repeated for all it touches."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = [bisect_right(points, k) for k in batch["key"]]
            if not rules:
                yield batch.assign(range=first)
                continue
            last = [bisect_left(points, k + LAST) for k in batch["key"]]
            batch = batch.assign(range=[list(range(a, b + 1)) for a, b in zip(first, last)])
            yield batch.explode("range").dropna(subset=["range"])
    return lambda df: df.mapInPandas(deal, schema)


def _sweep(default: str):
    """Match the pages of sorted ranges with the rules that are open at their key."""
    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, stack, last = None, [], None     # the stack holds (key, path, name, verdict)
        for batch in batches:
            rows = []
            for at, key, is_page, page, host, path, verdict in batch[
                    ["range", "key", "is_page", "page", "host", "path", "verdict"]].itertuples(
                    index=False, name=None):
                if at != place:
                    place, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_page:
                    stack.append((key, path, host + path, verdict))
                    continue
                fitting = [r for r in stack if path.startswith(r[1])]
                rule = max(fitting, key=lambda r: (len(r[2]), len(r[0]), r[3] == "block"),
                           default=(None, None, None, default))
                rows.append((page, host, path, rule[2], rule[3]))
            yield pd.DataFrame(rows, columns=["page_id", "host", "path", "rule", "verdict"])
    return sweep


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                default: str = "allow", ranges: int | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of `pages`.

    `rules` has the columns host, path and verdict ("allow" or "block"). A rule fits its
    host and all subdomains if the page's path starts with the rule's. The rule with the
    longest host and path together wins; of equally long ones, that with the longer host,
    then one that blocks. Without a fitting rule, `rule` is null and the verdict `default`.
    Rules with a null or an empty host are ignored, a null path is empty. Repeated pages
    and null ids give a row each; an empty table gives none. `id_col` is a long.
    """
    spark = pages.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(url_col)
    found = pages.select(F.col(id_col).cast("long").alias("page"), host.alias("host"), path.alias("path"))
    salt = F.lpad(F.hex(F.xxhash64("page", "path")), 16, "0")
    found = found.withColumn("key", F.concat(_key("host"), F.lit("\0"), salt))
    sample = sorted(r[0] for r in hashed_sample(found, "key", SAMPLE)
                    .select(F.substring("key", 1, KEY_CHARS)).collect())
    points = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    schema = "key string, is_page boolean, page long, host string, path string, verdict string, range int"
    columns = ["key", "is_page", "page", "host", "path", "verdict"]
    events = found.withColumns({"is_page": F.lit(True), "verdict": F.lit("")}).select(columns)
    opened = rules.where("host != ''").select(
        _key("host").alias("key"), F.lit(False).alias("is_page"), F.lit(0).cast("long").alias("page"),
        "host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
    dealt = _ranges(points, schema, False)(events).unionByName(_ranges(points, schema, True)(opened))
    return (dealt.repartition("range").sortWithinPartitions("range", "key", "is_page")
            .mapInPandas(_sweep(default), "page_id long, host string, path string, rule string, "
                                          "verdict string"))
