"""Quality rules: does a text look like its language?

Junk pages give themselves away by the mix of their characters (symbols, capitals, pipes)
and of their common words. For every language the corpus itself supplies two reference
histograms, over eight character classes and over its common words. A document goes when
the Jensen-Shannon distance to either is too large. Texts under a minimum length are left
to the plain rules, as short histograms say little.

The references count every document and cover every language. Common words are those that
fill a cell of a hashed word histogram with at least 0.4% of a language's words, which
takes one pass over the corpus; a language keeps at most 250 such cells, so its reference
takes a few kilobytes. Up to 2,000 references are sent to every worker; more are joined to
the documents by language.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.parts import map_parts, udf_by_parts
from pulseboard.llm.words import SPACES, windows, word_hashes
from pulseboard.sources.io import materialize

COMMON_SHARE = 0.004
WORD_CELLS = 4096
CLASSES = 8
HELD_LANGUAGES = 256            # histograms a task holds before it sends them on
BROADCAST_LANGUAGES = 2_000     # up to this many references, 5 KB each at most, are broadcast
PIECE = 1 << 20                 # bytes of a text classified at a time
SYMBOLS = b"#*$%&|<>"

# Lower case, upper case, digits, white space, sentence punctuation, other ASCII signs,
# first bytes of other characters, and the bytes that follow these (not counted).
_class_of = np.full(256, 5, np.int64)
_class_of[ord("a"):ord("z") + 1] = 0
_class_of[ord("A"):ord("Z") + 1] = 1
_class_of[ord("0"):ord("9") + 1] = 2
_class_of[list(SPACES)] = 3
_class_of[list(b".,;:'\"?()-")] = 4
_class_of[0xC0:] = 6
_class_of[0x80:0xC0] = 7

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "char_distance double, word_distance double, base_failed boolean, kept boolean")


def _classes(texts: Collection[bytes | None]) -> np.ndarray:
    """Characters per class, a row for each text."""
    counts = np.zeros((len(texts), CLASSES), np.int64)
    for row, text in zip(counts, texts):
        codes = np.frombuffer(text or b"", np.uint8)
        for first in range(0, len(codes), PIECE):
            row += np.bincount(_class_of[codes[first:first + PIECE]], minlength=CLASSES)
    return counts


def _word_cells(words: list[np.ndarray]) -> np.ndarray:
    return ((np.concatenate(words) if words else np.zeros(0, np.uint64)) >> np.uint64(52)).astype(np.int64)


def _places(values: Iterable[str | None]) -> dict[str | None, list[int]]:
    """The positions of each distinct value."""
    places: dict[str | None, list[int]] = {}
    for i, value in enumerate(values):
        places.setdefault(value, []).append(i)
    return places


def _count_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, cell, n): words per hash cell, followed by characters per class."""
    held: dict[str | None, np.ndarray] = {}

    def send() -> Iterator[pd.DataFrame]:
        for lang, counts in held.items():
            cells = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": [lang] * len(cells), "cell": cells, "n": counts[cells]})
        held.clear()

    for batch in batches:
        words, classes = word_hashes(batch["text"]), _classes(batch["text"])
        for lang, rows in _places(batch["lang"]).items():
            counts = held.setdefault(lang, np.zeros(WORD_CELLS + CLASSES, np.int64))
            counts[:WORD_CELLS] += np.bincount(_word_cells([words[r] for r in rows]), minlength=WORD_CELLS)
            counts[WORD_CELLS:] += classes[rows].sum(axis=0)
        if len(held) > HELD_LANGUAGES:
            yield from send()
    yield from send()


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, reference): for every language with a text, as JSON, its number of words and
    the counts of its common cells and its character classes, over all documents."""
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text"))
    counts = (map_parts(rows, _count_cells, "lang string, cell int, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")))
    by_lang = counts.groupBy("lang").agg(
        F.coalesce(F.sum(F.when(F.col("cell") < WORD_CELLS, F.col("n"))), F.lit(0)).alias("words"),
        F.sort_array(F.collect_list(F.struct("cell", "n"))).alias("cells"))     # 4,104 at most
    common = F.filter("cells", lambda c: (c["cell"] >= WORD_CELLS) | (c["n"] >= COMMON_SHARE * F.col("words")))
    return by_lang.select("lang", F.to_json(F.struct(
        "words", common["cell"].alias("cells"), common["n"].alias("counts"))).alias("reference"))


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance in 0..1 between each row of counts and the reference counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return np.sum(x * np.log2(np.where(x > 0, x, 1) / np.where(x > 0, middle, 1)), axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def _repeated_words(words: np.ndarray) -> int:
    """Words inside 3-word runs that occur twice or more in the text."""
    runs = windows(words, 3)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words), bool)
    again = np.isin(runs, twice)
    for i in range(3):
        covered[i:len(runs) + i] |= again
    return int(covered.sum())


def _repeated_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _distances(words: list[np.ndarray], classes: np.ndarray, reference: str) -> tuple[np.ndarray, np.ndarray]:
    """Distances of texts to the characters and to the common words of their language."""
    known = json.loads(reference)
    cells, counts = np.array(known["cells"], np.int64), np.array(known["counts"], np.int64)
    common = cells < WORD_CELLS
    by_class = np.zeros(CLASSES, np.int64)
    by_class[cells[~common] - WORD_CELLS] = counts[~common]
    # One column for each common cell, and the first for all other words.
    column = np.zeros(WORD_CELLS, np.int64)
    column[cells[common]] = np.arange(1, common.sum() + 1)
    span = int(common.sum()) + 1
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    found = np.bincount(row * span + column[_word_cells(words)], minlength=len(words) * span).reshape(-1, span)
    target = np.concatenate([[known["words"] - counts[common].sum()], counts[common]])
    return jensen_shannon(classes[:, :7], by_class[:7]), jensen_shannon(found, target)


def with_quality(docs: DataFrame, into: str = "quality", text_col: str = "text", lang_col: str = "lang", *,
                 min_words: int = 50, max_char_distance: float = 0.3,
                 max_word_distance: float = 0.4) -> DataFrame:
    """`docs` with a struct column `into` of the figures and the verdict `kept` for each text.

    Words are runs of characters other than the space and \\t \\n \\v \\f \\r. `base_failed`
    says that a text has under `min_words` words or that over half of them lie in 3-word
    runs found more than once; such texts are not kept. The others are kept if both
    distances to their language are within the limits. A null language counts as a
    language of its own. A null text has no words; where a language has no other texts,
    distances are null. Repeated rows are judged each. Reads all of `docs` once for the
    references when called.
    """
    references = materialize(language_references(docs, text_col, lang_col))
    lang = F.col(lang_col).cast("string")
    if references.count() <= BROADCAST_LANGUAGES:
        shared = docs.sparkSession.sparkContext.broadcast(dict(map(tuple, references.collect())))
        rows, key = docs, lang
    else:
        shared = None
        rows = docs.join(references.select(F.col("lang").alias("__lang"), F.col("reference").alias("__reference")),
                         lang.eqNullSafe(F.col("__lang")), "left")
        key = F.col("__reference")

    def judge(texts: list[bytes | None], keys: list[str | None]) -> pd.DataFrame:
        words, classes = word_hashes(texts), _classes(texts)
        n = np.array([len(w) for w in words], np.int64)
        repeated = np.array([_repeated_words(w) for w in words], np.int64)
        chars, common = np.full(len(texts), np.nan), np.full(len(texts), np.nan)
        for key, rows in _places(keys).items():
            reference = shared.value.get(key) if shared else key
            if reference:
                chars[rows], common[rows] = _distances([words[r] for r in rows], classes[rows], reference)
        failed = (n < min_words) | (100 * repeated > 50 * n)
        return pd.DataFrame({
            "n_words": n, "word_chars": classes.sum(axis=1) - classes[:, 3] - classes[:, 7],
            "n_symbols": [len(t or b"") - len((t or b"").translate(None, SYMBOLS)) for t in texts],
            "n_dup_lines": [_repeated_lines(t) for t in texts], "n_repeat_words": repeated,
            "char_distance": chars, "word_distance": common, "base_failed": failed,
            "kept": ~(failed | (chars > max_char_distance) | (common > max_word_distance))})

    # Declared nondeterministic so that a filter on `kept` does not compute it twice.
    udf = udf_by_parts(judge, COLUMNS).asNondeterministic()
    return rows.withColumn(into, udf(F.col(text_col).cast("binary"), key)).drop("__lang", "__reference")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", **limits) -> DataFrame:
    """The rows of `docs`, all columns unchanged, that the quality rules keep."""
    judged = with_quality(docs, "__quality", text_col, lang_col, **limits)
    return judged.where("__quality.kept").drop("__quality")
