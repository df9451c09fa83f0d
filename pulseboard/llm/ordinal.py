"""Quality classifier: cumulative-link regression on graded ratings.

Grades are ordered, such as 0 (harmful), 1 (poor) and 2 (good). One score per document, a
weighted sum over its hashed words, is shared by all grades; rising thresholds on it tell
the grades apart: P(grade > j) = sigmoid(score - threshold_j). That gives an expected grade
to rank by and a tail probability to select by, and documents of every grade help to learn
every threshold.

The features are which words occur, how large a share of the text the most frequent word
and the signs take, and how much repeats. Features that do not go with some grades have
no weight, or thousands of chance finds would add up in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.sampling import hashed_sample
from pulseboard.llm.words import word_hashes

HASH_BITS = 18
SHAPES = 64             # further features: levels of the shape measures
SAMPLE_ROWS = 10_000    # rated documents to fit on, chosen by the hash of their ids
LEAST_LEAN = 4.0        # standard errors by which a feature must move the share above a threshold

# A-Z in lower case, ASCII signs as spaces: "Good!" and "good" are one word.
_plain = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

_sign = np.ones(256, bool)
_sign[list(b" \t\n\x0b\x0c\r.,;:'\"?()-")] = False
_sign[ord("0"):ord("9") + 1] = _sign[ord("a"):ord("z") + 1] = _sign[0x80:] = False


def _features(texts) -> list[np.ndarray]:
    """Distinct feature numbers of each text."""
    texts = [t or b"" for t in texts]
    out = []
    for text, words in zip(texts, word_hashes(t.translate(_plain) for t in texts)):
        cells, counts = np.unique(words >> np.uint64(64 - HASH_BITS), return_counts=True)
        n = max(len(words), 1)
        codes = np.frombuffer(text, np.uint8)
        shares = (counts.max(initial=0) / n, len(cells) / n, np.count_nonzero(_sign[codes]) / max(len(codes), 1))
        levels = [16 * i + min(15, int(16 * s)) for i, s in enumerate(shares)]
        levels.append(48 + min(15, len(words).bit_length()))
        out.append(np.concatenate([cells.astype(np.int64), np.array(levels) + (1 << HASH_BITS)]))
    return out


@dataclass
class OrdinalModel:
    weights: np.ndarray         # per feature
    thresholds: np.ndarray      # rising, one fewer than there are grades

    def tails(self, features: list[np.ndarray]) -> np.ndarray:
        """P(grade > j) for every document and threshold."""
        score = np.array([self.weights[f].sum() for f in features])
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit(features: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 200,
        penalty: float = 3e-4, rate: float = 0.05) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model with an L2 penalty, by Adam on all
    rows. Thresholds are kept in order by learning the logarithms of their distances.
    Grades count equally, however many documents have them."""
    size = (1 << HASH_BITS) + SHAPES
    flat = np.concatenate(features)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    above = grades[:, None] > np.arange(n_grades - 1)
    counts = np.maximum(np.bincount(flat, minlength=size), 1)
    telling = np.zeros(size, bool)
    for share in above.T.astype(float):
        lean = np.bincount(flat, share[row], minlength=size) / counts - share.mean()
        telling |= np.abs(lean) * np.sqrt(counts) >= LEAST_LEAN * max(share.std(), 1e-9)
    row, flat = row[telling[flat]], flat[telling[flat]]
    present, flat = np.unique(flat, return_inverse=True)
    balance = len(grades) / (np.bincount(grades, minlength=n_grades)[grades] * n_grades)
    w = np.zeros(len(present) + n_grades - 1)
    w[len(present)] = -1.0
    moment, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        steps_up = np.concatenate([w[len(present):len(present) + 1], np.exp(w[len(present) + 1:])])
        thresholds = np.cumsum(steps_up)
        score = np.bincount(row, w[flat], minlength=len(features))
        # P(grade = g) is the difference of two neighbouring tails, 1 before the first.
        tail = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        padded = np.hstack([np.ones((len(tail), 1)), tail, np.zeros((len(tail), 1))])
        each = np.arange(len(grades))
        chance = np.maximum(padded[each, grades] - padded[each, grades + 1], 1e-12)
        slope = padded * (1 - padded)
        by_score = balance * (slope[each, grades] - slope[each, grades + 1]) / chance
        by_threshold = np.zeros((len(grades), n_grades + 1))
        by_threshold[each, grades] -= balance * slope[each, grades] / chance
        by_threshold[each, grades + 1] += balance * slope[each, grades + 1] / chance
        from_top = np.cumsum(by_threshold[:, 1:-1].sum(axis=0)[::-1])[::-1]
        gradient = np.concatenate([np.bincount(flat, by_score[row], minlength=len(present)),
                                   from_top * np.concatenate([[1.0], steps_up[1:]])]) / len(grades)
        gradient[:len(present)] -= penalty * w[:len(present)]
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        w += rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(size)
    weights[present] = w[:len(present)]
    return OrdinalModel(weights, np.cumsum(np.concatenate(
        [w[len(present):len(present) + 1], np.exp(w[len(present) + 1:])])))


def fit_on_sample(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  grade_col: str = "grade", n_grades: int = 3, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on the texts of about `sample_rows` rated documents, chosen by the hash of their
    ids, whatever their length; a text brings its distinct features, 2**18 at most, to the
    driver. `ratings` has a row per rated document with a grade from 0 to `n_grades` - 1;
    null and other grades are left out. If nothing is rated, all weights are zero."""
    rated = ratings.where(F.col(grade_col).between(0, n_grades - 1)).select(
        F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"))
    chosen = hashed_sample(rated, "id", sample_rows)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "features": [
                f.astype(np.int32).tobytes() for f in _features(batch["text"])]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id")      # bounded by sample_rows
            .select("grade", "text").mapInPandas(number, "grade int, features binary").collect())
    if not rows:
        return OrdinalModel(np.zeros((1 << HASH_BITS) + SHAPES), np.arange(n_grades - 1.0))
    return fit([np.frombuffer(r["features"], np.int32) for r in rows],
               np.array([r["grade"] for r in rows]), n_grades)


def grade(docs: DataFrame, model: OrdinalModel, text_col: str = "text", least: float = 0.5) -> Column:
    """A struct column for the texts of `docs`: `expected_grade`, `top_probability` (of the
    highest grade) and `kept`, whether that is at least `least`. A null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        tails = shared.value.tails(_features(texts))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_probability": tails[:, -1],
                             "kept": tails[:, -1] >= least})

    udf = F.pandas_udf(predict, "expected_grade double, top_probability double, kept boolean")
    return udf.asNondeterministic()(F.col(text_col).cast("binary"))
