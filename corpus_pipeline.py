"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All but the last return the
columns of `docs`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import jaccard, mixing, packing, pii, quality
from pulseboard.sources.io import output_root, table_path

TOKENIZER = "byte_bpe_50k.json"
KNOWN_WORDS = 200_000   # whose ids packing keeps per process, next to what earlier stages hold there


def _sized(docs: DataFrame) -> DataFrame:
    """`docs` with `n_chars`, if there is such a column, brought in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that look like their language."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return _sized(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents taken by source weight; some are repeated, others left out."""
    return _sized(mixing.take_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none of which crosses documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), known_words=KNOWN_WORDS)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of `root`. Their results stay in a new folder under
    the library's output folder."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
