"""The operators of this package applied to whole tables: (spark, folder of tables) -> rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import (
    alignment, exact, jaccard, mixing, ordinal, packing, pii, quality, token_files, topk, urls,
)
from pulseboard.sources.io import output_root, table_path

QUERY_EVERY = 50

# Host, path, verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches among all embeddings for every 50th of them."""
    return topk.top_k(_read(spark, root, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, 5)


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and list what they hold: each document's place,
    length and checksum."""
    folder = f"{output_root(spark)}/token_files/{uuid.uuid4().hex}"
    token_files.write_token_files(_read(spark, root, "documents"), folder, _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict for every document."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    return quality.with_quality(docs, "found").select("doc_id", "found.*")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document."""
    return (_read(spark, root, "documents").select("doc_id", pii.personal_data("text").alias("found"))
            .select("doc_id", "found.*"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.filter_urls(_read(spark, root, "pages"), rules)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard.near_duplicates(_read(spark, root, "documents"))


def grade_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, learned from the labelled ones: harmful texts have
    grade 0, other poor ones 1, good ones 2."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    graded = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality")).alias("grade"))
    model = ordinal.fit_on_sample(docs, graded)
    return docs.select("doc_id", ordinal.grade(docs, model).alias("found")).select("doc_id", "found.*")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces into which documents are cut for training, with a checksum of each."""
    pieces = packing.pack(_read(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with the sources weighted 1, 2, 3 in turn takes from each document."""
    return mixing.mix(_read(spark, root, "documents"))


def mark_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copy that stays for every document, with the checksum of its text."""
    docs = _read(spark, root, "documents").withColumn("text_sha256", exact.text_sha256("text"))
    return exact.mark_copies(docs, keep=["text_sha256"])


def align_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the links
    between them are in the corpus."""
    found = alignment.align(_read(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"),
                            _tokenizer("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.stored(found.withColumn("groups_sha256", groups).drop("groups"))
    return alignment.score_links(aligned, alignment.count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
