"""Token files: the ids of a corpus, compressed per document.

Short documents compress badly on their own. A dictionary of frequent id sequences, shared
by all of them, makes up for it, and each document can still be read without its
neighbours.

A folder of token files holds two Parquet tables. `dictionary` has one row: the zstandard
dictionary and its hash. `segments` has a row for up to 1,000 documents that follow each
other in the order of their ids: `first_id` and `last_id`, `doc_ids`, `offsets` (where each
document's frame begins in `frames`, and the end), `n_tokens`, `dictionary_hash`, `id_bytes`
(2 or 4, the width of an id) and `position`, the ids of all documents before the segment in
its `range`. Ranges are consecutive too. To read a document, Parquet's statistics lead to
its segment and `offsets` to its frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.sampling import hashed_sample
from pulseboard.llm.tokens import encoder

SAMPLE_DOCS = 1000          # about so many documents train the dictionary,
SAMPLE_CHARS = 4096         # each with a passage of up to this length
DICTIONARY_BYTES = 65_536
SEGMENT_DOCS = 1000
SEGMENT_BYTES = 8 << 20

SEGMENT = ("range int, position long, first_id long, last_id long, doc_ids array<long>, "
           "offsets array<long>, n_tokens array<long>, frames binary, dictionary_hash string, id_bytes int")


def _serialised(ids: bytes, end_id: int, id_bytes: int) -> bytes:
    whole = np.append(np.frombuffer(ids, np.uint32), np.uint32(end_id))
    return whole.astype(np.uint16 if id_bytes == 2 else np.uint32).tobytes()


def _train(texts: DataFrame, tokenizer: str, end_id: int, id_bytes: int) -> bytes:
    """A dictionary from passages of about 1,000 documents. Where there is too little to
    train on, it is made of the passages themselves; it is empty only without any."""
    def serialise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"ids": [_serialised(i, end_id, id_bytes)
                                        for i in encoder(tokenizer)(batch["text"])]})

    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    passage = F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    sample = (hashed_sample(texts, "doc_id", SAMPLE_DOCS).select(passage)
              .mapInPandas(serialise, "ids binary").collect())
    samples = sorted(bytes(r["ids"]) for r in sample)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _frames(texts: DataFrame, tokenizer: str, dictionary: bytes, bounds: list[int], end_id: int,
            id_bytes: int) -> DataFrame:
    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        for batch in batches:
            ids = [_serialised(i, end_id, id_bytes) for i in encoder(tokenizer)(batch["text"])]
            yield pd.DataFrame({"range": [bisect_right(bounds, d) for d in batch["doc_id"]],
                                "doc_id": batch["doc_id"], "n_tokens": [len(i) // id_bytes for i in ids],
                                "frame": [pack(i) for i in ids]})
    return texts.mapInPandas(compress, "range int, doc_id long, n_tokens long, frame binary")


def _segments(dictionary_hash: str, id_bytes: int):
    """Join the frames of sorted documents to segments."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, int, bytes]] = []
        place, position, size = None, 0, 0

        def segment() -> pd.DataFrame:
            docs, tokens, frames = zip(*held)
            return pd.DataFrame([(place, position, docs[0], docs[-1], docs,
                                  np.cumsum([0, *map(len, frames)]), tokens, b"".join(frames),
                                  dictionary_hash, id_bytes)], columns=[
                f.split()[0] for f in SEGMENT.split(", ")])

        for batch in batches:
            for at, doc, tokens, frame in batch.itertuples(index=False, name=None):
                if held and (at != place or len(held) == SEGMENT_DOCS or size > SEGMENT_BYTES):
                    yield segment()
                    position += sum(h[1] for h in held)
                    held, size = [], 0
                if at != place:
                    place, position = at, 0
                held.append((doc, tokens, frame))
                size += len(frame)
        if held:
            yield segment()
    return join


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1) -> None:
    """Encode every text of `docs` and write token files into the new folder `folder`.

    `end_id` follows the ids of each document, so a null or empty text has one id. Texts
    whose ids repeat are each written. `tokenizer` is a file that all workers can open.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    id_bytes = 2 if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = _train(texts, tokenizer, end_id, id_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "dictionary_hash string, dictionary binary") \
        .write.parquet(f"{folder}/dictionary")

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = texts.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    frames = _frames(texts, tokenizer, dictionary, [int(b) for b in bounds], end_id, id_bytes)
    (frames.repartitionById(ranges, "range").sortWithinPartitions("doc_id")
     .mapInPandas(_segments(digest, id_bytes), SEGMENT)
     .write.option("compression", "none").parquet(f"{folder}/segments"))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents in a folder of token files, or of
    those in `doc_ids` only, whose frames alone are decompressed.

    `start` counts the ids of all documents before it, and `ids` holds unsigned 32-bit
    little-endian integers.
    """
    segments = spark.read.schema(SEGMENT).parquet(f"{folder}/segments")
    by_hash = {r["dictionary_hash"]: bytes(r["dictionary"])
               for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    sizes = segments.groupBy("range").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("range_start"))
    wanted = set(doc_ids) if doc_ids is not None else None
    if wanted is not None:
        segments = segments.where((F.col("first_id") <= max(wanted, default=0))
                                  & (F.col("last_id") >= min(wanted, default=0)))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readers = {h: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None)
                   for h, d in by_hash.items()}
        for batch in batches:
            for s in batch.itertuples(index=False):
                reader, kind = readers[s.dictionary_hash], np.uint16 if s.id_bytes == 2 else np.uint32
                starts = s.range_start + s.position + np.cumsum([0, *s.n_tokens[:-1]])
                rows = [(doc, start, n, np.frombuffer(reader.decompress(s.frames[a:b]), kind)
                         .astype(np.uint32).tobytes())
                        for doc, start, n, a, b in zip(s.doc_ids, starts, s.n_tokens, s.offsets, s.offsets[1:])
                        if wanted is None or doc in wanted]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])

    return (segments.join(F.broadcast(starts), "range")     # a row per range at most
            .mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary"))
