"""Packing documents into training sequences without mixing any two of them.

A document's tokens are cut into pieces of the full length and then, for the rest, one
piece for each power of two in its binary form. Every piece is a sequence of its own.
Batches are drawn from sequences of equal length, so nothing is padded and no sequence
attends across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.parts import map_parts
from pulseboard.llm.tokens import MAX_WORDS, encoder


def piece_lengths(n: int, longest: int) -> list[int]:
    """`n` as a sum of `longest` (a power of two) as often as it fits and smaller powers
    of two, each once, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         longest: int = 2048, end_id: int = 1, known_words: int = MAX_WORDS) -> DataFrame:
    """One row per sequence: doc_id, start (its place in the document's tokens), length,
    input_ids (unsigned 32-bit little-endian integers), doc_tokens, sequence_id, offset.

    `length` is a power of two, at most `longest`, and is the bucket to batch by: in each
    partition, sequences of one length follow each other, the longest first. `offset` is always 0, as a
    sequence holds one piece. `end_id` is added to each document, so that a null or empty
    text gives one sequence of one token. `tokenizer` is a file that all workers can
    open, and each process keeps the ids of up to `known_words` words. Repeated rows are
    packed each; an empty table gives no rows.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer, known_words), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, longest):
                    rows.append((doc, start, length, ids[4 * start:4 * (start + length)], total))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "input_ids", "doc_tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = map_parts(
        texts, cut, "doc_id long, start long, length long, input_ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(),
                               "offset": F.lit(0).cast("long")}).sortWithinPartitions(F.desc("length"))
