"""Counting a whole table in an array of fixed size.

Every task counts in an array of its own; the arrays are cut into parts, compressed,
shuffled by part and added up while they stream past, so that neither a task nor the
driver ever needs more memory than the array, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from pulseboard.llm.parts import map_parts

PARTS = 64


def tally(rows: DataFrame, cells_of: Callable[[pd.DataFrame], np.ndarray], size: int,
          level: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """How often each cell in 0..`size`-1 occurs over all rows.

    `cells_of` gives the cells of a batch of rows, with repeats. `level` may turn the
    totals into a smaller type before they are sent to the driver. `size` is a multiple
    of 64.
    """
    width = size // PARTS
    level = level or (lambda totals: totals)
    schema = "part int, counts binary"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = np.zeros(size, np.uint32), False
        for batch in batches:
            seen = True
            np.add.at(counts, cells_of(batch), np.uint32(1))
        if seen:
            pack = zstandard.ZstdCompressor(level=1).compress
            yield pd.DataFrame({"part": range(PARTS),
                                "counts": [pack(c.tobytes()) for c in np.split(counts, PARTS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                total = totals.setdefault(part, np.zeros(width, np.uint64))
                total += np.frombuffer(unpack(counts), np.uint32)
        for part, total in totals.items():
            yield pd.DataFrame({"part": [part], "counts": [level(total).tobytes()]})

    parts = (map_parts(rows, count, schema).repartition(PARTS // 4, "part")
             .mapInPandas(add, schema).collect())
    kind = level(np.zeros(1, np.uint64)).dtype
    result = np.zeros(size, kind)
    for part in parts:
        result[part["part"] * width:(part["part"] + 1) * width] = np.frombuffer(part["counts"], kind)
    return result
