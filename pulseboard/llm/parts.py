"""Python work on texts in small parts.

Spark hands Python functions batches of up to 10,000 rows. With texts, a batch may take
tens of megabytes, and again as much for each form it is turned into. So a batch stays as
Arrow data, and only some of its rows at a time become Python objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PART_ROWS = 1000


def map_parts(rows: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
              schema: str) -> DataFrame:
    """As `rows.mapInPandas(work, schema)`, but no frame that `work` gets has more than
    `PART_ROWS` rows, and none is empty."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(first, PART_ROWS).to_pandas()
                 for batch in batches for first in range(0, batch.num_rows, PART_ROWS))
        for frame in work(parts):
            yield pa.RecordBatch.from_pandas(frame, arrow_schema, preserve_index=False)

    return rows.mapInArrow(run, schema)


def udf_by_parts(work: Callable[..., pd.DataFrame], schema: str) -> Callable:
    """A function of columns that returns a struct column. `work` gets a list for each
    column, of at most `PART_ROWS` values, and returns a frame of as many rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(*columns):
        frames = [work(*(c.slice(first, PART_ROWS).to_pylist() for c in columns))
                  for first in range(0, len(columns[0]) or 1, PART_ROWS)]
        return pa.RecordBatch.from_pandas(pd.concat(frames), arrow_schema, preserve_index=False).to_struct_array()

    return F.arrow_udf(run, schema)
