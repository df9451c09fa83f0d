"""Tables of which single partitions can be replaced.

A table is a folder of versions, `<root>/<name>/rows/v=<stamp>/<column>=<value>/`, each of
which holds only the partitions it replaces. What a version replaces is listed in
`<root>/<name>/replaced/v=<stamp>`, which is written last. Readers take each partition from
the newest listed version that has it, so an update appears as a whole or not at all, costs
as much as the partitions it touches, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseboard.sources.io import list_dir, new_version, path_exists


def _folder(column: str) -> Column:
    """The folder name of a partition by a date or a whole number."""
    return F.concat(F.lit(f"{column}="), F.coalesce(F.col(column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))


def replace_partitions(rows: DataFrame, root: str, name: str, column: str,
                       replaced: DataFrame | None = None) -> None:
    """Write `rows` as the new contents of the partitions of table `name` that they fall into.

    `column` is a date or a whole number. With `replaced`, a table of its values, these
    partitions are replaced, also those that no row falls into any more. Each partition gets
    one file, or a few if it is large.
    """
    base, version = f"{root.rstrip('/')}/{name}", new_version()
    rows.hint("rebalance", column).write.partitionBy(column).parquet(f"{base}/rows/{version}")
    if replaced is None:
        found = [f for f in list_dir(rows.sparkSession, f"{base}/rows/{version}") if f.startswith(f"{column}=")]
        folders = rows.sparkSession.createDataFrame([(f,) for f in found], "folder string")
    else:
        folders = replaced.select(_folder(column).alias("folder")).distinct()
    folders.coalesce(1).write.parquet(f"{base}/replaced/{version}")


def partition_folders(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The newest folder of each partition that has rows, by the partition's folder name."""
    base = f"{root.rstrip('/')}/{name}"
    newest: dict[str, str] = {}
    for version in list_dir(spark, f"{base}/replaced"):
        if path_exists(spark, f"{base}/replaced/{version}/_SUCCESS"):
            held = set(list_dir(spark, f"{base}/rows/{version}"))
            for r in spark.read.schema("folder string").parquet(f"{base}/replaced/{version}").collect():
                newest.pop(r["folder"], None)
                if r["folder"] in held:
                    newest[r["folder"]] = f"{base}/rows/{version}/{r['folder']}"
    return newest


def read_partitions(spark: SparkSession, root: str, name: str, schema: StructType | str) -> DataFrame:
    """The current rows of a table written by `replace_partitions`; no rows before that."""
    folders = partition_folders(spark, root, name)
    if not folders:
        return spark.createDataFrame([], schema)
    found = (spark.read.schema(schema).option("basePath", f"{root.rstrip('/')}/{name}/rows")
             .parquet(*folders.values()))
    return found.drop("v") if "v" in found.columns else found
