"""Reading the marketplace tables and publishing results.

Tables are Parquet files `<root>/<name>.parquet` (a file or a folder of parts). They are
read with the registry's declared schema so that every job sees the same types, and only
the columns a job selects are scanned.

Published tables are written as immutable versions `<root>/<name>/v=<stamp>` and a reader
picks the newest version whose commit marker (`_SUCCESS`) exists. A failed or half-written
refresh therefore never replaces the previous contents, and readers never see a partial
table. Nothing is deleted: old versions stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pulseboard.sources.schema import table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one marketplace table with its declared schema."""
    return spark.read.schema(table(name).schema).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed, empty frame of a registered table."""
    return spark.createDataFrame([], table(name).schema)


# ---------------------------------------------------------------------------
# Output locations and versioned tables

OUTPUT_DIR_CONF = "spark.pulseboard.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where published tables go: `spark.pulseboard.output.dir`, else under the warehouse."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pulseboard"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def new_version() -> str:
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    base = f"{root.rstrip('/')}/{name}"
    for v in reversed(list_dir(spark, base)):
        if v.startswith("v=") and path_exists(spark, f"{base}/{v}/_SUCCESS"):
            return f"{base}/{v}"
    return None


def publish_table(df: DataFrame, root: str, name: str, *, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write `df` as a new committed version of table `name`; return its path.

    The previous version stays readable until the new one has committed, so a refresh
    that fails part-way leaves readers on the old contents. JSON output keeps null
    fields, so every column appears in every object.
    """
    path = f"{root.rstrip('/')}/{name}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.format(fmt).save(path)
    return path


def publish_tables(tables: dict[str, DataFrame], root: str, parallel: int = 4) -> dict[str, str]:
    """Publish several independent tables, submitting up to `parallel` writes at once
    (Spark runs concurrent jobs of one session side by side). Returns name -> path."""
    if len(tables) <= 1 or parallel <= 1:
        return {name: publish_table(df, root, name) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(publish_table, df, root, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name!r} under {root}")
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The cluster's checkpoint folder; set `fallback` only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if fallback:
        sc.setCheckpointDir(fallback)
        return fallback
    return None


def mark_committed(spark: SparkSession, folder: str, marker: str = "_COMMITTED") -> None:
    """Create an empty marker file in `folder`; readers treat a multi-table run folder as
    complete only once it exists (written after every table of the run)."""
    fs, hpath, jvm = _fs(spark, f"{folder.rstrip('/')}/{marker}")
    fs.create(hpath, False).close()


def is_committed(spark: SparkSession, folder: str, marker: str = "_COMMITTED") -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{marker}")


def publish_current(tables: dict[str, DataFrame], out: str, parallel: int = 4) -> str:
    """Write a whole set of tables as the current one and return its folder.

    Readers switch to all of its tables together, once the last one is complete.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = f"{out.rstrip('/')}/current_tables/{new_version()}"
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(lambda item: item[1].write.parquet(table_path(folder, item[0])), tables.items()))
    mark_committed(spark, folder)
    return folder


def current_tables(spark: SparkSession, out: str, first: str) -> str:
    """The folder of the newest complete set of tables under `out`; `first`, where jobs have
    not changed the tables yet."""
    base = f"{out.rstrip('/')}/current_tables"
    return next((f"{base}/{v}" for v in reversed(list_dir(spark, base)) if is_committed(spark, f"{base}/{v}")),
                first)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage when several branches of a job reuse it.

    Uses `checkpoint()` into the cluster's checkpoint folder (`spark.checkpoint.dir`),
    which survives the loss of executors. Without a configured folder it falls back to a
    memory-and-disk cache, which Spark recomputes from lineage if blocks are lost.
    """
    spark = df.sparkSession
    if ensure_checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return df.persist()
