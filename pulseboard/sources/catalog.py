"""Declaring the marketplace tables in the Spark catalog.

Each table is registered as an external Parquet table at `<location>/<name>` with the
registry's schema. Declaring again leaves existing tables and their rows untouched.

Published results can be read by name through permanent views, which are pointed at a new
version once it is complete. Payments and bookings can be stored bucketed by booking, so that
every report that needs both joins them without a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from pulseboard.sources.schema import REPORT_ORDER, table

DATABASE = "marketplace"
REPORTS = "reports"         # views of published results
CLUSTERED = "clustered"     # bucketed copies of tables and the views that name the newest


def declare_tables(spark: SparkSession, location: str, database: str = DATABASE,
                   names=REPORT_ORDER, files: dict[str, StructType] | None = None) -> DataFrame:
    """Create the database and any missing table; return the declared columns.

    One row per column, in file order: table_name, ordinal (1-based), column_name,
    data_type (Spark type name) and nullable (false for id and not-null columns). With
    `files`, the schemas of the tables' raw files, columns and types come from there, and a
    column that the registry does not know is nullable.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name in names:
        declared = table(name).schema
        required = {f.name for f in declared.fields if not f.nullable}
        schema = StructType([StructField(f.name, f.dataType, f.name not in required)
                             for f in (files or {}).get(name, declared).fields])
        full = f"{database}.{name}"
        if not spark.catalog.tableExists(full):
            spark.catalog.createTable(full, path=f"{location.rstrip('/')}/{name}",
                                      source="parquet", schema=schema)
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString(), f.nullable))
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string, "
              "nullable boolean")


def list_tables(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """(database, table) pairs of the declared tables, sorted."""
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    return spark.createDataFrame([(database, n) for n in names], "schema string, table string")


def show_as_view(spark: SparkSession, name: str, source: str, database: str = REPORTS) -> None:
    """Let every session of the catalog read `source` as `database`.`name`. Readers see the
    view's old source or the new one, never neither."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {source}")


def store_by_booking(payments: DataFrame, bookings: DataFrame, buckets: int | None = None) -> dict[str, DataFrame]:
    """Store both tables bucketed and sorted by the id of the booking and return them as read
    from there. Later sessions find them as `clustered.payments` and `clustered.bookings`.

    `buckets` should suit the size of the tables; by default, there is one for each shuffle
    partition. Payments without a booking are left out: there is nothing to join them with, and
    all of them would fall into one bucket.
    """
    spark = payments.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CLUSTERED}")
    version = uuid.uuid4().hex
    booked = payments.where("user_scheduling_id IS NOT NULL")
    for name, rows, key in (("payments", booked, "user_scheduling_id"), ("bookings", bookings, "id")):
        stored = f"{CLUSTERED}.{name}_{version}"
        # One file for each bucket.
        rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(stored)
        show_as_view(spark, name, stored, CLUSTERED)
    return {name: spark.table(f"{CLUSTERED}.{name}") for name in ("payments", "bookings")}
