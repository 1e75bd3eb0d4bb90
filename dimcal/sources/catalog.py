"""Catalog and write helpers: versioned table replacement, appends by name, column listings.

Parquet tables cannot be updated in place, so a load computes the next state of a table
and writes it whole. ``replace_table`` writes the new state to a fresh version folder and
only then repoints the catalog entry, so a failed write leaves the old state readable and
an input is never overwritten while it is being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    versions_root: str,
    bucket_by: tuple[int, list[str]] | None = None,
) -> str:
    """Write ``df`` as the next version of ``table`` and point the catalog entry at it.

    The version folder is new for every call, so the previous version (which ``df`` may
    be reading) stays intact until the write has succeeded. Returns the version folder.

    With ``bucket_by=(n, keys)`` the version is written bucketed (and sorted) by ``keys``
    into ``n`` buckets, one file each, as its own catalog table, and ``table`` is a view
    that is replaced to point at it. Later joins and aggregations on ``keys`` then read
    the dimension without shuffling it. ``table`` must then be a view (or not exist yet).
    """
    location = f"{versions_root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    if bucket_by is not None:
        buckets, keys = bucket_by
        version = f"{table}__v{uuid.uuid4().hex[:12]}"
        (
            df.repartition(buckets, *keys)
            .write.bucketBy(buckets, *keys)
            .sortBy(*keys)
            .option("path", location)
            .saveAsTable(version)
        )
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(table)} AS SELECT * FROM {_quote(version)}")
        return location
    df.write.parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return location


def open_table(
    spark: SparkSession, table: str, columns_ddl: str, location: str, partitioned_by: str = ""
) -> None:
    """Make the table stored in the folder ``location`` known to the catalog, if it is not.

    The folder, not the catalog, holds the table: a new session, or one whose catalog entries
    were dropped, finds the stored partitions again.
    """
    if spark.catalog.tableExists(table):
        return
    parts = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {_quote(table)} ({columns_ddl}) USING parquet{parts} LOCATION '{location}'")
    if partitioned_by:
        # Writing no rows makes sure that there is a folder to look for partitions in.
        keys = partitioned_by.split(", ")
        spark.table(table).limit(0).write.mode("append").partitionBy(*keys).parquet(location)
        spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")


def _partition(keys: dict[str, object]) -> str:
    sql = {None: "NULL"}
    return "PARTITION (" + ", ".join(f"`{k}` = {sql.get(v, repr(v))}" for k, v in keys.items()) + ")"


def replace_partitions(df: DataFrame, table: str, location: str, keys: list[dict[str, object]]) -> None:
    """Write ``df`` as the partitions ``keys`` of a table in ``location``, in one job.

    Whatever these partitions held before is replaced, so that a write can be repeated after a
    stop. Other partitions stay as they are. Columns are matched by name.
    """
    spark = df.sparkSession
    (
        df.select(*(F.col(f.name).cast(f.dataType) for f in spark.table(table).schema))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys[0])
        .parquet(location)
    )
    spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS " + " ".join(map(_partition, keys)))
    spark.catalog.refreshTable(table)


def empty_partition(spark: SparkSession, table: str, keys: dict[str, object]) -> None:
    """Remove one partition of a table together with its rows."""
    fields = [f for f in spark.table(table).schema.fields if f.name not in keys]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
    spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} {_partition(keys)} SELECT {nothing} WHERE false")
    spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS {_partition(keys)}")


def append_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing ``table``, matching columns by name, keeping duplicates.

    Columns are put in the table's order by name first, so the positional insert lands
    every value in its own column; a missing column fails before anything is written.
    """
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.insertInto(table)


def insert_rows(
    spark: SparkSession, table: str, rows: list[tuple], columns: list[str] | None = None
) -> None:
    """Append literal rows to ``table``, by position or, with ``columns``, by column name.

    With ``columns`` the rows give only those columns; the table's other columns get NULL.
    Values are cast to the table's column types.
    """
    schema = spark.table(table).schema
    names = columns or schema.fieldNames()
    given = T.StructType([schema[name] for name in names])
    df = spark.createDataFrame(rows, given)
    missing = [f for f in schema.fields if f.name not in names]
    for field in missing:
        df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    append_by_name(df, table)


def truncate_table(spark: SparkSession, table: str) -> None:
    """Empty a managed table and keep its schema."""
    spark.sql(f"TRUNCATE TABLE {_quote(table)}")


def create_table(spark: SparkSession, table: str, columns_ddl: str) -> None:
    """Create a managed Parquet table from a column list, if it does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({columns_ddl}) USING parquet")


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")


TABLE_COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
    ]
)


def table_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Columns of catalog tables as ``(table_schema, table_name, column_name, ordinal_position)``.

    This is the catalog's own metadata (one row per column), the Spark counterpart of an
    information-schema column query. Positions follow the stored column order from 1.
    Names that are not registered tables produce no rows.
    """
    rows = []
    for qualified in tables:
        if not spark.catalog.tableExists(qualified):
            continue
        database, _, name = qualified.rpartition(".")
        # The resolved table schema lists the columns in stored order; no data is read.
        for position, column in enumerate(spark.table(qualified).schema.fieldNames(), start=1):
            rows.append((database, name, column, position))
    return spark.createDataFrame(rows, TABLE_COLUMNS_SCHEMA)
