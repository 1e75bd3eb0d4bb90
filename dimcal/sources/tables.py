"""Readers for the tables in a table folder.

A table folder holds one Parquet file (or directory) per table, named ``<table>.parquet``.
Reads have the columns and types declared in :mod:`dimcal.sources.schemas`; column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class MissingColumns(ValueError):
    """A stored table lacks columns that its declared schema names."""


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    Raises :class:`MissingColumns` if the stored table lacks a declared column, which would
    otherwise read as NULL.
    """
    if name not in schemas.TABLES:
        raise KeyError(f"unknown table {name!r}; known tables: {sorted(schemas.TABLES)}")
    path = table_path(base_dir, name)
    found = spark.read.parquet(path)
    stored = {field.name.lower(): field.dataType for field in found.schema}
    declared = schemas.TABLES[name].fields
    missing = [field.name for field in declared if field.name.lower() not in stored]
    if missing:
        raise MissingColumns(f"table {name} at {path} lacks the columns {missing}")
    # Columns stored as declared stay plain references, so filters on them reach the scan.
    return found.select(
        *(
            F.col(f.name) if stored[f.name.lower()] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in declared
        )
    )


def register_tables(
    spark: SparkSession, base_dir: str, database: str, names: list[str] | None = None
) -> list[str]:
    """Register the folder's tables as external catalog tables in ``database``.

    Nothing is copied: each catalog entry points at the existing file and has the columns
    stored there, in their stored order. Returns the
    qualified names that were registered. Tables already registered are left as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    registered = []
    for name in names if names is not None else list(schemas.TABLES):
        qualified = f"{database}.{name}"
        if not spark.catalog.tableExists(qualified):
            spark.catalog.createTable(
                qualified,
                path=table_path(base_dir, name),
                source="parquet",
            )
        registered.append(qualified)
    return registered


#: Columns that :func:`with_file_position` adds.
FILE_POSITION = ["_file_hash", "_row_index"]


def with_file_position(df: DataFrame) -> DataFrame:
    """Add the row's position in its source file (file hash, row index) to a file scan.

    The position depends only on the files, not on how a scan is split into tasks, so it is
    a tie-break that every scan of the table agrees on, even after a task is retried.
    """
    return df.select(
        "*",
        F.xxhash64(F.col("_metadata.file_path")).alias("_file_hash"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
