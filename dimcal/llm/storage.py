"""Intermediate tables in the cluster's shared folder.

Multi-step operators write what a step leaves as Parquet below ``spark.checkpoint.dir`` and
read it back. That cuts the lineage, survives the loss of any executor, and lets Spark drop
the shuffle files of a step as soon as its table is written.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dimcal.sources.workspace import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_input(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The table ``<tables_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{checkpoint_root(spark)}/dimcal/{name}/{uuid.uuid4().hex}"


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, each finished action frees the shuffle files it made."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared storage and read back."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    with shuffle_files_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
