"""Checks and numpy views of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector: str = "embedding", allow_zero: bool = True) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared, one row per vec_id.

    Left out are null ids, vectors that are null, empty or hold null or non-finite components,
    vectors of another length than most, and zero vectors unless ``allow_zero``.
    """
    vectors = table.where("vec_id IS NOT NULL").select(
        "vec_id", F.col(vector).cast("array<double>").alias("vector")
    )
    rows = vectors.where(F.size("vector") > 0).where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    if not allow_zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    return rows.where(F.size("vector") == size).dropDuplicates(["vec_id"])


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
