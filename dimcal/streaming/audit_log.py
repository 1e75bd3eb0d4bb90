"""Streaming insert log: copy every row that arrives in a staging folder to a log, once.

This is the automatic form of the insert log: the writer does not have to append to the
log itself. A file stream source feeds a Parquet file sink; the checkpoint records which
input files have been consumed and the sink's commit log records which batches were
written, so stopping and restarting the query (or rerunning it with no new input) adds no
row twice and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Files per micro-batch. A large backlog is then consumed as several bounded micro-batches
#: (``availableNow`` honours the limit) instead of one batch over every waiting file.
DEFAULT_FILES_PER_BATCH = 1000


def arriving_rows(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: T.StructType,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``.

    Files are taken oldest first, at most ``files_per_batch`` per micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("basePath", folder)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )


def run_insert_log(
    rows: DataFrame, columns: list[str], log_path: str, checkpoint_path: str
) -> None:
    """Append every arriving row's ``columns`` to the Parquet log at ``log_path``.

    Runs until all available input is consumed (``availableNow``), then stops. Call it
    again, with the same checkpoint, to pick up later arrivals.
    """
    query = (
        rows.select(*columns)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(log_path)
    )
    query.awaitTermination()
