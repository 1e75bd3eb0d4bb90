"""Streaming intake of changes: each change once, unusable ones apart, late ones marked.

Sources re-send changes at any time, so the stream remembers every change id it has seen. That
memory lies in RocksDB beside the checkpoint and not on the executors' heaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def broken_rule(key: str, text: str, width: int) -> Column:
    """Why a change cannot be loaded: its key is missing or its text too long; else NULL."""
    return F.when(F.col(key).isNull(), "null_key").when(F.length(text) > width, "too_long")


def run_intake(changes: DataFrame, change_id: str, table_path: str, checkpoint_path: str) -> None:
    """Append the changes not seen before to the Parquet table, until all input is consumed.

    Call it again with the same checkpoint to pick up later arrivals.
    """
    spark = changes.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            changes.dropDuplicates([change_id])
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start(table_path)
        )
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


def with_late(changes: DataFrame, key: str, happened: str, arrived: str) -> DataFrame:
    """Add ``late``: whether a later change of the same key arrived before this one.

    Each day of arrival looks back within itself and to the latest change of all days before, so
    a key with very many changes is spread over its days.
    """
    by_day = changes.withColumn("_day", F.to_date(arrived))
    # Changes that arrived together sort by time, so none finds a later one of them before it.
    same_day = (
        Window.partitionBy(key, "_day")
        .orderBy(arrived, happened)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        by_day.groupBy(key, "_day")
        .agg(F.max(happened).alias("_latest"))
        .withColumn("_latest", F.max("_latest").over(days_before))
    )
    latest = F.greatest("_latest", "_latest_today")
    return (
        by_day.withColumn("_latest_today", F.max(happened).over(same_day))
        .join(days, [key, "_day"])
        .select(*changes.columns, F.coalesce(latest > F.col(happened), F.lit(False)).alias("late"))
    )
