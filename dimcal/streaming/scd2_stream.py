"""Streaming type 2 load: a change feed maintains a dimension, micro-batch by micro-batch.

Versions are either open, so that a later change can still expire them, or closed for good. A
micro-batch compares its changes with the open versions the batch before it left, and writes the
open versions and the newly closed ones as partitions of its own batch id. So a replayed batch
starts from the same versions and replaces what it wrote the first time. The dimension is
published after every batch: a view of all closed versions and the latest open ones, which any
SQL user can read between batches.

A batch costs in proportion to the open versions, about one per key, and not to the history.
Changes count in *change* order, not arrival order: one that arrives late never becomes current
over a later change of the same key, and once all input has arrived the dimension equals the
batch sequential load of the whole change table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.operators.history import BOOLEAN_FLAG, Flag
from dimcal.operators.joins import all_not_null
from dimcal.sources import catalog

BATCH, STATE, POSITION = "batch_id", "state", "change_position"
OPEN, CLOSED = "open", "closed"
#: Batch id of the versions that the dimension starts with.
START = -1


@dataclass(frozen=True)
class StreamedDimension:
    """A dimension kept by a change stream, with its versions stored in ``folder``.

    ``columns_ddl`` lists the dimension's columns. ``order_by`` columns of the changes, of the
    types in ``order_ddl``, decide which change is the latest; no two changes may agree in all.
    """

    table: str
    folder: str
    columns_ddl: str
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    order_ddl: str
    flag: Flag = BOOLEAN_FLAG

    @property
    def versions(self) -> str:
        return f"{self.table}_versions"


def open_dimension(spark: SparkSession, dimension: StreamedDimension, start: DataFrame) -> None:
    """Open the stored versions; on the first run, write ``start`` as the first ones."""
    ddl = (
        f"{dimension.columns_ddl}, {POSITION} STRUCT<{dimension.order_ddl}>, {BATCH} BIGINT, {STATE} STRING"
    )
    catalog.open_table(spark, dimension.versions, ddl, dimension.folder, f"{BATCH}, {STATE}")
    if spark.catalog.tableExists(dimension.table) or _last_batch(spark, dimension) > START:
        return
    # Versions without a key never match a change, and expired ones have nothing left to change.
    flag = F.col(dimension.flag.column)
    can_change = all_not_null(list(dimension.keys)) & ~flag.eqNullSafe(F.lit(dimension.flag.expired))
    _write(
        start.withColumn(POSITION, F.lit(None)).withColumn(STATE, F.when(can_change, OPEN).otherwise(CLOSED)),
        dimension,
        START,
    )
    publish(spark, dimension, START)


def _last_batch(spark: SparkSession, dimension: StreamedDimension) -> int:
    """The latest batch among the partitions (metadata only)."""
    parts = spark.sql(f"SHOW PARTITIONS {dimension.versions}").collect()
    return max((int(row[0].split("/")[0].split("=")[1]) for row in parts), default=START)


def _write(versions: DataFrame, dimension: StreamedDimension, batch_id: int) -> None:
    catalog.replace_partitions(
        versions.withColumn(BATCH, F.lit(batch_id)),
        dimension.versions,
        dimension.folder,
        [{BATCH: batch_id, STATE: state} for state in (OPEN, CLOSED)],
    )


def publish(spark: SparkSession, dimension: StreamedDimension, batch_id: int) -> None:
    """Let the dimension's view show the state after ``batch_id``."""
    hidden = (POSITION, BATCH, STATE)
    columns = ", ".join(f"`{c}`" for c in spark.table(dimension.versions).columns if c not in hidden)
    spark.sql(
        f"CREATE OR REPLACE VIEW {dimension.table} AS SELECT {columns} FROM {dimension.versions}"
        f" WHERE {BATCH} <= {batch_id} AND ({STATE} = '{CLOSED}' OR {BATCH} = {batch_id})"
    )


def next_versions(
    open_versions: DataFrame, changes: DataFrame, dimension: StreamedDimension
) -> DataFrame:
    """Open versions and new changes with their flags, and whether they stay open (``state``).

    The latest change of a key is its current version; everything else the key had is expired.
    Open versions of keys without a change stay as they are. The latest position per key is
    a map-side combined aggregation joined back, so no task holds a whole key.
    """
    keys, flag = list(dimension.keys), dimension.flag
    positioned = changes.withColumns(
        {POSITION: F.struct(*dimension.order_by), flag.column: F.lit(None).cast(_flag_type(flag))}
    )
    versions = open_versions.unionByName(positioned.select(open_versions.columns))
    has_key, is_change = all_not_null(keys), F.col(POSITION).isNotNull()
    latest = versions.where(has_key & is_change).groupBy(*keys).agg(F.max(POSITION).alias("_latest"))
    untouched = F.col("_latest").isNull() & ~is_change
    is_latest = F.col("_latest").isNull() | (is_change & (F.col(POSITION) == F.col("_latest")))
    new_flag = (
        F.when(untouched, F.col(flag.column))
        .when(is_latest, F.lit(flag.current))
        .otherwise(F.lit(flag.expired))
    )
    return versions.join(latest, keys, "left").select(
        *(new_flag.alias(c) if c == flag.column else F.col(c) for c in versions.columns),
        # A change without a key is current for good.
        F.when(has_key & is_latest, OPEN).otherwise(CLOSED).alias(STATE),
    )


def _flag_type(flag: Flag) -> str:
    return "boolean" if isinstance(flag.current, bool) else "string"


def batch_writer(dimension: StreamedDimension) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that applies each micro-batch and publishes the result."""
    written: set[int] = set()

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        before = spark.table(dimension.versions).where(
            (F.col(BATCH) == batch_id - 1) & (F.col(STATE) == OPEN)
        )
        _write(next_versions(before.drop(BATCH, STATE), changes, dimension), dimension, batch_id)
        publish(spark, dimension, batch_id)
        # A replay of this batch would need the open versions before it, but none further back.
        if batch_id - 2 in written:
            catalog.empty_partition(spark, dimension.versions, {BATCH: batch_id - 2, STATE: OPEN})
        written.add(batch_id)

    return write_batch


def run_scd2_stream(changes: DataFrame, dimension: StreamedDimension, checkpoint_path: str) -> None:
    """Apply all available changes, then stop. :func:`open_dimension` must have run before.

    Batch ids come from the checkpoint, so they continue across restarts; a batch that a stop
    interrupted is replayed first.
    """
    query = (
        changes.writeStream.foreachBatch(batch_writer(dimension))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = changes.sparkSession
    if not spark.catalog.tableExists(dimension.table):  # a new catalog and no new input
        publish(spark, dimension, _last_batch(spark, dimension))
