"""Skew-safe "next row of the same key" for very large, very uneven keys.

A plain ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one task,
so a key holding a third of the table becomes a single straggler. Here the rows are
range-partitioned on ``(key, order...)`` instead: the range partitioner samples the full
sort key, so one hot key (even a run of identical copies, thanks to the unique tiebreak
the caller puts last in ``order``) is spread over many partitions. Inside each
(key, partition) segment ``lead`` runs as usual; the last row of a segment then takes the
first row of the key's next segment from a small per-segment summary.

The range-partitioned rows are checkpointed (``spark.checkpoint.dir`` must be set) so that
segment ids are computed exactly once. A caller that needs several such columns cuts the rows
once with :func:`in_segments`; the functions then use the segments they find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Column that holds the segment of a row.
SEGMENT = "_seg"


def in_segments(
    df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None
) -> DataFrame:
    """``df`` cut into ranges of ``keys`` and ``order``, with the range of each row as SEGMENT.

    Rows that have segments already keep them. ``partitions`` sets the number of ranges
    (default: the shuffle partition setting).
    """
    if SEGMENT in df.columns:
        return df
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Segment ids must be identical for all readers. Two separately planned range exchanges may
    # sample different bounds, so the segmented rows are written once to the shared checkpoint
    # folder (which also cuts the lineage) and every reader uses that copy. The explicit
    # partition count keeps adaptive execution from coalescing the exchange.
    return (
        df.repartitionByRange(n, *[F.col(c) for c in keys + order])
        .withColumn(SEGMENT, F.spark_partition_id())
        .checkpoint(eager=True)
    )


def next_in_key_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    next_col: str,
    has_next_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``next_col`` (``value`` of the key's next row in ``order``) and ``has_next_col``.

    ``order`` must be a total order within each key (end it with a unique row id) and its
    columns non-NULL; key columns must be non-NULL. The key's last row gets NULL and false.
    """
    ranged, seg = in_segments(df, keys, order, partitions), SEGMENT
    in_segment = Window.partitionBy(*keys, seg).orderBy(*order)
    within = ranged.withColumn(next_col, F.lead(F.col(value)).over(in_segment)).withColumn(
        has_next_col, F.lead(F.lit(True)).over(in_segment).isNotNull()
    )
    firsts = ranged.groupBy(*keys, seg).agg(
        F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_first")
    )
    by_segment = Window.partitionBy(*keys).orderBy(seg)
    bridge = firsts.select(
        *keys,
        seg,
        F.lead(F.col("_first._v")).over(by_segment).alias("_next_seg_value"),
        F.lead(F.lit(True)).over(by_segment).isNotNull().alias("_next_seg"),
    )
    joined = within.join(bridge, [*keys, seg], "left")
    return joined.select(
        *df.columns,
        F.when(F.col(has_next_col), F.col(next_col))
        .otherwise(F.col("_next_seg_value"))
        .alias(next_col),
        (F.col(has_next_col) | F.col("_next_seg")).alias(has_next_col),
    )


def latest_before(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    latest_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``latest_col``: the last non-NULL ``value`` among the key's rows before this one.

    Rows and keys are as in :func:`next_in_key_order`, and a hot key is split the same way: each
    (key, partition) segment looks back within itself, then to the segments before it.
    """
    ranged, seg = in_segments(df, keys, order, partitions), SEGMENT
    earlier_rows = (
        Window.partitionBy(*keys, seg).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_segments = (
        Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    )
    # max_by leaves out rows whose ordering value is NULL.
    position = F.when(F.col(value).isNotNull(), F.struct(*order))
    bridge = (
        ranged.groupBy(*keys, seg)
        .agg(F.max_by(value, position).alias("_last_value"))
        .select(*keys, seg, F.last("_last_value", True).over(earlier_segments).alias("_carried"))
    )
    return (
        ranged.withColumn(latest_col, F.last(value, True).over(earlier_rows))
        .join(bridge, [*keys, seg], "left")
        .select(*df.columns, F.coalesce(latest_col, "_carried").alias(latest_col))
    )
