"""Session settings sized for the jobs' data volume.

The jobs themselves never change session settings; this helper is for the code that
builds the session. Adaptive execution is what makes the shuffled joins and aggregations
robust at scale: it coalesces small shuffle partitions, switches a join to a broadcast
when the measured size of one side is small, and splits skewed partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024
#: Target bytes per task for scans and shuffles; fits comfortably in executor memory.
DEFAULT_PARTITION_BYTES = 256 * MIB


def recommended_settings(
    input_bytes: int, partition_bytes: int = DEFAULT_PARTITION_BYTES
) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of Parquet.

    The shuffle partition count starts at one partition per ``partition_bytes`` of input
    (at least 200); adaptive execution then coalesces or splits at run time.
    """
    partitions = max(200, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(
    app_name: str,
    checkpoint_dir: str,
    input_bytes: int,
    master: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :func:`recommended_settings` and the shared checkpoint folder set."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = recommended_settings(input_bytes)
    settings["spark.checkpoint.dir"] = checkpoint_dir
    # Batch jobs need no web UI; pass extra={"spark.ui.enabled": "true"} to have one.
    settings["spark.ui.enabled"] = "false"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
