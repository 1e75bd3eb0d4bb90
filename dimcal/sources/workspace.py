"""The shared work area that jobs write their tables, versions and checkpoints to.

The work area lives under the cluster's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is shared storage that every executor can reach. Jobs never fall back
to a machine-local temporary folder: if the setting is missing the job refuses to start.
Tests and local runs set the option when they build their session.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


class WorkAreaNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, also set as the RDD checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        # setCheckpointDir appends a per-application folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise WorkAreaNotConfigured(
        "set spark.checkpoint.dir to a shared folder (for example an HDFS or object-store path)"
    )


@dataclass(frozen=True)
class Workspace:
    """A folder and database namespace for jobs that keep state in tables.

    ``root`` lies under the shared checkpoint folder. ``db(name)`` maps a logical database such
    as ``hr`` to the workspace's own. A workspace is either made for one run (:meth:`create`),
    so that no other run sees its tables, or belongs to a recurring job (:meth:`recurring`),
    whose next run finds its tables, logs and checkpoints again.
    """

    root: str
    suffix: str

    @classmethod
    def create(cls, spark: SparkSession, job: str) -> "Workspace":
        run = uuid.uuid4().hex[:12]
        return cls(root=f"{checkpoint_root(spark)}/dimcal/{job}/{run}", suffix=run)

    @classmethod
    def recurring(cls, spark: SparkSession, job: str, tables_dir: str) -> "Workspace":
        """The workspace that every run of ``job`` over the same table folder shares.

        Only one run may use it at a time.
        """
        name = hashlib.sha256(f"{job} {tables_dir.rstrip('/')}".encode()).hexdigest()[:12]
        return cls(root=f"{checkpoint_root(spark)}/dimcal/{job}/{name}", suffix=name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def db(self, name: str) -> str:
        return f"{name}_{self.suffix}"

    def ensure_db(self, spark: SparkSession, name: str) -> str:
        """Create the workspace's database for ``name``, unless the catalog has it."""
        database = self.db(name)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.path(database + '.db')}'"
        )
        return database
