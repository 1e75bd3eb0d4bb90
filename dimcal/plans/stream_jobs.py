"""Streaming jobs: the automatic insert log, the intake of changes and the type 2 employee load.

All read a table folder's change or staging files as a file stream. Tables and
checkpoints belong to the job and its folder, so each call takes up where the last one stopped
and handles only files that have arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.plans import history_jobs
from dimcal.plans.history_jobs import EMP_KEYS, TOTAL_CHANGE_ORDER
from dimcal.plans.load_jobs import EMP_COLUMNS, EMP_LOG
from dimcal.sources import schemas
from dimcal.sources.tables import read_table, with_file_position
from dimcal.sources.workspace import Workspace
from dimcal.streaming import audit_log, change_intake
from dimcal.streaming import scd2_stream as stream


def insert_audit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy every arriving employee staging row to an append-only log, exactly once."""
    ws = Workspace.recurring(spark, "insert_audit_stream", base_dir)
    log_path = ws.path(EMP_LOG)
    rows = audit_log.arriving_rows(spark, base_dir, "emp_staging.parquet*", schemas.EMP_STAGING)
    audit_log.run_insert_log(rows, list(EMP_COLUMNS), log_path, ws.path("_checkpoints", "insert_log"))
    return spark.read.parquet(log_path).select(*EMP_COLUMNS)


INSERT_AUDIT_STREAM_SQL = "SELECT eid, ename, esal, edept FROM emp_staging"


def streamed_history(spark: SparkSession, ws: Workspace) -> stream.StreamedDimension:
    """The employee history as a dimension that the change stream keeps."""
    return stream.StreamedDimension(
        table=f"{ws.ensure_db(spark, 'hr')}.employee_history",
        folder=ws.path("employee_history"),
        columns_ddl="empid BIGINT, ename STRING, salary INT, deptno INT, is_valid BOOLEAN",
        keys=tuple(EMP_KEYS),
        order_by=tuple(TOTAL_CHANGE_ORDER),
        order_ddl="changed_at: TIMESTAMP_NTZ, change_id: BIGINT, _file_hash: BIGINT, _row_index: BIGINT",
    )


def scd2_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the employee history from the change feed read as a stream."""
    ws = Workspace.recurring(spark, "scd2_stream", base_dir)
    history = streamed_history(spark, ws)
    stream.open_dimension(spark, history, read_table(spark, base_dir, "employee_history"))
    changes = audit_log.arriving_rows(
        spark, base_dir, "employee_updates.parquet*", schemas.EMPLOYEE_UPDATES
    )
    stream.run_scd2_stream(with_file_position(changes), history, ws.path("_checkpoints", "scd2"))
    return spark.table(history.table)


SCD2_STREAM_SQL = history_jobs.EMPLOYEE_SCD2_SEQUENTIAL_SQL


#: Intended width of employee names in the history.
NAME_WIDTH = 20


def employee_change_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in arriving employee changes ahead of the type 2 load, each change once.

    Usable changes are appended to one table, which the load reads, the others to a quarantine
    table. Returns both, with the broken ``rule`` or whether the change came ``late``.
    """
    ws = Workspace.recurring(spark, "employee_change_intake", base_dir)
    arriving = audit_log.arriving_rows(
        spark, base_dir, "employee_updates.parquet*", schemas.EMPLOYEE_UPDATES
    ).withColumn("rule", change_intake.broken_rule("empid", "ename", NAME_WIDTH))
    parts = {"accepted": "rule IS NULL", "quarantine": "rule IS NOT NULL"}
    for name, condition in parts.items():
        change_intake.run_intake(
            arriving.where(condition), "change_id", ws.path(name), ws.path("_checkpoints", name)
        )
    accepted, quarantine = (
        spark.read.schema(arriving.schema).parquet(ws.path(name)) for name in parts
    )
    return change_intake.with_late(accepted, "empid", "changed_at", "loaded_at").unionByName(
        quarantine.withColumn("late", F.lit(None).cast("boolean"))
    )


EMPLOYEE_CHANGE_INTAKE_SQL = """
WITH r AS (
  SELECT DISTINCT *, CASE WHEN empid IS NULL THEN 'null_key' WHEN length(ename) > 20 THEN 'too_long' END AS rule
  FROM employee_updates)
SELECT *, CASE WHEN rule IS NULL THEN EXISTS (
    SELECT 1 FROM r o WHERE o.rule IS NULL AND o.empid = r.empid AND o.loaded_at < r.loaded_at
      AND o.changed_at > r.changed_at) END AS late
FROM r
"""
