"""Streaming insert log and streaming type 2 load: restarts, replays and late changes."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dimcal.operators.history import scd2_sequential
from dimcal.plans import stream_jobs
from dimcal.sources import schemas
from dimcal.sources.workspace import Workspace
from dimcal.streaming import audit_log
from dimcal.streaming import scd2_stream as stream
from tests.oracle import assert_matches_sql


def key(row):
    return tuple(str(v) for v in row)


T0 = dt.datetime(2024, 1, 1)


def _updates(spark, rows):
    return spark.createDataFrame(rows, schemas.EMPLOYEE_UPDATES)


def test_insert_log_restart_adds_nothing(spark):
    ws = Workspace.create(spark, "test_insert_log")
    inbox = ws.path("inbox")
    fill = spark.createDataFrame(
        [("E1", "A", 1, 1, 1, T0), ("E1", "A", 1, 1, 1, T0), ("E2", "B", 2, 2, 1, T0)], schemas.EMP_STAGING
    )
    fill.write.parquet(f"{inbox}/fill-1")
    log, ckpt = ws.path("log"), ws.path("ckpt")

    def run():
        rows = audit_log.arriving_rows(spark, inbox, "fill-*", schemas.EMP_STAGING, files_per_batch=1)
        audit_log.run_insert_log(rows, ["eid", "ename", "esal", "edept"], log, ckpt)
        return spark.read.parquet(log).count()

    assert run() == 3
    assert run() == 3  # restart with no new input
    fill.where("eid = 'E2'").write.parquet(f"{inbox}/fill-2")
    assert run() == 4


DAY = dt.timedelta(days=1)
EARLY = [(1, 1, "A", 11, 1, T0 + DAY, T0 + DAY), (2, 2, "B", 21, 1, T0 + 3 * DAY, T0 + 3 * DAY),
         (9, None, "N", 1, 1, T0, T0)]
# Arrives later but happened earlier than change 2: it must not become current.
LATE = [(3, 2, "B", 19, 1, T0 + 2 * DAY, T0 + 9 * DAY), (4, 1, "A", 12, 1, T0 + 5 * DAY, T0 + 9 * DAY),
        (4, 1, "A", 12, 1, T0 + 5 * DAY, T0 + 9 * DAY), (5, 3, "C", 31, 1, T0, T0 + 9 * DAY)]
LAST = [(6, 4, "D", 40, 1, T0, T0 + 12 * DAY), (7, 1, "A", 9, 1, T0, T0 + 12 * DAY)]
HISTORY = [(1, "A", 10, 1, True), (1, "A", 9, 1, False), (2, "B", 20, 1, True), (3, "C", 30, 1, None),
           (5, "E", 50, 1, None), (None, "F", 60, 1, True)]


def _sequential(spark, changes):
    history = spark.createDataFrame(HISTORY, schemas.EMPLOYEE_HISTORY)
    out = scd2_sequential(history, _updates(spark, changes), ["empid"], ["changed_at", "change_id"])
    return sorted(map(tuple, out.collect()), key=key)


def test_dimension_is_right_for_sql_after_every_batch(spark):
    history = stream_jobs.streamed_history(spark, Workspace.create(spark, "test_published"))
    stream.open_dimension(spark, history, spark.createDataFrame(HISTORY, schemas.EMPLOYEE_HISTORY))
    write, seen = stream.batch_writer(history), []
    for batch_id, changes in enumerate([EARLY, LATE, LAST, []]):
        batch = _updates(spark, changes).coalesce(1).withColumns(
            {"_file_hash": F.lit(batch_id).cast("long"), "_row_index": F.monotonically_increasing_id()}
        )
        seen += changes
        for _ in range(2):  # the second time is a replay
            write(batch, batch_id)
            read = spark.sql(f"SELECT * FROM {history.table}").collect()
            assert sorted(map(tuple, read), key=key) == _sequential(spark, seen)
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {history.versions}").collect()}
    assert "batch_id=1/state=open" not in parts and "batch_id=2/state=open" in parts


def test_registered_streams_take_up_new_files(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame(HISTORY, schemas.EMPLOYEE_HISTORY).write.parquet(f"{folder}/employee_history.parquet")
    seen = []
    for changes in (EARLY, LATE, [], LAST):
        if changes:
            _updates(spark, changes).write.mode("append").parquet(f"{folder}/employee_updates.parquet")
        seen += changes
        read = stream_jobs.scd2_stream(spark, folder).collect()
        assert sorted(map(tuple, read), key=key) == _sequential(spark, seen)
        # Only the files remain, as for a new session.
        ws = Workspace.recurring(spark, "scd2_stream", folder)
        spark.sql(f"DROP DATABASE `{ws.db('hr')}` CASCADE")

    fill = spark.createDataFrame([("E1", "A", 1, 1, 1, T0), ("E1", "A", 1, 1, 1, T0)], schemas.EMP_STAGING)
    for files in (1, 2):
        fill.coalesce(1).write.mode("append").parquet(f"{folder}/emp_staging.parquet")
        for _ in range(2):
            assert stream_jobs.insert_audit_stream(spark, folder).count() == 2 * files


def test_change_intake_resumes_and_drops_changes_sent_again(spark, sf_small, tmp_path):
    changes = pq.read_table(f"{sf_small}/employee_updates.parquet")
    half = len(changes) // 2
    pq.write_table(changes.slice(0, half), tmp_path / "employee_updates.parquet")
    assert stream_jobs.employee_change_intake(spark, str(tmp_path)).count() < half + 1
    # Everything that has arrived before comes again, with the rest.
    pq.write_table(changes, tmp_path / "employee_updates.parquet.2")
    found = stream_jobs.employee_change_intake(spark, str(tmp_path))
    assert_matches_sql(found, stream_jobs.EMPLOYEE_CHANGE_INTAKE_SQL, sf_small)
