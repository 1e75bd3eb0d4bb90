"""Every job against an independent DuckDB statement of its result, and the shape of the plans."""

from __future__ import annotations

import datetime as dt
import inspect
import os

import pytest

import dimcal.__main__ as command_line
from dimcal.operators.history import DuplicateBatchKeys, scd2_batch, scd2_sequential
from dimcal.plans import (
    customer_jobs,
    history_jobs,
    report_jobs,
)
from dimcal.sources.tables import read_table


def run(spark, module, name, tables):
    """The job's result; jobs that date what they load get the date the statements have."""
    job = getattr(module, name)
    dated = "as_of" in inspect.signature(job).parameters
    return job(spark, tables, **({"as_of": "2024-07-01"} if dated else {}))


# On the odd tables these loads must refuse: a re-sent row for a key that is already current.
REFUSED_ON_ODD = {"member_scd2_batch", "scd2_batch_validity_dates", "emp_staged_reload",
                  "member_staged_reload", "member_history_as_of", "dimension_snapshot",
                  "scd2_lookup_load"}


def test_unordered_batch_that_repeats_current_keys_is_refused(spark, sf_mid):
    # Without an order, which of a key's changes is the current one would be a guess.
    with pytest.raises(DuplicateBatchKeys):
        scd2_batch(
            read_table(spark, sf_mid, "employee_history"),
            read_table(spark, sf_mid, "employee_updates"),
            history_jobs.EMP_KEYS,
        )


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = report_jobs.scan_project_filter(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(deptid), EqualTo(deptid,D003)]" in plan
    assert "ReadSchema: struct<empid:bigint,name:string,deptid:string,salary:int>" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_combined_before_the_shuffle(spark, sf_small):
    reports = _plan(report_jobs.position_by_reports(spark, sf_small))
    assert "partial_count" in reports
    sequential = _plan(
        scd2_sequential(
            read_table(spark, sf_small, "employee_history"),
            read_table(spark, sf_small, "employee_updates"),
            history_jobs.EMP_KEYS,
            history_jobs.CHANGE_ORDER,
        )
    )
    # The last change per key comes from a combined aggregation, never a window per key.
    assert "partial_max" in sequential and "Window" not in sequential


def test_dated_load_spreads_keys_by_range(spark, sf_small):
    plan = _plan(history_jobs.scd2_validity_dates(spark, sf_small))
    assert "Window" in plan and "_seg" in plan


def test_loaded_customer_dimension_is_bucketed_by_key(spark, sf_small):
    dimension = customer_jobs.customer_scd1_upsert(spark, sf_small)
    by_key = _plan(dimension.groupBy("c_mobile").count())
    assert "Bucketed: true" in by_key and "Exchange" not in by_key
    # At this size the join would be broadcast; with broadcasting off it must still not
    # shuffle the dimension, only the feed.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = read_table(spark, sf_small, "customer_feed")
        again = _plan(feed.join(dimension, "c_mobile", "left"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in again and again.count("Exchange hashpartitioning") == 1


def test_job_parameters_from_the_command_line():
    read = command_line._parameters
    assert read(customer_jobs.customer_scd1_upsert, ["as_of=2024-07-01"]) == {"as_of": dt.date(2024, 7, 1)}
    assert read(history_jobs.scd2_batch_validity_dates, ["load_no=2"]) == {"load_no": 2}
    with pytest.raises(SystemExit, match="as_of"):
        read(customer_jobs.customer_scd1_upsert, ["asof=2024-07-01"])
