"""Documented examples of the report and calendar jobs, on small made-up rows."""

from __future__ import annotations

import datetime as dt

EMP = "empid bigint, name string, deptid string, salary int, hiredate date, reports_to_id bigint"


def _employees(spark, rows):
    return spark.createDataFrame(rows, EMP)


def test_null_inputs_stay_null_in_string_and_math_rules(spark, sf_small):
    from dimcal.plans import report_jobs

    rows = report_jobs.string_functions(spark, sf_small).where("name_lower IS NULL").collect()
    for r in rows:
        assert all(v is None for k, v in r.asDict().items() if k != "empid")
    math = report_jobs.math_functions(spark, sf_small).where("salary IS NULL").collect()
    for r in math:
        assert all(v is None for k, v in r.asDict().items() if k not in ("empid", "salary"))


def test_salary_band_and_halving(spark, scratch):
    import os
    import uuid

    from dimcal.plans import report_jobs

    # A made-up table folder holding only an employees table.
    folder = os.path.join(scratch, f"tables-{uuid.uuid4().hex}")
    _employees(spark, [(1, "A", "D1", 11, None, None), (2, "B", "D1", None, None, None),
                       (3, "C", "D1", 100000, dt.date(2020, 1, 1), None),
                       (4, "D", "D1", 40000, dt.date(2019, 12, 31), None),
                       (5, "E", "D1", -7, dt.date(1999, 5, 5), None)]
               ).write.parquet(os.path.join(folder, "employees.parquet"))
    bands = {r.empid: tuple(r)[1:] for r in report_jobs.conditional_cast(spark, folder).collect()}
    assert bands == {
        1: ("low", "11", None, None), 2: ("low", None, None, None),
        3: ("high", "100000", "2020", True), 4: ("mid", "40000", "2019", False),
        5: ("low", "-7", "1999", False),
    }
    halves = {r.empid: tuple(r)[2:] for r in report_jobs.math_functions(spark, folder).collect()}
    assert halves[1] == (5, 5.5, 5, 6, 5.5, 22)
    assert halves[5] == (-3, -3.5, -4, -3, -3.5, -14)
    assert halves[2] == (None, None, None, None, None, None)


def test_command_line_resolves_jobs_by_module_and_name():
    import pytest

    from dimcal.__main__ import _job
    from dimcal.plans import report_jobs

    assert _job("report_jobs.employee_details") is report_jobs.employee_details
    with pytest.raises(SystemExit):
        _job("report_jobs")
    with pytest.raises(SystemExit):
        _job("report_jobs.no_such_job")
