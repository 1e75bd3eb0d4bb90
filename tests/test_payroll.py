"""First salaries that are held back, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from dimcal.operators.absence import leave_dates
from dimcal.plans.payroll_jobs import first_pay_run, first_salaries
from dimcal.sources.tables import read_table


def test_unclear_records_are_held_back_with_the_reason(spark):
    hired = dt.date(2024, 3, 4)
    rows = [
        (1, "D001", 100, hired), (1, "D001", 100, hired),
        (2, "D001", 100, hired), (2, "D001", 200, hired),
        (3, "D001", None, hired),
        (4, "d001", 100, hired),
        (5, None, 100, hired), (5, "D001", 100, hired),
    ]
    employees = spark.createDataFrame(rows, "empid long, deptid string, salary int, hiredate date")
    departments = spark.createDataFrame([("D001",), ("D001",), (None,)], "deptid string")
    found = {r.empid: r.held_back for r in first_salaries(employees, departments).collect()}
    assert found == {
        1: None, 2: "records differ", 3: "value missing", 4: "unknown department", 5: "records differ"
    }


def test_everyone_is_either_paid_or_held_back(spark, sf_small, tmp_path):
    folder = os.path.join(tmp_path, "held_back")
    paid = sum(r.employees for r in first_pay_run(spark, sf_small, folder).collect())
    held_back = spark.read.parquet(folder)
    assert held_back.where("held_back IS NULL").count() == 0
    people = read_table(spark, sf_small, "employees").select("empid").distinct().count()
    assert paid + held_back.count() == people


def test_leaves_cut_in_two_cover_the_same_dates(spark):
    at = lambda day: dt.datetime(2024, 2, day)
    schema = "empid long, kind string, start_at timestamp_ntz, end_at timestamp_ntz"
    whole = spark.createDataFrame([(1, "leave", at(3), at(20))], schema)
    cut = [(1, "leave", at(3), at(9)), (1, "leave", at(10), at(20)), (1, "leave", at(5), at(4)), (1, "shift", at(1), at(2))]
    assert leave_dates(spark.createDataFrame(cut, schema)).collect() == leave_dates(whole).collect()
