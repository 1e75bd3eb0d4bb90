"""Name rules and the published employee report."""

from __future__ import annotations

import datetime as dt

from dimcal.functions.text import half_case, job_label
from dimcal.operators.workforce import employee_details, position_by_reports


def test_half_case_examples(spark):
    names = ["Alba K Moor", "Tovak", "Tovak  ", "Rahul P Roy", "Jeena", "", None, " ab"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(half_case("name")).collect()]
    assert got == ["alba K MOOR", "toVAK", "toK  ", "rahul P ROY", "jeENA", "", None, " AB"]


def test_job_label_examples(spark):
    rows = [("Alba K Moor", "Accounting"), ("Tovak", "Sales"), ("Tovak  ", "Sales"),
            (" Lead", "IT"), (None, "IT"), ("Ann Lee", None)]
    df = spark.createDataFrame(rows, "name string, dept string")
    plain = [r[0] for r in df.select(job_label("name", "dept")).collect()]
    uniform = [r[0] for r in df.select(job_label("name", "dept", uniform_space=True)).collect()]
    assert plain == ["Alba (Accounting)", "Tovak(Sales)", "Tovak  (Sales)", " (IT)", None, None]
    assert uniform == ["Alba (Accounting)", "Tovak (Sales)", "Tovak (Sales)", " (IT)", None, None]


def _sample(spark):
    employees = spark.createDataFrame(
        [
            (1001, "Rahul P Roy", "D001", 55000, dt.date(2020, 1, 21), 1004),
            (1004, "Riya Sharma", "D003", 45500, dt.date(2021, 3, 13), None),
            (1009, "Jeena", "D004", 12000, dt.date(2018, 11, 17), 1004),
        ],
        "empid bigint, name string, deptid string, salary int, hiredate date, reports_to_id bigint",
    )
    departments = spark.createDataFrame(
        [("D001", "Accounting"), ("D003", "IT"), ("D004", "Sales")], "deptid string, deptname string"
    )
    return employees, departments


def test_published_employee_report(spark):
    employees, departments = _sample(spark)
    got = employee_details(employees, departments, uniform_space=True).orderBy("empid").collect()
    assert [(r.empid, r.paydate, r.New_Name, r.Emp_job, r.Emp_Position) for r in got] == [
        (1001, dt.date(2020, 2, 7), "rahul P ROY", "Rahul (Accounting)", "Senior"),
        (1004, dt.date(2021, 3, 26), "riya SHARMA", "Riya (IT)", "Super Senior"),
        (1009, dt.date(2018, 12, 7), "jeENA", "Jeena (Sales)", "Senior"),
    ]
    plain = employee_details(employees, departments).where("empid = 1009").collect()
    assert plain[0].Emp_job == "Jeena(Sales)"


def test_reports_counted_before_the_join(spark):
    # The manager's reports sit in a department the report drops; they still count.
    employees = spark.createDataFrame(
        [(1, "Boss One", "D1", 1, None, None), (2, "A", "XX", 1, None, 1), (3, "B", "XX", 1, None, 1),
         (3, "B", "XX", 1, None, 1), (4, "C", None, 1, None, 99)],
        "empid bigint, name string, deptid string, salary int, hiredate date, reports_to_id bigint",
    )
    departments = spark.createDataFrame([("D1", "Ops")], "deptid string, deptname string")
    report = employee_details(employees, departments).collect()
    assert [(r.empid, r.Emp_Position) for r in report] == [(1, "Super Senior")]
    counts = sorted((r.empid, r.reports) for r in position_by_reports(employees).collect())
    assert counts == [(1, 3), (2, 0), (3, 0), (3, 0), (4, 0)]
