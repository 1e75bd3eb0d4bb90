"""Payroll jobs: first salaries, hours both worked and on leave, absence by department.

The ``*_SQL`` constants state each result in DuckDB SQL, day by day, and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcal.functions.calendar import first_pay_date
from dimcal.operators.absence import by_month, leave_dates, working_dates
from dimcal.operators.history import current_rows
from dimcal.plans.calendar_jobs import first_pay_date_expr_sql
from dimcal.sources.tables import read_table
from dimcal.sources.workspace import Workspace

PAY_FACTS = ("deptid", "salary", "hiredate")


def first_salaries(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per ``empid`` with department, salary, hire date and why it is ``held_back``.

    ``held_back`` is NULL for employees who can be paid: all their rows agree in the three
    values, none is missing, and the department exists under exactly that code.
    """
    facts = F.struct(*PAY_FACTS)
    people = employees.groupBy("empid").agg(F.min(facts).alias("low"), F.max(facts).alias("high"))
    codes = departments.select(F.col("deptid").alias("_code")).distinct()
    missing = F.lit(False)
    for fact in PAY_FACTS:
        missing |= F.col(f"low.{fact}").isNull()
    reason = (
        F.when(F.col("low") != F.col("high"), "records differ")
        .when(missing, "value missing")
        .when(F.col("_code").isNull(), "unknown department")
    )
    return people.join(codes, F.col("low.deptid") == F.col("_code"), "left").select(
        "empid", "low.*", reason.alias("held_back")
    )


def first_pay_run(spark: SparkSession, base_dir: str, held_back: str | None = None) -> DataFrame:
    """What each department pays out in first salaries on each pay date.

    Employees whose records are unclear are not paid but written to the new folder ``held_back``
    (by default one in the shared work area) with the reason.
    """
    salaries = first_salaries(
        read_table(spark, base_dir, "employees"), read_table(spark, base_dir, "departments")
    )
    folder = held_back or Workspace.create(spark, "first_pay_run").path("held_back")
    salaries.where("held_back IS NOT NULL").select("empid", "held_back").write.parquet(folder)
    return (
        salaries.where("held_back IS NULL")
        .groupBy(first_pay_date("hiredate").alias("paydate"), "deptid")
        .agg(F.count("*").alias("employees"), F.sum("salary").alias("total_salary"))
    )


FIRST_PAY_RUN_SQL = f"""
WITH p AS (
  SELECT empid, any_value(deptid) AS deptid, any_value(salary) AS salary, any_value(hiredate) AS hiredate
  FROM (SELECT DISTINCT empid, deptid, salary, hiredate FROM employees) e
  GROUP BY empid HAVING count(*) = 1)
SELECT {first_pay_date_expr_sql('hiredate')} AS paydate, deptid, count(*) AS employees,
  CAST(sum(salary) AS BIGINT) AS total_salary
FROM p WHERE salary IS NOT NULL AND hiredate IS NOT NULL AND deptid IN (SELECT deptid FROM departments)
GROUP BY ALL
"""

_DAY, _HOUR = 86_400_000_000, 3_600_000_000


def _time_of_day(at: str) -> Column:
    """Microseconds since midnight, free of time zones."""
    return F.expr(
        f"(hour({at}) * 60L + minute({at})) * 60000000L + CAST(extract(SECOND FROM {at}) * 1000000 AS BIGINT)"
    )


def leave_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shifts, assignments and tickets that fall into the person's own leave, and for how long.

    Spans meet leave month by month, so neither long leaves nor busy people multiply. Days on
    leave count whole, less the parts of the first and last day outside the span.
    """
    spans = read_table(spark, base_dir, "time_spans")
    span = ["span_id", "empid", "kind", "start_at", "end_at"]
    work = spans.where("kind != 'leave' AND start_at < end_at").select(
        *span, F.to_date("start_at").alias("first"), F.to_date("end_at").alias("last")
    )
    leave = leave_dates(spans).withColumnRenamed("days", "leave")
    on_first = F.expr("month = trunc(first, 'MM') AND getbit(leave, day(first) - 1) = 1")
    on_last = F.expr("month = trunc(last, 'MM') AND getbit(leave, day(last) - 1) = 1")
    shared = (
        F.bit_count(F.col("days").bitwiseAND(F.col("leave"))) * F.lit(_DAY)
        - F.when(on_first, _time_of_day("start_at")).otherwise(0)
        - F.when(on_last, F.lit(_DAY) - _time_of_day("end_at")).otherwise(0)
    )
    return (
        by_month(work)
        .join(leave, ["empid", "month"])
        .select(*span, "month", shared.alias("shared"))
        .where("shared > 0")
        # One exchange for both steps: copies of a span go, then its months add up.
        .repartition("span_id")
        .distinct()
        .groupBy(*span)
        .agg((F.sum("shared") / F.lit(_HOUR)).alias("clash_hours"))
    )


_LEAVE_DATES_SQL = """
SELECT DISTINCT empid, CAST(unnest(generate_series(date_trunc('day', start_at),
  date_trunc('day', end_at), INTERVAL 1 DAY)) AS DATE) AS day
FROM time_spans WHERE kind = 'leave'
"""

LEAVE_CLASHES_SQL = f"""
SELECT s.*, sum(date_diff('microsecond', greatest(start_at, CAST(day AS TIMESTAMP)),
  least(end_at, day + INTERVAL 1 DAY))) / 3600000000 AS clash_hours
FROM (SELECT DISTINCT span_id, empid, kind, start_at, end_at FROM time_spans
      WHERE kind <> 'leave' AND start_at < end_at) s
JOIN ({_LEAVE_DATES_SQL}) d ON d.empid = s.empid AND day < end_at AND day + INTERVAL 1 DAY > start_at
GROUP BY ALL
"""


def department_absence(
    spark: SparkSession,
    base_dir: str,
    first_month: str = "2023-01-01",
    last_month: str = "2024-06-01",
) -> DataFrame:
    """Share of each department's working days spent on leave, by month.

    A person counts where the last change up to the end of a day puts them; before their first
    change, in every department that their current rows of the starting history name. The months
    are given by their first day.
    """
    start, end = F.lit(first_month).cast("date"), F.last_day(F.lit(last_month).cast("date"))
    # At most one row per person and date, so the window below stays small for busy people too.
    moves = (
        read_table(spark, base_dir, "employee_updates")
        .where("empid IS NOT NULL")
        .groupBy("empid", F.to_date("changed_at").alias("first"))
        .agg(F.max_by("deptno", F.struct("changed_at", "change_id")).alias("deptno"))
    )
    next_move = F.lead("first").over(Window.partitionBy("empid").orderBy("first"))
    moved = moves.withColumn("last", F.date_sub(next_move, 1))
    before = (
        current_rows(read_table(spark, base_dir, "employee_history"))
        .select("empid", "deptno")
        .where("empid IS NOT NULL")
        .distinct()
        .join(moves.groupBy("empid").agg(F.date_sub(F.min("first"), 1).alias("last")), "empid", "left")
        .withColumn("first", start)
    )
    # greatest and least pass over NULL: a stay without a next move lasts to the end.
    stays = moved.unionByName(before).withColumns(
        {"first": F.greatest("first", start), "last": F.least("last", end)}
    )
    belonging = (
        by_month(stays)
        .groupBy("empid", "month", "deptno")
        .agg(F.bit_or("days").bitwiseAND(working_dates()).alias("days"))
    )
    leave = leave_dates(read_table(spark, base_dir, "time_spans")).withColumnRenamed("days", "leave")
    absent = F.bit_count(F.col("days").bitwiseAND(F.coalesce("leave", F.lit(0))))
    return (
        belonging.join(leave, ["empid", "month"], "left")
        .groupBy("month", "deptno")
        .agg(
            F.sum(F.bit_count("days")).alias("employee_days"),
            F.sum(absent).alias("leave_days"),
        )
        .where("employee_days > 0")
        .withColumn("absence_rate", F.col("leave_days") / F.col("employee_days"))
    )


DEPARTMENT_ABSENCE_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5),
u AS (
  SELECT empid, deptno, CAST(changed_at AS DATE) AS since FROM employee_updates WHERE empid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY empid, since ORDER BY changed_at DESC, change_id DESC) = 1),
h AS (SELECT DISTINCT empid, deptno FROM employee_history WHERE is_valid AND empid IS NOT NULL),
p AS (SELECT empid, day FROM (SELECT empid FROM u UNION SELECT empid FROM h) e CROSS JOIN days),
c AS (SELECT p.empid, day, since, deptno FROM p ASOF LEFT JOIN u ON p.empid = u.empid AND p.day >= u.since),
b AS (
  SELECT empid, day, deptno FROM c WHERE since IS NOT NULL
  UNION ALL
  SELECT c.empid, day, h.deptno FROM c JOIN h ON h.empid = c.empid WHERE since IS NULL)
SELECT CAST(date_trunc('month', b.day) AS DATE) AS month, deptno, count(*) AS employee_days,
  count(l.day) AS leave_days, count(l.day) / count(*) AS absence_rate
FROM b LEFT JOIN ({_LEAVE_DATES_SQL}) l ON l.empid = b.empid AND l.day = b.day
GROUP BY ALL
"""
