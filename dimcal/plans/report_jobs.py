"""Employee report jobs: names, labels, positions, the joined report and row checks.

The ``*_SQL`` constants state each job's result in DuckDB SQL over the same tables and
serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.functions import text as rules
from dimcal.functions.text import half_case, trimmed_length
from dimcal.operators import workforce
from dimcal.operators.joins import broadcast_if_small
from dimcal.operators.quality import constraint_violations
from dimcal.sources.tables import read_table

#: Name of the view that publishes the employee report to SQL users.
EMPLOYEE_DETAILS_VIEW = "VW_EMP_DETAILS"


def half_case_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee name with its first half lower-cased and the rest upper-cased."""
    employees = read_table(spark, base_dir, "employees")
    return employees.select("empid", "name", half_case("name").alias("new_name"))


# DuckDB's length/left/right count code points, like Spark's.
_N = "length(rtrim(name))"
HALF_CASE_EXPR_SQL = f"lower(left(name, {_N} // 2)) || upper(right(name, {_N} - {_N} // 2))"
HALF_CASE_NAME_SQL = f"SELECT empid, name, {HALF_CASE_EXPR_SQL} AS new_name FROM employees"


def _labelled(spark: SparkSession, base_dir: str, uniform_space: bool) -> DataFrame:
    employees = read_table(spark, base_dir, "employees")
    departments = read_table(spark, base_dir, "departments")
    joined = employees.join(broadcast_if_small(departments), "deptid", "inner")
    return joined.select(
        "empid", "deptid", rules.job_label("name", "deptname", uniform_space).alias("emp_job")
    )


def job_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """First word of each employee's name followed by the department name in brackets."""
    return _labelled(spark, base_dir, uniform_space=False)


def job_label_uniform_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job label where one-word names also get a space before the bracket."""
    return _labelled(spark, base_dir, uniform_space=True)


_PREFIX_SQL = "CASE WHEN strpos(rtrim(e.name), ' ') > 0 THEN left(e.name, strpos(e.name, ' ')) ELSE e.name END"
_PREFIX_UNIFORM_SQL = (
    "CASE WHEN strpos(rtrim(e.name), ' ') > 0 THEN left(e.name, strpos(e.name, ' '))"
    " ELSE rtrim(e.name) || ' ' END"
)
# DuckDB's || yields NULL when either side is NULL, like Spark's concat.
JOB_LABEL_SQL = f"""
SELECT e.empid, e.deptid, {_PREFIX_SQL} || '(' || d.deptname || ')' AS emp_job
FROM employees e JOIN departments d ON e.deptid = d.deptid
"""
JOB_LABEL_UNIFORM_SPACE_SQL = f"""
SELECT e.empid, e.deptid, {_PREFIX_UNIFORM_SQL} || '(' || d.deptname || ')' AS emp_job
FROM employees e JOIN departments d ON e.deptid = d.deptid
"""


def position_by_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct reports of every employee and the position they give."""
    employees = read_table(spark, base_dir, "employees")
    return workforce.position_by_reports(employees).select("empid", "reports", "emp_position")


_REPORTS_SQL = """
(SELECT reports_to_id AS manager, count(*) AS reports FROM employees
 WHERE reports_to_id IS NOT NULL GROUP BY reports_to_id)
"""
POSITION_BY_REPORTS_SQL = f"""
SELECT e.empid, coalesce(r.reports, 0) AS reports,
  CASE WHEN coalesce(r.reports, 0) >= 2 THEN 'Super Senior' ELSE 'Senior' END AS emp_position
FROM employees e LEFT JOIN {_REPORTS_SQL} r ON e.empid = r.manager
"""


def employee_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The employee report, also published as the view ``VW_EMP_DETAILS``."""
    employees = read_table(spark, base_dir, "employees")
    departments = read_table(spark, base_dir, "departments")
    report = workforce.employee_details(employees, departments)
    report.createOrReplaceTempView(EMPLOYEE_DETAILS_VIEW)
    return spark.table(EMPLOYEE_DETAILS_VIEW)


def employee_details_uniform_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """The employee report with one-word job labels spaced like the others."""
    employees = read_table(spark, base_dir, "employees")
    departments = read_table(spark, base_dir, "departments")
    return workforce.employee_details(employees, departments, uniform_space=True)


def _details_sql(prefix_sql: str) -> str:
    pay = (
        "CASE WHEN e.hiredate IS NULL THEN NULL WHEN day(e.hiredate) <= 15 THEN"
        " (SELECT max(last_day(e.hiredate) - CAST(k AS INTEGER)) FROM unnest(range(0, 7)) t(k)"
        "  WHERE isodow(last_day(e.hiredate) - CAST(k AS INTEGER)) = 5)"
        " ELSE (SELECT min(last_day(e.hiredate) + CAST(k AS INTEGER)) FROM unnest(range(1, 8)) t(k)"
        "  WHERE isodow(last_day(e.hiredate) + CAST(k AS INTEGER)) = 5) END"
    )
    return f"""
SELECT e.empid, e.name, e.salary, e.hiredate, {pay} AS paydate, e.deptid,
  {HALF_CASE_EXPR_SQL.replace('name', 'e.name')} AS New_Name,
  {prefix_sql} || '(' || d.deptname || ')' AS Emp_job,
  CASE WHEN coalesce(r.reports, 0) >= 2 THEN 'Super Senior' ELSE 'Senior' END AS Emp_Position
FROM employees e
JOIN departments d ON e.deptid = d.deptid
LEFT JOIN {_REPORTS_SQL} r ON e.empid = r.manager
"""


EMPLOYEE_DETAILS_SQL = _details_sql(_PREFIX_SQL)
EMPLOYEE_DETAILS_UNIFORM_SPACE_SQL = _details_sql(_PREFIX_UNIFORM_SQL)


def string_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case, prefix, suffix, length, trim, search, slice and concatenation of every name."""
    employees = read_table(spark, base_dir, "employees")
    name = F.col("name")
    return employees.select(
        "empid",
        F.lower(name).alias("name_lower"),
        F.upper(name).alias("name_upper"),
        F.left(name, F.lit(5)).alias("left5"),
        F.right(name, F.lit(5)).alias("right5"),
        trimmed_length(name).alias("len_trimmed"),
        F.rtrim(name).alias("rtrimmed"),
        F.instr(name, " ").alias("first_space"),
        F.locate(" ", name, 3).alias("space_from_3"),
        F.substring(name, 3, 5).alias("mid_3_5"),
        F.concat(name, F.lit("#"), F.col("empid").cast("string")).alias("tagged"),
    )


STRING_FUNCTIONS_SQL = """
SELECT empid, lower(name) AS name_lower, upper(name) AS name_upper,
  left(name, 5) AS left5, right(name, 5) AS right5,
  CAST(length(rtrim(name)) AS INTEGER) AS len_trimmed, rtrim(name) AS rtrimmed,
  CAST(strpos(name, ' ') AS INTEGER) AS first_space,
  CAST(CASE WHEN name IS NULL THEN NULL WHEN length(name) < 3 THEN 0
            WHEN strpos(substr(name, 3), ' ') = 0 THEN 0
            ELSE strpos(substr(name, 3), ' ') + 2 END AS INTEGER) AS space_from_3,
  substr(name, 3, 5) AS mid_3_5,
  name || '#' || CAST(empid AS VARCHAR) AS tagged
FROM employees
"""


def math_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer and exact halving, floor, ceiling, rounding and doubling of every salary."""
    employees = read_table(spark, base_dir, "employees")
    salary = F.col("salary")
    half = salary / F.lit(2.0)
    return employees.select(
        "empid",
        "salary",
        F.expr("salary div 2").cast("int").alias("half_int"),
        half.alias("half_exact"),
        F.floor(half).alias("half_floor"),
        F.ceil(half).alias("half_ceil"),
        F.round(half, 1).alias("half_round1"),
        (salary * 2).alias("double_pay"),
    )


MATH_FUNCTIONS_SQL = """
SELECT empid, salary,
  CAST(trunc(salary / 2) AS INTEGER) AS half_int,
  salary / 2 AS half_exact,
  CAST(floor(salary / 2) AS BIGINT) AS half_floor,
  CAST(ceil(salary / 2) AS BIGINT) AS half_ceil,
  round(salary / 2, 1) AS half_round1,
  CAST(salary * 2 AS INTEGER) AS double_pay
FROM employees
"""


def conditional_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary band by conditions, numbers as text, hire dates against a date written as text."""
    employees = read_table(spark, base_dir, "employees")
    salary = F.col("salary")
    band = (
        F.when(salary >= 100000, F.lit("high"))
        .when(salary >= 40000, F.lit("mid"))
        .otherwise(F.lit("low"))
    )
    return employees.select(
        "empid",
        band.alias("salary_band"),
        salary.cast("string").alias("salary_text"),
        F.date_format("hiredate", "yyyy").alias("hire_year_text"),
        (F.col("hiredate") >= F.lit("2020-1-01").cast("date")).alias("hired_since_2020"),
    )


CONDITIONAL_CAST_SQL = """
SELECT empid,
  CASE WHEN salary >= 100000 THEN 'high' WHEN salary >= 40000 THEN 'mid' ELSE 'low' END AS salary_band,
  CAST(salary AS VARCHAR) AS salary_text,
  strftime(hiredate, '%Y') AS hire_year_text,
  hiredate >= DATE '2020-01-01' AS hired_since_2020
FROM employees
"""


def scan_project_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees of department D003 (exact match) with a constant source tag."""
    employees = read_table(spark, base_dir, "employees")
    return employees.where(F.col("deptid") == "D003").select(
        "empid", "name", "salary", F.lit("hr").alias("source")
    )


SCAN_PROJECT_FILTER_SQL = """
SELECT empid, name, salary, 'hr' AS source FROM employees WHERE deptid = 'D003'
"""

#: Intended key and string widths of the employee table.
EMPLOYEE_WIDTHS = {"name": 50, "deptid": 5}


def employee_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee rows breaking the intended key (empid) and string widths."""
    employees = read_table(spark, base_dir, "employees")
    return constraint_violations(employees, "empid", EMPLOYEE_WIDTHS)


def violations_sql(table: str, key: str, widths: dict[str, int], group_by: str | None = None) -> str:
    """DuckDB statement of :func:`dimcal.operators.quality.constraint_violations`."""
    g = f"{group_by}, " if group_by else ""
    parts = [
        f"SELECT {g}'duplicate_key' AS rule, '{key}' AS column_name, {key}, count(*) AS n_rows"
        f" FROM {table} WHERE {key} IS NOT NULL GROUP BY {g}{key} HAVING count(*) >= 2",
        f"SELECT {g}'null_key', '{key}', {key}, count(*) FROM {table} WHERE {key} IS NULL"
        f" GROUP BY {g}{key}",
    ]
    for col, width in widths.items():
        parts.append(
            f"SELECT {g}'too_long', '{col}', {key}, count(*) FROM {table}"
            f" WHERE length({col}) > {width} GROUP BY {g}{key}"
        )
    return "\nUNION ALL\n".join(parts)


EMPLOYEE_CONSTRAINT_VIOLATIONS_SQL = violations_sql("employees", "empid", EMPLOYEE_WIDTHS)


def org_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people report to every employee, directly and at any level below."""
    return workforce.headcounts(read_table(spark, base_dir, "employees"))


ORG_HEADCOUNT_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT empid AS person, reports_to_id AS boss FROM employees WHERE empid != reports_to_id),
reach AS (
  SELECT person, boss FROM links
  UNION
  SELECT r.person, l.boss FROM reach r JOIN links l ON r.boss = l.person)
SELECT e.empid,
  coalesce(d.n, 0) AS direct_reports,
  coalesce(a.n, 0) AS all_reports
FROM (SELECT DISTINCT empid FROM employees) e
LEFT JOIN (SELECT boss, count(*) AS n FROM links GROUP BY boss) d ON d.boss = e.empid
LEFT JOIN (SELECT boss, count(*) AS n FROM reach WHERE person != boss GROUP BY boss) a
  ON a.boss = e.empid
"""
