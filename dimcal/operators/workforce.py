"""The employee report: positions from reporting lines, labels, pay dates.

Reports are counted with one aggregation over all employee rows (map-side partial
aggregation absorbs managers with very many reports) and joined back by employee id;
that is how Catalyst also plans the correlated-count form of the same question. The
department join broadcasts the department table only after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimcal.functions.calendar import first_pay_date
from dimcal.functions.text import half_case, job_label
from dimcal.operators.joins import broadcast_if_small
from dimcal.sources.workspace import checkpoint_root

# Position labels of the employee report: two or more direct reports, and everyone else.
SUPER_SENIOR = "Super Senior"
SENIOR = "Senior"


def position_by_reports(
    employees: DataFrame,
    id_col: str = "empid",
    manager_col: str = "reports_to_id",
    threshold: int = 2,
) -> DataFrame:
    """Add ``reports`` (direct reports, 0 if none) and ``emp_position`` to every row.

    Every row counts as a report of its ``manager_col``, repeated rows included; NULL
    managers count for nobody and ids that no employee has are ignored. Employees with at
    least ``threshold`` reports are 'Super Senior', the others 'Senior'.
    """
    counts = (
        employees.where(F.col(manager_col).isNotNull())
        .groupBy(F.col(manager_col).alias("_manager"))
        .agg(F.count(F.lit(1)).alias("_reports"))
    )
    joined = employees.join(counts, employees[id_col] == counts["_manager"], "left")
    reports = F.coalesce(F.col("_reports"), F.lit(0)).cast("long")
    return joined.select(
        *[employees[c] for c in employees.columns],
        reports.alias("reports"),
        F.when(reports >= threshold, F.lit(SUPER_SENIOR)).otherwise(F.lit(SENIOR)).alias(
            "emp_position"
        ),
    )


def employee_details(
    employees: DataFrame, departments: DataFrame, uniform_space: bool = False
) -> DataFrame:
    """The employee report.

    Employees joined to departments on exactly equal ``deptid`` (an unknown, NULL,
    lower-case or padded code drops the employee; a code listed twice gives two rows),
    with the first pay date, the half-case name, the job label and the position. Reports
    are counted over all employees before the join, including those the join drops.
    """
    ranked = position_by_reports(employees)
    joined = ranked.join(broadcast_if_small(departments), "deptid", "inner")
    return joined.select(
        "empid",
        "name",
        "salary",
        "hiredate",
        first_pay_date("hiredate").alias("paydate"),
        "deptid",
        half_case("name").alias("New_Name"),
        job_label("name", "deptname", uniform_space=uniform_space).alias("Emp_job"),
        F.col("emp_position").alias("Emp_Position"),
    )


def headcounts(employees: DataFrame) -> DataFrame:
    """``direct_reports`` and ``all_reports`` (any level below) of every distinct ``empid``.

    Each step doubles the length of the chains that are followed, so the number of steps grows
    with the logarithm of the longest chain; it ends, in loops too, once no new pair appears.
    Steps are checkpointed. Nobody counts in their own numbers.
    """
    checkpoint_root(employees.sparkSession)
    links = (
        employees.where("empid IS NOT NULL AND empid != reports_to_id")
        .select(F.col("empid").alias("person"), F.col("reports_to_id").alias("boss"))
        .distinct()
        .checkpoint()
    )

    def chained(lower: DataFrame, upper: DataFrame) -> DataFrame:
        upper = upper.select(F.col("person").alias("boss"), F.col("boss").alias("_top"))
        return lower.join(upper, "boss").select("person", F.col("_top").alias("boss"))

    # ``within`` holds chains shorter than a power of two, ``exact`` those of just that length.
    within, exact, known = links, chained(links, links).distinct().checkpoint(), links.count()
    while True:
        within = within.union(exact).union(chained(within, exact)).distinct().checkpoint()
        found = within.count()
        if found == known:
            break
        known, exact = found, chained(exact, exact).distinct().checkpoint()
    direct = links.groupBy(F.col("boss").alias("empid")).agg(F.count("*").alias("direct_reports"))
    everyone = (
        within.where("person != boss")
        .groupBy(F.col("boss").alias("empid"))
        .agg(F.count("*").alias("all_reports"))
    )
    return (
        employees.select("empid")
        .distinct()
        .join(direct, "empid", "left")
        .join(everyone, "empid", "left")
        .na.fill(0, ["direct_reports", "all_reports"])
    )
