"""Type 2 dimension jobs over the employee and membership histories.

Employee changes are applied in change order (``changed_at``, then ``change_id``), never in
arrival order. The membership dimension uses a case-sensitive ``'Y'``/``'N'`` flag.
Loads that write replace the dimension through a new version folder (see
:func:`dimcal.sources.catalog.replace_table`). The ``*_SQL`` constants state each result in
DuckDB SQL and serve as test oracles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.operators import history as scd
from dimcal.functions import calendar as cal
from dimcal.operators.merge import DateLike, update_matched
from dimcal.operators.ordering import SEGMENT, latest_before
from dimcal.plans.calendar_jobs import WORKING_HOURS_EXPR_SQL
from dimcal.sources import catalog, schemas
from dimcal.sources.tables import FILE_POSITION, read_table, table_path, with_file_position
from dimcal.sources.workspace import Workspace

EMP_KEYS = ["empid"]
CHANGE_ORDER = ["changed_at", "change_id"]
#: Change order plus the file position, which makes the order total (re-sent copies share
#: change_id and changed_at) in a way every scan of the change table agrees on.
TOTAL_CHANGE_ORDER = [*CHANGE_ORDER, *FILE_POSITION]


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_file_position(read_table(spark, base_dir, "employee_updates"))
MEMBER_KEYS = ["cust_id"]
MEMBER_FLAG = scd.yes_no_flag("active")
MEMBER_COLUMNS = ["cust_id", "cust_name", "loc", "membership"]

#: The staging fill that single-fill membership loads take by default (the first).
FIRST_FILL = 1


def _replace_dimension(
    spark: SparkSession, base_dir: str, job: str, database: str, name: str, next_state
) -> DataFrame:
    """Register the supplied dimension as this run's table, write its next state, return it."""
    ws = Workspace.create(spark, job)
    target = f"{ws.ensure_db(spark, database)}.{name}"
    spark.catalog.createTable(
        target, path=table_path(base_dir, name), source="parquet", schema=schemas.TABLES[name]
    )
    catalog.replace_table(spark, next_state(spark.table(target)), target, ws.root)
    return spark.table(target)


def employee_scd2_sequential(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every employee change one by one in change order to the employee history."""
    updates = _changes(spark, base_dir)
    return _replace_dimension(
        spark,
        base_dir,
        "employee_scd2_sequential",
        "hr",
        "employee_history",
        lambda history: scd.scd2_sequential(
            history, updates, EMP_KEYS, TOTAL_CHANGE_ORDER, total_order=True
        ),
    )


_LAST_CHANGE_SQL = """
(SELECT *, row_number() OVER (PARTITION BY empid ORDER BY changed_at DESC, change_id DESC) AS rn
 FROM employee_updates)
"""
_EXPIRED_HISTORY_SQL = """
SELECT h.empid, h.ename, h.salary, h.deptno,
  CASE WHEN h.empid IN (SELECT empid FROM employee_updates WHERE empid IS NOT NULL) THEN false
       ELSE h.is_valid END AS is_valid
FROM employee_history h
"""
EMPLOYEE_SCD2_SEQUENTIAL_SQL = f"""
{_EXPIRED_HISTORY_SQL}
UNION ALL
SELECT empid, ename, salary, deptno, (empid IS NULL OR rn = 1) FROM {_LAST_CHANGE_SQL} u
"""


def employee_scd2_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set-based type 2 load of the whole change table as one batch.

    An employee's changes are successive versions in change order, the last one current.
    Unlike the change-by-change load, only versions flagged as current are expired; those
    without a flag stay as they are.
    """
    updates = _changes(spark, base_dir)
    return _replace_dimension(
        spark,
        base_dir,
        "employee_scd2_batch",
        "hr",
        "employee_history",
        lambda history: scd.scd2_batch(history, updates, EMP_KEYS, order_by=TOTAL_CHANGE_ORDER),
    )


EMPLOYEE_SCD2_BATCH_SQL = f"""
SELECT empid, ename, salary, deptno,
  CASE WHEN is_valid AND empid IN (SELECT empid FROM employee_updates WHERE empid IS NOT NULL)
       THEN false ELSE is_valid END AS is_valid
FROM employee_history
UNION ALL
SELECT empid, ename, salary, deptno, (empid IS NULL OR rn = 1) FROM {_LAST_CHANGE_SQL} u
"""


def member_scd2_batch(spark: SparkSession, base_dir: str, load_no: int = FIRST_FILL) -> DataFrame:
    """Set-based type 2 load of one staged membership fill into the membership history."""
    staging = read_table(spark, base_dir, "member_staging")
    batch = staging.where(F.col("load_no") == load_no).select(*MEMBER_COLUMNS)
    return _replace_dimension(
        spark,
        base_dir,
        "member_scd2_batch",
        "crm",
        "member_history",
        lambda history: scd.scd2_batch(history, batch, MEMBER_KEYS, MEMBER_FLAG),
    )


_MEMBER_BATCH_SQL = "(SELECT cust_id, cust_name, loc, membership FROM member_staging WHERE load_no = 1)"
MEMBER_SCD2_BATCH_SQL = f"""
SELECT h.cust_id, h.cust_name, h.loc, h.membership,
  CASE WHEN h.active = 'Y' AND h.cust_id IN (SELECT cust_id FROM {_MEMBER_BATCH_SQL} b WHERE cust_id IS NOT NULL)
       THEN 'N' ELSE h.active END AS active
FROM member_history h
UNION ALL
SELECT cust_id, cust_name, loc, membership, 'Y' FROM {_MEMBER_BATCH_SQL} b
"""


def scd2_validity_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequential employee load that also dates every version with a half-open range."""
    return scd.scd2_sequential_with_validity(
        read_table(spark, base_dir, "employee_history"),
        _changes(spark, base_dir),
        EMP_KEYS,
        TOTAL_CHANGE_ORDER,
        valid_time="changed_at",
    )


SCD2_VALIDITY_DATES_SQL = """
WITH u AS (SELECT *, row_number() OVER () AS rid FROM employee_updates),
o AS (
  SELECT *,
    lead(changed_at) OVER (PARTITION BY empid ORDER BY changed_at, change_id, rid) AS nxt,
    row_number() OVER (PARTITION BY empid ORDER BY changed_at DESC, change_id DESC, rid DESC) AS rn
  FROM u),
f AS (SELECT empid, min(changed_at) AS first_at FROM employee_updates WHERE empid IS NOT NULL GROUP BY empid)
SELECT h.empid, h.ename, h.salary, h.deptno,
  CASE WHEN f.empid IS NOT NULL THEN false ELSE h.is_valid END AS is_valid,
  CAST(NULL AS TIMESTAMP) AS valid_from,
  CASE WHEN h.is_valid AND f.empid IS NOT NULL THEN f.first_at END AS valid_to
FROM employee_history h LEFT JOIN f ON h.empid = f.empid
UNION ALL
SELECT empid, ename, salary, deptno, (empid IS NULL OR rn = 1), changed_at,
  CASE WHEN empid IS NULL THEN NULL ELSE nxt END
FROM o
"""


def scd2_batch_validity_dates(
    spark: SparkSession,
    base_dir: str,
    load_no: int = FIRST_FILL,
    as_of: DateLike = None,
) -> DataFrame:
    """Set-based membership load of one fill that dates new versions and closes expired ones."""
    staging = read_table(spark, base_dir, "member_staging")
    batch = staging.where(F.col("load_no") == load_no).select(*MEMBER_COLUMNS)
    return scd.scd2_batch(
        read_table(spark, base_dir, "member_history"),
        batch,
        MEMBER_KEYS,
        MEMBER_FLAG,
        as_of=as_of,
        validity=("valid_from", "valid_to"),
    )


SCD2_BATCH_VALIDITY_DATES_SQL = f"""
SELECT h.cust_id, h.cust_name, h.loc, h.membership,
  CASE WHEN h.active = 'Y' AND h.cust_id IN (SELECT cust_id FROM {_MEMBER_BATCH_SQL} b WHERE cust_id IS NOT NULL)
       THEN 'N' ELSE h.active END AS active,
  CAST(NULL AS DATE) AS valid_from,
  CASE WHEN h.active = 'Y' AND h.cust_id IN (SELECT cust_id FROM {_MEMBER_BATCH_SQL} b WHERE cust_id IS NOT NULL)
       THEN DATE '2024-07-01' END AS valid_to
FROM member_history h
UNION ALL
SELECT cust_id, cust_name, loc, membership, 'Y', DATE '2024-07-01', CAST(NULL AS DATE) FROM {_MEMBER_BATCH_SQL} b
"""


def scd2_current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current versions of the employee dimension."""
    return scd.current_rows(read_table(spark, base_dir, "employee_history"))


SCD2_CURRENT_ROWS_SQL = "SELECT * FROM employee_history WHERE is_valid"


def scd2_current_for_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active membership versions of the customers named in any staging fill."""
    return scd.current_rows(
        read_table(spark, base_dir, "member_history"),
        MEMBER_FLAG,
        wanted=read_table(spark, base_dir, "member_staging"),
        keys=MEMBER_KEYS,
    )


SCD2_CURRENT_FOR_KEYS_SQL = """
SELECT * FROM member_history
WHERE active = 'Y' AND cust_id IN (SELECT cust_id FROM member_staging)
"""


def scd2_duplicate_batch_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that would make the set-based employee load fail, with their counts."""
    return scd.duplicate_batch_keys(
        read_table(spark, base_dir, "employee_history"),
        read_table(spark, base_dir, "employee_updates"),
        EMP_KEYS,
    )


SCD2_DUPLICATE_BATCH_CHECK_SQL = """
SELECT u.empid, u.n_updates, c.n_current
FROM (SELECT empid, count(*) AS n_updates FROM employee_updates WHERE empid IS NOT NULL
      GROUP BY empid HAVING count(*) >= 2) u
JOIN (SELECT empid, count(*) AS n_current FROM employee_history WHERE is_valid GROUP BY empid) c
  ON u.empid = c.empid
"""


def scd2_rerun_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the sequential employee load twice with the same changes.

    The first result is checkpointed to the shared checkpoint folder, as a real second run
    would read the written dimension, which also cuts the lineage of the second load.
    """
    Workspace.create(spark, "scd2_rerun_growth")  # makes sure the checkpoint folder is set
    updates = _changes(spark, base_dir)
    first = scd.scd2_sequential(
        read_table(spark, base_dir, "employee_history"), updates, EMP_KEYS, TOTAL_CHANGE_ORDER
    ).checkpoint(eager=True)
    return scd.scd2_sequential(first, updates, EMP_KEYS, TOTAL_CHANGE_ORDER, total_order=True)


SCD2_RERUN_GROWTH_SQL = f"""
{_EXPIRED_HISTORY_SQL}
UNION ALL
SELECT empid, ename, salary, deptno, (empid IS NULL) FROM employee_updates
UNION ALL
SELECT empid, ename, salary, deptno, (empid IS NULL OR rn = 1) FROM {_LAST_CHANGE_SQL} u
"""


def update_matched_conditional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expire only the current employee versions whose key appears among the changes."""
    return update_matched(
        read_table(spark, base_dir, "employee_history"),
        read_table(spark, base_dir, "employee_updates"),
        EMP_KEYS,
        {"is_valid": F.lit(False)},
        condition=scd.BOOLEAN_FLAG.is_current(),
    )


UPDATE_MATCHED_CONDITIONAL_SQL = """
SELECT empid, ename, salary, deptno,
  CASE WHEN is_valid AND empid IN (SELECT empid FROM employee_updates WHERE empid IS NOT NULL)
       THEN false ELSE is_valid END AS is_valid
FROM employee_history
"""


#: Default instant of the point-in-time read: the start of 2024, inside the change period.
DEFAULT_AS_OF_INSTANT = dt.datetime(2024, 1, 1)


def employee_history_as_of(
    spark: SparkSession, base_dir: str, at: dt.datetime = DEFAULT_AS_OF_INSTANT
) -> DataFrame:
    """Employee versions valid at the instant ``at``, from the dated sequential load.

    A version is valid at ``at`` when its range holds it: ``valid_from`` is NULL (the start
    is unknown) or at most ``at``, and ``valid_to`` is NULL (open) or after ``at``. Expired
    and unflagged versions from the starting dimension carry no close date and are left out,
    since their range is unknown.
    """
    dated = scd2_validity_dates(spark, base_dir)
    # Built from text so the wall-clock instant does not depend on any time zone.
    instant = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    holds = (F.col("valid_from").isNull() | (F.col("valid_from") <= instant)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > instant)
    )
    current_or_dated = F.col("is_valid") | F.col("valid_to").isNotNull()
    return dated.where(holds & F.coalesce(current_or_dated, F.lit(False))).select(
        "empid", "ename", "salary", "deptno", "valid_from", "valid_to"
    )


EMPLOYEE_HISTORY_AS_OF_SQL = f"""
SELECT empid, ename, salary, deptno, valid_from, valid_to FROM ({SCD2_VALIDITY_DATES_SQL}) d
WHERE (valid_from IS NULL OR valid_from <= TIMESTAMP '2024-01-01 00:00:00')
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-01-01 00:00:00')
  AND coalesce(is_valid OR valid_to IS NOT NULL, false)
"""


def history_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated employee history with successive versions merged that differ in nothing."""
    dated = scd.scd2_sequential_with_validity(
        read_table(spark, base_dir, "employee_history"),
        _changes(spark, base_dir),
        EMP_KEYS,
        TOTAL_CHANGE_ORDER,
        valid_time="changed_at",
        keep=[*TOTAL_CHANGE_ORDER, SEGMENT],
    )
    return scd.compact_versions(dated, EMP_KEYS, TOTAL_CHANGE_ORDER)


HISTORY_COMPACTION_SQL = f"""
WITH u AS (SELECT *, row_number() OVER () AS rid FROM employee_updates WHERE empid IS NOT NULL),
o AS (
  SELECT *, row_number() OVER w AS n, lead(changed_at) OVER w AS nxt,
    lag(struct_pack(a := ename, b := salary, c := deptno)) OVER w
      IS DISTINCT FROM struct_pack(a := ename, b := salary, c := deptno) AS starts
  FROM u WINDOW w AS (PARTITION BY empid ORDER BY changed_at, change_id, rid)),
r AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY empid ORDER BY n) AS run FROM o)
SELECT * FROM ({SCD2_VALIDITY_DATES_SQL}) d WHERE valid_from IS NULL OR empid IS NULL
UNION ALL
SELECT empid, any_value(ename), any_value(salary), any_value(deptno), arg_max(nxt IS NULL, n),
  min(changed_at), CASE WHEN bool_or(nxt IS NULL) THEN NULL ELSE max(nxt) END
FROM r GROUP BY empid, run
"""


def spans_with_employee_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working hours of every time span with the employee's values when it started.

    That is the last change up to the start, in change order. Before an employee's first change
    all current rows of the starting history hold, so a span may appear once for each. Spans
    and changes are put in one order per employee, where each span looks back to a change.
    """
    version = ["ename", "salary", "deptno"]
    spans = read_table(spark, base_dir, "time_spans").withColumn(
        "working_hours", cal.working_hours("start_at", "end_at")
    )
    span = ["span_id", "empid", "kind", "start_at", "working_hours"]
    dated = F.col("start_at").isNotNull() & F.col("empid").isNotNull()
    changes = read_table(spark, base_dir, "employee_updates").where("empid IS NOT NULL")
    # Changes sort before spans of the same time.
    timeline = changes.select(
        "empid",
        F.col("changed_at").alias("at"),
        F.lit(0).alias("is_span"),
        F.col("change_id").alias("id"),
        F.struct(*version).alias("version"),
    ).unionByName(
        spans.where(dated).select(
            "empid",
            F.col("start_at").alias("at"),
            F.lit(1).alias("is_span"),
            F.col("span_id").alias("id"),
            F.struct(*span).alias("span"),
        ),
        allowMissingColumns=True,
    )
    changed = latest_before(timeline, EMP_KEYS, ["at", "is_span", "id"], "version", "changed").where(
        "is_span = 1"
    )
    starting = scd.current_rows(read_table(spark, base_dir, "employee_history")).select(
        F.col("empid").alias("_empid"), F.struct(*version).alias("starting")
    )
    found = changed.join(
        starting, (F.col("empid") == F.col("_empid")) & F.col("changed").isNull(), "left"
    ).select("span.*", F.coalesce("changed", "starting").alias("version"))
    return found.select(*span, "version.*").unionByName(
        spans.where(~dated).select(*span), allowMissingColumns=True
    )


SPANS_WITH_EMPLOYEE_VERSION_SQL = f"""
WITH s AS (SELECT *, row_number() OVER () AS rid, {WORKING_HOURS_EXPR_SQL} AS working_hours FROM time_spans),
c AS (
  SELECT s.rid, u.ename, u.salary, u.deptno,
    row_number() OVER (PARTITION BY s.rid ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM s JOIN employee_updates u ON u.empid = s.empid AND u.changed_at <= s.start_at),
v AS (
  SELECT rid, ename, salary, deptno FROM c WHERE rn = 1
  UNION ALL
  SELECT s.rid, h.ename, h.salary, h.deptno FROM s JOIN employee_history h ON h.empid = s.empid
  WHERE h.is_valid AND s.start_at IS NOT NULL AND s.rid NOT IN (SELECT rid FROM c))
SELECT span_id, empid, kind, start_at, working_hours, ename, salary, deptno
FROM s LEFT JOIN v ON s.rid = v.rid
"""


def month_end_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee values that a month-end report got wrong since a change arrived after it.

    Only months between a change and its arrival can be wrong. For these, the last change by
    month of change and month of arrival decides, so a person with very many changes costs a
    few rows per month. Without any reported change, the current rows of the starting history
    were reported.
    """
    values = ["ename", "salary", "deptno"]
    changes = (
        read_table(spark, base_dir, "employee_updates")
        .where("empid IS NOT NULL")
        .groupBy(
            "empid",
            F.trunc("changed_at", "MM").alias("changed"),
            F.trunc("loaded_at", "MM").alias("loaded"),
        )
        .agg(F.max(F.struct(*CHANGE_ORDER, F.struct(*values).alias("version"))).alias("change"))
    )
    until_loaded = F.expr("sequence(changed, add_months(loaded, -1), interval 1 month)")
    doubtful = (
        changes.where("loaded > changed")
        .select("empid", F.explode(until_loaded).alias("month"))
        .distinct()
    )
    in_time = F.when(F.col("loaded") <= F.col("month"), F.col("change"))
    at_month_end = (
        doubtful.join(changes, "empid")
        .where("changed <= month")
        .groupBy("empid", "month")
        .agg(F.max("change").alias("true"), F.max(in_time).alias("reported"))
    )
    starting = (
        scd.current_rows(read_table(spark, base_dir, "employee_history"))
        .select(F.col("empid").alias("_empid"), F.struct(*values).alias("starting"))
        .distinct()
    )
    unreported = (F.col("empid") == F.col("_empid")) & F.col("reported").isNull()
    return (
        at_month_end.join(starting, unreported, "left")
        .select(
            "month",
            "empid",
            F.coalesce("reported.version", "starting").alias("reported"),
            F.col("true.version").alias("true"),
        )
        .where(~F.col("reported").eqNullSafe(F.col("true")))
        .select(
            "month", "empid", *(F.col(f"reported.{c}").alias(f"reported_{c}") for c in values), "true.*"
        )
    )


MONTH_END_RESTATEMENTS_SQL = """
WITH m AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(changed_at)), max(loaded_at), INTERVAL 1 MONTH))
    AS DATE) AS month FROM employee_updates),
u AS (
  SELECT month, u.*, loaded_at < month + INTERVAL 1 MONTH AS in_time
  FROM m JOIN employee_updates u ON changed_at < month + INTERVAL 1 MONTH WHERE empid IS NOT NULL),
t AS (
  SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY month, empid ORDER BY changed_at DESC, change_id DESC) = 1),
r AS (
  SELECT * FROM u WHERE in_time
  QUALIFY row_number() OVER (PARTITION BY month, empid ORDER BY changed_at DESC, change_id DESC) = 1),
v AS (
  SELECT month, empid, ename, salary, deptno FROM r
  UNION ALL
  SELECT DISTINCT t.month, t.empid, h.ename, h.salary, h.deptno
  FROM t JOIN employee_history h ON h.empid = t.empid AND h.is_valid ANTI JOIN r ON r.month = t.month AND r.empid = t.empid)
SELECT t.month, t.empid, v.ename AS reported_ename, v.salary AS reported_salary, v.deptno AS reported_deptno,
  t.ename, t.salary, t.deptno
FROM t LEFT JOIN v ON v.month = t.month AND v.empid = t.empid
WHERE v.empid IS NULL OR v.ename IS DISTINCT FROM t.ename OR v.salary IS DISTINCT FROM t.salary
  OR v.deptno IS DISTINCT FROM t.deptno
"""
