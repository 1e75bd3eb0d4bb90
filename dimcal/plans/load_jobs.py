"""Staged type 2 reloads, the lookup-driven load, the insert log and catalog jobs.

Recurring loads keep their staging tables, targets, logs and progress in the job's own
:class:`~dimcal.sources.workspace.Workspace`. Calling such a job again, also from a new session,
loads only what has arrived since and returns the target as it then stands. The other jobs work
in a workspace made for the run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcal.operators.history import DuplicateBatchKeys, scd2_batch, yes_no_flag
from dimcal.operators.merge import DateLike
from dimcal.operators.quality import constraint_violations
from dimcal.plans import loading
from dimcal.plans.report_jobs import violations_sql
from dimcal.sources import catalog
from dimcal.sources.tables import read_table, register_tables, table_path
from dimcal.sources.workspace import Workspace

EMP_COLUMNS = ("eid", "ename", "esal", "edept")
EMP_TYPES = ("STRING", "STRING", "INT", "INT")
MEMBER_COLUMNS = ("cust_id", "cust_name", "loc", "membership")
MEMBER_TYPES = ("BIGINT", "STRING", "STRING", "STRING")
ACTIVE = yes_no_flag("active")
#: Name of the employee insert log table.
EMP_LOG = "EMP_LOGTBL"


def emp_load(ws: Workspace, spark: SparkSession) -> loading.StagedLoad:
    """Employee staging table loading the ``'Y'``/``'N'`` employee target, keyed by ``eid``."""
    hr = ws.ensure_db(spark, "hr")
    return loading.StagedLoad(
        staging=f"{hr}.emp_staging",
        target=f"{hr}.emp_target",
        keys=("eid",),
        columns=EMP_COLUMNS,
        column_types=EMP_TYPES,
        flag=ACTIVE,
        folder=ws.root,
        insert_log=f"{hr}.{EMP_LOG}",
    )


def member_load(ws: Workspace, spark: SparkSession) -> loading.StagedLoad:
    """Membership staging table loading the membership history, keyed by ``cust_id``."""
    crm = ws.ensure_db(spark, "crm")
    return loading.StagedLoad(
        staging=f"{crm}.member_staging",
        target=f"{crm}.member_history",
        keys=("cust_id",),
        columns=MEMBER_COLUMNS,
        column_types=MEMBER_TYPES,
        flag=ACTIVE,
        folder=ws.root,
    )


def _open_emp(spark: SparkSession, ws: Workspace) -> loading.StagedLoad:
    load = emp_load(ws, spark)
    loading.open_load(spark, load)
    return load


def _open_member(spark: SparkSession, base_dir: str, ws: Workspace) -> loading.StagedLoad:
    load = member_load(ws, spark)
    loading.open_load(spark, load, read_table(spark, base_dir, "member_history"))
    return load


def _run_emp(spark: SparkSession, base_dir: str, ws: Workspace) -> loading.StagedLoad:
    load = _open_emp(spark, ws)
    loading.run_fills(spark, load, read_table(spark, base_dir, "emp_staging"))
    return load


def _run_member(spark: SparkSession, base_dir: str, ws: Workspace) -> loading.StagedLoad:
    load = _open_member(spark, base_dir, ws)
    loading.run_fills(spark, load, read_table(spark, base_dir, "member_staging"))
    return load


def emp_staged_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the new employee staging fills in load order to a Y/N target that starts empty."""
    load = _run_emp(spark, base_dir, Workspace.recurring(spark, "emp_staged_reload", base_dir))
    return spark.table(load.target).select(*EMP_COLUMNS, "active")


EMP_STAGED_RELOAD_SQL = """
SELECT s.eid, s.ename, s.esal, s.edept,
  CASE WHEN s.eid IS NULL OR NOT EXISTS (
         SELECT 1 FROM emp_staging l WHERE l.eid = s.eid AND l.load_no > s.load_no)
       THEN 'Y' ELSE 'N' END AS active
FROM emp_staging s
"""


def member_staged_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the new membership staging fills in load order to the membership history."""
    load = _run_member(spark, base_dir, Workspace.recurring(spark, "member_staged_reload", base_dir))
    return spark.table(load.target).select(*MEMBER_COLUMNS, "active")


MEMBER_STAGED_RELOAD_SQL = """
SELECT h.cust_id, h.cust_name, h.loc, h.membership,
  CASE WHEN h.active = 'Y' AND h.cust_id IN (SELECT cust_id FROM member_staging) THEN 'N'
       ELSE h.active END AS active
FROM member_history h
UNION ALL
SELECT s.cust_id, s.cust_name, s.loc, s.membership,
  CASE WHEN NOT EXISTS (SELECT 1 FROM member_staging l WHERE l.cust_id = s.cust_id AND l.load_no > s.load_no)
       THEN 'Y' ELSE 'N' END
FROM member_staging s
"""


#: Default day of the membership read: between two fills.
DEFAULT_MEMBERSHIP_DAY = dt.date(2024, 6, 10)


def member_history_as_of(
    spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_MEMBERSHIP_DAY
) -> DataFrame:
    """Membership versions that were valid on ``day``, by the load dates of the staged fills.

    A fill's load date is the latest staging date in it or any earlier fill. A version is valid
    from the load date of its fill (starting rows: unknown) until that of the next fill with the
    same customer. Starting rows count only if they were current.
    """
    load = _run_member(spark, base_dir, Workspace.recurring(spark, "member_history_as_of", base_dir))
    staged = read_table(spark, base_dir, "member_staging")
    # One row per fill, so a window over all of them is small.
    so_far = Window.orderBy("fill").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dates = (
        staged.groupBy(F.col("load_no").alias("fill"))
        .agg(F.max(F.to_date("staged_at")).alias("staged_on"))
        .select("fill", F.max("staged_on").over(so_far).alias("loaded_on"))
    )
    # A customer's set of fills never outgrows the number of fills.
    later = staged.groupBy("cust_id").agg(F.collect_set("load_no").alias("fills"))
    next_fill = F.array_min(
        F.filter("fills", lambda fill: F.col("load_no").isNull() | (fill > F.col("load_no")))
    )
    starts = dates.select(F.col("fill").alias("load_no"), F.col("loaded_on").alias("valid_from"))
    ends = dates.select(F.col("fill").alias("next_fill"), F.col("loaded_on").alias("valid_to"))
    on_day = F.lit(day)
    return (
        spark.table(load.versions)
        .where(F.col("load_no").isNotNull() | ACTIVE.is_current())
        .join(later, "cust_id", "left")
        .withColumn("next_fill", next_fill)
        .join(starts, "load_no", "left")
        .join(ends, "next_fill", "left")
        .where(F.col("valid_from").isNull() | (F.col("valid_from") <= on_day))
        .where(F.col("valid_to").isNull() | (F.col("valid_to") > on_day))
        .select(*MEMBER_COLUMNS, "valid_from", "valid_to")
    )


MEMBER_HISTORY_AS_OF_SQL = """
WITH fills AS (
  SELECT load_no, max(max(CAST(staged_at AS DATE))) OVER (ORDER BY load_no) AS loaded_on
  FROM member_staging GROUP BY load_no),
versions AS (
  SELECT cust_id, cust_name, loc, membership, NULL AS load_no FROM member_history WHERE active = 'Y'
  UNION ALL
  SELECT cust_id, cust_name, loc, membership, load_no FROM member_staging),
dated AS (
  SELECT v.*,
    (SELECT loaded_on FROM fills f WHERE f.load_no = v.load_no) AS valid_from,
    (SELECT min(f.loaded_on) FROM member_staging s JOIN fills f ON s.load_no = f.load_no
     WHERE s.cust_id = v.cust_id AND s.load_no > coalesce(v.load_no, -1)) AS valid_to
  FROM versions v)
SELECT cust_id, cust_name, loc, membership, valid_from, valid_to FROM dated
WHERE (valid_from IS NULL OR valid_from <= DATE '2024-06-10')
  AND (valid_to IS NULL OR valid_to > DATE '2024-06-10')
"""


def dimension_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the state of both type 2 targets after their staged loads, and read it back.

    Each target has a snapshot table of its own with the flag stored, so readers need not
    derive it. Both loads finish before the first snapshot is written.
    """
    ws = Workspace.recurring(spark, "dimension_snapshot", base_dir)
    loads = {
        "hr.emp_target": _run_emp(spark, base_dir, ws),
        "crm.member_history": _run_member(spark, base_dir, ws),
    }
    emp, member = (
        loading.snapshot_target(spark, load, f"{load.target}_snapshot", ws.root).withColumn(
            "trg_table", F.lit(name)
        )
        for name, load in loads.items()
    )
    return emp.unionByName(member, allowMissingColumns=True).select(
        "trg_table", *EMP_COLUMNS, *MEMBER_COLUMNS, "active"
    )


DIMENSION_SNAPSHOT_SQL = f"""
SELECT 'hr.emp_target' AS trg_table, eid, ename, esal, edept, NULL AS cust_id, NULL AS cust_name,
  NULL AS loc, NULL AS membership, active
FROM ({EMP_STAGED_RELOAD_SQL}) e
UNION ALL
SELECT 'crm.member_history', NULL, NULL, NULL, NULL, cust_id, cust_name, loc, membership, active
FROM ({MEMBER_STAGED_RELOAD_SQL}) m
"""


def recurring_load_run(spark: SparkSession, base_dir: str, as_of: DateLike = None) -> DataFrame:
    """Load all new fills of both staged loads and return the log of what each fill changed.

    A fill that the rules reject stops its own target only. ``as_of`` is the load date (default:
    today). Fills loaded by earlier runs keep their date and counts.
    """
    ws = Workspace.recurring(spark, "recurring_load_run", base_dir)
    logs = []
    for target, load, staged in (
        ("hr.emp_target", _open_emp(spark, ws), "emp_staging"),
        ("crm.member_history", _open_member(spark, base_dir, ws), "member_staging"),
    ):
        try:
            loading.run_fills(spark, load, read_table(spark, base_dir, staged), as_of)
        except DuplicateBatchKeys:
            pass  # in the log as a failed fill, with those after it waiting
        logs.append(loading.run_log(spark, load).withColumn("trg_table", F.lit(target)))
    return logs[0].unionByName(logs[1]).select(
        "trg_table", "load_no", "status", "load_date", "staged_rows", "expired_rows", "active_rows"
    )


def _run_log_sql(target: str, staging: str, key: str, start: str) -> str:
    """Run log of one target, fill by fill, for the load date 2024-07-01."""
    return f"""
SELECT '{target}' AS trg_table, load_no,
  CASE WHEN load_no < bad THEN 'loaded' WHEN load_no = bad THEN 'failed' ELSE 'waiting' END AS status,
  CASE WHEN load_no < bad THEN DATE '2024-07-01' END AS load_date, staged_rows,
  CASE WHEN load_no < bad THEN expired ELSE 0 END AS expired_rows,
  (SELECT count(*) FROM ({start}) s WHERE active = 'Y')
    + coalesce(sum(CASE WHEN load_no < bad THEN staged_rows - expired END) OVER (ORDER BY load_no), 0) AS active_rows
FROM (
  SELECT *, coalesce(min(CASE WHEN rejected THEN load_no END) OVER (), 1000000) AS bad FROM (
    SELECT load_no, count(*) AS staged_rows,
      (SELECT count(*) FROM {staging} e WHERE e.load_no < f.load_no
         AND e.{key} IN (SELECT {key} FROM {staging} WHERE load_no = f.load_no)
         AND e.load_no = (SELECT max(load_no) FROM {staging} l WHERE l.{key} = e.{key} AND l.load_no < f.load_no))
      + (SELECT count(*) FROM ({start}) s WHERE active = 'Y'
         AND s.{key} IN (SELECT {key} FROM {staging} WHERE load_no = f.load_no)
         AND s.{key} NOT IN (SELECT {key} FROM {staging} WHERE load_no < f.load_no AND {key} IS NOT NULL)) AS expired,
      EXISTS (SELECT {key} FROM {staging} d WHERE d.load_no = f.load_no
        AND ({key} IN (SELECT {key} FROM {staging} WHERE load_no < f.load_no)
             OR {key} IN (SELECT {key} FROM ({start}) s WHERE active = 'Y'))
        GROUP BY {key} HAVING count(*) > 1) AS rejected
    FROM {staging} f GROUP BY load_no) fills) judged
"""


RECURRING_LOAD_RUN_SQL = (
    _run_log_sql("hr.emp_target", "emp_staging", "eid", "SELECT eid, 'Y' AS active FROM emp_staging WHERE false")
    + "UNION ALL"
    + _run_log_sql("crm.member_history", "member_staging", "cust_id", "SELECT * FROM member_history")
)


@dataclass(frozen=True)
class KnownLoad:
    """A source the lookup-driven load accepts, the target it may load and its key."""

    target: str
    key: str


#: Sources the lookup-driven load knows, by ``schema.table``, with their targets and keys.
KNOWN_LOADS = {
    "hr.emp_staging": KnownLoad("hr.emp_target", "eid"),
    "crm.member_staging": KnownLoad("crm.member_history", "cust_id"),
}


class UnknownLoad(ValueError):
    """A lookup row names a source or target the job does not know; nothing was written."""


def validate_lookup(lookup: DataFrame) -> list[tuple[str, str]]:
    """Check every lookup row before anything is loaded; return (source, target) pairs.

    Pairs are returned in source-name order, the order in which they are loaded.
    """
    pairs = []
    for row in lookup.collect():
        source = f"{row.src_schema}.{row.src_table}"
        target = f"{row.trg_schema}.{row.trg_table}"
        known = KNOWN_LOADS.get(source)
        if known is None or known.target != target:
            raise UnknownLoad(f"lookup row {source} -> {target} is not a known load")
        pairs.append((source, target))
    return sorted(pairs)


def scd2_lookup_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every source named in the lookup table into its type 2 target.

    The lookup is read and validated in full first; an unknown source or target stops the
    job before anything is written. Employee fills are also logged to the insert log.
    """
    pairs = validate_lookup(read_table(spark, base_dir, "load_lookup"))
    ws = Workspace.recurring(spark, "scd2_lookup_load", base_dir)
    results = []
    for source, target in pairs:
        key = KNOWN_LOADS[source].key
        if source == "hr.emp_staging":
            load = _run_emp(spark, base_dir, ws)
        else:
            load = _run_member(spark, base_dir, ws)
        results.append(
            spark.table(load.target).select(
                F.lit(target).alias("trg_table"),
                F.col(key).cast("string").alias("key_text"),
                "active",
            )
        )
    if not results:
        return spark.createDataFrame([], "trg_table STRING, key_text STRING, active STRING")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


SCD2_LOOKUP_LOAD_SQL = f"""
SELECT 'hr.emp_target' AS trg_table, eid AS key_text, active FROM ({EMP_STAGED_RELOAD_SQL}) e
UNION ALL
SELECT 'crm.member_history', CAST(cust_id AS VARCHAR), active FROM ({MEMBER_STAGED_RELOAD_SQL}) m
"""


LOOKUP_DDL = (
    "src_schema STRING, src_table STRING, trg_schema STRING, trg_table STRING, key_column STRING"
)


def load_declared(spark: SparkSession, lookup: str, versions_root: str) -> list[str]:
    """Type 2 load of every source table into the target that the ``lookup`` table declares.

    A lookup row names source, target and key column; the columns are those of the source, and
    the target has them plus the ``'Y'``/``'N'`` flag. All rows are checked first: an unknown
    table, a key column that the source lacks or unequal columns stop the job with
    :class:`UnknownLoad` before anything is written. Returns the loaded targets.
    """
    declared = []
    for row in spark.table(lookup).collect():
        source, target = f"{row.src_schema}.{row.src_table}", f"{row.trg_schema}.{row.trg_table}"
        for table in (source, target):
            if not spark.catalog.tableExists(table):
                raise UnknownLoad(f"lookup row {source} -> {target}: no table {table}")
        columns = spark.table(source).columns
        if row.key_column not in columns:
            raise UnknownLoad(f"lookup row {source} -> {target}: no key column {row.key_column}")
        if {*columns, ACTIVE.column} != set(spark.table(target).columns):
            raise UnknownLoad(f"lookup row {source} -> {target}: their columns differ")
        declared.append((source, target, row.key_column))
    for source, target, key in declared:
        loaded = scd2_batch(spark.table(target), spark.table(source), [key], ACTIVE)
        catalog.replace_table(spark, loaded, target, versions_root)
    return [target for _, target, _ in declared]


def customer_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the customer feed into a type 2 history that starts as the customer dimension."""
    ws = Workspace.create(spark, "customer_history_load")
    crm = ws.ensure_db(spark, "crm")
    feed = read_table(spark, base_dir, "customer_feed")
    spark.catalog.createTable(
        f"{crm}.customer_feed",
        path=table_path(base_dir, "customer_feed"),
        source="parquet",
        schema=feed.schema,
    )
    start = read_table(spark, base_dir, "customer_master").select(
        *feed.columns, F.lit(ACTIVE.current).alias(ACTIVE.column)
    )
    catalog.replace_table(spark, start, f"{crm}.customer_history", ws.root)
    lookup = f"{crm}.load_lookup"
    catalog.create_table(spark, lookup, LOOKUP_DDL)
    catalog.insert_rows(spark, lookup, [(crm, "customer_feed", crm, "customer_history", "c_mobile")])
    (target,) = load_declared(spark, lookup, ws.root)
    return spark.table(target)


CUSTOMER_HISTORY_LOAD_SQL = """
SELECT c_mobile, c_name, c_dob, c_email,
  CASE WHEN c_mobile IN (SELECT c_mobile FROM customer_feed) THEN 'N' ELSE 'Y' END AS active
FROM customer_master
UNION ALL
SELECT c_mobile, c_name, c_dob, c_email, 'Y' FROM customer_feed
"""


def emp_insert_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert the new employee fills into staging, logging every inserted row."""
    load = _open_emp(spark, Workspace.recurring(spark, "emp_insert_audit_log", base_dir))
    loading.stage_fills(spark, load, read_table(spark, base_dir, "emp_staging"))
    return spark.table(load.insert_log).select(*EMP_COLUMNS)


EMP_INSERT_AUDIT_LOG_SQL = "SELECT eid, ename, esal, edept FROM emp_staging"

EMP_DATA_DDL = "eid STRING, ename STRING, esal INT, edept INT"


def table_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create a typed staging table, fill it, empty it, refill it, read it and drop it."""
    ws = Workspace.create(spark, "table_lifecycle")
    table = f"{ws.ensure_db(spark, 'hr')}.emp_data"
    fills = read_table(spark, base_dir, "emp_staging")
    catalog.create_table(spark, table, EMP_DATA_DDL)
    catalog.append_by_name(fills.where(F.col("load_no") == 1).select(*EMP_COLUMNS), table)
    catalog.truncate_table(spark, table)
    catalog.append_by_name(fills.where(F.col("load_no") == 2).select(*EMP_COLUMNS), table)
    # Keep the content readable after the drop by checkpointing it to the shared folder.
    content = spark.table(table).checkpoint(eager=True)
    catalog.drop_table(spark, table)
    return content


TABLE_LIFECYCLE_SQL = "SELECT eid, ename, esal, edept FROM emp_staging WHERE load_no = 2"

#: Tables that the column listing registers, in schema ``raw``.
RAW_TABLES = [
    "departments",
    "employees",
    "time_spans",
    "employee_history",
    "employee_updates",
    "customer_master",
    "customer_feed",
    "member_history",
    "member_staging",
    "emp_staging",
    "load_lookup",
]


def table_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the tables under schema ``raw`` and list their columns with positions."""
    return catalog.table_columns(spark, register_tables(spark, base_dir, "raw", RAW_TABLES))


def _table_columns_sql() -> str:
    parts = [
        f"SELECT 'raw' AS table_schema, '{t}' AS table_name, column_name,"
        f" CAST(row_number() OVER () AS INTEGER) AS ordinal_position"
        f" FROM (DESCRIBE SELECT * FROM {t})"
        for t in RAW_TABLES
    ]
    return "\nUNION ALL\n".join(parts)


TABLE_COLUMNS_SQL = _table_columns_sql()

#: Per-fill key and widths of the employee staging table.
STAGING_WIDTHS = {"eid": 10, "ename": 20}


def staging_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee staging rows breaking the per-fill key and string widths."""
    return constraint_violations(
        read_table(spark, base_dir, "emp_staging"), "eid", STAGING_WIDTHS, group_by=["load_no"]
    )


STAGING_CONSTRAINT_VIOLATIONS_SQL = violations_sql("emp_staging", "eid", STAGING_WIDTHS, "load_no")


class UnknownTable(LookupError):
    """The table named at run time is not registered; nothing was read."""


def filter_table(spark: SparkSession, table: str, column: str, value: str, collated: bool = False) -> DataFrame:
    """Rows of the table named ``table`` whose ``column`` equals ``value``.

    The table name and value are passed as SQL parameters, never spliced into the query
    text, so quotes in either are plain text. With ``collated`` the comparison ignores case
    (Unicode default lower-case mapping) and trailing spaces, as a case-insensitive,
    trailing-space-insensitive database collation would.
    """
    if not spark.catalog.tableExists(table):
        raise UnknownTable(f"no table named {table!r}")
    col = "IDENTIFIER(:col)"
    predicate = (
        f"lower(rtrim({col})) = lower(rtrim(:value))" if collated else f"{col} = :value"
    )
    return spark.sql(
        f"SELECT * FROM IDENTIFIER(:table) WHERE {predicate}",
        args={"table": table, "col": column, "value": value},
    )


def most_common_value(df: DataFrame, column: str) -> str | None:
    """The most frequent non-NULL value of ``column`` (ties: the smallest), or None."""
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), F.asc(column))
        .limit(1)
        .collect()
    )
    return top[0][0] if top else None


def _filter_history(
    spark: SparkSession, base_dir: str, collated: bool, value: str | None, table: str
) -> DataFrame:
    ws = Workspace.create(spark, "dynamic_table_filter")
    [qualified] = register_tables(spark, base_dir, ws.db("raw"), [table])
    if value is None:
        value = most_common_value(spark.table(qualified), "ename")
    return filter_table(spark, qualified, "ename", value, collated=collated)


def dynamic_table_filter(
    spark: SparkSession, base_dir: str, value: str | None = None, table: str = "employee_history"
) -> DataFrame:
    """Filter a table named at run time on an exact name match.

    ``value`` defaults to the table's most common name.
    """
    return _filter_history(spark, base_dir, False, value, table)


def dynamic_table_filter_collated(
    spark: SparkSession, base_dir: str, value: str | None = None, table: str = "employee_history"
) -> DataFrame:
    """The run-time filter with a case- and trailing-space-insensitive comparison."""
    return _filter_history(spark, base_dir, True, value, table)


_MOST_COMMON_ENAME_SQL = """
(SELECT ename FROM employee_history WHERE ename IS NOT NULL
 GROUP BY ename ORDER BY count(*) DESC, ename LIMIT 1)
"""
DYNAMIC_TABLE_FILTER_SQL = f"SELECT * FROM employee_history WHERE ename = {_MOST_COMMON_ENAME_SQL}"
DYNAMIC_TABLE_FILTER_COLLATED_SQL = (
    "SELECT * FROM employee_history"
    f" WHERE lower(rtrim(ename)) = (SELECT lower(rtrim(ename)) FROM {_MOST_COMMON_ENAME_SQL} v)"
)
