"""Recurring type 2 loads through a staging table, with an insert log and a load log.

The cycle a warehouse runs whenever fills have arrived:

1. :func:`stage_fills` writes all new fills to the staging table and copies the inserted rows
   to the insert log, if the load keeps one.
2. :func:`load_staged` applies the staged fills one at a time in ``load_no`` order. Each leaves
   staging once it is in the target.

Storage is append-only, so a fill costs in proportion to the fill, not to the history:

- ``<target>_versions`` holds every version, partitioned by ``load_no`` (the fill that added
  it; NULL for the rows the target started with).
- ``<target>`` is a view that derives the current flag. A row added by a fill is current
  exactly when no later fill holds its key (or its key is NULL); a starting row keeps its flag,
  except that an exactly-current flag becomes expired once any fill holds its key. That is the
  state that applying the fills one at a time as set-based type 2 loads produces, because
  expired versions never change again.
- ``<target>_loads`` is the load log: one row per fill with its status and effects.

Everything a fill writes has its own partition, and the load log is written last. A fill that
the log does not name is not staged, one that it does not call loaded is not in the target;
after a stop, the next run writes the fill's partitions again and so replaces what was left
half done. All tables live in the load's folder, where a new session finds them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dimcal.operators.history import DuplicateBatchKeys, Flag
from dimcal.operators.joins import all_not_null
from dimcal.operators.merge import DateLike, as_date
from dimcal.sources import catalog

LOAD_NO = "load_no"
START, WAITING, FAILED, LOADED = "start", "waiting", "failed", "loaded"
LOAD_LOG_DDL = "status STRING, load_date DATE, staged_rows BIGINT, expired_rows BIGINT, active_rows BIGINT"


def _sql_literal(value: object) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


@dataclass(frozen=True)
class StagedLoad:
    """A staging table and the type 2 target it loads into, stored below ``folder``.

    ``columns`` are the business columns the fills carry (staged and loaded as they are);
    ``keys`` identify a version; the target adds the flag column and ``load_no``. ``insert_log``
    names a table that receives a copy of every staged row.
    """

    staging: str
    target: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    column_types: tuple[str, ...]
    flag: Flag
    folder: str
    insert_log: str | None = None

    @property
    def versions(self) -> str:
        return f"{self.target}_versions"

    @property
    def load_log(self) -> str:
        return f"{self.target}_loads"

    def location(self, table: str) -> str:
        return f"{self.folder}/tables/{table}"

    def tables(self) -> dict[str, str]:
        """The column lists of all tables, without ``load_no``."""
        typed = ", ".join(f"`{c}` {t}" for c, t in zip(self.columns, self.column_types))
        flag_type = "BOOLEAN" if isinstance(self.flag.current, bool) else "STRING"
        found = {
            self.staging: typed,
            self.versions: f"{typed}, `{self.flag.column}` {flag_type}",
            self.load_log: LOAD_LOG_DDL,
        }
        return found | ({self.insert_log: typed} if self.insert_log else {})

    def view_sql(self) -> str:
        """The current-flag view over the versions table (see the module docstring)."""
        keys = [f"`{k}`" for k in self.keys]
        flag = f"`{self.flag.column}`"
        cur, exp = _sql_literal(self.flag.current), _sql_literal(self.flag.expired)
        key_null = " OR ".join(f"v.{k} IS NULL" for k in keys)
        key_present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        on = " AND ".join(f"v.{k} = l.{k}" for k in keys)
        cols = ", ".join(f"v.`{c}`" for c in self.columns)
        return (
            f"SELECT {cols},"
            f" CASE WHEN v.{LOAD_NO} IS NULL THEN"
            f"   CASE WHEN v.{flag} = {cur} AND l._latest IS NOT NULL THEN {exp} ELSE v.{flag} END"
            f" WHEN {key_null} OR v.{LOAD_NO} = l._latest THEN {cur} ELSE {exp} END AS {flag},"
            f" v.{LOAD_NO}"
            f" FROM {self.versions} v LEFT JOIN ("
            f"   SELECT {', '.join(keys)}, max({LOAD_NO}) AS _latest FROM {self.versions}"
            f"   WHERE {LOAD_NO} IS NOT NULL AND {key_present} GROUP BY {', '.join(keys)}"
            f" ) l ON {on}"
        )


def open_load(spark: SparkSession, load: StagedLoad, initial: DataFrame | None = None) -> None:
    """Open the tables of a load, or create them when it runs for the first time.

    ``initial`` rows (with their own flags) are the state that the target starts with; they
    belong to no fill and are loaded once.
    """
    for table, columns in load.tables().items():
        catalog.open_table(spark, table, f"{columns}, `{LOAD_NO}` INT", load.location(table), LOAD_NO)
    log = load_log_rows(spark, load)
    if initial is not None and None not in log:
        rows = initial.select(*load.columns, load.flag.column, F.lit(None).cast("int").alias(LOAD_NO))
        _write(rows, load, load.versions, [None])
        active = F.count_if(load.flag.is_current()).alias("active_rows")
        counts = spark.table(load.versions).where(F.col(LOAD_NO).isNull()).agg(
            F.count("*").alias("staged_rows"), active
        )
        entry = counts.withColumn(LOAD_NO, F.lit(None).cast("int"))
        _write(_log_entry(entry, START), load, load.load_log, [None])
    # Versions of a fill that a stop kept out of the load log are loaded again.
    for load_no in _fills_in(spark, load.versions):
        if load_no not in log or log[load_no].status != LOADED:
            spark.sql(f"ALTER TABLE {load.versions} DROP PARTITION ({LOAD_NO} = {load_no})")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {load.target} AS {load.view_sql()}")


def _write(rows: DataFrame, load: StagedLoad, table: str, fills: list[int | None]) -> None:
    catalog.replace_partitions(rows, table, load.location(table), [{LOAD_NO: n} for n in fills])


def _log_entry(rows: DataFrame, status: str, load_date: Column | None = None) -> DataFrame:
    """``rows`` with the columns of the load log that they lack."""
    date = F.lit(None) if load_date is None else load_date
    rows = rows.withColumns({"status": F.lit(status), "load_date": date.cast("date")})
    for name in ("expired_rows", "active_rows"):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast("long"))
    return rows


def _fills_in(spark: SparkSession, table: str) -> list[int]:
    """Fill numbers among the partitions of a table (metadata only)."""
    values = [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return sorted(int(v) for v in values if v.lstrip("-").isdigit())


def load_log_rows(spark: SparkSession, load: StagedLoad) -> dict[int | None, Row]:
    """The load log by fill number; the starting rows have the number None. One row per fill."""
    return {row[LOAD_NO]: row for row in spark.table(load.load_log).collect()}


def loaded_fills(spark: SparkSession, load: StagedLoad) -> list[int]:
    """Numbers of the fills in the target."""
    return sorted(n for n, row in load_log_rows(spark, load).items() if row.status == LOADED)


def stage_fills(spark: SparkSession, load: StagedLoad, fills: DataFrame) -> list[int]:
    """Write all fills that are new to the load to staging, and their rows to the insert log.

    Returns the numbers of the new fills. A fill is known once it stands in the load log, which
    is written after staging and insert log; until then a repeated call replaces its rows.
    """
    known = load_log_rows(spark, load)
    new = sorted(row[0] for row in fills.select(LOAD_NO).distinct().collect() if row[0] not in known)
    if new:
        is_new = F.col(LOAD_NO).isin(new)
        _write(fills.where(is_new).select(*load.columns, F.col(LOAD_NO).cast("int")), load, load.staging, new)
        staged = spark.table(load.staging).where(is_new)
        if load.insert_log:
            _write(staged, load, load.insert_log, new)
        counts = staged.groupBy(LOAD_NO).agg(F.count("*").alias("staged_rows"))
        _write(_log_entry(counts, WAITING), load, load.load_log, new)
    return new


def fill_effects(spark: SparkSession, load: StagedLoad, fills: list[int]) -> dict[int, tuple[int, bool]]:
    """What each staged fill will do: rows it expires, and whether the rules reject it.

    A fill expires all current rows of its keys. It is rejected if it repeats a key that has a
    current row. A key's current rows are those of the last fill that held it, or else its
    current rows in the target, so one aggregation by key answers for all fills.
    """
    keys = list(load.keys)
    staged = spark.table(load.staging).where(F.col(LOAD_NO).isin(fills)).select(*keys, LOAD_NO)
    current = spark.table(load.target).where(load.flag.is_current()).select(*keys, F.lit(None).alias(LOAD_NO))
    steps = (
        staged.unionByName(current)
        .where(all_not_null(keys))
        .groupBy(*keys, LOAD_NO)
        .agg(F.count("*").alias("n"))
        # One entry per fill and key; the rows already in the target come first.
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(LOAD_NO, "n"))).alias("steps"))
        .select("steps", F.posexplode("steps").alias("at", "step"))
        .withColumn("before", F.get("steps", F.col("at") - 1).getField("n"))
        .where(F.col("step")[LOAD_NO].isNotNull())
    )
    rejected = F.max((F.col("step")["n"] > 1) & F.col("before").isNotNull())
    found = steps.groupBy(F.col("step")[LOAD_NO]).agg(F.coalesce(F.sum("before"), F.lit(0)), rejected)
    return {row[0]: (row[1], row[2]) for row in found.collect()}


def load_staged(spark: SparkSession, load: StagedLoad, as_of: DateLike = None) -> list[int]:
    """Apply every staged fill not yet in the target, in ``load_no`` order.

    A fill that repeats a key with a current version stops the load with
    :class:`DuplicateBatchKeys`; the target stays as the fill before left it, and the fill and
    those after it stay staged. ``as_of`` is the load date for the log (default: today).
    Returns the fill numbers applied by this call.
    """
    log = load_log_rows(spark, load)
    waiting = sorted(n for n, row in log.items() if row.status in (WAITING, FAILED))
    for load_no in set(_fills_in(spark, load.staging)) - set(waiting):
        if load_no in log:  # loaded, but a stop kept it in staging
            catalog.empty_partition(spark, load.staging, {LOAD_NO: load_no})
    if not waiting:
        return []
    effects = fill_effects(spark, load, waiting)
    before = [n for n in log if n not in waiting]
    active = log[max(before, key=lambda n: (n is not None, n or 0))].active_rows if before else 0
    applied = []
    for load_no in waiting:
        staged = log[load_no].staged_rows
        expired, rejected = effects.get(load_no, (0, False))
        if rejected:
            entry = spark.createDataFrame([(load_no, staged)], f"{LOAD_NO} int, staged_rows long")
            _write(_log_entry(entry, FAILED), load, load.load_log, [load_no])
            raise DuplicateBatchKeys(f"fill {load_no} repeats a key which already has a current version")
        rows = spark.table(load.staging).where(F.col(LOAD_NO) == load_no)
        _write(rows.withColumn(load.flag.column, F.lit(load.flag.current)), load, load.versions, [load_no])
        active += staged - expired
        entry = spark.createDataFrame(
            [(load_no, staged, expired, active)],
            f"{LOAD_NO} int, staged_rows long, expired_rows long, active_rows long",
        )
        _write(_log_entry(entry, LOADED, as_date(as_of)), load, load.load_log, [load_no])
        catalog.empty_partition(spark, load.staging, {LOAD_NO: load_no})
        applied.append(load_no)
    return applied


def run_fills(spark: SparkSession, load: StagedLoad, fills: DataFrame, as_of: DateLike = None) -> list[int]:
    """Stage the fills that are new and load all that wait; safe to repeat at any time."""
    stage_fills(spark, load, fills)
    return load_staged(spark, load, as_of)


def run_log(spark: SparkSession, load: StagedLoad) -> DataFrame:
    """The load log without the starting rows; fills not loaded leave the active rows as before."""
    # One row per fill, so a window over all of them is small.
    so_far = Window.orderBy(F.col(LOAD_NO).asc_nulls_first())
    active = F.coalesce(F.last("active_rows", ignorenulls=True).over(so_far), F.lit(0))
    return (
        spark.table(load.load_log)
        .withColumns({"active_rows": active, "expired_rows": F.coalesce("expired_rows", F.lit(0))})
        .where(F.col(LOAD_NO).isNotNull())
    )


def snapshot_target(
    spark: SparkSession, load: StagedLoad, snapshot: str, versions_root: str
) -> DataFrame:
    """Write the target's current state, flags derived, as a plain table for fast reads.

    Reading the target view runs one aggregation over all versions; a snapshot taken after
    a load serves readers without it. The snapshot is replaced through a new version folder,
    so readers of the previous snapshot are never cut off mid-write.
    """
    catalog.replace_table(spark, spark.table(load.target), snapshot, versions_root)
    return spark.table(snapshot)
