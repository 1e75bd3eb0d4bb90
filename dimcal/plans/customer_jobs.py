"""Customer dimension jobs: mirror sync, type 1 upsert, keyed update, insert-select, checks.

The loads validate both inputs (unique, non-NULL ``c_mobile``) before anything is written,
then write the next state of ``customer_master`` to a new version folder and repoint the
catalog entry, so the input is never destroyed before the write has succeeded.
Loads that date rows take the load date ``as_of``, by default today. The ``*_SQL`` constants
state each result in DuckDB SQL for the load date 2024-07-01 and serve as test oracles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimcal.operators import merge
from dimcal.operators.merge import DateLike
from dimcal.operators.quality import constraint_violations
from dimcal.plans.report_jobs import violations_sql
from dimcal.sources import catalog, schemas
from dimcal.sources.tables import read_table, table_path
from dimcal.sources.workspace import Workspace

KEYS = ["c_mobile"]
AUDIT = ("c_insert_dt", "c_update_dt")
#: Intended widths of the feed's text columns.
FEED_WIDTHS = {"c_name": 30, "c_email": 100}


#: Buckets of the customer dimension at most; Spark itself refuses more than 100,000.
MAX_BUCKETS = 20_000


def _load_master(
    spark: SparkSession,
    base_dir: str,
    job: str,
    next_state: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Publish the supplied master as this run's ``customer_master``, load it, return the result.

    The dimension is a view over its current version. The next state is written bucketed
    by ``c_mobile`` (one bucket per shuffle partition), so the next load's key validation
    and its join with the feed read the dimension without shuffling it.
    """
    ws = Workspace.create(spark, job)
    db = ws.ensure_db(spark, "crm")
    target = f"{db}.customer_master"
    spark.catalog.createTable(
        f"{target}__input",
        path=table_path(base_dir, "customer_master"),
        source="parquet",
        schema=schemas.CUSTOMER_MASTER,
    )
    spark.sql(f"CREATE VIEW {target} AS SELECT * FROM {target}__input")
    feed = read_table(spark, base_dir, "customer_feed")
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
    catalog.replace_table(
        spark, next_state(spark.table(target), feed), target, ws.root, bucket_by=(buckets, KEYS)
    )
    return spark.table(target)


def customer_mirror_sync(
    spark: SparkSession, base_dir: str, as_of: DateLike = None
) -> DataFrame:
    """Make the customer dimension mirror the feed (update, insert, delete)."""
    return _load_master(
        spark,
        base_dir,
        "customer_mirror_sync",
        lambda master, feed: merge.mirror_sync(master, feed, KEYS, AUDIT, as_of),
    )


CUSTOMER_MIRROR_SYNC_SQL = """
SELECT f.c_mobile, f.c_name, f.c_dob, f.c_email,
  CASE WHEN m.c_mobile IS NOT NULL THEN m.c_insert_dt ELSE DATE '2024-07-01' END AS c_insert_dt,
  CASE WHEN m.c_mobile IS NOT NULL THEN m.c_update_dt ELSE DATE '2024-07-01' END AS c_update_dt
FROM customer_feed f LEFT JOIN customer_master m ON f.c_mobile = m.c_mobile
"""


def mirror_sync_stamp_matched(
    spark: SparkSession, base_dir: str, as_of: DateLike = None
) -> DataFrame:
    """Mirror sync where every row carries the load date in both audit columns."""
    return _load_master(
        spark,
        base_dir,
        "mirror_sync_stamp_matched",
        lambda master, feed: merge.mirror_sync(
            master, feed, KEYS, AUDIT, as_of, stamp_matched=True
        ),
    )


MIRROR_SYNC_STAMP_MATCHED_SQL = """
SELECT c_mobile, c_name, c_dob, c_email, DATE '2024-07-01' AS c_insert_dt, DATE '2024-07-01' AS c_update_dt
FROM customer_feed
"""


def customer_scd1_upsert(
    spark: SparkSession, base_dir: str, as_of: DateLike = None
) -> DataFrame:
    """Type 1 load of the feed: overwrite matched, insert new, keep the rest untouched."""
    return _load_master(
        spark,
        base_dir,
        "customer_scd1_upsert",
        lambda master, feed: merge.scd1_upsert(master, feed, KEYS, AUDIT, as_of),
    )


CUSTOMER_SCD1_UPSERT_SQL = """
SELECT * FROM customer_master WHERE c_mobile NOT IN (SELECT c_mobile FROM customer_feed)
UNION ALL
SELECT c_mobile, c_name, c_dob, c_email, DATE '2024-07-01', DATE '2024-07-01' FROM customer_feed
"""


def merge_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge arm of every customer key: update, insert or delete."""
    return merge.merge_classification(
        read_table(spark, base_dir, "customer_master"),
        read_table(spark, base_dir, "customer_feed"),
        KEYS,
    )


MERGE_CLASSIFICATION_SQL = """
SELECT coalesce(m.c_mobile, f.c_mobile) AS c_mobile,
  CASE WHEN m.c_mobile IS NOT NULL AND f.c_mobile IS NOT NULL THEN 'update'
       WHEN f.c_mobile IS NOT NULL THEN 'insert' ELSE 'delete' END AS action
FROM customer_master m FULL OUTER JOIN customer_feed f ON m.c_mobile = f.c_mobile
"""


def update_matched(
    spark: SparkSession, base_dir: str, as_of: DateLike = None
) -> DataFrame:
    """Stamp the update date on every master row whose key is in the feed."""
    return merge.update_matched(
        read_table(spark, base_dir, "customer_master"),
        read_table(spark, base_dir, "customer_feed"),
        KEYS,
        {"c_update_dt": merge.as_date(as_of)},
    )


UPDATE_MATCHED_SQL = """
SELECT c_mobile, c_name, c_dob, c_email, c_insert_dt,
  CASE WHEN c_mobile IN (SELECT c_mobile FROM customer_feed) THEN DATE '2024-07-01' ELSE c_update_dt END
    AS c_update_dt
FROM customer_master
"""


def insert_select(
    spark: SparkSession, base_dir: str, as_of: DateLike = None
) -> DataFrame:
    """Append feed customers unknown to the dimension, dated on the load date."""
    ws = Workspace.create(spark, "insert_select")
    target = f"{ws.ensure_db(spark, 'crm')}.customer_master"
    master = read_table(spark, base_dir, "customer_master")
    master.write.saveAsTable(target)
    load_date = merge.as_date(as_of)
    fresh = merge.insert_new(
        spark.table(target),
        read_table(spark, base_dir, "customer_feed"),
        KEYS,
        {c: load_date for c in AUDIT},
    )
    # Materialise the new rows before appending, since they are computed from the target.
    catalog.append_by_name(fresh.checkpoint(eager=True), target)
    return spark.table(target)


INSERT_SELECT_SQL = """
SELECT * FROM customer_master
UNION ALL
SELECT c_mobile, c_name, c_dob, c_email, DATE '2024-07-01', DATE '2024-07-01' FROM customer_feed
WHERE c_mobile NOT IN (SELECT c_mobile FROM customer_master)
"""


def customer_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows breaking the source's primary key or string widths."""
    return constraint_violations(read_table(spark, base_dir, "customer_feed"), "c_mobile", FEED_WIDTHS)


CUSTOMER_CONSTRAINT_VIOLATIONS_SQL = violations_sql("customer_feed", "c_mobile", FEED_WIDTHS)
