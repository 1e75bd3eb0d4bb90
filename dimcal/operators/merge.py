"""Keyed merges of a source batch into a target dimension.

Each operator returns the *next state* of the target as a DataFrame; writing it is a
separate step (:func:`dimcal.sources.catalog.replace_table`). Merges are expressed as
left and anti joins with a presence marker rather than full outer joins: a left join can
broadcast its smaller side and lets adaptive execution split a skewed partition, while a
full outer equi-join can do neither.

Values from the source always win, NULLs included: a NULL never keeps the old value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimcal.operators.joins import all_not_null
from dimcal.operators.quality import require_unique_keys

DateLike = dt.date | str | Column | None


def as_date(as_of: DateLike) -> Column:
    """The load date as a DATE column; ``None`` means today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def _present(
    df: DataFrame, keys: list[str], marker: str, extra: tuple[str, ...] = ()
) -> DataFrame:
    return df.select(*keys, *extra, F.lit(True).alias(marker))


def mirror_sync(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    audit_cols: tuple[str, str],
    as_of: DateLike = None,
    stamp_matched: bool = False,
    validate: bool = True,
) -> DataFrame:
    """Make the target mirror the source: update matched keys, insert new, delete the rest.

    The result has one row per source row. Matched rows take the source's attributes and
    keep both audit dates of the target (NULL stays NULL); new rows get ``as_of`` in both.
    With ``stamp_matched=True`` every row gets ``as_of`` in both audit columns. With
    ``validate`` (the default) both inputs must have unique, non-NULL keys.
    """
    if validate:
        require_unique_keys(target, keys, "target")
        require_unique_keys(source, keys, "source")
    load_date = as_date(as_of)
    marker = "_in_target"
    joined = source.join(_present(target, keys, marker, tuple(audit_cols)), keys, "left")
    audit = [
        (
            load_date
            if stamp_matched
            else F.when(F.col(marker).isNotNull(), F.col(c)).otherwise(load_date)
        ).alias(c)
        for c in audit_cols
    ]
    return joined.select(*[c for c in target.columns if c not in audit_cols], *audit).select(
        *target.columns
    )


def scd1_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    audit_cols: tuple[str, str],
    as_of: DateLike = None,
    validate: bool = True,
) -> DataFrame:
    """Type 1 load: overwrite matched rows, insert new ones, keep target-only rows untouched.

    Matched and new rows take the source's attributes and ``as_of`` in both audit columns,
    even when nothing changed, so a rerun with the same ``as_of`` gives the same state.
    """
    if validate:
        require_unique_keys(target, keys, "target")
        require_unique_keys(source, keys, "source")
    load_date = as_date(as_of)
    untouched = target.join(source.select(*keys), keys, "left_anti")
    stamped = source.select(
        *[c for c in target.columns if c not in audit_cols],
        *[load_date.alias(c) for c in audit_cols],
    )
    return untouched.unionByName(stamped.select(*target.columns))


def merge_classification(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Which merge arm each key falls in: 'update' (both), 'insert' (source only), 'delete'.

    One aggregation over the union of both key sets; no full outer join.
    """
    tagged = target.select(*keys, F.lit(1).alias("_t"), F.lit(0).alias("_s")).unionByName(
        source.select(*keys, F.lit(0).alias("_t"), F.lit(1).alias("_s"))
    )
    seen = tagged.groupBy(*keys).agg(F.max("_t").alias("_t"), F.max("_s").alias("_s"))
    action = (
        F.when((F.col("_t") == 1) & (F.col("_s") == 1), F.lit("update"))
        .when(F.col("_s") == 1, F.lit("insert"))
        .otherwise(F.lit("delete"))
    )
    return seen.select(*keys, action.alias("action"))


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    assignments: dict[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """Keyed update: set ``assignments`` on every target row whose key is in ``source``.

    With ``condition`` only matched rows for which it holds change (an unknown condition
    leaves the row alone). NULL keys never match. Row count and order of columns are the
    target's. The source keys are de-duplicated map-side first, so a key repeated many
    times in the source costs no more than once.
    """
    marker = "_matched"
    hits = (
        source.select(*keys)
        .where(all_not_null(keys))
        .dropDuplicates(keys)
        .withColumn(marker, F.lit(True))
    )
    joined = target.join(hits, keys, "left")
    matched = F.col(marker).isNotNull()
    if condition is not None:
        matched = matched & condition
    return joined.select(
        *[
            (F.when(matched, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def insert_new(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    stamps: dict[str, Column] | None = None,
) -> DataFrame:
    """Rows of ``source`` whose key is not in ``target``, shaped like the target.

    ``stamps`` fills target columns the source lacks (for example audit dates). Nothing is
    de-duplicated: a repeated source row is inserted repeatedly.
    """
    stamps = stamps or {}
    fresh = source.join(target.select(*keys), keys, "left_anti")
    return fresh.select(
        *[(stamps[c].alias(c) if c in stamps else F.col(c)) for c in target.columns]
    )
