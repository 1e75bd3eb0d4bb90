"""Constraint checks for tables whose keys and widths Parquet cannot enforce.

Parquet tables accept duplicate keys, NULL keys and over-long strings, so loads validate
their input instead. All checks for a table run as one aggregation keyed by the table's
key (map-side partial aggregation keeps a hot key cheap) and the per-key results are
unpivoted into one row per broken rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimcal.operators.joins import all_not_null


class ConstraintViolation(ValueError):
    """Raised when a load's input breaks a key rule; nothing has been written."""


def constraint_violations(
    df: DataFrame,
    key: str,
    widths: dict[str, int] | None = None,
    group_by: list[str] | None = None,
) -> DataFrame:
    """Rows breaking the key and width rules of ``df``, one per (rule, column, key).

    Rules: ``duplicate_key`` for a non-NULL key on two or more rows (``n_rows`` = its row
    count, exact repeats included); ``null_key`` for rows whose key is NULL; ``too_long``
    for each column in ``widths`` and key with values longer than allowed (length in code
    points; NULL passes). ``group_by`` columns scope the key, e.g. one staging fill.
    Output columns: ``*group_by, rule, column_name, <key>, n_rows``. Empty means clean.
    """
    widths = widths or {}
    group_by = list(group_by or [])
    width_cols = list(widths)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.when(F.length(F.col(c)) > w, 1).otherwise(0)).alias(f"_long{i}")
        for i, (c, w) in enumerate(widths.items())
    ]
    per_key = df.groupBy(*group_by, key).agg(*aggs)

    def check(rule: str, column: str, n: F.Column) -> F.Column:
        return F.struct(
            F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), n.alias("n_rows")
        )

    checks = [
        check("duplicate_key", key, F.when(F.col(key).isNotNull() & (F.col("_rows") >= 2), F.col("_rows"))),
        check("null_key", key, F.when(F.col(key).isNull(), F.col("_rows"))),
    ] + [
        check("too_long", c, F.when(F.col(f"_long{i}") > 0, F.col(f"_long{i}")))
        for i, c in enumerate(width_cols)
    ]
    exploded = per_key.select(*group_by, key, F.explode(F.array(*checks)).alias("_c"))
    return exploded.where(F.col("_c.n_rows").isNotNull()).select(
        *group_by,
        F.col("_c.rule").alias("rule"),
        F.col("_c.column_name").alias("column_name"),
        key,
        F.col("_c.n_rows").cast("long").alias("n_rows"),
    )


def require_unique_keys(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise :class:`ConstraintViolation` if ``df`` has a NULL or repeated key.

    One aggregation over the keys; only the first offending key reaches the driver.
    """
    bad = (
        df.groupBy(*keys)
        .count()
        .where(~all_not_null(keys) | (F.col("count") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise ConstraintViolation(
            f"{what}: key {dict((k, bad[0][k]) for k in keys)} is NULL or appears "
            f"{bad[0]['count']} times; keys must be unique and non-NULL"
        )
