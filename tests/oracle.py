"""Compare a Spark result with a DuckDB statement of the same result, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from dimcal.sources.schemas import TABLES


def _norm(v):
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if f == int(f) and abs(f) < 2**53:
            return int(f)
        return round(f, 9)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def canonical(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str] | None = None):
    con = duckdb.connect()
    for t in tables or list(TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert ``df`` has the SQL result's columns and exactly its rows (with multiplicity)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = canonical(df.collect())
    want = canonical(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum((got - want).values())} unexpected, "
            f"{sum((want - got).values())} missing\nunexpected: {extra}\nmissing: {missing}"
        )
