"""Type 1 merges on the customer sample, plus key validation."""

from __future__ import annotations

import datetime as dt

import pytest

from dimcal.operators import merge
from dimcal.operators.quality import ConstraintViolation, constraint_violations

OLD = dt.date(2019, 5, 24)
AS_OF = dt.date(2024, 2, 1)
KEYS = ["c_mobile"]
AUDIT = ("c_insert_dt", "c_update_dt")
SOURCE_SCHEMA = "c_mobile bigint, c_name string, c_dob date, c_email string"
TARGET_SCHEMA = SOURCE_SCHEMA + ", c_insert_dt date, c_update_dt date"


def _customers(spark):
    d = dt.date
    target = spark.createDataFrame(
        [
            (111111111, "Jon Groff", d(1980, 3, 10), None, OLD, OLD),
            (222222222, "Kenneth Jarrett", d(1986, 8, 24), None, OLD, OLD),
            (333333333, "Daniel Jensen", d(1972, 8, 22), None, OLD, OLD),
            (444444444, "Jeffrey Kramer", d(1987, 4, 15), None, OLD, OLD),
            (555555555, "Pete  Bartels", d(1989, 11, 16), None, OLD, OLD),
        ],
        TARGET_SCHEMA,
    )
    source = spark.createDataFrame(
        [
            (111111111, "Jon Groff", d(1980, 3, 10), "jon@example.com"),
            (222222222, "Kenneth Jarrett", d(1986, 10, 24), None),
            (333333333, "Daniel Craig", d(1972, 8, 22), None),
            (444444444, "Jeffrey Kramer", d(1987, 4, 15), None),
            (666666666, "John Snow", d(1982, 2, 11), None),
            (777777777, "Arya Stark", d(1998, 5, 16), None),
        ],
        SOURCE_SCHEMA,
    )
    return target, source


def test_mirror_sync_keeps_audit_dates_and_deletes(spark):
    target, source = _customers(spark)
    rows = {r.c_mobile: r for r in merge.mirror_sync(target, source, KEYS, AUDIT, AS_OF).collect()}
    assert len(rows) == 6 and 555555555 not in rows
    assert rows[333333333].c_name == "Daniel Craig"
    assert (rows[111111111].c_insert_dt, rows[111111111].c_update_dt) == (OLD, OLD)
    assert (rows[666666666].c_insert_dt, rows[666666666].c_update_dt) == (AS_OF, AS_OF)
    stamped = merge.mirror_sync(target, source, KEYS, AUDIT, AS_OF, stamp_matched=True).collect()
    assert {(r.c_insert_dt, r.c_update_dt) for r in stamped} == {(AS_OF, AS_OF)}


def test_scd1_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    target, source = _customers(spark)
    once = merge.scd1_upsert(target, source, KEYS, AUDIT, AS_OF)
    rows = {r.c_mobile: r for r in once.collect()}
    assert len(rows) == 7
    assert rows[555555555].c_update_dt == OLD and rows[555555555].c_name == "Pete  Bartels"
    assert rows[444444444].c_update_dt == AS_OF  # no change detection
    twice = merge.scd1_upsert(once, source, KEYS, AUDIT, AS_OF)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    # A NULL in the source never keeps the old value.
    source2 = spark.createDataFrame([(111111111, None, None, None)], SOURCE_SCHEMA)
    row = merge.scd1_upsert(once, source2, KEYS, AUDIT, AS_OF).where("c_mobile = 111111111").first()
    assert row.c_name is None and row.c_email is None


def test_merge_validation_refuses_bad_keys(spark):
    target, source = _customers(spark)
    dup = source.unionByName(source.limit(1))
    with pytest.raises(ConstraintViolation):
        merge.mirror_sync(target, dup, KEYS, AUDIT, AS_OF)
    null_key = spark.createDataFrame([(None, "x", None, None)], SOURCE_SCHEMA)
    with pytest.raises(ConstraintViolation):
        merge.scd1_upsert(target, null_key, KEYS, AUDIT, AS_OF)


def test_classification_update_and_insert_new(spark):
    target, source = _customers(spark)
    arms = dict(map(tuple, merge.merge_classification(target, source, KEYS).collect()))
    assert arms[555555555] == "delete" and arms[666666666] == "insert" and arms[444444444] == "update"
    updated = merge.update_matched(target, source, KEYS, {"c_update_dt": merge.as_date(AS_OF)})
    assert {r.c_mobile: r.c_update_dt for r in updated.collect()}[555555555] == OLD
    new = merge.insert_new(target, source, KEYS, {c: merge.as_date(AS_OF) for c in AUDIT})
    assert sorted(r.c_mobile for r in new.collect()) == [666666666, 777777777]


def test_constraint_violations(spark):
    # Made-up rows with a repeated key, a NULL key and over-long values.
    df = spark.createDataFrame(
        [(1, "ok"), (1, "ok"), (2, "x" * 31), (None, "y" * 40), (None, "z")],
        "c_mobile bigint, c_name string",
    )
    rows = constraint_violations(df, "c_mobile", {"c_name": 30}).collect()
    got = sorted([(r.rule, r.column_name, r.c_mobile, r.n_rows) for r in rows], key=str)
    assert got == sorted([
        ("duplicate_key", "c_mobile", 1, 2),
        ("null_key", "c_mobile", None, 2),
        ("too_long", "c_name", 2, 1),
        ("too_long", "c_name", None, 1),
    ], key=str)


def test_insert_new_keeps_repeated_source_rows(spark):
    target, source = _customers(spark)
    doubled = source.unionByName(source.where("c_mobile = 666666666"))
    new = merge.insert_new(target, doubled, KEYS, {c: merge.as_date(AS_OF) for c in AUDIT})
    assert sorted(r.c_mobile for r in new.collect()) == [666666666, 666666666, 777777777]
