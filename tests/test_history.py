"""Type 2 loads on the employee sample, quirks, and the skew-safe ordering helper."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dimcal.operators import history as scd
from dimcal.operators.ordering import next_in_key_order

MAIN = "empId int, eName string, salary int, deptNo int, isValid boolean"
UPD = "empId int, eName string, salary int, deptNo int, seq int"
FLAG = scd.Flag("isValid", True, False)


def _sample(spark, extra=()):
    main = spark.createDataFrame(
        [(101, "Ravi", 5000, 10, True), (102, "Krishna", 4000, 20, True),
         (103, "Mohan", 6000, 10, True), (104, "Anand", 3000, 30, True)], MAIN)
    updates = spark.createDataFrame(
        [(102, "Krishna", 7000, 20, 1), (105, "Praveen", 4000, 30, 2), (103, "Mohan", 6000, 20, 3),
         *extra], UPD)
    return main, updates


def _flags(df):
    return sorted((r.empId, r.salary, r.deptNo, r.isValid) for r in df.collect())


EXPECTED = [(101, 5000, 10, True), (102, 4000, 20, False), (102, 7000, 20, True),
            (103, 6000, 10, False), (103, 6000, 20, True), (104, 3000, 30, True),
            (105, 4000, 30, True)]


def test_sequential_and_batch_agree_on_unique_keys(spark):
    main, updates = _sample(spark)
    seq = scd.scd2_sequential(main, updates, ["empId"], ["seq"], FLAG)
    batch = scd.scd2_batch(main, updates.drop("seq"), ["empId"], FLAG)
    assert _flags(seq) == EXPECTED
    assert _flags(batch) == EXPECTED
    assert seq.where("eName = 'Mohan'").count() == 2


def test_rerun_grows_history(spark):
    main, updates = _sample(spark)
    once = scd.scd2_sequential(main, updates, ["empId"], ["seq"], FLAG)
    twice = scd.scd2_sequential(once, updates, ["empId"], ["seq"], FLAG)
    assert twice.count() == 10 and twice.where("isValid").count() == 5


def test_repeated_key_sequential_and_batch_refusal(spark):
    main, updates = _sample(spark, extra=[(102, "Krishna", 8000, 20, 4)])
    seq = scd.scd2_sequential(main, updates, ["empId"], ["seq"], FLAG)
    assert seq.count() == 8
    assert [r.salary for r in seq.where("empId = 102 AND isValid").collect()] == [8000]
    with pytest.raises(scd.DuplicateBatchKeys):
        scd.scd2_batch(main, updates.drop("seq"), ["empId"], FLAG)
    report = scd.duplicate_batch_keys(main, updates, ["empId"], FLAG).collect()
    assert [(r.empId, r.n_updates, r.n_current) for r in report] == [(102, 2, 1)]


def test_null_keys_and_null_flags(spark):
    main = spark.createDataFrame([(None, "Nul", 1, 1, True), (7, "Sev", 1, 1, None)], MAIN)
    updates = spark.createDataFrame([(None, "Nul", 2, 1, 1), (7, "Sev", 2, 1, 2)], UPD)
    seq = scd.scd2_sequential(main, updates, ["empId"], ["seq"], FLAG)
    got = {(r.empId, r.salary): r.isValid for r in seq.collect()}
    assert got == {(None, 1): True, (7, 1): False, (None, 2): True, (7, 2): True}
    batch = {(r.empId, r.salary): r.isValid for r in scd.scd2_batch(main, updates.drop("seq"), ["empId"], FLAG).collect()}
    assert batch[(7, 1)] is None  # the set-based load expires only exactly-current rows


def test_resent_last_change_has_exactly_one_current_copy(spark):
    main, _ = _sample(spark)
    copies = [(104, "Anand", 3500, 30, 9)] * 5 + [(104, "Anand", 3400, 30, 8)]
    updates = spark.createDataFrame(copies, UPD).repartition(3)
    seq = scd.scd2_sequential(main, updates, ["empId"], ["seq"], FLAG)
    current = seq.where("empId = 104 AND isValid").collect()
    assert [r.salary for r in current] == [3500]
    assert seq.where("empId = 104").count() == 7


def test_batch_yes_no_flag_with_validity(spark):
    hist = spark.createDataFrame(
        [(1, "A", "Y"), (1, "A", "N"), (2, "B", "y"), (3, "C", None), (4, "D", "Y")],
        "cust_id bigint, cust_name string, active string")
    batch = spark.createDataFrame([(1, "A2"), (2, "B2"), (3, "C2"), (5, "E")], "cust_id bigint, cust_name string")
    out = scd.scd2_batch(hist, batch, ["cust_id"], scd.yes_no_flag(), as_of="2024-07-01",
                         validity=("valid_from", "valid_to")).collect()
    got = sorted((r.cust_id, r.cust_name, r.active, str(r.valid_from), str(r.valid_to)) for r in out)
    assert got == [
        (1, "A", "N", "None", "2024-07-01"), (1, "A", "N", "None", "None"),
        (1, "A2", "Y", "2024-07-01", "None"), (2, "B", "y", "None", "None"),
        (2, "B2", "Y", "2024-07-01", "None"), (3, "C", None, "None", "None"),
        (3, "C2", "Y", "2024-07-01", "None"), (4, "D", "Y", "None", "None"),
        (5, "E", "Y", "2024-07-01", "None"),
    ]


def test_current_rows_for_keys(spark):
    hist = spark.createDataFrame([(1, "Y"), (1, "Y"), (2, "y"), (3, "Y")], "cust_id bigint, active string")
    wanted = spark.createDataFrame([(1,), (1,), (2,)], "cust_id bigint")
    got = scd.current_rows(hist, scd.yes_no_flag(), wanted=wanted, keys=["cust_id"]).collect()
    assert [r.cust_id for r in got] == [1, 1]


def test_skew_safe_lead_matches_brute_force(spark):
    rng = random.Random(7)
    # One hot key holding most rows, with exact ties in time broken by the row id.
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 20), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, rid bigint")
    got = next_in_key_order(df, ["k"], ["t", "rid"], "t", "nxt", "has_next", partitions=7)
    by_key: dict[int, list[tuple[int, int]]] = {}
    for k, t, rid in rows:
        by_key.setdefault(k, []).append((t, rid))
    want = {}
    for k, items in by_key.items():
        items.sort()
        for (t, rid), nxt in zip(items, items[1:] + [None]):
            want[rid] = (None if nxt is None else nxt[0], nxt is not None)
    assert {r.rid: (r.nxt, r.has_next) for r in got.collect()} == want
    assert got.rdd.getNumPartitions() >= 1


def test_sequential_with_validity_brute_force(spark):
    hist = spark.createDataFrame([(1, 10, True), (1, 11, False), (2, 20, True), (3, 30, None)],
                                 "k bigint, v int, cur boolean")
    ts = dt.datetime(2024, 1, 1)
    upd = spark.createDataFrame(
        [(1, 12, ts, 1), (1, 13, ts + dt.timedelta(days=1), 2), (1, 13, ts + dt.timedelta(days=1), 2),
         (3, 31, ts, 5), (None, 99, ts, 6)],
        "k bigint, v int, changed_at timestamp_ntz, change_id bigint")
    out = scd.scd2_sequential_with_validity(
        hist, upd, ["k"], ["changed_at", "change_id"], "changed_at", scd.Flag("cur", True, False))
    got = [((r.k if r.k is not None else -1), r.v, r.cur, r.valid_from, r.valid_to) for r in out.collect()]
    d1 = ts + dt.timedelta(days=1)
    assert sorted(got, key=str) == sorted([
        (-1, 99, True, ts, None),
        (1, 10, False, None, ts), (1, 11, False, None, None),
        (1, 12, False, ts, d1), (1, 13, False, d1, d1), (1, 13, True, d1, None),
        (2, 20, True, None, None),
        (3, 30, False, None, None), (3, 31, True, ts, None),
    ], key=str)


def test_file_position_is_unique_and_independent_of_scan_splits(spark, scratch):
    import os
    import uuid

    from pyspark.sql import functions as F

    from dimcal.sources.tables import FILE_POSITION, with_file_position

    # A made-up file with many small row groups, so small splits really cut it apart.
    folder = os.path.join(scratch, f"positions-{uuid.uuid4().hex}")
    spark.range(200_000).select(
        (F.col("id") % 7).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("pad")
    ).coalesce(1).write.option("parquet.block.size", 256 * 1024).parquet(folder)

    def positions(split_bytes):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            df = with_file_position(spark.read.parquet(folder))
            return df.rdd.getNumPartitions(), sorted(tuple(r) for r in df.select("pad", *FILE_POSITION).collect())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)

    (coarse_parts, coarse), (fine_parts, fine) = positions("128m"), positions("256k")
    assert fine_parts > coarse_parts
    assert coarse == fine
    assert len({r[1:] for r in coarse}) == len(coarse)


def test_sequential_keeps_one_current_row_after_a_shuffle(spark, sf_mid):
    """Row numbers of a shuffled feed differ between reads; the result must not."""
    from dimcal.sources.tables import read_table

    history = read_table(spark, sf_mid, "employee_history")
    changes = read_table(spark, sf_mid, "employee_updates")
    for feed in (changes.dropDuplicates(["change_id"]), changes.repartition(7, "change_id")):
        loaded = scd.scd2_sequential(history, feed, ["empid"], ["changed_at", "change_id"])
        # All columns are read: pruning some would hide a difference between the reads.
        rows = loaded.toPandas()
        changed = set(changes.where("empid IS NOT NULL").select("empid").distinct().toPandas().empid)
        current = rows[rows.is_valid.eq(True) & rows.empid.isin(changed)]
        assert len(current) == len(changed) == current.empid.nunique()


def test_loads_do_not_sort_the_rows_of_a_frequent_key(spark):
    main, updates = _sample(spark)
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")  # as for tables whose keys are too many to broadcast
    try:
        for load in (
            scd.scd2_sequential(main, updates, ["empId"], ["seq"], FLAG, total_order=True),
            scd.scd2_batch(main, updates, ["empId"], FLAG, order_by=["seq"]),
        ):
            assert _flags(load) == EXPECTED
            plan = load._jdf.queryExecution().executedPlan().toString()
            assert "ShuffledHashJoin" in plan
            assert "SortMergeJoin" not in plan
    finally:
        spark.conf.set(broadcast, before)
