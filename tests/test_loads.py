"""Staged type 2 loads, the lookup-driven load, the insert log and restarts."""

from __future__ import annotations

import pytest

from dimcal.operators.history import DuplicateBatchKeys
from dimcal.plans import load_jobs, loading
from dimcal.sources import catalog, schemas
from dimcal.sources.workspace import Workspace

EMP = "eid string, ename string, esal int, edept int, load_no int"
CUST = "cust_id bigint, cust_name string, loc string, membership string, load_no int"

EMP_FILLS = [
    ("E201", "David", 40000, 10, 1), ("E206", "Rebecca", 48000, 10, 1), ("E207", "Mark", 62000, 10, 1),
    ("E201", "David", 40000, 30, 2), ("E202", "Preeta", 52000, 20, 2), ("E205", "Danny", 71000, 30, 2),
    ("E207", "Mark", 75000, 10, 2),
]
CUST_FILLS = [
    (30014, "Celina", "Mumbai", "Yes", 1), (30016, "Danish", "Delhi", "Yes", 1),
    (30017, "Akhil", "Mumbai", "No", 1), (30014, "Celina", "Bangalore", "Yes", 2),
    (30012, "Thomas", "Chennai", "Yes", 2), (30017, "Akhil", "Durgapur", "No", 2),
    (30011, "Elon", "Kolkata", "No", 2),
]


def _emp_setup(spark, name):
    load = load_jobs.emp_load(Workspace.create(spark, name), spark)
    loading.open_load(spark, load)
    return load


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _drop_catalog_entries(spark, load):
    """Leave only the files, as a new session would find them."""
    spark.sql(f"DROP DATABASE `{load.target.split('.')[0]}` CASCADE")


def test_two_fills_into_empty_targets(spark):
    load = _emp_setup(spark, "test_emp")
    assert loading.run_fills(spark, load, spark.createDataFrame(EMP_FILLS, EMP)) == [1, 2]
    target = {(r.eid, r.edept, r.esal): r.active for r in spark.table(load.target).collect()}
    assert len(target) == 7 and sum(v == "Y" for v in target.values()) == 5
    assert target[("E201", 10, 40000)] == "N" and target[("E201", 30, 40000)] == "Y"
    assert spark.table(load.insert_log).count() == 7 and spark.table(load.staging).count() == 0

    cload = load_jobs.member_load(Workspace.create(spark, "test_cust"), spark)
    loading.open_load(spark, cload)
    loading.run_fills(spark, cload, spark.createDataFrame(CUST_FILLS, CUST))
    cust = {(r.cust_id, r.loc): r.active for r in spark.table(cload.target).collect()}
    assert len(cust) == 7 and sum(v == "Y" for v in cust.values()) == 5
    assert cust[(30014, "Mumbai")] == "N" and cust[(30014, "Bangalore")] == "Y"


def test_known_fills_are_never_staged_or_applied_again(spark):
    load = _emp_setup(spark, "test_resume")
    fills = spark.createDataFrame(EMP_FILLS, EMP)
    assert loading.run_fills(spark, load, fills.where("load_no = 1")) == [1]
    assert loading.stage_fills(spark, load, fills) == [2]
    assert loading.stage_fills(spark, load, fills) == []
    assert loading.load_staged(spark, load) == [2]
    for _ in range(2):
        assert loading.run_fills(spark, load, fills) == []
    assert spark.table(load.target).count() == 7 and spark.table(load.insert_log).count() == 7
    assert loading.loaded_fills(spark, load) == [1, 2]


def test_failing_fill_stops_with_previous_state(spark):
    load = _emp_setup(spark, "test_fail")
    fills = spark.createDataFrame(
        [("E1", "A", 1, 1, 1), ("E1", "A", 2, 1, 2), ("E1", "A", 3, 1, 2), ("E2", "B", 4, 1, 3)], EMP
    )
    for _ in range(2):
        with pytest.raises(DuplicateBatchKeys, match="current version"):
            loading.run_fills(spark, load, fills)
        assert [r.esal for r in spark.table(load.target).collect()] == [1]
        assert spark.table(load.insert_log).count() == 4
    log = loading.run_log(spark, load).orderBy("load_no")
    assert [tuple(r) for r in log.select("status", "staged_rows", "expired_rows", "active_rows").collect()] == [
        ("loaded", 1, 0, 1), ("failed", 2, 0, 1), ("waiting", 1, 0, 1),
    ]


@pytest.mark.parametrize("stopped_at", range(7))
def test_a_stop_at_any_write_loses_and_repeats_nothing(spark, monkeypatch, stopped_at):
    load = _emp_setup(spark, "test_stop")
    fills = spark.createDataFrame(EMP_FILLS, EMP)
    write, done = catalog.replace_partitions, []

    def stops(df, table, location, keys):
        if len(done) == stopped_at:
            # Half of the rows arrive before the stop.
            write(df.limit(df.count() // 2), table, location, keys)
            raise RuntimeError("stopped")
        write(df, table, location, keys)
        done.append(table)

    monkeypatch.setattr(catalog, "replace_partitions", stops)
    with pytest.raises(RuntimeError):
        loading.run_fills(spark, load, fills)
    monkeypatch.setattr(catalog, "replace_partitions", write)
    if stopped_at % 2:  # go on in a new session
        _drop_catalog_entries(spark, load)
        spark.sql(f"CREATE DATABASE `{load.target.split('.')[0]}`")
    loading.open_load(spark, load)
    loading.run_fills(spark, load, fills)
    want = [f[:4] for f in EMP_FILLS]
    assert _rows(spark.table(load.insert_log).drop("load_no")) == sorted(want, key=str)
    assert _rows(spark.table(load.target).drop("active", "load_no")) == sorted(want, key=str)
    assert spark.table(load.target).where("active = 'Y'").count() == 5
    assert spark.table(load.staging).count() == 0


def test_registered_reload_resumes_in_a_new_session(spark, tmp_path):
    folder, fills = str(tmp_path), [(f"E{k}", "A", n, 1, n, None) for n in range(1, 7) for k in range(n, n + 3)]

    def deliver(upto):
        rows = spark.createDataFrame([f for f in fills if f[4] <= upto], schemas.EMP_STAGING)
        rows.write.mode("overwrite").parquet(f"{folder}/emp_staging.parquet")

    deliver(3)
    assert load_jobs.emp_staged_reload(spark, folder).count() == 9
    ws = Workspace.recurring(spark, "emp_staged_reload", folder)
    load = load_jobs.emp_load(ws, spark)
    first = _rows(spark.table(load.load_log))
    _drop_catalog_entries(spark, load)
    deliver(6)
    target = load_jobs.emp_staged_reload(spark, folder)
    assert target.count() == 18 and target.where("active = 'Y'").count() == 8
    log = _rows(spark.table(load.load_log))
    assert set(first) <= set(log) and loading.loaded_fills(spark, load) == [1, 2, 3, 4, 5, 6]


def test_recurring_run_keeps_the_date_of_earlier_loads(spark, sf_small):
    first = load_jobs.recurring_load_run(spark, sf_small, as_of="2024-07-01")
    before = _rows(first)
    assert {str(r.load_date) for r in first.collect()} == {"2024-07-01"}
    assert _rows(load_jobs.recurring_load_run(spark, sf_small, as_of="2024-08-01")) == before


def test_unknown_lookup_row_loads_nothing(spark):
    lookup = spark.createDataFrame(
        [("hr", "emp_staging", "hr", "emp_target"), ("hr", "other_staging", "hr", "x")],
        "src_schema string, src_table string, trg_schema string, trg_table string",
    )
    with pytest.raises(load_jobs.UnknownLoad):
        load_jobs.validate_lookup(lookup)


def test_filter_table_uses_parameters(spark):
    ws = Workspace.create(spark, "test_filter")
    db = ws.ensure_db(spark, "raw")
    # Made-up names, one holding a quote.
    spark.createDataFrame(
        [("Tovak",), ("TOVAK",), ("tovak ",), (" Tovak",), ("O'Neil",), (None,)], "ename string"
    ).write.saveAsTable(f"{db}.names")
    exact = load_jobs.filter_table(spark, f"{db}.names", "ename", "Tovak").collect()
    loose = load_jobs.filter_table(spark, f"{db}.names", "ename", "Tovak", collated=True).collect()
    quoted = load_jobs.filter_table(spark, f"{db}.names", "ename", "O'Neil").collect()
    assert [r.ename for r in exact] == ["Tovak"]
    assert sorted(r.ename for r in loose) == ["TOVAK", "Tovak", "tovak "]
    assert [r.ename for r in quoted] == ["O'Neil"]
    with pytest.raises(load_jobs.UnknownTable):
        load_jobs.filter_table(spark, f"{db}.missing", "ename", "x")


def test_append_only_view_equals_fill_by_fill_batch_loads(spark):
    import random

    from dimcal.operators.history import scd2_batch

    rng = random.Random(11)
    # Made-up starting rows with odd flags (NULL, lower case) and fills that revisit keys.
    start = [(k, f"n{k}", rng.choice(["Y", "N", "y", None])) for k in range(12)] + [(None, "nul", "Y")]
    fills = []
    for load_no in range(1, 6):
        keys = rng.sample(range(20), 6)
        fills += [(k, f"n{k}-{load_no}", load_no) for k in keys]
        fills.append((None, f"nul-{load_no}", load_no))
    hist_schema = "cust_id bigint, cust_name string, active string"
    fill_schema = "cust_id bigint, cust_name string, load_no int"

    ws = Workspace.create(spark, "test_view_equivalence")
    db = ws.ensure_db(spark, "crm")
    load = loading.StagedLoad(
        staging=f"{db}.stage", target=f"{db}.dim", keys=("cust_id",), columns=("cust_id", "cust_name"),
        column_types=("BIGINT", "STRING"), flag=load_jobs.ACTIVE, folder=ws.root,
    )
    loading.open_load(spark, load, spark.createDataFrame(start, hist_schema))
    loading.run_fills(spark, load, spark.createDataFrame(fills, fill_schema))
    got = sorted((tuple(r) for r in spark.table(load.target).select("cust_id", "cust_name", "active").collect()), key=str)

    log = {r.load_no: r for r in loading.run_log(spark, load).collect()}
    state = spark.createDataFrame(start, hist_schema)
    for load_no in range(1, 6):
        batch = spark.createDataFrame([f[:2] for f in fills if f[2] == load_no], "cust_id bigint, cust_name string")
        state = spark.createDataFrame(scd2_batch(state, batch, ["cust_id"], load_jobs.ACTIVE).collect(), hist_schema)
        assert log[load_no].active_rows == state.where("active = 'Y'").count()
    want = sorted((tuple(r) for r in state.collect()), key=str)
    assert got == want


def test_literal_inserts_by_position_and_by_name(spark):
    ws = Workspace.create(spark, "test_insert_rows")
    table = f"{ws.ensure_db(spark, 'hr')}.emp_data"
    catalog.create_table(spark, table, load_jobs.EMP_DATA_DDL)
    catalog.insert_rows(spark, table, [("E1", "Ann", 10, 1), ("E2", "Bo", 20, 2)])
    catalog.insert_rows(spark, table, [(3, "E3")], columns=["edept", "eid"])
    got = sorted(map(tuple, spark.table(table).collect()), key=str)
    assert got == sorted([("E1", "Ann", 10, 1), ("E2", "Bo", 20, 2), ("E3", None, None, 3)], key=str)
    catalog.truncate_table(spark, table)
    assert spark.table(table).count() == 0 and spark.table(table).columns == ["eid", "ename", "esal", "edept"]
    catalog.drop_table(spark, table)
    assert not spark.catalog.tableExists(table)


def test_snapshot_equals_the_target_view(spark):
    load = _emp_setup(spark, "test_snapshot")
    loading.run_fills(spark, load, spark.createDataFrame(EMP_FILLS, EMP))
    snap = loading.snapshot_target(spark, load, f"{load.target}_snapshot", load.folder)
    view = spark.table(load.target)
    assert sorted(map(tuple, snap.collect()), key=str) == sorted(map(tuple, view.collect()), key=str)
    assert "Aggregate" not in snap._jdf.queryExecution().executedPlan().toString()


def test_missing_columns_are_refused_and_stored_order_is_listed(spark, tmp_path):
    from dimcal.sources.tables import MissingColumns, read_table, register_tables

    folder = str(tmp_path)
    spark.createDataFrame([("Ops", "D1", 3)], "deptname string, deptid string, floor int").write.parquet(
        f"{folder}/departments.parquet"
    )
    assert read_table(spark, folder, "departments").columns == ["deptid", "deptname"]
    names = register_tables(spark, folder, "listed", ["departments"])
    listed = [r.column_name for r in catalog.table_columns(spark, names).orderBy("ordinal_position").collect()]
    assert listed == ["deptname", "deptid", "floor"]
    spark.createDataFrame([("D1",)], "deptid string").write.parquet(f"{folder}/b/departments.parquet")
    with pytest.raises(MissingColumns):
        read_table(spark, f"{folder}/b", "departments")


def test_declared_load_takes_any_pair_and_refuses_unknown_ones(spark):
    ws = Workspace.create(spark, "test_declared_load")
    db = ws.ensure_db(spark, "stock")
    catalog.create_table(spark, f"{db}.parts", "part STRING, price INT")
    catalog.create_table(spark, f"{db}.parts_history", "part STRING, price INT, active STRING")
    catalog.create_table(spark, f"{db}.lookup", load_jobs.LOOKUP_DDL)
    catalog.insert_rows(spark, f"{db}.parts", [("bolt", 3), ("nut", None)])
    catalog.insert_rows(spark, f"{db}.parts_history", [("bolt", 2, "Y"), ("pin", 1, "Y")])
    catalog.insert_rows(spark, f"{db}.lookup", [(db, "parts", db, "parts_history", "part")])
    load_jobs.load_declared(spark, f"{db}.lookup", ws.root)
    loaded = {tuple(r) for r in spark.table(f"{db}.parts_history").collect()}
    assert loaded == {("bolt", 2, "N"), ("pin", 1, "Y"), ("bolt", 3, "Y"), ("nut", None, "Y")}
    for bad in [(db, "parts", db, "parts_history", "code"), (db, "none", db, "parts_history", "part")]:
        catalog.insert_rows(spark, f"{db}.lookup", [bad])
        with pytest.raises(load_jobs.UnknownLoad):
            load_jobs.load_declared(spark, f"{db}.lookup", ws.root)
        assert spark.table(f"{db}.parts_history").count() == 4
