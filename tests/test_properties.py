"""Properties of the merges and type 2 loads on generated small tables."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from dimcal.operators import history as scd
from dimcal.operators import merge
from dimcal.session import recommended_settings

AS_OF = "2024-07-01"
DIM = "k bigint, v string, d1 date, d2 date"
SRC = "k bigint, v string"
AUDIT = ("d1", "d2")

values = st.one_of(st.none(), st.sampled_from(["a", "b", "A ", "ü"]))
unique_keys = st.lists(st.integers(0, 30), unique=True, max_size=12)


@settings(max_examples=5, deadline=None)
@given(unique_keys, unique_keys, st.data())
def test_type1_properties(spark, target_keys, source_keys, data):
    target = spark.createDataFrame([(k, data.draw(values), None, None) for k in target_keys], DIM)
    source = spark.createDataFrame([(k, data.draw(values)) for k in source_keys], SRC)
    mirrored = merge.mirror_sync(target, source, ["k"], AUDIT, AS_OF).collect()
    assert sorted(r.k for r in mirrored) == sorted(source_keys)
    once = merge.scd1_upsert(target, source, ["k"], AUDIT, AS_OF)
    assert sorted(r.k for r in once.collect()) == sorted(set(target_keys) | set(source_keys))
    twice = merge.scd1_upsert(once, source, ["k"], AUDIT, AS_OF)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    arms = dict(map(tuple, merge.merge_classification(target, source, ["k"]).collect()))
    assert {k for k, a in arms.items() if a == "delete"} == set(target_keys) - set(source_keys)


HIST = "k bigint, v string, cur boolean"
UPD = "k bigint, v string, seq bigint"
FLAG = scd.Flag("cur", True, False)
keys_with_nulls = st.one_of(st.none(), st.integers(0, 8))


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(keys_with_nulls, values, st.booleans()), max_size=10),
    st.lists(st.tuples(keys_with_nulls, values), max_size=10),
)
def test_type2_properties(spark, history_rows, update_rows):
    history = spark.createDataFrame(history_rows, HIST)
    updates = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(update_rows)], UPD)
    seq = scd.scd2_sequential(history, updates, ["k"], ["seq"], FLAG).collect()
    assert len(seq) == len(history_rows) + len(update_rows)
    changed = {k for k, _ in update_rows if k is not None}
    for k in changed:
        assert sum(1 for r in seq if r.k == k and r.cur) == 1
    distinct_keys = len({k for k, _ in update_rows if k is not None}) == len(
        [k for k, _ in update_rows if k is not None]
    )
    if distinct_keys:
        batch = scd.scd2_batch(history, updates.drop("seq"), ["k"], FLAG).collect()
        assert sorted(map(tuple, batch), key=str) == sorted(map(tuple, seq), key=str)


def test_recommended_settings_scale_with_input():
    small = recommended_settings(10 * 1024**3)
    large = recommended_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(0, 5)),
            st.one_of(st.none(), st.text(alphabet="ab ü", min_size=0, max_size=8)),
            st.integers(1, 3),
        ),
        max_size=25,
    )
)
def test_constraint_violations_brute_force(spark, rows):
    from collections import Counter

    from dimcal.operators.quality import constraint_violations

    df = spark.createDataFrame(rows, "k bigint, name string, fill int")
    got = Counter(
        (r.fill, r.rule, r.column_name, r.k, r.n_rows)
        for r in constraint_violations(df, "k", {"name": 4}, group_by=["fill"]).collect()
    )
    want = Counter()
    per_key = Counter((fill, k) for k, _, fill in rows)
    for (fill, k), n in per_key.items():
        if k is None:
            want[(fill, "null_key", "k", None, n)] += 1
        elif n >= 2:
            want[(fill, "duplicate_key", "k", k, n)] += 1
    long_names = Counter((fill, k) for k, name, fill in rows if name is not None and len(name) > 4)
    for (fill, k), n in long_names.items():
        want[(fill, "too_long", "name", k, n)] += 1
    assert got == want
