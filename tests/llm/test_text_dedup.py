"""Byte-string, passage and near-duplicate removal against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from dimcal.llm import packing, phrase_dedup, recurring, simhash_dedup
from dimcal.llm.components import connected_components
from dimcal.llm.phrase_dedup import remove_repeated_passages
from dimcal.llm.suffix_dedup import remove_repeated_bytes

WORD = "[^\x20\x09-\x0d]+"


def made_up_documents() -> dict[int, str | None]:
    """Invented texts with copies, shared passages, runs of one character, nulls and empties."""
    rng = random.Random(4)
    words = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, docs = text(40), {}
    for i in range(60):
        docs[i * 3 + 1] = text(rng.randint(0, 60)) + "\n" + (shared[rng.randint(0, 90) :] if i % 3 else "")
    docs |= {2: None, 5: "", 8: docs[1], 11: "a" * 400, 14: "b" + "a" * 200, 17: " \t\n", 20: text(3000)}
    docs[23] = docs[20][1000:9000]
    return docs


def earliest_kept(symbols: dict[int, list], window: int) -> dict[int, list[bool]]:
    first: dict[tuple, int] = {}
    for doc_id in sorted(symbols):
        for at in range(len(symbols[doc_id]) - window + 1):
            first.setdefault(tuple(symbols[doc_id][at : at + window]), doc_id)
    kept = {}
    for doc_id, own in symbols.items():
        kept[doc_id] = [True] * len(own)
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] < doc_id:
                kept[doc_id][at : at + window] = [False] * window
    return kept


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x") for i, t in made_up_documents().items()] + [(None, "a" * 400, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)


def test_repeated_bytes_match_brute_force(documents):
    texts = {i: list((t or "").encode()) for i, t in made_up_documents().items()}
    kept = earliest_kept(texts, 50)
    found = remove_repeated_bytes(documents).select("document.doc_id", "document.runs", "cut.*").collect()
    assert len(found) == len(texts) + 1
    for row in found:
        if row.doc_id is None:
            assert row.n_removed == 0
            continue
        own = kept[row.doc_id]
        assert bytes(row.kept) == bytes(b for b, k in zip(texts[row.doc_id], own) if k)
        assert row.n_spans == sum(not k and (i == 0 or own[i - 1]) for i, k in enumerate(own))


def test_positions_travel_packed(spark):
    """A row per position or anchor would make the shuffle outgrow the text many times."""
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh ") for _ in range(400_000))
    rows = [(i, 0, text[i * 40_000 : (i + 1) * 40_000]) for i in range(10)]
    texts = spark.createDataFrame(rows, "doc_id long, base long, text string").coalesce(1)
    sent = texts.mapInArrow(recurring._segment_task(50, 14, False, 8), packing.PACKED)
    assert sent.count() <= 256
    size = sent.agg(F.sum(F.octet_length("packed"))).first()[0]
    assert size % recurring.SEGMENT.itemsize == 0
    assert size // recurring.SEGMENT.itemsize > 400_000 // 37


def test_packed_rows_come_back_whole_with_their_group():
    kind = np.dtype([("key", "<u8"), ("id", "<i8"), ("flag", "?")])
    rows = np.zeros(1000, kind)
    rows["key"] = np.random.default_rng(6).integers(0, 1 << 63, 1000, np.uint64) * np.uint64(2)
    rows["id"] = np.arange(1000) - 500
    batch = packing.packed(rows, rows["key"], 3)
    assert batch.column("key_group").to_pylist() == list(range(8))
    back = packing.unpacked(pa.chunked_array([batch.column("packed")]), kind)
    assert np.array_equal(np.sort(back, order="key"), np.sort(rows, order="key"))


def test_repeated_passages_match_brute_force(documents):
    words = {i: re.findall(WORD, t or "") for i, t in made_up_documents().items()}
    kept = earliest_kept(words, 13)
    for row in remove_repeated_passages(documents).select("document.doc_id", "cut.*").collect():
        if row.doc_id is not None:
            expected = [w for w, k in zip(words[row.doc_id], kept[row.doc_id]) if k]
            assert row.kept == " ".join(expected)
            assert (row.n_words, row.n_removed) == (len(words[row.doc_id]), len(words[row.doc_id]) - len(expected))


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_texts_that_share_a_doc_id_are_cut_apart(spark, remove):
    earlier, clean, own = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    texts = [(1, earlier), (2, clean), (2, f"{own} {earlier}"), (2, "short"), (2, None), (2, clean), (3, clean)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = remove(docs).select("document.*", F.col("cut.kept").cast("string").alias("kept")).collect()
    kept = {(r.doc_id, r.text): r.kept.strip() for r in found}
    assert len(found) == len(texts)
    expected = {t: t[1] or "" for t in texts} | {texts[2]: own, (3, clean): ""}
    assert kept == expected


def test_a_shared_passage_reaches_its_automaton_once(spark, monkeypatch):
    locate = phrase_dedup._locate

    def checked(window):
        task = locate(window)

        def once(batches):
            batches = list(batches)
            phrases = [p for b in batches for p in b.column("phrase").to_pylist()]
            assert len(phrases) == len(set(phrases))
            yield from task(iter(batches))

        return once

    monkeypatch.setattr(phrase_dedup, "_locate", checked)
    shared = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(i, shared) for i in range(30)], "doc_id long, text string")
    found = remove_repeated_passages(docs.repartition(5)).select("document.doc_id", "cut.n_removed")
    assert {r.doc_id: r.n_removed for r in found.collect()} == {0: 0} | {i: 40 for i in range(1, 30)}


def test_a_task_holds_a_portion_of_its_passages(monkeypatch):
    monkeypatch.setattr(phrase_dedup, "LOCATED_ROWS", 4)
    read = []

    def batches():
        for at in range(10):
            read.append(at)
            rows = [
                {"anchor": i // 2, "extent": i, "windows": 1, "doc_id": i, "phrase": b"word %d" % (i // 2)}
                for i in range(3 * at, 3 * at + 3)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    located = phrase_dedup._locate(2)(batches())
    first = next(located)
    assert len(read) < 4
    found = [r for part in (first, *located) for r in part.to_pylist()]
    assert [r["extent"] for r in found] == list(range(30))
    # Both passages of an anchor are searched together: the smaller doc_id of the two is found.
    assert [r["hits"][0]["earliest"] for r in found] == [i - i % 2 for i in range(30)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0


def brute_groups(values: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in values}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in values:
        for b in values:
            if a < b and (values[a] ^ values[b]).bit_count() <= radius:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in values}


@pytest.mark.parametrize("radius", [1, 2])
def test_links_reach_every_close_pair(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash_dedup, "PAIRED_BUCKET", 3)
    rng = random.Random(1)
    values = set()
    for _ in range(8):
        base = rng.getrandbits(64)
        for _ in range(40):
            value = base
            for _ in range(rng.randint(0, 5)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    numbered = dict(enumerate(sorted(values)))
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in numbered.items()]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame(rows, "fp long, node long"), radius)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in numbered} == brute_groups(numbered, radius)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    assert simhash_dedup.fingerprint(b" \n") == 0
    assert simhash_dedup.fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    words = "A b c a B c a b".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash_dedup.fingerprint(b"A b c a B c a b") == expected


def test_copies_share_a_group(documents):
    groups = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicate_groups(documents).collect()}
    assert groups[8] == groups[1] == 1
    assert groups[2] == groups[5] == groups[17] == 2
