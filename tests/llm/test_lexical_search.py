"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dimcal.llm import lexical_search
from dimcal.llm.lexical_search import Treap, search_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_texts(seed: int, count: int, longest: int) -> list[str | None]:
    """Invented texts, most words rare, with copies and texts without any term."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "The", "the", "of", "a1", "2024"]
    texts = [
        " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, longest)))
        for _ in range(count)
    ]
    return [*texts, *texts[:15], texts[3], None, "", "!? --"]


def expected(documents, queries, k: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents if doc_id is not None]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in queries:
        scores = []
        for doc_id, own in counts:
            score = 0
            for term in set(terms_of(text)) & set(own):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                m = 100 - 90 + 90 * own.total() * n_docs // total
                score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("grid,step", [(1 << 14, 1 << 13), (50, 1)])
def test_search_equals_scoring_every_document(spark, monkeypatch, grid, step):
    monkeypatch.setattr(lexical_search, "GRID_DOCUMENTS", grid)
    monkeypatch.setattr(lexical_search, "STEP_CELLS", step)
    documents = [(i * 3 % 1009, t) for i, t in enumerate(made_up_texts(1, 300, 60))]
    documents += [(5000, "the " * 40_000 + "w1"), (None, "w7 w8"), documents[0]]
    queries = [*enumerate(made_up_texts(2, 30, 25)), (7, "w1 w2"), (None, "w3")]
    frame = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, query int")
    found = sorted(map(tuple, search_documents(frame, asked, 10).collect()), key=str)
    assert found == expected(documents, queries, 10)


def test_queries_in_several_turns(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 100)
    documents, queries = list(enumerate(made_up_texts(3, 60, 20))), list(enumerate(made_up_texts(4, 5, 20)))
    frame, asked = (
        spark.createDataFrame(rows, f"{name} long, text string")
        for rows, name in ((documents, "doc_id"), (queries, "item_id"))
    )
    found = sorted(map(tuple, search_documents(frame, asked, 3).collect()), key=str)
    assert found == expected(documents, queries, 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search_documents(none, asked).collect() == []
    some = none.union(spark.createDataFrame([(1, "w1")], none.schema))
    assert search_documents(some, asked.limit(0)).collect() == []
    assert [r.doc_id for r in search_documents(some, asked).collect()] == [1]


def test_treap_finds_the_best_columns():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 50, (70, 300)) * (rng.random((70, 300)) < 0.2)
    rows, columns = np.nonzero(values)
    grid = Treap(rows, columns, values[rows, columns])
    for _ in range(20):
        asked, weights = rng.choice(70, 6, replace=False), rng.integers(0, 9, 6)
        sums = weights @ values[asked]
        want = sorted((-int(s), c) for c, s in enumerate(sums) if s > 0)[:7]
        assert grid.best_columns(asked, weights, 7) == [(c, -s) for s, c in want]
