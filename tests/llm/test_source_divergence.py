"""Source divergence against a direct computation in whole numbers on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from dimcal.llm import source_divergence as audit


def made_up_documents(sources: int) -> list[tuple]:
    """Invented texts; one language has no common term, and some fields are missing."""
    rng = random.Random(3)
    words = ["Été", "été", "alpha", "ALPHA", "beta", "gamma", "x1y", "ß", "the", "of"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(400):
        source = f"s{rng.randint(0, sources - 1):02d}"
        lang = rng.choice(["en", "en", "de", None])
        rows.append((i, " ".join(rng.choices(words, range(1, 31), k=rng.randint(0, 40))), lang, source))
    rows += [(900, None, "en", "empty"), (901, "one two", "xx", "a"), (902, "three", "xx", "b"), (903, "", "xx", None)]
    return rows + [(904, "the of " * 3000, "de", "s00"), rows[0], (None, "alpha; beta", "en", None)]


def expected(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    groups, held = {}, {}
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        held.setdefault(lang, Counter()).update(set(terms))
    out = set()
    for lang, by_source in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_documents]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in by_source.items()}
        q = shares(sum(by_source.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for source in p:
            pairs = [(-sum(f(p[source][t], p[o][t]) for t in kept), o.encode(), o) for o in p if o != source]
            terms = [(-f(p[source][t], q[t]), t.encode(), t) for t in kept
                     if by_source[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -v, r) for r, (v, _, item) in enumerate(found, 1)}
    return out


def test_divergence_equals_direct_computation(spark):
    rows = made_up_documents(20)
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    found = audit.source_divergence(frame).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows, 10, 10)


def test_many_cells_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(audit, "TERM_BLOCK", 4)
    rows = made_up_documents(40)
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = audit.source_divergence(frame, min_documents=5, top_terms=3).collect()
    assert set(map(tuple, found)) == expected(rows, 5, 3)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert audit.source_divergence(frame).collect() == []
