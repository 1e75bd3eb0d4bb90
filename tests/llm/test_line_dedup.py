"""Repeated line removal against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from dimcal.llm.line_dedup import remove_repeated_lines

OUTER = " \t\n\v\f\r"


def made_up_documents() -> list[tuple[int | None, str | None]]:
    """Invented texts that share lines in other case and spacing, with odd rows among them."""
    rng = random.Random(9)
    common = [f"Line {i} É is printed in many of the pages" for i in range(12)]
    common += ["x" * 19, "y" * 20, "é" * 19, "é" * 20, "short"]
    docs: list[tuple[int | None, str | None]] = []
    for i in range(80):
        lines = [f"own line {i} {k} of this text only" for k in range(rng.randint(0, 4))]
        for line in rng.sample(common, rng.randint(0, 6)):
            lines += [rng.choice(["", " ", "\t \r", "\v"]) + rng.choice([line, line.upper() if line.isascii() else line]) + rng.choice(["", "  ", "\f"])]
        rng.shuffle(lines)
        docs.append((i * 2, "\n".join(lines) + rng.choice(["", "\n", "\n\n"])))
    many = "\n".join(common[:3] * 400 + ["a very long own line " * 20_000])
    return docs + [(1, None), (3, ""), (5, "\n"), (7, many), (9, docs[4][1]), (None, common[0]), (None, None)]


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(OUTER))


def expected(docs) -> dict:
    holders: dict[str, set[int]] = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or gone.get(key(x), doc_id) <= doc_id]
        out.setdefault(doc_id, []).append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_repeated_lines_match_brute_force(spark):
    docs = made_up_documents()
    # Columns named like the function's own ones come back as they were.
    rows = [(i, t, "mine", None) for i, t in docs]
    frame = spark.createDataFrame(rows, "doc_id long, text string, drops string, _of long").repartition(4)
    found: dict = {}
    for row in remove_repeated_lines(frame).select("document.*", "cut.*").collect():
        assert row.drops == "mine"
        found.setdefault(row.doc_id, []).append((row.n_lines, row.n_dropped, row.kept))
    want = expected(docs)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    assert sum(cut for rows in want.values() for _, cut, _ in rows) > 100


def test_rows_with_one_doc_id_count_once(spark):
    line = "the same notice under every page"
    frame = spark.createDataFrame([(1, line), (1, line + "\nx"), (2, line)], "doc_id long, text string")
    assert {r.n_dropped for r in remove_repeated_lines(frame).select("cut.*").collect()} == {0}
    more = frame.union(spark.createDataFrame([(3, line)], frame.schema))
    cut = sorted(map(tuple, remove_repeated_lines(more).select("document.doc_id", "cut.kept").collect()))
    assert cut == [(1, ""), (1, "x"), (2, ""), (3, line)]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_documents(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = remove_repeated_lines(frame).select("cut.*").collect()
    assert [tuple(r) for r in found] == [(1, 0, "")] * len(rows)
