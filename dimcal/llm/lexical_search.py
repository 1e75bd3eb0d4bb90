"""Ranked lexical search with a K2-treap over the grid of terms and documents.

Each grid covers a range of documents: rows are terms, columns documents, and a cell holds how
much the term adds to the document's score. The grid is stored as a quadtree of its filled
squares only, each with the largest value below it. A query follows the paths of all its terms
at once, from the whole range down to single documents, always into the ranges that promise the
highest sum. It stops when no range left can beat the documents already found, so results are
exact although most cells are never looked at.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcal.llm.storage import read_input, stored

#: Documents found per query.
TOP = 10
#: Documents covered by one grid.
GRID_DOCUMENTS = 1 << 14
#: Bytes of query text searched at a time; more queries are searched in several turns.
QUERY_BYTES = 1 << 25
#: Ranges looked into at once, times the terms of the query.
STEP_CELLS = 1 << 13

#: Terms are runs of letters and digits; bytes of longer characters count as letters.
FIND_TERMS = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text with A-Z in lower case, in order."""
    return FIND_TERMS((text or "").encode().lower())


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before each of the lower 32 bits."""
    values = values.astype(np.uint64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


#: Number of filled quarters before quarter q (column) for each set of filled quarters (row).
FILLED_BEFORE = np.array([[bin(m & ((1 << q) - 1)).count("1") for q in range(4)] for m in range(16)])


class Treap:
    """Quadtree of the filled squares of a grid, with the largest value in each.

    Squares are numbered from the root down, the quarters of one square next to each other.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        """Cells must differ; values must be positive."""
        self.height = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, top = codes[order], values[order]
        tops, quarters, firsts = [top], [np.zeros(len(top), np.uint8)], [np.zeros(len(top), np.int64)]
        for _ in range(self.height):
            parents = codes >> np.uint64(2)
            first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1])) if len(codes) else np.zeros(0, int)
            filled = np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8)
            if len(codes):
                top, filled = np.maximum.reduceat(top, first), np.bitwise_or.reduceat(filled, first)
            tops.append(top), quarters.append(filled), firsts.append(first)
            codes = parents[first]
        # The root comes first; each level's quarters begin after all levels above them.
        sizes = [len(level) for level in reversed(tops)]
        begins = np.cumsum([0, *sizes])
        below = [level + begins[depth + 1] for depth, level in enumerate(reversed(firsts))]
        self.top = np.concatenate([*reversed(tops), [0]])
        self._quarters = np.concatenate([*reversed(quarters), [0]])
        self._first = np.concatenate([*below, [0]])
        self.empty = len(self.top) - 1

    def quarter(self, squares: np.ndarray, row_bits: np.ndarray, column_bit: int) -> np.ndarray:
        """The given quarter of each square, or ``empty``."""
        at = 2 * row_bits + column_bit
        filled = self._quarters[squares]
        found = self._first[squares] + FILLED_BEFORE[filled, at]
        return np.where((filled >> at) & 1, found, self.empty)

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` columns with the largest weighted sum over ``rows``, and these sums.

        Sums are above 0; of equal sums the smaller column comes first.
        """
        inside = rows < 1 << self.height  # rows beyond the grid have no cells
        rows, weights = rows[inside], weights[inside]
        if not self.empty or not len(rows):
            return []
        step = max(1, STEP_CELLS // len(rows))
        # Ranges not yet looked into: level, first column, the most they can reach, their squares.
        level = np.array([self.height])
        column = np.array([0])
        reach = np.array([int(self.top[0] * weights.sum())])
        squares = np.zeros((1, len(rows)), dtype=np.int64)
        best: list[tuple[int, int]] = []
        while len(level):
            if len(level) > step:
                order = np.argpartition(-reach, step)
                now, later = order[:step], order[step:]
            else:
                now, later = np.arange(len(level)), np.zeros(0, dtype=np.int64)
            below = level[now] - 1
            row_bits = (rows[None, :] >> below[:, None]) & 1
            parts = [(level[later], column[later], reach[later], squares[later])]
            for bit in (0, 1):
                inner = self.quarter(squares[now], row_bits, bit)
                parts.append((below, column[now] + (bit << below), self.top[inner] @ weights, inner))
            level, column, reach, squares = (np.concatenate(part) for part in zip(*parts))
            done = (level == 0) & (reach > 0)
            if done.any():
                best += zip((-reach[done]).tolist(), column[done].tolist())
                best = sorted(best)[:k]
            open_ = (level > 0) & (reach > 0)
            if len(best) == k:
                least, last = -best[-1][0], best[-1][1]
                open_ &= (reach > least) | ((reach == least) & (column < last))
            level, column, reach, squares = level[open_], column[open_], reach[open_], squares[open_]
        return [(column, -reach) for reach, column in best]


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Value of terms that occur ``times`` in documents of ``lengths`` terms, up to a million.

    ``documents`` with any term hold ``total`` terms together.
    """
    distinct, at = np.unique(lengths, return_inverse=True)
    # Python's whole numbers: the products can pass 64 bits in a large collection.
    relative = np.array([90 * n * documents // total for n in distinct.tolist()], dtype=np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * (10 + relative[at]))


def _postings(shared):
    """Of each document, its length and how often it holds each of the shared terms."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        for batch in batches:
            lengths, held, times = [], [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                own = {rows[t]: n for t, n in Counter(terms).items() if t in rows}
                lengths.append(len(terms))
                held.append(list(own))
                times.append(list(own.values()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(lengths, pa.int64()),
                    pa.array(held, pa.list_(pa.int32())),
                    pa.array(times, pa.list_(pa.int64())),
                ],
                names=["doc_id", "length", "terms", "times"],
            )

    return task


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents that hold each term, added up within the task."""
    found = np.zeros(0, dtype=np.int64)
    for batch in batches:
        own = np.bincount(np.asarray(batch.column("terms").flatten()), minlength=len(found))
        own[: len(found)] += found
        found = own
    held = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["term", "documents"])


def _search_grids(shared, k: int):
    """Search grids of neighbouring documents as they are read."""

    def search(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        documents, total, row_of, queries = shared.value
        table = pa.Table.from_batches(batches).sort_by("doc_id").combine_chunks()
        held, times = (table[name].combine_chunks() for name in ("terms", "times"))
        columns = np.repeat(np.arange(len(table)), np.asarray(held.value_lengths()))
        values = impacts(np.asarray(times.flatten()), np.asarray(table["length"])[columns], documents, total)
        grid = Treap(row_of[np.asarray(held.flatten())], columns, values)
        doc_ids = table["doc_id"].to_pylist()
        found = [
            (query, doc_ids[column], score)
            for query, (rows, weights) in enumerate(queries)
            for column, score in grid.best_columns(rows, weights, k)
        ]
        return pa.RecordBatch.from_arrays(
            [pa.array([hit[i] for hit in found], pa.int64()) for i in range(3)],
            names=["query", "doc_id", "score"],
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= GRID_DOCUMENTS:
                yield search(waiting)
                waiting, size = [], 0
        if size:
            yield search(waiting)

    return task


def _search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search for few enough queries that every task can hold them."""
    spark = documents.sparkSession
    asked = [(item_id, sorted(set(terms_of(text)))) for item_id, text in queries.collect()]
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in asked for t in terms}))}
    postings = stored(
        documents.mapInArrow(
            _postings(spark.sparkContext.broadcast(numbers)),
            "doc_id long, length long, terms array<int>, times array<long>",
        ),
        "postings",
    )
    count, total = postings.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    holding = np.zeros(len(numbers), dtype=np.int64)
    held = postings.select("terms").mapInArrow(_holders, "term long, documents long")
    for term, n in held.groupBy("term").agg(F.sum("documents")).collect():
        holding[term] = n
    # Terms of similar frequency are neighbours, so that squares of rare terms are mostly empty.
    row_of = np.empty(len(numbers), dtype=np.int64)
    row_of[np.argsort(-holding, kind="stable")] = np.arange(len(numbers))
    weight = np.array([term_weight(count, n) for n in holding.tolist()], dtype=np.int64)
    own = [np.array([numbers[t] for t in terms], dtype=np.int64) for _, terms in asked]
    shared = spark.sparkContext.broadcast((count, total, row_of, [(row_of[at], weight[at]) for at in own]))
    hits = postings.where("size(terms) > 0").mapInArrow(
        _search_grids(shared, k), "query long, doc_id long, score long"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ids = spark.createDataFrame(
        [(i, item_id) for i, (item_id, _) in enumerate(asked)],
        f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}",
    )
    return (
        hits.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .join(F.broadcast(ids), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def search_documents(documents: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each query (item_id, text) best.

    Columns: item_id, rank (from 1), doc_id, score. Each different term of a query adds its
    weight times its value in the document; equal scores are ranked by doc_id. Documents that
    share no term with a query are not listed for it. A null text has no terms, rows without
    doc_id are left out, and rows that repeat an id are documents, or queries, of their own.
    """
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    queries = queries.select("item_id", "text")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // QUERY_BYTES + 1
    found = None
    for turn in range(turns):
        own = queries.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn)
        part = _search(documents, own, k)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, to find leaked test passages."""
    return search_documents(
        read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark")
    )
