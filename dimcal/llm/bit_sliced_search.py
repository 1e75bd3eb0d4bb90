"""Exact top-k by inner product on a bit-sliced index.

The index holds blocks of rows. For each attribute it keeps one bitmap per bit of the quantised
value, most of whose precision the top bits carry. A query adds the bitmaps, weighted by its own
values, with carry-save adders: a handful of bitwise operations add 64 rows at once. The result
is again a set of bit slices, of a lower bound of every row's score. Walking them from the most
significant slice downward finds the k-th best bound; only rows whose bound lies within the
quantisation error of it can be among the best, and these are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcal.llm.storage import read_input, stored
from dimcal.llm.vectors import matrix, usable_vectors

SCALE = 256
#: Rows per index block and queries per query block.
INDEX_ROWS = 32_768
QUERY_ROWS = 256
#: Bits kept of each attribute.
SLICES = 7


def _sliced(values: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Bitmaps (attribute, bit, words), the bits dropped, and the least value per attribute."""
    low = values.min(axis=0)
    dropped = max(0, int((values.max(axis=0) - low).max()).bit_length() - SLICES)
    kept = (values - low) >> dropped
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), dtype=np.int64)
    padded[: len(values)] = kept
    bits = np.stack([(padded >> b) & 1 for b in range(SLICES)]).astype(np.uint8)
    packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return packed.view("<u8"), dropped, low


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("vec_id").to_numpy()
        values = matrix(batch.column("vector")).astype(np.int64)
        for at in range(0, len(ids), INDEX_ROWS):
            part = values[at : at + INDEX_ROWS]
            slices, dropped, low = _sliced(part)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[at : at + INDEX_ROWS].tobytes()]),
                    pa.array([part.tobytes()]),
                    pa.array([slices.tobytes()]),
                    pa.array([dropped], pa.int32()),
                    pa.array([low.tobytes()]),
                ],
                names=["ids", "rows", "slices", "dropped", "low"],
            )


def add_slices(addends: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Sum of bitmaps given by their place value (exponent of two), as bit slices."""
    out, place = [], 0
    while addends:
        stack = addends.pop(place, None)
        while stack is not None and len(stack) > 1:
            # Three bitmaps become their sum and a carry for the next place; so do two.
            third = len(stack) // 3 if len(stack) > 2 else 0
            if third:
                a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                half = a ^ b
                total, carry = half ^ c, (a & b) | (half & c)
                stack = np.concatenate([total, stack[3 * third :]])
            else:
                total, carry = stack[:1] ^ stack[1:2], stack[:1] & stack[1:2]
                stack = total
            known = addends.get(place + 1)
            addends[place + 1] = carry if known is None else np.concatenate([known, carry])
        out.append(stack[0] if stack is not None else None)
        place += 1
    width = next((len(s) for s in out if s is not None), 0)
    return [np.zeros(width, np.uint64) if s is None else s for s in out]


def kth_largest(slices: list[np.ndarray], count: int, among: np.ndarray) -> int:
    """The ``count``-th largest number held by bit slices, among the marked rows."""
    value, open_rows, missing = 0, among, count
    for place in range(len(slices) - 1, -1, -1):
        high = open_rows & slices[place]
        found = int(np.bitwise_count(high).sum())
        if found >= missing:
            value |= 1 << place
            open_rows = high
        else:
            missing -= found
            open_rows = open_rows & ~slices[place]
    return value


def at_least(slices: list[np.ndarray], value: int, among: np.ndarray) -> np.ndarray:
    """Bitmap of the marked rows whose number is ``value`` or more."""
    if value <= 0:
        return among
    above, equal = np.zeros_like(among), among
    for place in range(max(len(slices), value.bit_length()) - 1, -1, -1):
        bit = slices[place] if place < len(slices) else np.zeros_like(among)
        if value >> place & 1:
            equal = equal & bit
        else:
            above, equal = above | (equal & bit), equal & ~bit
    return above | equal


def best_rows(
    query: np.ndarray, slices: np.ndarray, dropped: int, among: np.ndarray, count: int
) -> np.ndarray:
    """Places of all rows that may be among the ``count`` best for a query.

    Attributes with a negative weight are used upside down, so every weight is positive.
    """
    sizes = np.abs(query)
    upright = np.where((query < 0)[:, None, None], ~slices, slices)
    addends: dict[int, list] = {}
    for weight_bit in range(int(sizes.max(initial=0)).bit_length()):
        used = upright[(sizes >> weight_bit) & 1 == 1]
        for b in range(SLICES if len(used) else 0):
            addends.setdefault(weight_bit + b, []).append(used[:, b])
    total = add_slices({place: np.concatenate(parts) for place, parts in addends.items()})
    if not total:
        return np.flatnonzero(np.unpackbits(among.view(np.uint8), bitorder="little"))
    # The dropped bits are worth less than one unit of every attribute.
    slack = int(sizes.sum()) if dropped else 0
    bound = kth_largest(total, count, among) - slack
    kept = at_least(total, bound, among)
    return np.flatnonzero(np.unpackbits(kept.view(np.uint8), bitorder="little"))


def _search(neighbours: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                rows = np.frombuffer(row["rows"], np.int64).reshape(len(ids), -1)
                words = -(-len(ids) // 64)
                slices = np.frombuffer(row["slices"], "<u8").reshape(-1, SLICES, words)
                filled = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view("<u8")
                out: tuple[list, list, list] = ([], [], [])
                for asked in row["queries"]:
                    query = np.array(asked["vector"], dtype=np.int64)
                    # One more than asked for, as the query's own row may be in the block.
                    at = best_rows(query, slices, row["dropped"], filled, neighbours + 1)
                    at = at[ids[at] != asked["query_id"]]
                    score = rows[at] @ query
                    best = np.lexsort((ids[at], -score))[:neighbours]
                    out[0].extend([asked["query_id"]] * len(best))
                    out[1].extend(ids[at[best]].tolist())
                    out[2].extend(score[best].tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in out], names=["query_id", "vec_id", "score"]
                )

    return task


def top_products(
    table: DataFrame, is_query: Column, neighbours: int = 5, vector: str = "embedding"
) -> DataFrame:
    """The rows with the highest inner product for every row that ``is_query`` selects.

    Components are turned into ``floor(256 * x)`` first, and scores are exact integers. Returns
    query_id, rank (from 1, ties to the smaller id), vec_id and score. See
    :func:`dimcal.llm.vectors.usable_vectors` for the rows that take no part.
    """
    vectors = stored(
        usable_vectors(table, vector).select(
            "vec_id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("long")).alias("vector")
        ),
        "sliced_vectors",
    )
    blocks = max(1, math.ceil(vectors.count() / INDEX_ROWS))
    index = stored(
        vectors.repartition(blocks, "vec_id").mapInArrow(
            _build, "ids binary, rows binary, slices binary, dropped int, low binary"
        ),
        "bit_slices",
    )
    asked = vectors.where(is_query)
    groups = max(1, math.ceil(asked.count() / QUERY_ROWS))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    queries = asked.groupBy(group.alias("part")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("query_id"), "vector")).alias("queries")
    )
    # Every index block meets every block of queries once.
    met = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(
        queries, "part"
    )
    found = met.drop("part", "low").mapInArrow(
        _search(neighbours), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    return top_products(read_input(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
