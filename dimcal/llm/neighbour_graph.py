"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily.

The graph links every vector to the ``links`` nearest ones found so far. It starts from exact
neighbours within small blocks: random ones, which tie the whole table together, and cells of
vectors that share their nearest pivot, which hold a good part of the true neighbours already.
Each round joins every vector's neighbours with each other, since a neighbour of a neighbour is
likely a neighbour, and keeps what is nearer than before. Only pairs with a link that the round
before found are compared, and rounds go on until hardly a link changes.

A query starts at known nodes and keeps expanding the nearest nodes not yet expanded, until its
``beam`` nearest have all been expanded. Only these are carried from step to step, so a search
takes the same room in a table of any size. The nearest finds are then ordered by the exact
distance.

Every node takes part in a round with at most ``links`` neighbours in each direction, so the
work of a round is in proportion to the number of vectors, however often one vector is linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType, IntegerType

from dimcal.llm.storage import read_input, stored
from dimcal.llm.vectors import matrix, usable_vectors

LINKS = 48
#: Rounds end when at most this share of the links is new.
SETTLED = 0.001
BEAM = 120
#: Vectors compared with each other to start the graph, and how many such blocks each is in.
START_BLOCK = 2048
START_BLOCKS = 2
#: Sets of cells that the start adds to the random blocks, and the most pivots of a set.
START_CELLS = 6
PIVOTS = 1024
#: Vectors whose distances to their block are held at a time.
GAP_ROWS = 512
#: Suggestions that a task gathers before it passes on the nearest.
SUGGESTIONS = 1 << 20
#: Finds per query that are ordered by exact distance, beyond those asked for.
REFINED = 20

LINK = "node long, near long, gap float"
LINK_LISTS = "node long, found array<struct<node:bigint,near:bigint,gap:float>>"
LINK_LIST_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "found": pa.list_(pa.struct({"node": pa.int64(), "near": pa.int64(), "gap": pa.float32()})),
    }
)


@F.arrow_udf(BinaryType())
def compact(vector: pa.Array) -> pa.Array:
    """Vectors in half precision, each with its own scale."""
    values = matrix(vector)
    scale = np.maximum(np.abs(values).max(axis=1, initial=0), 1e-300)
    halves = (values / scale[:, None]).astype("<f2")
    return pa.array(
        [s.tobytes() + h.tobytes() for s, h in zip(scale.astype("<f8"), halves)], pa.binary()
    )


def expand(codes: pa.Array) -> np.ndarray:
    """Vectors of a column made by :func:`compact`."""
    size = len(codes[0].as_py()) if len(codes) else 10
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, size)
    scale = raw[:, :8].copy().view("<f8")
    return (raw[:, 8:].copy().view("<f2") * scale).astype(np.float32)


def _squared_gaps(vectors: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
    """Squared distances of some of the vectors to all; infinite to themselves."""
    norms = (vectors**2).sum(axis=1)
    gaps = np.maximum(norms[rows, None] + norms[None, :] - 2 * (vectors[rows] @ vectors.T), 0)
    own = np.arange(len(vectors))[rows]
    gaps[np.arange(len(own)), own] = np.inf
    return gaps


def _nearest(gaps: np.ndarray, count: int) -> np.ndarray:
    count = min(count, gaps.shape[1] - 1)
    return np.argpartition(gaps, count - 1, axis=1)[:, :count]


def _links(node, near, gap) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(node), pa.array(near), pa.array(np.asarray(gap, np.float32))],
        names=["node", "near", "gap"],
    )


def _link_block(links: int):
    """Exact neighbours of each vector within its block."""

    def nearest(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        own, vectors = block.column("vec_id").to_numpy(), expand(block.column("code").combine_chunks())
        lists = []
        for at in range(0, len(own) if len(own) > 1 else 0, GAP_ROWS):
            gaps = _squared_gaps(vectors, slice(at, at + GAP_ROWS))
            near = _nearest(gaps, links)
            starts = pa.array(np.arange(len(near) + 1) * near.shape[1], pa.int32())
            found = _links(
                np.repeat(own[at : at + GAP_ROWS], near.shape[1]),
                own[near].ravel(),
                np.take_along_axis(gaps, near, axis=1).ravel(),
            ).to_struct_array()
            lists.append(
                pa.RecordBatch.from_arrays(
                    [pa.array(own[at : at + GAP_ROWS]), pa.ListArray.from_arrays(starts, found)],
                    names=["node", "found"],
                )
            )
        return pa.Table.from_batches(lists, schema=LINK_LIST_SCHEMA)

    return nearest


def _merge_links(links: int):
    """The ``links`` nearest finds of each node, from lists of lists."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), GAP_ROWS):
                found = batch.column("lists")[at : at + GAP_ROWS].flatten().flatten()
                node, near, gap = (np.asarray(found.field(n)) for n in ("node", "near", "gap"))
                order = np.lexsort((gap, near, node))
                node, near, gap = node[order], near[order], gap[order]
                new = np.ones(len(node), dtype=bool)
                new[1:] = (node[1:] != node[:-1]) | (near[1:] != near[:-1])
                yield _best_links([(node[new], near[new], gap[new])], links)

    return task


def _nearest_pivots(sets: list[np.ndarray]):
    """For each set of pivots, the number of the one nearest to a vector."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def cells(codes: pa.Array) -> pa.Array:
        vectors = expand(codes)
        near = [(vectors @ p.T - (p**2).sum(axis=1) / 2).argmax(axis=1) for p in sets]
        starts = pa.array(np.arange(len(codes) + 1) * len(sets), pa.int32())
        return pa.ListArray.from_arrays(starts, pa.array(np.stack(near, axis=1).ravel(), pa.int32()))

    return cells


def _start_blocks(codes: DataFrame, block: int) -> DataFrame:
    """Every vector once per block that it starts in: (turn, cell, part, vec_id, code).

    The first turns deal all vectors at random, the others by nearest pivot. A cell with many
    vectors is dealt at random to several parts, so that no block is much larger than planned.
    """
    count = codes.count()
    pivots = min(PIVOTS, count // block)
    cells = F.array_repeat(F.lit(0), START_BLOCKS)
    if pivots > 1:
        drawn = codes.orderBy(F.xxhash64(F.lit("pivot"), "vec_id")).limit(START_CELLS * pivots)
        centres = expand(pa.array([r.code for r in drawn.select("code").collect()], pa.binary()))
        sets = [centres[turn::START_CELLS] for turn in range(min(START_CELLS, len(centres)))]
        cells = F.concat(cells, _nearest_pivots(sets)("code"))
    dealt = stored(codes.withColumn("cells", cells), "cells").select(
        "vec_id", "code", F.posexplode("cells").alias("turn", "cell")
    )
    size = F.when(F.col("turn") < START_BLOCKS, block).otherwise(2 * block)
    parts = dealt.groupBy("turn", "cell").agg(F.ceil(F.count("*") / F.first(size)).alias("parts"))
    return dealt.join(F.broadcast(parts), ["turn", "cell"]).select(
        "turn", "cell", F.expr("pmod(xxhash64(vec_id, turn), parts)").alias("part"), "vec_id", "code"
    )


def _first_links(codes: DataFrame, links: int, block: int) -> DataFrame:
    """Exact neighbours within random blocks and within cells around random pivots."""
    return (
        _start_blocks(codes, block)
        .groupBy("turn", "cell", "part")
        .applyInArrow(_link_block(links), LINK_LISTS)
        .groupBy("node")
        .agg(F.collect_list("found").alias("lists"))
        .select("lists")
        .mapInArrow(_merge_links(links), LINK)
    )


def _best_links(found: list[tuple], count: int) -> pa.RecordBatch:
    """The ``count`` nearest suggestions of each node."""
    node, near, gap = map(np.concatenate, zip(*found))
    order = np.lexsort((near, gap, node))
    node, near, gap = node[order], near[order], gap[order]
    # Gaps of one pair can differ in the last bits; the graph keeps the smallest in the end.
    new = np.ones(len(node), dtype=bool)
    new[1:] = (node[1:] != node[:-1]) | (near[1:] != near[:-1])
    node, near, gap = node[new], near[new], gap[new]
    heads = np.flatnonzero(np.diff(node, prepend=~node[:1]))
    place = np.arange(len(node)) - np.repeat(heads, np.diff(heads, append=len(node)))
    kept = place < count
    return _links(node[kept], near[kept], gap[kept])


def _join_neighbours(links: int):
    """Suggest to the neighbours of each node its other neighbours, where nearer than their own."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            members = lists.flatten()
            ids, worst = np.asarray(members.field("member")), np.asarray(members.field("worst"))
            fresh = members.field("fresh").to_numpy(zero_copy_only=False)
            vectors = expand(members.field("code"))
            # Room for pairs that still stand there twice, with gaps that differ in the last bits.
            room, found, size = 2 * links, [], 0
            for a, b in zip(bounds[:-1], bounds[1:]):
                gaps, own = _squared_gaps(vectors[a:b]), ids[a:b]
                compared = fresh[a:b, None] | fresh[None, a:b]
                row, other = np.nonzero((gaps < worst[a:b, None]) & compared)
                found.append((own[row], own[other], gaps[row, other]))
                size += len(row)
                if size > SUGGESTIONS:
                    yield _best_links(found, room)
                    found, size = [], 0
            if size:
                yield _best_links(found, room)

    return task


def _closest(links: DataFrame, of: str, other: str, count: int) -> DataFrame:
    ranked = Window.partitionBy(of).orderBy("gap", other)
    return links.withColumn("_place", F.row_number().over(ranked)).where(
        F.col("_place") <= count
    ).drop("_place")


def build_graph(codes: DataFrame, links: int = LINKS, block: int = START_BLOCK) -> DataFrame:
    """Neighbour graph (node, near, squared gap) of ``codes`` (vec_id, code)."""
    first = _first_links(codes, links, block)
    graph = stored(first.withColumn("fresh", F.lit(True)), "graph")
    while True:
        back = _closest(graph, "near", "node", links).select(
            F.col("near").alias("node"), F.col("node").alias("member"), "fresh"
        )
        members = (
            graph.select("node", F.col("near").alias("member"), "fresh")
            .unionByName(back)
            .repartition("node")
            .groupBy("node", "member")
            .agg(F.max("fresh").alias("fresh"))
            # Nodes without a new link have nothing to compare and need no vectors.
            .groupBy("node")
            .agg(F.collect_list(F.struct("member", "fresh")).alias("members"), F.max("fresh").alias("fresh"))
            .where("fresh")
            .select("node", F.inline("members"))
        )
        worst = graph.groupBy(F.col("node").alias("member")).agg(
            F.when(F.count("*") < links, float("inf")).otherwise(F.max("gap")).cast("float").alias("worst")
        )
        # A node that nothing links to yet, or that links to nothing, accepts any neighbour.
        known = codes.withColumnRenamed("vec_id", "member").join(worst, "member", "left").withColumn(
            "worst", F.coalesce("worst", F.lit(float("inf")).cast("float"))
        )
        suggested = (
            members.join(known, "member")
            .groupBy("node")
            .agg(F.collect_list(F.struct("member", "worst", "fresh", "code")).alias("members"))
            .select("members")
            .mapInArrow(_join_neighbours(links), LINK)
        )
        both = (
            graph.withColumn("fresh", F.lit(False))
            .unionByName(suggested.withColumn("fresh", F.lit(True)))
            .groupBy("node", "near")
            .agg(F.min("gap").alias("gap"), F.min("fresh").alias("fresh"))
        )
        graph = stored(_closest(both, "node", "near", links), "graph")
        total, new = graph.agg(F.count("*"), F.count_if("fresh")).first()
        if new <= SETTLED * total:
            return graph.drop("fresh")


@F.arrow_udf(FloatType())
def code_gap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Squared distance of two compact vectors."""
    return pa.array(((expand(left) - expand(right)) ** 2).sum(axis=1), pa.float32())


def greedy_search(
    graph: DataFrame, codes: DataFrame, queries: DataFrame, starts: DataFrame, beam: int = BEAM
) -> DataFrame:
    """The ``beam`` nearest nodes found for each query: (query_id, node, gap).

    ``queries`` has query_id and code, ``starts`` query_id and the nodes to begin at.
    """
    nodes = codes.select(F.col("vec_id").alias("node"), "code")
    asked = queries.select("query_id", F.col("code").alias("query_code"))

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.join(asked, "query_id").join(nodes, "node").select(
            "query_id", "node", code_gap("query_code", "code").alias("gap")
        )

    ranked = Window.partitionBy("query_id").orderBy("gap", "node")

    def nearest(finds: DataFrame) -> DataFrame:
        # What is beyond the beam stays beyond it, so it need not be remembered.
        placed = finds.withColumn("_place", F.row_number().over(ranked))
        return stored(placed.where(F.col("_place") <= beam).drop("_place"), "search")

    found = nearest(measured(starts).withColumn("done", F.lit(False)))
    while not (frontier := found.where("NOT done").select("query_id", "node")).isEmpty():
        reached = (
            frontier.join(graph.select("node", "near"), "node")
            .select("query_id", F.col("near").alias("node"))
            .where("node != query_id")
            .distinct()
            .join(found.select("query_id", "node"), ["query_id", "node"], "left_anti")
        )
        found = nearest(
            found.withColumn("done", F.lit(True)).unionByName(
                measured(reached).withColumn("done", F.lit(False))
            )
        )
    return found.drop("done")


def nearest_in_table(
    table: DataFrame, is_query, neighbours: int = 10, vector: str = "embedding"
) -> DataFrame:
    """The nearest rows of the same table for every row that ``is_query`` selects.

    Returns query_id, rank (from 1, ties to the smaller id), vec_id and the Euclidean distance
    ``score``. See :func:`dimcal.llm.vectors.usable_vectors` for the rows that take no part;
    zero vectors are among them.
    """
    usable = stored(usable_vectors(table, vector, allow_zero=False), "vectors")
    # Copies are one node, named by its smallest vec_id; more than these can not be asked for.
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    copies = stored(
        usable.withColumn("_place", F.row_number().over(by_id))
        .withColumn("node", F.min("vec_id").over(by_id))
        .where(F.col("_place") <= neighbours + 1),
        "vector_copies",
    )
    plain = copies.where("_place = 1").select("node", "vector")
    codes = stored(plain.select(F.col("node").alias("vec_id"), compact("vector").alias("code")), "codes")
    asked = stored(
        usable.where(is_query).withColumnRenamed("vec_id", "query_id").join(plain, "vector")
        .select("query_id", F.col("node").alias("asked_node")),
        "queries",
    )
    graph = build_graph(codes)
    queries = codes.join(
        asked.select(F.col("asked_node").alias("vec_id")).distinct(), "vec_id"
    ).withColumnRenamed("vec_id", "query_id")
    starts = graph.join(queries.select("query_id"), F.col("node") == F.col("query_id")).select(
        "query_id", F.col("near").alias("node")
    )
    found = _closest(
        greedy_search(graph, codes, queries, starts), "query_id", "node", neighbours + REFINED
    ).select("query_id", "node").unionByName(queries.select("query_id", F.col("query_id").alias("node")))
    exact = (
        found.join(plain, "node")
        .join(plain.select(F.col("node").alias("query_id"), F.col("vector").alias("asked")), "query_id")
        .withColumn("_squares", F.zip_with("vector", "asked", lambda a, b: (a - b) * (a - b)))
        .withColumn("score", F.sqrt(F.aggregate("_squares", F.lit(0.0), lambda s, x: s + x)))
        .select(F.col("query_id").alias("asked_node"), "node", "score")
    )
    # One list per distinct query vector, with one place to spare for the query itself.
    nearest = (
        exact.join(copies.select("node", "vec_id"), "node")
        .groupBy("asked_node")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, neighbours + 1).alias("near"))
    )
    others = F.filter("near", lambda x: x["vec_id"] != F.col("query_id"))
    return (
        asked.join(nearest, "asked_node")
        .select("query_id", F.posexplode(F.slice(others, 1, neighbours)).alias("place", "found"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten near neighbours of every hundredth embedding."""
    return nearest_in_table(read_input(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
