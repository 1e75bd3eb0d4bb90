"""Find where a stretch of symbols (bytes or words) recurs in another document.

Every window of ``window`` consecutive symbols has one anchor: its ``gram`` symbols with the
smallest fingerprint, the leftmost on ties. Equal windows have equal anchors wherever they
stand, so two documents can only share a window if they share an anchor. Neighbouring windows
mostly have the same anchor; such a run is one *segment*, about two per window length instead
of one row per position. Spark groups the segments by the fingerprint of their anchor; those
whose anchor stands in one document only drop out, and the rest are compared over their whole
extent.

A window reaches far beyond its anchor on at least one side. So an open segment also carries
the fingerprint of its anchor grown to the left and to the right; where the grown anchor stands
in one document only, those windows cannot recur and drop out too.

A passage that many documents share is settled inside each Arrow batch first, so a key of
any frequency reaches the shuffle once per batch.

Positions count from the ``base`` of a text. It is 0 unless different texts share a doc_id; those
lie on one line of positions, each with TEXT_ROOM of them to itself, so that doc_id and position
always name one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcal.llm import arrays
from dimcal.llm.packing import PACKED, holders, packed, unpacked
from dimcal.llm.storage import stored

#: Symbols that one numpy step works on; its work arrays then fit a core's cache.
BLOCK = 1 << 15
#: Positions that each text has to itself; no string is that long.
TEXT_ROOM = 1 << 31

#: A segment on its way to the others with its anchor.
SEGMENT = np.dtype(
    [
        ("anchor", "<u8"),
        ("extent", "<u8"),
        ("doc_id", "<i8"),
        ("first", "<i8"),
        ("windows", "<i4"),
        ("left_windows", "<i4"),
        ("left", "<u4"),
        ("right", "<u4"),
        ("settled", "?"),
    ]
)
#: A run of window positions on its way to its text.
RUN = np.dtype([("doc_id", "<i8"), ("first", "<i8"), ("windows", "<i4")])
#: Bits of a grown anchor's fingerprint, and those of the anchor beside it.
GROWN_BITS = 24


def text_bases(documents: DataFrame) -> DataFrame:
    """The texts (doc_id, text_key) that do not start at position 0, and their ``base``.

    Empty where every doc_id has one text; copies of a row share their base.
    """
    keys = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_key")
    )
    number = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("text_key")) - 1
    others = keys.withColumn("base", number * F.lit(TEXT_ROOM)).where("base > 0").distinct()
    return stored(others, "text_bases")


def with_base(rows: DataFrame, bases: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``rows`` with the ``base`` of the text in the column ``text``; a null text has none."""
    other = bases.select(
        F.col("doc_id").alias("_of"), F.col("text_key").alias("_key"), F.col("base").alias("_base")
    )
    same = (F.col(doc_id) == F.col("_of")) & (F.xxhash64(text) == F.col("_key"))
    base = F.when(F.col(text).isNotNull(), F.coalesce("_base", F.lit(0)).cast("long"))
    return rows.join(other, same, "left").select(*rows.columns, base.alias("base"))


def own_base() -> Column:
    """The base of the text that the position ``first`` lies in."""
    return F.col("first") - F.col("first") % TEXT_ROOM


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive keys, by doubling."""
    reach = 1
    while reach * 2 <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - (width - reach)], keys[width - reach :])


def _block_segments(
    symbols: np.ndarray, allowed: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Segments of one block; see :func:`segments` for what is returned."""
    hashed = arrays.Sequences(symbols)
    grams = hashed.every(gram)
    low = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    at = (_smallest(keys, window - gram + 1) & low).astype(np.int64)
    at[~allowed] = -1
    edges = np.flatnonzero(np.diff(at, prepend=-2))
    counts = np.diff(edges, append=len(at))
    kept = at[edges] >= 0
    edges, counts = edges[kept], counts[kept]
    at = at[edges]
    reach = (window - gram + 1) // 2
    left_windows = np.clip(at - edges - reach + 1, 0, counts)
    right_end = np.minimum(at + window - reach + 1, len(symbols))
    return (
        edges,
        counts,
        grams[at],
        hashed(edges, edges + counts - 1 + window),
        left_windows,
        hashed(np.maximum(at - reach, 0), at + gram),
        hashed(at, right_end),
    )


def segments(
    symbols_of, size: int, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Segments of a batch of documents laid end to end.

    ``symbols_of(a, b)`` gives the 64-bit symbols from a to b; document i spans
    ``offsets[i]`` to ``offsets[i + 1]``. Windows never cross documents.

    Returns arrays: first window, number of windows, fingerprints of the anchor and of the whole
    extent; then how many of the windows, from the first, hold the anchor grown to the left (the
    others hold it grown to the right), and the fingerprints of both grown anchors.
    """
    bounds = np.zeros(size + 1, dtype=np.int32)
    np.add.at(bounds, np.maximum(offsets[:-1], offsets[1:] - window + 1), 1)
    np.add.at(bounds, offsets[1:], -1)
    allowed = np.cumsum(bounds[:-1]) == 0
    found = []
    for begin in range(0, size - window + 1, BLOCK):
        end = min(begin + BLOCK, size - window + 1)
        ok = allowed[begin:end]
        if ok.any():
            first, *rest = _block_segments(symbols_of(begin, end + window - 1), ok, window, gram)
            found.append((first + begin, *rest))
    if not found:
        no_counts, no_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return no_counts, no_counts, no_prints, no_prints, no_counts, no_prints, no_prints
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _settle_in_batch(ids: np.ndarray, doc: np.ndarray, extent: np.ndarray) -> np.ndarray:
    """Segments whose whole extent also stands in a document of this batch with a smaller id."""
    order = np.lexsort((ids[doc], extent))
    new = np.ones(len(order), dtype=bool)
    new[1:] = extent[order[1:]] != extent[order[:-1]]
    earliest = ids[doc[order]][np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.empty(len(order), dtype=bool)
    out[order] = ids[doc[order]] > earliest
    return out


def _batch_rows(
    ids: np.ndarray, bases: np.ndarray, offsets: np.ndarray, found: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """The segments of a batch as an array of SEGMENT, and the keys that deal them out."""
    first, windows, anchor, extent, left_windows, left, right = found
    doc = np.searchsorted(offsets, first, "right") - 1
    settled = _settle_in_batch(ids, doc, extent)
    # Neighbouring settled segments of a document become one row.
    start = np.ones(len(first), dtype=bool)
    start[1:] = ~(settled[1:] & settled[:-1] & (first[1:] == first[:-1] + windows[:-1]))
    heads = np.flatnonzero(start)
    settled, doc = settled[heads], doc[heads]
    # Anchors are the smallest fingerprints around, so they are mixed again to spread evenly.
    # Settled rows only pass through the grouping: a key of their own spreads them.
    own = np.where(settled, first[heads].astype(np.uint64), np.uint64(0))
    keys = arrays.mixed(anchor[heads] + own)
    rows = np.zeros(len(heads), SEGMENT)
    rows["doc_id"] = ids[doc]
    rows["first"] = first[heads] - offsets[doc] + bases[doc]
    rows["windows"] = np.add.reduceat(windows, heads)
    rows["settled"] = settled
    # What nothing asks for is zero, which costs next to nothing in the shuffle.
    zero, left_windows = np.uint64(0), np.where(settled, 0, left_windows[heads])
    rows["anchor"] = np.where(settled, zero, keys >> np.uint64(GROWN_BITS))
    rows["extent"] = np.where(settled, zero, extent[heads])
    rows["left_windows"] = left_windows
    # Part of a fingerprint is enough beside that of the anchor, and only rules windows out.
    cut = np.uint64(64 - GROWN_BITS)
    rows["left"] = np.where(left_windows == 0, zero, left[heads] >> cut)
    on_right = ~settled & (left_windows < windows[heads])
    rows["right"] = np.where(on_right, right[heads] >> cut, zero)
    return rows, keys


def _segment_task(window: int, gram: int, words: bool, bits: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.small_batches(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            bases = batch.column("base").to_numpy(zero_copy_only=False)
            flat, offsets = arrays.flat_bytes(batch.column("text"))
            if words:
                starts, ends, offsets = arrays.word_spans(flat, offsets)
                symbols = arrays.word_symbols(flat, starts, ends)
                size, symbols_of = len(symbols), lambda a, b: symbols[a:b]
            else:
                values = arrays.byte_symbols()
                size, symbols_of = len(flat), lambda a, b: values[flat[a:b]]
            found = segments(symbols_of, size, offsets, window, gram)
            if len(found[0]):
                yield packed(*_batch_rows(ids, bases, offsets, found), bits)

    return task


def _grown_recurs(rows: np.ndarray, side: str, asks: np.ndarray) -> np.ndarray:
    """Which of the rows that ask have an anchor that, grown to one side, stands in several of
    their documents."""
    keys = (rows["anchor"][asks] << np.uint64(GROWN_BITS)) | rows[side][asks]
    low, high = holders(keys, rows["doc_id"][asks])
    found = np.zeros(len(rows), dtype=bool)
    found[asks] = low < high
    return found


def packed_runs(
    doc_id: np.ndarray, first: np.ndarray, windows: np.ndarray | int, bits: int
) -> pa.RecordBatch:
    """Runs of window positions, dealt out by document for :func:`runs_by_text`."""
    rows = np.empty(len(doc_id), RUN)
    rows["doc_id"], rows["first"], rows["windows"] = doc_id, first, windows
    return packed(rows, arrays.mixed(doc_id.astype(np.uint64)), bits)


def _recurring_in_group(bits: int):
    """Compare the segments of one group of anchors; see :func:`recurring_segments`."""

    def compare(group: pa.Table) -> pa.Table:
        rows = unpacked(group.column("packed"), SEGMENT)
        covered = rows["settled"].copy()
        asks = np.flatnonzero(~covered)
        ids = rows["doc_id"][asks]
        covered[asks] = holders(rows["extent"][asks], ids)[0] < ids
        # The earliest text of a passage stays open only if another open segment may need it.
        left_windows = rows["left_windows"]
        right_windows = rows["windows"] - left_windows
        on_left = _grown_recurs(rows, "left", ~covered & (left_windows > 0))
        on_right = _grown_recurs(rows, "right", ~covered & (right_windows > 0))
        first = rows["first"] + np.where(on_left, 0, left_windows)
        windows = on_left * left_windows + on_right * right_windows
        is_open = on_left | on_right
        whole = packed_runs(*(rows[name][covered] for name in RUN.names), bits)
        part = packed_runs(rows["doc_id"][is_open], first[is_open], windows[is_open], bits)
        return pa.concat_tables(
            pa.Table.from_batches([runs]).append_column("covered", pa.array([flag] * len(runs), pa.bool_()))
            for runs, flag in ((whole, True), (part, False))
        )

    return compare


def recurring_segments(
    documents: DataFrame, window: int, gram: int, bits: int, words: bool = False
) -> DataFrame:
    """Segments of ``documents`` (doc_id, base, text) that may recur in another document.

    Packed runs of windows (see :func:`runs_by_text`), with ``covered``: true if every window of
    the run also starts in a document with a smaller id, false if that is still open. Open
    segments include those that only serve as the earlier text of others. ``bits``: see
    :func:`dimcal.llm.packing.group_bits`.
    """
    return (
        documents.select("doc_id", "base", "text")
        .mapInArrow(_segment_task(window, gram, words, bits), PACKED)
        .groupBy("key_group")
        .applyInArrow(_recurring_in_group(bits), f"{PACKED}, covered boolean")
    )


RUNS = "array<struct<first:bigint,windows:bigint>>"


def _runs_of_texts(group: pa.Table) -> pa.Table:
    rows = unpacked(group.column("packed"), RUN)
    rows = rows.take(np.lexsort((rows["first"], rows["doc_id"])))
    ids, first, windows = (rows[name].astype(np.int64) for name in RUN.names)
    within = first % TEXT_ROOM
    base = first - within
    new_text = np.ones(len(rows), dtype=bool)
    new_text[1:] = (ids[1:] != ids[:-1]) | (base[1:] != base[:-1])
    # Runs that adjoin become one.
    new_run = new_text.copy()
    new_run[1:] |= first[1:] != first[:-1] + windows[:-1]
    heads, texts = np.flatnonzero(new_run), np.flatnonzero(new_text)
    runs = pa.StructArray.from_arrays(
        [pa.array(within[heads]), pa.array(np.add.reduceat(windows, heads))], names=["first", "windows"]
    )
    lists = np.append(np.searchsorted(heads, texts), len(heads)).astype(np.int32)
    return pa.table(
        {"doc_id": ids[texts], "base": base[texts], "runs": pa.ListArray.from_arrays(lists, runs)}
    )


def runs_by_text(runs: DataFrame) -> DataFrame:
    """Packed runs as one row per text: doc_id, base and ``runs``, counted from the text's start."""
    return (
        runs.select("key_group", "packed")
        .groupBy("key_group")
        .applyInArrow(_runs_of_texts, f"doc_id long, base long, runs {RUNS}")
    )


def with_runs(documents: DataFrame, bases: DataFrame, covered: DataFrame) -> DataFrame:
    """Each input row as the struct ``document``, beside the covered ``runs`` of its text.

    ``covered`` has doc_id, first and windows; the runs count positions from the text's start.
    """
    runs = (
        covered.withColumn("base", own_base())
        .groupBy("doc_id", "base")
        .agg(
            F.collect_list(
                F.struct(
                    (F.col("first") - F.col("base")).cast("long").alias("first"),
                    F.col("windows").cast("long").alias("windows"),
                )
            ).alias("runs")
        )
    )
    return beside_runs(documents, bases, runs)


def beside_runs(documents: DataFrame, bases: DataFrame, runs: DataFrame) -> DataFrame:
    """Each input row as the struct ``document``, beside the ``runs`` (doc_id, base, runs) of its text."""
    runs = runs.select(F.col("doc_id").alias("_doc"), F.col("base").alias("_start"), "runs")
    rows = with_base(
        documents.select(F.struct("*").alias("document")), bases, "document.doc_id", "document.text"
    )
    own = (F.col("document.doc_id") == F.col("_doc")) & (F.col("base") == F.col("_start"))
    return rows.join(runs, own, "left").select("document", "runs")


def kept_mask(size: int, first: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
    """Which of ``size`` symbols no covered window touches."""
    depth = np.zeros(size + 1, dtype=np.int32)
    np.add.at(depth, first, 1)
    np.add.at(depth, first + windows - 1 + window, -1)
    return np.cumsum(depth[:-1]) == 0


def run_arrays(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A ``runs`` column as list offsets, firsts and window counts."""
    lengths = np.asarray(pc.list_value_length(runs).fill_null(0))
    flat = runs.flatten()
    return (
        np.concatenate([[0], np.cumsum(lengths)]),
        np.asarray(flat.field(0)),
        np.asarray(flat.field(1)),
    )
