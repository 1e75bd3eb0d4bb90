"""Remove byte strings that an earlier document already holds, by ranking text positions.

This is distributed prefix doubling over a sample of the suffixes. Spark groups pairs of
(rank, position), where the rank stands for the first bytes of the suffix; positions whose
rank is unique cannot start a repeat and leave, the others are ranked again over more bytes:

1. the first 14 bytes at sampled positions (see :mod:`dimcal.llm.recurring`: every string of
   the threshold length contains one sampled position, at the same place in all its copies);
2. twice as many bytes around each surviving position, and the whole stretch of text there;
3. the threshold length at every position that is still open, which are those near the ends
   of a repeated passage.

A rank is a 64-bit fingerprint of the bytes rather than an order number, so a round needs no
global renumbering. Pairs travel packed, many in one value (see :mod:`dimcal.llm.packing`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.llm import arrays
from dimcal.llm.packing import PACKED, group_bits, holders, packed, unpacked
from dimcal.llm.recurring import (
    beside_runs,
    kept_mask,
    packed_runs,
    recurring_segments,
    run_arrays,
    runs_by_text,
    text_bases,
    with_base,
)
from dimcal.llm.storage import read_input, stored

#: Shortest byte string that counts as a repeat.
REPEAT_BYTES = 50
FIRST_RANK_BYTES = 14
#: A position on its way to the others with its rank.
POSITION = np.dtype([("rank", "<u8"), ("doc_id", "<i8"), ("first", "<i8")])


def _rank_positions(length: int, bits: int):
    """Rank every open position of the documents over ``length`` bytes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = arrays.byte_symbols()
        for batch in arrays.small_batches(batches):
            flat, offsets = arrays.flat_bytes(batch.column("text"))
            bounds, first, windows = run_arrays(batch.column("runs"))
            doc = np.repeat(np.arange(len(batch)), np.diff(bounds))
            # Only the stretches with open positions are read, laid end to end.
            sizes = windows + (length - 1)
            begins = np.cumsum(sizes) - sizes
            stretches = flat[_counted_from(offsets[doc] + first, sizes)]
            ranks = arrays.Sequences(values[stretches]).every(length)
            rows = np.empty(int(windows.sum()), POSITION)
            rows["rank"] = ranks[_counted_from(begins, windows)]
            rows["doc_id"] = np.repeat(batch.column("doc_id").to_numpy()[doc], windows)
            rows["first"] = _counted_from(batch.column("base").to_numpy()[doc] + first, windows)
            yield packed(rows, rows["rank"], bits)

    return task


def _counted_from(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]``, for each i in turn."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _later_positions(bits: int):
    """Positions whose rank also stands in a document with a smaller id."""

    def compare(group: pa.Table) -> pa.Table:
        rows = unpacked(group.column("packed"), POSITION)
        later = holders(rows["rank"], rows["doc_id"])[0] < rows["doc_id"]
        runs = packed_runs(rows["doc_id"][later], rows["first"][later], 1, bits)
        return pa.Table.from_batches([runs])

    return compare


def repeated_positions(
    documents: DataFrame, bases: DataFrame, length: int = REPEAT_BYTES
) -> DataFrame:
    """Runs of positions whose ``length``-byte string also starts in a smaller doc_id.

    One row per text that has any: doc_id, base and ``runs`` (first byte position, and how many
    positions follow on).
    """
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    bits = group_bits(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    texts = with_base(texts, bases, "doc_id", "text")
    found = stored(recurring_segments(texts, length, FIRST_RANK_BYTES, bits), "suffix_dedup")
    ranked = (
        texts.join(runs_by_text(found.where("NOT covered")), ["doc_id", "base"])
        .select("doc_id", "base", "text", "runs")
        .mapInArrow(_rank_positions(length, bits), PACKED)
    )
    # Written, so that its shuffles are gone before the texts are dealt out again.
    settled = stored(
        ranked.groupBy("key_group").applyInArrow(_later_positions(bits), PACKED), "suffix_dedup"
    )
    return runs_by_text(found.where("covered").select("key_group", "packed").unionByName(settled))


def _cut_bytes(length: int):
    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        flat, offsets = arrays.flat_bytes(text)
        bounds, first, windows = run_arrays(runs)
        removed, spans, kept = [], [], []
        for i in range(len(text)):
            own, part = slice(bounds[i], bounds[i + 1]), flat[offsets[i] : offsets[i + 1]]
            if bounds[i] == bounds[i + 1]:
                removed.append(0), spans.append(0), kept.append(part.tobytes())
                continue
            mask = kept_mask(len(part), first[own], windows[own], length)
            removed.append(len(part) - int(mask.sum()))
            spans.append(int(np.count_nonzero(np.diff(mask.astype(np.int8), prepend=1) == -1)))
            kept.append(part[mask].tobytes())
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(offsets)),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array(kept, pa.binary()),
            ],
            names=["n_bytes", "n_removed", "n_spans", "kept"],
        )

    return cut


def remove_repeated_bytes(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string of an earlier document.

    Earlier means a smaller doc_id; overlapping strings count, and strings are judged on the
    input. Returns each input row as the struct ``document`` and the struct ``cut``: n_bytes,
    n_removed, n_spans (maximal removed runs) and the ``kept`` bytes. A null text counts as
    empty; a row without doc_id is left whole and removes nothing elsewhere; rows that repeat
    a doc_id never remove each other, and each is cut by its own text. The kept bytes may split a character at a cut.
    """
    bases = text_bases(documents)
    runs = beside_runs(documents, bases, repeated_positions(documents, bases, length))
    return runs.select("document", _cut_bytes(length)("document.text", "runs").alias("cut"))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once byte strings of earlier documents are removed."""
    documents = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(documents).select(
        "document.doc_id",
        "cut.n_bytes",
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
