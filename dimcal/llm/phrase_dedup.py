"""Remove word passages that an earlier document already holds, with phrase automata.

1. Find passages that may recur: stretches around an anchor phrase (see
   :mod:`dimcal.llm.recurring`) that stands in more than one document, also when it is grown
   to one side.
2. Deal the distinct ones out to shards by anchor, each with its words and the smallest doc_id
   that holds it, and compile an Aho-Corasick automaton over each portion of a shard's anchors.
3. Search the portion's passages with its automaton; each occurrence tells which windows an
   earlier document holds. A join brings these windows back to all holders.

However many documents hold a passage, it reaches its shard once; Spark can split the join for
a passage with very many holders. The number of shards follows the number of distinct passages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcal.llm import arrays
from dimcal.llm.recurring import (
    kept_mask,
    own_base,
    run_arrays,
    segments,
    text_bases,
    with_base,
    with_runs,
)
from dimcal.llm.storage import read_input, stored

#: Consecutive words that make a window.
WINDOW_WORDS = 13
ANCHOR_WORDS = 4
#: Passages per shard.
SHARD_PASSAGES = 40_000
#: Passages per automaton (about 17 trie nodes each), and whose windows are returned at a time.
LOCATED_ROWS = 4096

#: What tells passages apart: fingerprints of the anchor and of all words, and the length.
PASSAGE = ("anchor", "extent", "windows")
HELD = "anchor long, extent long, windows int, holders array<bigint>, firsts array<bigint>"
WORDED = "anchor long, extent long, windows int, doc_id long, phrase binary"
LOCATED = "anchor long, extent long, windows int, hits array<struct<at:int,windows:int,earliest:bigint>>"
GROWN = "left long, right long"


def _passages(window: int, gram: int):
    """Each distinct stretch of a batch with its holders, smallest doc_id first."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.small_batches(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            bases = batch.column("base").to_numpy(zero_copy_only=False)
            flat, offsets = arrays.flat_bytes(batch.column("text"))
            starts, ends, offsets = arrays.word_spans(flat, offsets)
            symbols = arrays.word_symbols(flat, starts, ends)
            first, windows, anchor, extent, left_windows, left, right = segments(
                lambda a, b: symbols[a:b], len(symbols), offsets, window, gram
            )
            if not len(first):
                continue
            doc = np.searchsorted(offsets, first, "right") - 1
            order = np.lexsort((ids[doc], extent))
            heads = np.flatnonzero(np.diff(extent[order], prepend=~extent[order[:1]]))
            lists = pa.array(np.append(heads, len(order)), pa.int32())
            one = order[heads]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[one].view(np.int64)),
                    pa.array(extent[one].view(np.int64)),
                    pa.array(windows[one], pa.int32()),
                    pa.ListArray.from_arrays(lists, pa.array(ids[doc[order]], pa.int64())),
                    pa.ListArray.from_arrays(lists, pa.array((first - offsets[doc] + bases[doc])[order])),
                    pa.array(left[one].view(np.int64), mask=left_windows[one] == 0),
                    pa.array(right[one].view(np.int64), mask=left_windows[one] == windows[one]),
                ],
                names=["anchor", "extent", "windows", "holders", "firsts", "left", "right"],
            )

    return task


def _with_words(window: int):
    """Give each passage its words, from the document that represents it."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column("text"), batch.column("passages")
            held = lists.flatten()
            firsts = np.asarray(held.field("first"))
            ends = firsts + np.asarray(held.field("windows")) + (window - 1)
            sizes, at, phrases = np.asarray(lists.value_lengths()), 0, []
            for text, size in zip(texts.cast(pa.binary()), sizes):
                words = text.as_py().split()
                phrases += [
                    b" ".join(words[a:b])
                    for a, b in zip(firsts[at : at + size].tolist(), ends[at : at + size].tolist())
                ]
                at += size
            yield pa.RecordBatch.from_arrays(
                [held.field(n) for n in (*PASSAGE, "doc_id")] + [pa.array(phrases, pa.binary())],
                names=[*PASSAGE, "doc_id", "phrase"],
            )

    return task


def _automaton(by_anchor: dict[int, dict[bytes, int]], numbered, window: int):
    """Patterns with the smallest doc_id that holds them.

    A passage whose anchor always stands in the same words is one pattern. Where the words
    around an anchor differ, its windows are the patterns.
    """
    earliest: dict[tuple, int] = {}
    for phrases in by_anchor.values():
        for phrase, doc_id in phrases.items():
            words = numbered(phrase)
            size = len(words) if len(phrases) == 1 else window
            for at in range(len(words) - size + 1):
                part = words[at : at + size]
                earliest[part] = min(doc_id, earliest.get(part, doc_id))
    found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for part, doc_id in earliest.items():
        found.add_word(part, (len(part), doc_id))
    found.make_automaton()
    return found


def _joined(hits: Iterator[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Hits (first window, number of windows, earliest doc_id), adjoining ones of a document as one."""
    out: list[tuple[int, int, int]] = []
    for at, windows, earliest in hits:
        if out and out[-1][2] == earliest and out[-1][0] + out[-1][1] == at:
            at, windows = out[-1][0], out.pop()[1] + windows
        out.append((at, windows, earliest))
    return out


def _whole_anchors(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Rows sorted by anchor in portions of about ``rows``, all rows of an anchor in one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        starts = np.flatnonzero(np.diff(anchors)) + 1
        if held and held[-1].column("anchor")[-1].as_py() != anchors[0]:
            starts = np.append(0, starts)
        done, size = 0, sum(map(len, held))
        for start in starts.tolist():
            if size + start - done >= rows:
                yield pa.Table.from_batches([*held, batch.slice(done, start - done)])
                held, done, size = [], start, 0
        held.append(batch.slice(done))
    if held:
        yield pa.Table.from_batches(held)


def _locate(window: int):
    """Search passages with an automaton; list the windows that documents hold first.

    Passages come sorted by anchor. Equal windows have equal anchors, so an automaton need not
    know more than a portion of whole anchors, and a task holds one portion at a time.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (batch for batch in batches if len(batch))
        for table in _whole_anchors(filled, LOCATED_ROWS):
            yield from _located(table, window)

    return task


def _located(table: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    number = numbers.__getitem__

    @cache
    def numbered(phrase: bytes) -> tuple[int, ...]:
        return tuple(map(number, phrase.split(b" ")))

    anchors, phrases, ids = (table.column(n).to_pylist() for n in ("anchor", "phrase", "doc_id"))
    by_anchor: dict[int, dict[bytes, int]] = {}
    for anchor, phrase, doc_id in zip(anchors, phrases, ids):
        known = by_anchor.setdefault(anchor, {})
        known[phrase] = min(doc_id, known.get(phrase, doc_id))
    automaton = _automaton(by_anchor, numbered, window)
    for part in table.to_batches(max_chunksize=LOCATED_ROWS):
        hits = [
            _joined(
                (end + 1 - size, size - window + 1, earliest)
                for end, (size, earliest) in automaton.iter(numbered(phrase.as_py()))
            )
            for phrase in part.column("phrase")
        ]
        lists = pa.array(np.cumsum([0, *map(len, hits)]), pa.int32())
        at, windows, earliest = zip(*(h for own in hits for h in own)) if any(hits) else ((), (), ())
        found = pa.StructArray.from_arrays(
            [pa.array(at, pa.int32()), pa.array(windows, pa.int32()), pa.array(earliest, pa.int64())],
            names=["at", "windows", "earliest"],
        )
        yield pa.RecordBatch.from_arrays(
            [part.column(n) for n in PASSAGE] + [pa.ListArray.from_arrays(lists, found)],
            names=[*PASSAGE, "hits"],
        )


def _in_several_documents(*key: str) -> Column:
    """Whether the passages that agree in ``key``, none of it null, have different holders."""
    same = Window.partitionBy(*key)
    low, high = F.min(F.col("holders")[0]), F.max(F.element_at("holders", -1))
    return F.col(key[-1]).isNotNull() & (low.over(same) < high.over(same))


def repeated_windows(
    documents: DataFrame, bases: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Windows (doc_id, first word, number of windows) that a smaller doc_id also holds."""
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = with_base(texts, bases, "doc_id", "text")
    shared = stored(
        texts.mapInArrow(_passages(window, min(ANCHOR_WORDS, window)), f"{HELD}, {GROWN}")
        .withColumn("_shared", _in_several_documents("anchor"))
        .where("_shared")
        # Every window holds its anchor grown to one side, which recurs far less by chance.
        .withColumn("_left", _in_several_documents("anchor", "left"))
        .withColumn("_right", _in_several_documents("anchor", "right"))
        .where("_left OR _right")
        .select(*PASSAGE, "holders", "firsts"),
        "phrase_dedup",
    )
    distinct = stored(
        shared.groupBy(*PASSAGE)
        .agg(F.min(F.struct(F.col("holders")[0].alias("doc_id"), F.col("firsts")[0].alias("first"))).alias("head"))
        .select(*PASSAGE, "head.*"),
        "phrases",
    )
    shards = max(1, math.ceil(distinct.count() / SHARD_PASSAGES))
    within = (F.col("first") - F.col("base")).alias("first")
    passages = (
        distinct.withColumn("base", own_base())
        .groupBy("doc_id", "base")
        .agg(F.collect_list(F.struct(*PASSAGE, "doc_id", within)).alias("passages"))
    )
    located = (
        texts.join(passages, ["doc_id", "base"])
        .select("text", "passages")
        .mapInArrow(_with_words(window), WORDED)
        .repartition(shards, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_locate(window), LOCATED)
    )
    # Written, so that the automata are gone before the holders are joined.
    return (
        shared.join(stored(located, "phrases_located"), list(PASSAGE))
        .select(F.explode(F.arrays_zip("holders", "firsts")).alias("held"), "hits")
        .select("held", F.explode("hits").alias("hit"))
        .where("hit.earliest < held.holders")
        .select(
            F.col("held.holders").alias("doc_id"),
            (F.col("held.firsts") + F.col("hit.at")).alias("first"),
            F.col("hit.windows").cast("long").alias("windows"),
        )
    )


def _cut_words(window: int):
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        bounds, first, windows = run_arrays(runs)
        counts, removed, kept = [], [], []
        for i, value in enumerate(text.cast(pa.binary())):
            words = (value.as_py() or b"").split()
            counts.append(len(words))
            if bounds[i] < bounds[i + 1]:
                own = slice(bounds[i], bounds[i + 1])
                mask = kept_mask(len(words), first[own], windows[own], window)
                words = [words[k] for k in np.flatnonzero(mask)]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            names=["n_words", "n_removed", "kept"],
        )

    return cut


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word that lies in a ``window``-word sequence of an earlier document.

    Earlier means a smaller doc_id; overlapping windows count, and windows are judged on the
    input. Returns each input row as the struct ``document`` and the struct ``cut``: n_words,
    n_removed and ``kept``, the remaining words joined by one space. A null text has no words;
    a row without doc_id is left whole and removes nothing elsewhere; rows that repeat a
    doc_id never remove each other, and each is cut by its own text.
    """
    # Stored first, so that the shuffled passages are gone before the texts are shuffled.
    bases = text_bases(documents)
    covered = stored(repeated_windows(documents, bases, window), "repeated_windows")
    runs = with_runs(documents, bases, covered)
    return runs.select("document", _cut_words(window)("document.text", "runs").alias("cut"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once word passages of earlier documents are removed."""
    documents = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "document.doc_id",
        "cut.n_words",
        "cut.n_removed",
        F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256"),
    )
