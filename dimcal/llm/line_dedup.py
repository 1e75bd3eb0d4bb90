"""Drop lines that many documents repeat, such as menus, notices and signatures.

Two Bloom filters tell which lines can be repeated at all: one holds every line seen, the other
every line seen a second time. Each task fills a pair over its own documents, and pairs are
merged piece by piece: what both have seen was seen twice. With the merged second filter a
further pass picks out the lines that may repeat. Only their digests are shuffled, to count
documents exactly and to find the last one, which keeps the line. A filter that is too small for
its collection lets more lines through to that count; it never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.llm import arrays
from dimcal.llm.storage import read_input, stored

#: A line stays in every document unless at least this many documents hold it.
MIN_DOCUMENTS = 3
#: Shorter lines (in code points, without outer white space) always stay.
MIN_LENGTH = 20

#: Bounds of a filter's size in bits: 128 KB to 64 MB, so that every task can hold a pair.
FILTER_BITS = (1 << 20, 1 << 29)
#: Bytes of text per filter bit.
BYTES_PER_BIT = 16
#: Bytes of a filter that are merged at a time.
PIECE = 1 << 20

#: Parts that the documents of one very common line are dealt to when the line is looked up.
SALTS = 16

IN_LINE = np.ones(256, dtype=bool)
IN_LINE[0x0A] = False


class LineFilter:
    """A Bloom filter of 64-bit line fingerprints with two probes each."""

    def __init__(self, bits: int, data: np.ndarray | None = None):
        self._mask = np.uint64(bits - 1)
        self.data = np.zeros(bits // 8, dtype=np.uint8) if data is None else data

    def _probes(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for shift in (0, 32):
            at = (prints >> np.uint64(shift)) & self._mask
            yield (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, prints: np.ndarray) -> None:
        for byte, bit in self._probes(prints):
            np.bitwise_or.at(self.data, byte, bit)

    def holds(self, prints: np.ndarray) -> np.ndarray:
        """Which fingerprints may have been added; those that were always are."""
        found = np.ones(len(prints), dtype=bool)
        for byte, bit in self._probes(prints):
            found &= (self.data[byte] & bit) != 0
        return found


class Lines:
    """The lines of a text column that are long enough to be dropped, in order.

    ``row`` is the text a line stands in and ``number`` its place there, from 0; ``prints`` are
    fingerprints of the keys: lines without outer white space and with A-Z in lower case.
    """

    def __init__(self, column: pa.Array, min_length: int):
        flat, offsets = arrays.flat_bytes(column)
        self._text = flat.tobytes().lower()  # of bytes: folds A-Z only
        flat = np.frombuffer(self._text, dtype=np.uint8)
        starts, ends, bounds = arrays.word_spans(flat, offsets, IN_LINE)
        visible = np.flatnonzero(arrays.IN_WORD[flat])
        first, last = np.searchsorted(visible, starts), np.searchsorted(visible, ends) - 1
        shown = np.flatnonzero(last >= first)
        self.starts, self.ends = visible[first[shown]], visible[last[shown]] + 1
        points = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])
        long = points[self.ends] - points[self.starts] >= min_length
        self.starts, self.ends, shown = self.starts[long], self.ends[long], shown[long]
        self.row = np.searchsorted(bounds, shown, side="right") - 1
        breaks = np.flatnonzero(~IN_LINE[flat])
        self.number = np.searchsorted(breaks, self.starts) - np.searchsorted(breaks, offsets)[self.row]
        self.prints = arrays.word_symbols(flat, self.starts, self.ends)

    def once_per_text(self) -> np.ndarray:
        """Places of the first copy of each key in each text."""
        order = np.lexsort((self.prints, self.row))
        row, prints = self.row[order], self.prints[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (prints[1:] != prints[:-1])
        return order[new]

    def digest(self, at: int) -> int:
        """A second, independent 64-bit hash of a key, as a signed integer."""
        value = xxhash.xxh3_64_intdigest(self._text[self.starts[at] : self.ends[at]])
        return value - (1 << 64 if value >> 63 else 0)


def _fill_filters(bits: int, min_length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = LineFilter(bits), LineFilter(bits)
        for batch in arrays.small_batches(batches):
            lines = Lines(batch.column("text"), min_length)
            prints, counts = np.unique(lines.prints[lines.once_per_text()], return_counts=True)
            again.add(prints[(counts > 1) | seen.holds(prints)])
            seen.add(prints)
        for at in range(0, bits // 8, PIECE):
            piece = seen.data[at : at + PIECE]
            if piece.any():
                yield _filter_piece(at, piece, again.data[at : at + PIECE])

    return task


def _filter_piece(at: int, seen: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"at": [at], "seen": [seen.tobytes()], "again": [again.tobytes()]})


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the pieces of each place, which arrive one after the other."""
    place = seen = again = None
    for batch in batches:
        for row in range(batch.num_rows):
            at = batch.column("at")[row].as_py()
            own_seen, own_again = (
                np.frombuffer(batch.column(name)[row].as_py(), np.uint8) for name in ("seen", "again")
            )
            if at != place:
                if place is not None:
                    yield _filter_piece(place, seen, again)
                place, seen, again = at, own_seen, own_again
            else:
                again = again | own_again | (seen & own_seen)
                seen = seen | own_seen
    if place is not None:
        yield _filter_piece(place, seen, again)


def repeated_line_filter(documents: DataFrame, min_length: int) -> LineFilter:
    """A filter that holds every long line of at least two rows of ``documents`` (text)."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = 1 << max(1, size // BYTES_PER_BIT).bit_length()
    bits = min(max(bits, FILTER_BITS[0]), FILTER_BITS[1])
    pieces = "at long, seen binary, again binary"
    merged = (
        documents.select("text")
        .mapInArrow(_fill_filters(bits, min_length), pieces)
        .repartition("at")
        .sortWithinPartitions("at")
        .mapInArrow(_merge_filters, pieces)
        .select("at", "again")
    )
    found = LineFilter(bits)
    for row in merged.toLocalIterator():
        found.data[row.at : row.at + len(row.again)] = np.frombuffer(row.again, np.uint8)
    return found


def suspected_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Lines that may stand in several documents: doc_id, and two hashes of the key."""
    filled = repeated_line_filter(documents, min_length)
    shared = documents.sparkSession.sparkContext.broadcast(filled)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.small_batches(batches):
            lines = Lines(batch.column("text"), min_length)
            once = lines.once_per_text()
            once = once[shared.value.holds(lines.prints[once])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(lines.row[once])),
                    pa.array(lines.prints[once].view(np.int64)),
                    pa.array([lines.digest(at) for at in once], pa.int64()),
                ],
                names=["doc_id", "print", "digest"],
            )

    return documents.select("doc_id", "text").mapInArrow(task, "doc_id long, print long, digest long")


def lines_to_drop(documents: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    """For each doc_id that loses lines, the fingerprints of their keys (``drops``)."""
    known = documents.where("doc_id IS NOT NULL")
    suspects = stored(suspected_lines(known, min_length), "suspected_lines")
    repeated = (
        suspects.groupBy("print", "digest")
        .agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("last"))
        .where(F.col("holders") >= min_documents)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    return (
        suspects.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
        .join(repeated, ["print", "digest", "salt"])
        .where("doc_id < last")
        .groupBy("doc_id")
        .agg(F.collect_set("print").alias("drops"))
    )


def _drop_lines(min_length: int):
    @F.arrow_udf("n_lines long, n_dropped long, kept string")
    def drop(text: pa.Array, drops: pa.Array) -> pa.Array:
        counts, dropped, kept = [], [], []
        for part in arrays.portions(text):
            own = text[part]
            lines = Lines(own, min_length)
            bounds = np.searchsorted(lines.row, np.arange(len(own) + 1))
            for row, (value, prints) in enumerate(zip(own.cast(pa.binary()), drops[part])):
                parts = (value.as_py() or b"").split(b"\n")
                counts.append(len(parts))
                if prints.is_valid:
                    mine = slice(bounds[row], bounds[row + 1])
                    gone = np.isin(lines.prints[mine].view(np.int64), np.asarray(prints.values))
                    stays = np.ones(len(parts), dtype=bool)
                    stays[lines.number[mine][gone]] = False
                    parts = [parts[at] for at in np.flatnonzero(stays)]
                dropped.append(counts[-1] - len(parts))
                kept.append(b"\n".join(parts))
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(dropped, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            names=["n_lines", "n_dropped", "kept"],
        )

    return drop


def remove_repeated_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Drop every long line that at least ``min_documents`` documents hold, but for the last one.

    Lines are compared without outer white space and with A-Z in lower case. The document with
    the largest doc_id keeps all its copies. Returns each input row as the struct ``document``
    and the struct ``cut``: n_lines (before), n_dropped and ``kept``, the other lines joined by
    line breaks. A null or empty text is one empty line. A row without doc_id is left whole and
    does not count as a document; rows with the same doc_id count as one document.
    """
    drops = stored(lines_to_drop(documents, min_documents, min_length), "lines_to_drop")
    # The dropped lines grow with the collection, so they are merged in and never broadcast.
    rows = documents.select(F.struct("*").alias("document")).hint("merge")
    found = rows.join(
        drops.withColumnRenamed("doc_id", "_of"), F.col("document.doc_id") == F.col("_of"), "left"
    )
    return found.select("document", _drop_lines(min_length)("document.text", "drops").alias("cut"))


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines that many documents repeat are dropped."""
    documents = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select(
        "document.doc_id",
        "cut.n_lines",
        "cut.n_dropped",
        F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256"),
    )
