"""Token ids in fixed-width bit packing, in document order, on any storage Spark can write.

An id takes the fewest bits that hold the vocabulary, so the id at place i of a block begins at
bit ``i * width``: any stretch can be unpacked on its own, and numpy unpacks 64 ids for every
``width`` words at once. A block holds whole documents with their ids and lengths. The blocks
are rows of Parquet files, which carry the range of document ids of each block, so the reader
of a few documents skips the other blocks.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimcal.llm.pieces import PieceEncoder
from dimcal.llm.storage import new_folder, read_input, shuffle_files_freed, tokenizer_file

#: A block is closed once it holds this many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 17
#: Pieces that a worker remembers the ids of.
REMEMBERED = 350_000
#: Id that ends each document.
END_ID = 2

BLOCKS = pa.schema(
    [
        ("shard", pa.int32()),
        ("offset", pa.int64()),
        ("n_ids", pa.int64()),
        ("first_doc", pa.int64()),
        ("last_doc", pa.int64()),
        ("width", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)
BLOCK_COLUMNS = (
    "shard int, offset long, n_ids long, first_doc long, last_doc long, width int,"
    " doc_ids array<bigint>, lengths array<bigint>, packed binary"
)


def bits_for(vocabulary_size: int) -> int:
    """Fewest bits that tell all ids of a vocabulary apart."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids below ``2 ** width`` (at most 32 bits) without gaps, lowest bits first."""
    lanes = np.zeros((-(-len(ids) // 64), 64), dtype=np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(lanes), width), dtype="<u8")
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack(packed: bytes, width: int, first: int, count: int) -> np.ndarray:
    """The ``count`` ids from place ``first`` on, reading only the words that hold them."""
    group, skipped = divmod(first, 64)
    groups = -(-(skipped + count) // 64)
    words = np.frombuffer(packed, "<u8", groups * width, group * width * 8).reshape(-1, width)
    lanes = np.empty((groups, 64), dtype=np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        lanes[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    lanes &= np.uint64((1 << width) - 1)
    return lanes.reshape(-1)[skipped : skipped + count].astype("<u4")


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _load(path: str) -> tuple[PieceEncoder, int]:
    """Encoder and id width of a tokenizer file, kept for all tasks of a worker.

    The library's BPE model gets one piece at a time, as its own splitting would hand it over.
    Text that looks like a special token is ordinary text.
    """
    tokenizer = Tokenizer.from_file(path)
    model, characters = tokenizer.model, byte_characters()
    space = chr(characters[ord(" ")])

    def encode_piece(piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # only the space has another character
            shown = piece.replace(" ", space)
        else:
            shown = piece.encode().decode("latin-1").translate(characters)
        tokens = model.tokenize(shown)
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    return PieceEncoder(encode_piece, REMEMBERED), bits_for(tokenizer.get_vocab_size())


def _write_blocks(name: str, end_id: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = _load(SparkFiles.get(name))
        end = struct.pack("<I", end_id)
        shard, offset = TaskContext.get().partitionId(), 0
        docs: list[int] = []
        parts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            nonlocal offset, size
            lengths = [len(part) // 4 for part in parts]
            packed = pack(np.frombuffer(b"".join(parts), "<u4"), width)
            values = (shard, offset, size, docs[0], docs[-1], width, docs, lengths, packed)
            out = pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(values, BLOCKS)], schema=BLOCKS
            )
            offset, size = offset + size, 0
            docs.clear(), parts.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                docs.append(doc_id)
                parts.append(encode(text.as_py() or "") + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
        if docs:
            yield block()

    return task


def write_token_blocks(
    documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID
) -> None:
    """Encode every whole text and write its ids as packed blocks to ``path``.

    Blocks follow ascending doc_id. A null text has the end id only; rows without doc_id are
    left out. ``tokenizer`` is a byte-level BPE file of the tokenizers library that splits by
    the pattern in :mod:`dimcal.llm.pieces`.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]
    with shuffle_files_freed(spark):
        (
            documents.where("doc_id IS NOT NULL")
            .select("doc_id", "text")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(_write_blocks(name, end_id), BLOCK_COLUMNS)
            .write.parquet(path)
        )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            cell = lambda name: batch.column(name)[row]
            lengths = np.asarray(cell("lengths").values, dtype=np.int64)
            ends = np.cumsum(lengths)
            ids = unpack(cell("packed").as_py(), cell("width").as_py(), 0, int(lengths.sum()))
            # Each document's ids are a stretch of the block's ids, so nothing is copied one by one.
            bounds = np.concatenate([[0], 4 * ends]).astype(np.int64)
            stretches = pa.Array.from_buffers(
                pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    cell("doc_ids").values,
                    pa.array(ends - lengths + cell("offset").as_py() + cell("base").as_py()),
                    pa.array(lengths),
                    stretches.cast(pa.binary()),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a block folder: doc_id, start (ids before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One row per written shard, each with the number of ids in earlier shards: never more rows
    # than the write had tasks, so they are broadcast and the blocks stay where they are.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return (
        blocks.join(F.broadcast(bases), "shard")
        .select("offset", "base", "width", "doc_ids", "lengths", "packed")
        .mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids binary")
    )


def packed_tokens(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents as packed blocks and digest what is read back."""
    path = new_folder(spark, "token_blocks")
    write_token_blocks(
        read_input(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", folder), path
    )
    return read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
