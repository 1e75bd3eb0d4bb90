"""Byte-level BPE as a lazily determinised finite-state transducer, and streaming decoding.

A sequence of tokens is what BPE makes of a text exactly if it makes every two neighbours of
their own joined bytes. So the last token of each prefix follows from a few earlier ones: it is
the only vocabulary entry ending there that fits the last token before it. The transducer's
state holds what that needs: the vocabulary entries begun and not yet ended, each with the last
token before it. States and transitions are made when first met. A token is emitted once every
entry still open agrees on it, which no later byte than the longest entry can delay.

Decoding looks ids up and passes their bytes through an incremental UTF-8 state machine, so a
character split over two tokens, or two blocks of ids, comes out whole.
"""

from __future__ import annotations

import base64
import codecs
import math
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.llm.pieces import PieceEncoder
from dimcal.llm.storage import read_input, tokenizer_file

#: States kept before the transducer is built up afresh.
MAX_STATES = 150_000
#: Positions after which finished tokens of a long piece are written out.
FLUSH_AFTER = 4096
DECODE_BLOCK = 1 << 14


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Vocabulary from lines of a base64 token and its rank."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Transducer:
    """Encode pieces with the merge order given by ``ranks``."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        # Vocabulary as a trie: the children of each node by byte, and the token that ends there.
        self._children: list[dict[int, int]] = [{}]
        self._token: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                below = self._children[node].get(byte)
                if below is None:
                    below = self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._token.append(None)
                node = below
            self._token[node] = rank
        self._fit: dict[tuple[int, int], bool] = {}
        self._made_of: dict[int, tuple[int, ...] | None] = {}
        self._reset()

    def _reset(self) -> None:
        # A state lists (trie node, last token before it, bytes since) of every open entry.
        self._numbers = {((0, -1, 0),): 0}
        self._open = [((0, -1, 0),)]
        self._moves: list[dict[int, tuple[int, int]]] = [{}]

    def _halves(self, token: int) -> tuple[int, ...] | None:
        """The two tokens whose merge completes ``token``; none for a byte, None if never made."""
        if token not in self._made_of:
            data, rank, halves = self._bytes[token], self._ranks.get, ()
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 1:
                ranked = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(b"".join(pair))) is not None]
                if not ranked:
                    halves = None
                    break
                at = min(ranked)[1]
                halves = rank(parts[at]), rank(parts[at + 1])
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._made_of[token] = halves
            for half in halves or ():
                self._halves(half)
        return self._made_of[token]

    def _fits(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side.

        Merges are undone from the last one back. What then meets at the border would have been
        merged, had that merge come before the one just undone.
        """
        if self._halves(token) is None:
            return False
        left, right, undone = before, token, math.inf
        data, rank, made_of = self._bytes, self._ranks.get, self._made_of
        while left >= 0:
            if rank(data[left] + data[right], math.inf) < undone:
                return False
            # Known: both come from the halves of tokens that BPE makes.
            of_left, of_right = made_of[left], made_of[right]
            if of_left and (left > right or not of_right):
                undone, left = left, of_left[1]
            elif of_right:
                # Of equal merges the left one comes first, here that across the border.
                undone, right = right + 1, of_right[0]
            else:
                break
        return True

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and the last token of the text read so far."""
        last, still_open = None, []
        for node, before, length in self._open[state]:
            node = self._children[node].get(byte)
            if node is None:
                continue
            if self._children[node]:
                still_open.append((node, before, length + 1))
            token = self._token[node]
            if last is None and token is not None:
                fits = self._fit.get((before, token))
                if fits is None:
                    fits = self._fit[before, token] = self._fits(before, token)
                if fits:
                    last = token
        key = (*still_open, (0, last, 0))
        number = self._numbers.get(key)
        if number is None:
            number = self._numbers[key] = len(self._open)
            self._open.append(key)
            self._moves.append({})
        self._moves[state][byte] = number, last
        return number, last

    def _chain(self, last: list[int], end: int) -> list[int]:
        """Tokens of the first ``end`` bytes, given the last token of every prefix."""
        out = []
        while end > 0:
            out.append(last[end - 1])
            end -= len(self._bytes[last[end - 1]])
        return out[::-1]

    def stream(self, data: Iterable[int]) -> Iterator[list[int]]:
        """Tokens of a byte stream, in lists, as soon as no later byte can change them."""
        state, last = 0, []
        for byte in data:
            state, token = self._moves[state].get(byte) or self._move(state, byte)
            last.append(token)
            if len(last) >= FLUSH_AFTER and len(last) % FLUSH_AFTER == 0:
                # What the prefixes before every open entry have in common is final.
                ends = [len(last) - length for _, _, length in self._open[state]]
                chains = [self._chain(last, end) for end in ends]
                agreed = 0
                while agreed < min(map(len, chains)) and len({c[agreed] for c in chains}) == 1:
                    agreed += 1
                if agreed:
                    yield chains[0][:agreed]
                    del last[: sum(len(self._bytes[t]) for t in chains[0][:agreed])]
        yield self._chain(last, len(last))
        if len(self._open) > MAX_STATES:
            self._reset()
        if len(self._fit) > 2 * MAX_STATES:
            self._fit.clear()

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself in the vocabulary is one token."""
        whole = self._ranks.get(piece)
        if whole is not None:
            return [whole]
        return [token for part in self.stream(piece) for token in part]

    def encode_packed(self, piece: str) -> bytes:
        ids = self.encode(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)


class StreamDecoder:
    """Turn blocks of ids into text; an unfinished character waits for the next block."""

    def __init__(self, tokens: list[bytes]):
        self._tokens = tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self._utf8.decode(b"".join(map(self._tokens.__getitem__, ids)), final)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a whole id sequence, block by block."""
        blocks = (ids[at : at + DECODE_BLOCK].tolist() for at in range(0, len(ids), DECODE_BLOCK))
        return "".join([self.feed(block) for block in blocks]) + self.feed((), final=True)


def load_ranks(name: str) -> dict[bytes, int]:
    """The vocabulary of a file that Spark has sent to the executors."""
    with open(SparkFiles.get(name), "rb") as lines:
        return read_ranks(lines)


def shipped(spark: SparkSession, path: str) -> str:
    """Send a file to all executors; its name finds it there."""
    spark.sparkContext.addFile(path)
    return path.replace("\\", "/").rsplit("/", 1)[-1]


def _encoder(name: str) -> PieceEncoder:
    """An encoder that remembers what it has met.

    Callers keep it for one task only, so that later work in the same Python process has the
    memory back.
    """
    return PieceEncoder(Transducer(load_ranks(name)).encode_packed)


def _decoder(name: str) -> Callable[[bytes], str]:
    ranks = load_ranks(name)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return lambda packed: StreamDecoder(tokens).decode(np.frombuffer(packed, "<u4"))


def encode_column(spark: SparkSession, vocabulary: str):
    """Column function: packed 32-bit ids of a text column (a null text has none)."""
    name = shipped(spark, vocabulary)

    @F.arrow_udf("binary")
    def compute(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoder(name)
        for text in texts:
            yield pa.array([encode(value.as_py() or "") for value in text], pa.binary())

    return compute


def decode_column(spark: SparkSession, vocabulary: str):
    """Column function: the text of packed 32-bit ids."""
    name = shipped(spark, vocabulary)

    @F.arrow_udf("string")
    def compute(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _decoder(name)
        for ids in packed:
            yield pa.array([decode(value.as_py() or b"") for value in ids], pa.string())

    return compute


def round_trip_column(spark: SparkSession, vocabulary: str):
    """Column function: ids of a text column and the text decoded from them, in one pass."""
    name = shipped(spark, vocabulary)

    @F.arrow_udf("ids binary, decoded string")
    def compute(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = _encoder(name), _decoder(name)
        for text in texts:
            ids = [encode(value.as_py() or "") for value in text]
            decoded = pa.array(map(decode, ids), pa.string())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], names=["ids", "decoded"])

    return compute


def bpe_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken", folder)
    documents = read_input(spark, tables_dir, "documents")
    tokens = documents.select("doc_id", round_trip_column(spark, vocabulary)("text").alias("tokens"))
    return tokens.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
