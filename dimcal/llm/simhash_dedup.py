"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint of its word shingles. Two documents are linked if
their fingerprints differ in at most ``radius`` bits, and documents connected by links form a
group.

The links are found in ``2 ** (radius + 1) - 1`` tables. Each bit position has a label, a
non-zero vector of ``radius + 1`` bits; table v keeps the positions whose label has an odd
number of bits in common with v. The labels of any ``radius`` positions leave some v that has
nothing in common with all of them, so fingerprints that differ only there are equal in that
table: no pair within the radius is missed.

Small buckets of a table are compared pair by pair. Fingerprints from larger buckets are
linked through their neighbours instead: two fingerprints within two bits of each other have a
common value one bit away from both at most, and a value has only 65 such fingerprints. That
is as exact and grows in proportion to the number of fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.llm.components import connected_components
from dimcal.llm.storage import read_input, stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Buckets with more fingerprints than this are linked through neighbouring values.
PAIRED_BUCKET = 32

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if more than half of the shingle hashes set it."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(shingle_words: int = SHINGLE_WORDS):
    """Column function: the fingerprint of a text column as a long (null texts give zero)."""

    @F.arrow_udf("long")
    def compute(text: pa.Array) -> pa.Array:
        out = [fingerprint(t.as_py() or b"", shingle_words) for t in text.cast(pa.binary())]
        return pa.array(np.array(out, dtype=np.uint64).view(np.int64))

    return compute


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which every pair within ``radius`` bits agrees on at least one."""
    labels = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for bit in range(64) if ((bit % labels + 1) & v).bit_count() % 2)
        for v in range(1, labels + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (node, near) that connect all fingerprints at most ``radius`` bits apart.

    ``fingerprints`` has distinct ``fp`` and a ``node`` number each. Not every pair gets a row
    of its own, but each is connected by true links. The radius is 1 or 2.
    """
    if radius not in (1, 2):
        raise ValueError("the radius must be 1 or 2")
    masks = F.array(*(F.lit(_signed(m)) for m in covering_masks(radius)))
    keyed = fingerprints.select("fp", "node", F.posexplode(masks).alias("table", "mask")).select(
        "fp", "node", "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    sizes = keyed.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes, ["table", "key"]), "simhash_buckets")

    small = shared.where(F.col("size") <= PAIRED_BUCKET)
    a, b = small.alias("a"), small.alias("b")
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= radius
    pairs = a.join(
        b,
        (F.col("a.table") == F.col("b.table"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.node") > F.col("b.node"))
        & near,
    ).select(F.col("a.node").alias("node"), F.col("b.node").alias("near"))

    crowded = shared.where(F.col("size") > PAIRED_BUCKET).select("fp", "node").distinct()
    if radius == 1:
        # Only a fingerprint itself and its one-bit changes: link when one is the other.
        changes = crowded.select(
            "node", F.explode(F.array(*(F.lit(_signed(1 << i)) for i in range(64)))).alias("flip"), "fp"
        ).select("node", F.col("fp").bitwiseXOR(F.col("flip")).alias("fp"))
        through = changes.join(
            crowded.select("fp", F.col("node").alias("near")), "fp"
        ).select("node", "near")
    else:
        flips = F.array(F.lit(0), *(F.lit(_signed(1 << i)) for i in range(64)))
        values = crowded.select("node", "fp", F.explode(flips).alias("flip")).select(
            "node", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")
        )
        through = (
            values.groupBy("value")
            .agg(F.collect_list("node").alias("nodes"))
            .where(F.size("nodes") > 1)
            .select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("near"))
            .where("node > near")
        )
    return pairs.unionByName(through).distinct()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fp (long), component_id and ``keep``.

    ``component_id`` is the smallest doc_id connected to the document by links, or its own.
    Null and empty texts have fingerprint zero and are linked like any other. Rows without
    doc_id are left out.
    """
    marked = stored(
        documents.where("doc_id IS NOT NULL").select(
            "doc_id", simhash(shingle_words)("text").alias("fp"), *keep
        ),
        "simhash",
    )
    # All documents of one fingerprint are one node, named by its smallest doc_id.
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "simhash_nodes")
    groups = connected_components(fingerprint_links(nodes, radius))
    named = nodes.join(groups, "node", "left").select(
        "fp", F.coalesce("root", "node").alias("component_id")
    )
    return marked.join(named, "fp").select("doc_id", "fp", "component_id", *keep)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    documents = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
