"""Toxicity scores from a sparse logistic regression over word n-grams and skip-grams.

Features are 64-bit hashes of single words, neighbouring pairs and pairs with one word between,
each counted once per document. FTRL-proximal learning gives every weight its own rate and sets
most weights to exactly zero, so the model is a short sorted list that every task can hold.

Training uses at most ``max_examples`` labelled documents, chosen by a hash of their id.
Scoring reads every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.llm import arrays
from dimcal.llm.storage import read_input

#: Labelled documents that a model is fitted to at most.
MAX_EXAMPLES = 12_000
EPOCHS = 4
#: Features of fewer training documents are left out.
MIN_DOCUMENTS = 6
THRESHOLD = 0.7

#: Words are runs of letters, digits and bytes of longer characters; case is folded for A-Z.
IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of a text column and the row of each."""
    flat, offsets = arrays.flat_bytes(column)
    flat = FOLDED[flat]
    starts, ends, bounds = arrays.word_spans(flat, offsets, IN_TERM)
    words = arrays.word_symbols(flat, starts, ends)
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))
    found, of = [words], [rows]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = rows[gap:] == rows[:-gap]
        pairs = arrays.mixed(words[:-gap] * np.uint64(salt) + words[gap:])
        found.append(pairs[same])
        of.append(rows[gap:][same])
    return np.concatenate(found), np.concatenate(of)


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights by sorted feature hash, and the bias."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of the positive class for each text."""
        hashes, rows = features(column)
        total = np.full(len(column), self.bias)
        if len(self.keys):
            # A small table of leading bits turns most features away before the search.
            maybe = np.zeros(1 << 20, dtype=bool)
            maybe[self.keys >> np.uint64(44)] = True
            close = np.flatnonzero(maybe[hashes >> np.uint64(44)])
            at = np.searchsorted(self.keys, hashes[close])
            at[at == len(self.keys)] = 0
            hit = self.keys[at] == hashes[close]
            once = np.unique(rows[close[hit]] * len(self.keys) + at[hit])
            np.add.at(total, once // len(self.keys), self.weights[once % len(self.keys)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


class FtrlProximal:
    """Logistic regression with a learning rate and L1 threshold per coordinate."""

    def __init__(self, size: int, alpha: float = 3.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        #: The bias is never shrunk to zero.
        self.bias = self.bias_n = 0.0

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / rate

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        p = 1 / (1 + np.exp(-np.clip(w.sum() + self.bias, -30, 30)))
        g = p - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g
        self.bias_n += g * g
        self.bias -= self.alpha * g / (self.beta + np.sqrt(self.bias_n))


def _features_by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """The different features of each text, in order."""
    for part in arrays.portions(texts, 1 << 20):
        hashes, rows = features(texts[part])
        order = np.argsort(rows, kind="stable")
        for own in np.split(hashes[order], np.searchsorted(rows[order], range(1, part.stop - part.start))):
            yield np.unique(own)


def fit(
    texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, min_documents: int = MIN_DOCUMENTS
) -> SparseModel:
    """Fit a model to the features that at least ``min_documents`` of the texts have."""
    # Most features are rare. A coarse count of leading bits turns them away before any are
    # kept, so the texts are hashed twice and never have all their features in memory.
    seen = np.zeros(1 << 24, dtype=np.int32)
    for own in _features_by_text(texts):
        np.add.at(seen, own >> np.uint64(40), 1)
    keys, counts, found = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
    for own in _features_by_text(texts):
        found.append(own[seen[own >> np.uint64(40)] >= min_documents])
        if len(found) % 500 == 0 or len(found) == len(texts):
            recent = found[-((len(found) - 1) % 500 + 1) :]
            more, times = np.unique(np.concatenate(recent), return_counts=True)
            keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times])).astype(np.int64)
    keys = keys[counts >= min_documents]
    examples = []
    for i, own in enumerate(found):
        at = np.searchsorted(keys, own)
        inside = at < len(keys)
        at, own = at[inside], own[inside]
        examples.append(at[keys[at] == own].astype(np.int32))
        found[i] = None
    model, order = FtrlProximal(len(keys)), np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            model.learn(examples[i], labels[i])
    weights = model.weights()
    used = np.flatnonzero(weights)
    return SparseModel(keys[used], weights[used], model.bias)


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, usable: Column, max_examples: int
) -> DataFrame:
    """At most ``max_examples`` labelled documents, the same ones on every run."""
    chosen = (
        labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    # The chosen ids are few by construction, so every task can hold them.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> SparseModel:
    """Fit the classifier to labelled documents (``labels``: doc_id and a 0/1 column).

    ``usable`` restricts the label rows to learn from. Without any labelled document the model
    has no weights and scores every text alike.
    """
    sample = training_sample(
        documents, labels, label, F.lit(True) if usable is None else usable, max_examples
    )

    def task(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        model = fit(pa.array(rows["text"], pa.string()), rows["label"].to_numpy(np.int64))
        keys = np.append(model.keys, np.uint64(0)).view(np.int64)
        return pd.DataFrame(
            {"key": keys, "weight": np.append(model.weights, model.bias), "bias": [False] * len(model.keys) + [True]}
        )

    found = (
        sample.select("doc_id", "text", F.col("label").cast("int"))
        .groupBy()
        .applyInPandas(task, "key long, weight double, bias boolean")
        .toPandas()
    )
    if not len(found):
        return SparseModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    weights = found[~found["bias"]]
    return SparseModel(
        weights["key"].to_numpy(np.int64).view(np.uint64),
        weights["weight"].to_numpy(np.float64),
        float(found.loc[found["bias"], "weight"].iloc[0]),
    )


def toxicity_score(spark: SparkSession, model: SparseModel):
    """Column function: toxicity of a text column between 0 and 1 (null counts as empty)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def compute(text: pa.Array) -> pa.Array:
        scores = [shared.value.score(text[part]) for part in arrays.portions(text)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return compute


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """A third of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled documents not held out."""
    documents = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_input(spark, tables_dir, "labels")
    model = train_toxicity(documents, labels, ~is_held_out())
    return documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        toxicity_score(spark, model)("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
