"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams of one to three characters are hashed into a fixed number of buckets. Spark counts them
per language over all labelled documents; the resulting matrix of log-probabilities has one row
per bucket and one column per language, whatever the size of the corpus, and is broadcast. A
text is scored in whole by adding up the rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.llm import arrays
from dimcal.llm.storage import read_input
from dimcal.llm.toxicity import is_held_out

BUCKETS = 1 << 15
LONGEST = 3
UNKNOWN = "und"
#: Characters scored at a time.
BLOCK = 1 << 18


def _characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a text column, A-Z in lower case, and where each row starts."""
    flat, offsets = arrays.flat_bytes(column)
    points = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), dtype="<u4").copy()
    points[(points >= 65) & (points <= 90)] += 32
    begins = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])
    return points, begins[offsets]


def buckets(points: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket of every n-gram that stays within its row, and the place it starts at."""
    hashed = arrays.Sequences(arrays.mixed(points.astype(np.uint64) + np.uint64(1)))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(points))
    for n in range(1, LONGEST + 1):
        inside = np.flatnonzero(left[: max(0, len(points) - n + 1)] >= n)
        yield (hashed.every(n)[inside] >> np.uint64(64 - 15)).astype(np.int64), inside


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language of one task's documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in arrays.small_batches(batches):
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in np.unique(langs.astype(str)):
            own = batch.column("text").filter(pa.array(langs == lang))
            points, bounds = _characters(own)
            total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            for found, _ in _blocks(points, bounds):
                total += np.bincount(found, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])],
            names=["lang", "bucket", "n"],
        )


def _blocks(points: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`buckets` over blocks of a long batch; n-grams across a block's end are kept."""
    for at in range(0, len(points), BLOCK):
        end = min(len(points), at + BLOCK + LONGEST - 1)
        inner = np.unique(np.clip(bounds, at, end)) - at
        for found, places in buckets(points[at:end], inner):
            own = places < BLOCK
            yield found[own], places[own] + at


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each bucket in each language, and the languages' priors."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of each text and its posterior probability."""
        points, bounds = _characters(column)
        total = np.tile(self.log_prior, (len(column), 1))
        for found, places in _blocks(points, bounds):
            if len(places):
                rows = np.searchsorted(bounds, places, "right") - 1
                heads = np.flatnonzero(np.diff(rows, prepend=-1))
                total[rows[heads]] += np.add.reduceat(self.log_probability[found], heads, axis=0)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        letters = np.concatenate([[0], np.cumsum((points >= 97) & (points <= 122))])[bounds]
        for row in np.flatnonzero(np.diff(letters) == 0):
            text = column[row].as_py() or ""
            if not any(map(str.isalpha, text)):
                best[row], share[row] = -1, 0.0
        return [(*self.languages, UNKNOWN)[k] for k in best], share


def train_languages(documents: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count all ``documents`` (text, lang) with a language and a text."""
    usable = documents.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    found = (
        usable.mapInArrow(_count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(found["lang"].unique())
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    counts = np.full((BUCKETS, len(languages)), smoothing)
    column = found["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy()
    np.add.at(counts, (found["bucket"].to_numpy(), column), found["n"].to_numpy())
    totals = counts.sum(axis=0)
    # Priors by amount of text decide only where the text itself says next to nothing.
    return LanguageModel(
        languages, np.log(counts / totals).astype(np.float32), np.log(totals / totals.sum())
    )


def language_column(spark: SparkSession, model: LanguageModel):
    """Column function: struct of lang_pred and score for a text column.

    A null text, or one without any letter, is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def compute(text: pa.Array) -> pa.Array:
        names, shares = [], [np.zeros(0)]
        for part in arrays.portions(text):
            found, share = shared.value.predict(text[part])
            names += found
            shares.append(share)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(shares))],
            names=["lang_pred", "score"],
        )

    return compute


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents not held out."""
    documents = read_input(spark, tables_dir, "documents")
    model = train_languages(documents.where(~is_held_out()))
    found = documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        language_column(spark, model)("text").alias("found"),
    )
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
