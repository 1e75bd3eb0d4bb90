"""Prepare a document collection for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``docs`` is what the stage
before kept, and ``sf_dir`` holds the side tables. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcal.llm.byte_bpe import round_trip_column
from dimcal.llm.phrase_dedup import remove_repeated_passages
from dimcal.llm.simhash_dedup import near_duplicate_groups
from dimcal.llm.source_mixing import quality_weights, sample_mixture
from dimcal.llm.storage import read_input, stored, tokenizer_file
from dimcal.llm.toxicity import THRESHOLD, toxicity_score, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones finds toxic."""
    model = train_toxicity(docs, read_input(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(spark, model)(F.col("text")) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    # Different texts can have one doc_id: only the one that is a copy goes.
    marked = docs.select(
        F.struct("*").alias("document"), "doc_id", "text", F.xxhash64("text").alias("text_key")
    )
    groups = near_duplicate_groups(marked.drop("document"), keep=("text_key",))
    copies = groups.where("component_id != doc_id")
    return marked.join(copies, ["doc_id", "text_key"], "left_anti").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; untouched texts stay as they are."""
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("document.text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(
        *(new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, rather poor ones, so that the sources reach their weights.

    A document without words (null, empty or white space) has no size and is left out.
    """
    # Written with a key per row, since a doc_id can be null or stand on several rows.
    rows = stored(
        docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")),
        "mixing_rows",
    )
    weights = quality_weights(read_input(spark, sf_dir, "labels"))
    sized = rows.select("row", "document.doc_id", "document.source", "document.text")
    copies = sample_mixture(sized, quality=weights, keep=("row",)).where("taken > 0").select(
        "row", F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))
    )
    return rows.join(copies, "row").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a check that they decode to the text."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = round_trip_column(spark, vocabulary)("text").alias("tokens")
    return docs.select("doc_id", "source", "text", tokens).select(
        "doc_id",
        "source",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        "tokens.ids",
        (F.col("tokens.decoded") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
