"""Stages of the corpus pipeline on rows without a doc_id and rows that share one."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string"


def test_only_the_copy_among_texts_of_one_id_goes(spark):
    # Invented texts.
    copied = " ".join(f"word{i}" for i in range(30))
    clean = " ".join(f"other{i}" for i in range(30))
    docs = spark.createDataFrame([(1, copied, "a"), (2, copied, "a"), (2, clean, "a"), (None, clean, "a")], COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, copied), (2, clean), (None, clean)])


def test_mixing_keeps_rows_without_id_and_counts_repeated_ones_once(spark, sf_small):
    # One source has its own size as target, so every row is taken once.
    rows = [(None, "a b c", "x"), (None, "d e", "x"), (5, "f g", "x"), (5, "f g", "x"), (5, "h", "x")]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert Counter(map(tuple, corpus_pipeline.mix_sources(spark, docs, sf_small).collect())) == Counter(rows)


def test_columns_with_any_name_come_back_as_they_were(spark, sf_small):
    names = ["copies", "row", "_row", "text_key", "_text_key", "document", "size", "taken", "component_id"]
    docs = spark.createDataFrame(
        [(1, "a b", "x", *names), (2, "c d", "x", *names), (3, None, "x", *names)],
        COLUMNS + "".join(f", {name} string" for name in names),
    )
    distinct = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(distinct.collect()) == Counter(docs.collect())
    mixed = corpus_pipeline.mix_sources(spark, docs, sf_small)
    # A text without words has no size to mix.
    assert Counter(mixed.collect()) == Counter(docs.where("text IS NOT NULL").collect())


def test_the_whole_pipeline_gives_ids_that_decode(spark, sf_small):
    tokens = corpus_pipeline.run(spark, sf_small)
    assert tokens.columns == ["doc_id", "source", "n_tokens", "ids", "decodes"]
    rows = tokens.collect()
    assert len(rows) > 50 and all(r.decodes and r.n_tokens * 4 == len(r.ids) for r in rows)
