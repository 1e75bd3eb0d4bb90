"""Classifiers on held-out texts, token round trips, mixing budgets and vector search."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimcal.llm import pieces
from dimcal.llm.bit_sliced_search import top_products
from dimcal.llm.byte_bpe import (
    StreamDecoder,
    Transducer,
    decode_column,
    encode_column,
    read_ranks,
    round_trip_column,
)
from dimcal.llm.language_id import language_column, train_languages
from dimcal.llm.neighbour_graph import _first_links, build_graph, compact, greedy_search, nearest_in_table
from dimcal.llm.source_mixing import sample_mixture, source_mixture
from dimcal.llm.storage import new_folder, tokenizer_file
from dimcal.llm.token_store import pack, read_token_blocks, unpack, write_token_blocks
from dimcal.llm.toxicity import fit

#: Fragments that exercise white space, contractions, scripts and long runs.
FRAGMENTS = [" ", "  ", "\n", "\t", "\xa0", "'s", "é", "日本", "the", "ing", "A", "²", "!", "🙂", "\r\n", "a" * 30]


def odd_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)]


def test_transducer_gives_the_librarys_ids():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = read_ranks(lines)
    encode = pieces.PieceEncoder(Transducer(ranks).encode_packed)
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda pair: pair[1])]
    expected = tiktoken.Encoding("own", pat_str=pieces.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in [*odd_texts(400), "ab" * 6000, "日本語" * 3000]:
        packed = encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected.encode_ordinary(text)
        assert StreamDecoder(tokens).decode(np.frombuffer(packed, "<u4")) == text


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_can_be_read_anywhere(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 500, dtype=np.uint64)
    packed = pack(ids, width)
    assert (unpack(packed, width, 0, 500) == ids).all()
    assert (unpack(packed, width, 130, 77) == ids[130:207]).all()


def test_token_blocks_hold_the_librarys_ids(spark):
    texts = [None, "", *odd_texts(60)]
    docs = spark.createDataFrame([(i * 5, t) for i, t in enumerate(texts)], "doc_id long, text string")
    path, file = new_folder(spark, "test_blocks"), tokenizer_file("byte_bpe_50k.json")
    write_token_blocks(docs.repartition(4), file, path)
    found = {r.doc_id: r for r in read_token_blocks(spark, path).collect()}
    library, start = Tokenizer.from_file(os.fspath(file)), 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        row = found[i * 5]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        start += len(ids)


def test_toxicity_on_texts_not_seen():
    rng = random.Random(2)
    # Invented insults stand for toxic words.
    text = lambda bad: " ".join(rng.choices([f"w{i}" for i in range(80)], k=60) + ["zorg", "Blarg!"] * bad)
    labels = np.array([i % 3 == 0 for i in range(600)], dtype=int)
    model = fit(pa.array([text(y) for y in labels]), labels)
    scores = model.score(pa.array([text(1), text(0), "", None]))
    assert scores[0] > 0.7 and (scores[1:] < 0.7).all()


def test_languages_on_texts_not_seen(spark):
    words = {"aa": ["lumo", "kira", "sola"], "bb": ["grusch", "pfolt", "zwern"]}
    rng = random.Random(6)
    text = lambda lang: " ".join(rng.choices(words[lang], k=12))
    docs = spark.createDataFrame([(text(x), x) for x in ["aa", "bb"] * 30] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = train_languages(docs)
    asked = [text("aa"), text("bb"), None, "", "12 !"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text string")
    found = rows.select("i", language_column(spark, model)("text").alias("f")).orderBy("i").collect()
    assert [r.f.lang_pred for r in found] == ["aa", "bb", "und", "und", "und"]


def test_mixture_reaches_targets_without_passing_three_copies(spark):
    rng = random.Random(8)
    sources = ["a"] * 300 + ["b"] * 900 + ["c"] * 600 + [None] * 20
    rows = [(i, "w " * rng.randint(0, 40), s) for i, s in enumerate(sources)] + [(9999, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sample_mixture(docs).toPandas()
    assert len(found) == len(rows)
    assert (found.taken <= 3 * found["size"]).all()
    source = {r[0]: str(r[2]) for r in rows}
    totals = found.groupby(found.doc_id.map(source)).agg(
        {"taken": "sum", "target": "first", "source_size": "first"}
    )
    assert (abs(totals.taken - totals.target) <= 40).all()
    assert totals.target.sum() == pytest.approx(found["size"].sum())
    assert (totals.target <= 3 * totals.source_size + 1e-6).all()
    again = sample_mixture(docs).toPandas().set_index("doc_id").taken.sort_index()
    assert found.set_index("doc_id").taken.sort_index().equals(again)


def test_good_documents_are_taken_more_often(spark, tmp_path):
    # Invented texts and labels: odd documents are good, even ones poor.
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a b c' AS text", "if(id < 1000, 'a', 'b') AS source")
    labels = spark.range(2000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    taken = source_mixture(spark, str(tmp_path)).groupBy((F.col("doc_id") % 2).alias("good")).agg(F.sum("taken"))
    poor, good = (r[1] for r in taken.orderBy("good").collect())
    assert good > 1.2 * poor
    assert good + poor == pytest.approx(6000, abs=6)


def vector_rows() -> list[tuple]:
    values = np.random.default_rng(1).normal(size=(400, 12)).round(2)
    values[7] = values[8]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    return rows + [(900, None), (950, [float("nan")] * 12), (1000, [None] * 12)]


def test_inner_products_are_exact(spark):
    rows = vector_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ints = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:400]}
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_products(table, F.col("vec_id") % 50 == 0).collect())) == expected


def test_small_tables_get_their_true_neighbours(spark):
    rows = vector_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_in_table(table, F.col("vec_id") % 100 == 0).collect()
    values = {i: np.array(v) for i, v in rows[:400]}
    for q in range(0, 400, 100):
        best = sorted((np.linalg.norm(values[q] - v), i) for i, v in values.items() if i != q)[:10]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == [i for _, i in best]


def test_rounds_go_on_until_links_are_near(spark):
    values = np.random.default_rng(5).normal(size=(1500, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, v array<double>")
    found = build_graph(table.select("vec_id", compact("v").alias("code")), links=12, block=16).toPandas()
    gaps = ((values[:, None] - values[None]) ** 2).sum(axis=2)
    np.fill_diagonal(gaps, np.inf)
    true = np.argsort(gaps, axis=1)[:, :12]
    linked = set(zip(found.node, found.near))
    assert np.mean([(i, j) in linked for i, row in enumerate(true.tolist()) for j in row]) > 0.95


def test_first_links_do_not_depend_on_how_rows_are_dealt(spark):
    values = np.random.default_rng(8).normal(size=(300, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, v array<double>")
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, 16)
    try:
        codes = table.repartition(40).select("vec_id", compact("v").alias("code"))
        found = _first_links(codes, links=12, block=512).toPandas()
    finally:
        spark.conf.set(batch_rows, before)
    gaps = ((values[:, None] - values[None]) ** 2).sum(axis=2)
    np.fill_diagonal(gaps, np.inf)
    linked = set(zip(found.node, found.near))
    assert len(linked) == len(found) == 300 * 12
    assert np.mean([(i, j) in linked for i, row in enumerate(np.argsort(gaps)[:, :12].tolist()) for j in row]) > 0.98


def test_a_search_carries_only_its_beam(spark):
    values = np.random.default_rng(6).normal(size=(600, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, v array<double>")
    codes = table.select("vec_id", compact("v").alias("code")).localCheckpoint()
    graph = build_graph(codes, links=12, block=64)
    queries = codes.where("vec_id % 200 = 0").withColumnRenamed("vec_id", "query_id")
    starts = queries.select("query_id", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("node"))
    found = greedy_search(graph, codes, queries, starts.withColumn("node", F.col("node").cast("long")), beam=20).toPandas()
    assert found.groupby("query_id").size().tolist() == [20, 20, 20]
    gaps = ((values[:, None] - values[None]) ** 2).sum(axis=2)
    np.fill_diagonal(gaps, np.inf)
    true = {(q, i) for q in (0, 200, 400) for i in np.argsort(gaps[q])[:5].tolist()}
    assert len(true & set(zip(found.query_id, found.node))) >= 13


def test_copies_do_not_hide_other_vectors(spark):
    values = np.random.default_rng(9).normal(size=(400, 6)).round(2)
    values[100:250] = values[100]
    values[:5] = values[100] + np.arange(1, 6)[:, None] / 50
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest_in_table(table, F.col("vec_id").isin(0, 100, 249, 300)).orderBy("query_id", "rank").collect()
    for q in (0, 100, 249, 300):
        gaps = np.linalg.norm(values - values[q], axis=1)
        best = [i for i in np.lexsort((np.arange(400), gaps)).tolist() if i != q][:10]
        assert [r.vec_id for r in found if r.query_id == q] == best


def test_texts_encoded_and_decoded_in_spark(spark):
    texts = [None, "", *odd_texts(50)]
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    both = rows.select("i", round_trip_column(spark, vocabulary)("text").alias("both"))
    ids = rows.select("i", encode_column(spark, vocabulary)("text").alias("ids"))
    decoded = ids.withColumn("decoded", decode_column(spark, vocabulary)("ids"))
    for one, two in zip(both.orderBy("i").collect(), decoded.orderBy("i").collect()):
        assert (one.both.ids, one.both.decoded) == (two.ids, two.decoded)
        assert two.decoded == (texts[one.i] or "")
