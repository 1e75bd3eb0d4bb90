"""How far the sources of one language differ in their words, and by which words.

Every source is compared with every other of its language over all common terms. The work is cut
along three axes: a task owns a cell of two blocks of sources and one block of terms. The word
counts of a source are copied to the cells that need them, each cell sums its part of every
pair's divergence, and the parts are added up along the term axis. No task ever holds a whole
vocabulary or all sources, and neither axis has a limit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcal.llm.storage import read_input, stored

#: Terms that fewer documents of a language hold are left out.
MIN_DOCUMENTS = 10
#: Terms listed per source.
TOP_TERMS = 10
#: Shares are counted in billionths, with this much added to every count.
SCALE = 1_000_000_000
SMOOTHING = 2

#: Sources, and terms (on average), along one side of a cell.
SOURCE_BLOCK = 16
TERM_BLOCK = 8192
#: Different terms that a task counts before it passes them on.
COUNTED = 400_000

#: Terms are runs of letters; bytes of longer characters count as letters.
FIND_TERMS = re.compile(rb"[a-z\x80-\xff]+").findall

TERM_COUNTS = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())]
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, added up within the task."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in groups.items():
            size = len(times)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * size, pa.string()),
                    pa.array([source] * size, pa.string()),
                    pa.array(list(times), pa.binary()),
                    pa.array(list(times.values()), pa.int64()),
                    pa.array([docs[term] for term in times], pa.int64()),
                ],
                schema=TERM_COUNTS,
            )
        groups.clear()

    waiting = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            times, docs = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            before = len(times)
            # Lower case of bytes folds A-Z only.
            own = Counter(FIND_TERMS(text.as_py().encode().lower()))
            times.update(own)
            docs.update(own.keys())
            waiting += len(times) - before
            if waiting >= COUNTED:
                yield from counted()
                waiting = 0
    yield from counted()


def share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    wide = lambda c: F.col(c).cast("decimal(28,0)") if isinstance(c, str) else c.cast("decimal(28,0)")
    scaled = (wide(count) + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    parts = wide(total) + wide(terms) * SMOOTHING
    return F.lit(1) + F.floor(scaled / F.greatest(parts, F.lit(1))).cast("long")


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference over sum, rounded down (shares of at most a billion and one)."""
    return (p - q) ** 2 // (p + q)


def common_terms(documents: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts of common terms by source, and the sources with their totals.

    Counts: lang, source, term, n, in_lang (occurrences in the whole language). Sources: lang,
    source, total, terms (common terms of the language), lang_total. A source without any common
    term has the total 0.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    found = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    found = stored(found, "term_counts")
    common = (
        found.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"))
        .where(F.col("docs") >= min_documents)
        .select("lang", "term", "in_lang")
    )
    counts = stored(found.join(common, ["lang", "term"]), "common_term_counts")
    languages = counts.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang"))
    languages = languages.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        texts.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
    )
    return counts, stored(sources, "sources")


CELL = ["lang", "block_a", "block_b", "part"]
CELL_ROWS = (
    "lang string, block_a int, block_b int, part int, place int, source string, term binary,"
    " share long, absent long, terms long"
)


def _compare_cell(cell: pa.Table) -> pa.Table:
    """Divergence of every pair of sources of one cell over the terms of the cell."""
    heads = cell.filter(pc.is_null(cell["term"])).sort_by("place")
    counts = cell.filter(pc.is_valid(cell["term"]))
    places = np.asarray(heads["place"])
    absent = np.asarray(heads["absent"])
    term = np.asarray(counts["term"].combine_chunks().dictionary_encode().indices, dtype=np.int64)
    seen = int(term.max()) + 1 if len(term) else 0
    # Terms that no source of the cell holds all have the same, absent shares: one more column.
    shares = np.repeat(absent[:, None], seen + 1, axis=1)
    shares[np.searchsorted(places, np.asarray(counts["place"])), term] = np.asarray(counts["share"])
    times = np.ones(seen + 1, dtype=np.int64)
    times[-1] = heads["terms"][0].as_py() - seen
    block_a, block_b = cell["block_a"][0].as_py(), cell["block_b"][0].as_py()
    first, second, value = [], [], []
    for a in np.flatnonzero(places // SOURCE_BLOCK == block_a):
        others = np.flatnonzero((places // SOURCE_BLOCK == block_b) & (places > places[a]))
        first += [a] * len(others)
        second += others.tolist()
        value += (divergence(shares[a], shares[others]) @ times).tolist()
    names = heads["source"]
    return pa.table(
        {
            "lang": pa.array([cell["lang"][0].as_py()] * len(value), pa.string()),
            "source": names.take(pa.array(first, pa.int64())),
            "item": names.take(pa.array(second, pa.int64())),
            "value": pa.array(value, pa.int64()),
        }
    )


def source_pairs(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language: lang, source, item (the other), value.

    ``counts`` and ``sources`` are those of :func:`common_terms`. Each pair stands once.
    """
    by_name = Window.partitionBy("lang").orderBy("source")
    blocks = Window.partitionBy("lang")
    placed = stored(
        sources.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("blocks", F.ceil(F.count("*").over(blocks) / SOURCE_BLOCK).cast("int"))
        .withColumn("parts", F.greatest(F.ceil(F.col("terms") / TERM_BLOCK), F.lit(1)).cast("int"))
        .withColumn("absent", share(F.lit(0), "total", "terms")),
        "placed_sources",
    )
    block = F.floor(F.col("place") / SOURCE_BLOCK).cast("int")
    part = F.pmod(F.xxhash64("term"), F.col("parts")).cast("int").alias("part")

    def to_cells(rows: DataFrame) -> DataFrame:
        """Each row once for every block that its own block meets."""
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        return (
            rows.withColumn("own", block)
            .withColumn("other", other)
            .withColumn("block_a", F.least("own", "other"))
            .withColumn("block_b", F.greatest("own", "other"))
        )

    # How many common terms fall into each part of a language; a part can be empty.
    languages = placed.groupBy("lang").agg(F.first("parts").alias("parts"))
    held = (
        counts.select("lang", "term").distinct().join(languages, "lang").select("lang", part)
        .groupBy("lang", "part").agg(F.count("*").alias("part_terms"))
    )
    heads = (
        placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .join(held, ["lang", "part"], "left")
        .select("*", F.lit(None).cast("binary").alias("term"), F.lit(None).cast("long").alias("share"))
        .withColumn("terms", F.coalesce("part_terms", F.lit(0)))
    )
    rows = counts.select("lang", "source", "term", "n").join(placed, ["lang", "source"]).select(
        "*", part, share("n", "total", "terms").alias("share")
    )
    columns = [c.split()[0] for c in CELL_ROWS.split(", ")]
    cells = to_cells(heads).select(columns).unionByName(to_cells(rows).select(columns))
    partial = cells.groupBy(*CELL).applyInArrow(
        _compare_cell, "lang string, source string, item string, value long"
    )
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language: lang, source, item (the term), value."""
    return (
        counts.join(sources, ["lang", "source"])
        .withColumn("p", share("n", "total", "terms"))
        .withColumn("q", share("in_lang", "lang_total", "terms"))
        .where("p > q")
        .select(
            "lang",
            "source",
            F.col("term").cast("string").alias("item"),
            ((F.col("p") - F.col("q")) * (F.col("p") - F.col("q"))).alias("square"),
            (F.col("p") + F.col("q")).alias("sum"),
        )
        .select("lang", "source", "item", F.expr("square div sum").alias("value"))
    )


def source_divergence(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Divergence of each source from the others of its language, and its typical terms.

    Columns: lang, source, part, item, value, rank. In part ``pair`` item is each other source of
    the language; in part ``term`` it is one of the ``top_terms`` terms that set the source apart
    from the language as a whole. Terms are runs of letters with A-Z in lower case that at least
    ``min_documents`` documents of the language hold. Null text, lang and source count as empty;
    a source without any common term takes part with a count of 0 everywhere, and repeated rows
    count as often as they occur.
    """
    counts, sources = common_terms(documents, min_documents)
    pairs = stored(source_pairs(counts, sources), "source_pairs")
    both = pairs.unionByName(
        pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    )
    strongest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            "lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(strongest).alias("rank")
        )

    terms = ranked(typical_terms(counts, sources), "term").where(F.col("rank") <= top_terms)
    return ranked(both, "pair").unionByName(terms)


def documents_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(read_input(spark, tables_dir, "documents"))
