"""Mix the sources of a corpus to target weights by weighted sampling without replacement.

Each source gets a share of the total budget by its weight, at most ``max_epochs`` times its
own size; what a source cannot take is shared among the others by weight. A source first
gives all its documents once for every complete epoch of its target. The rest comes from
Efraimidis-Spirakis sampling: every document draws an exponential key divided by its quality
weight, and documents are taken in key order up to the remaining budget.

Only the documents near the cut have to be sorted. Keys are first counted in fine bands per
source; the bands below the cut are taken whole, and one band per source is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcal.llm.storage import read_input, stored

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Sampling weights of documents labelled good and poor; unlabelled ones weigh 1.
GOOD_WEIGHT, POOR_WEIGHT = 2.0, 0.5
#: Bands of keys counted per source before sorting one of them.
KEY_BANDS = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Word budget of every source: adds ``target`` to (source, source_size).

    The budgets add up to all sizes together. A source at its limit of ``max_epochs`` times
    its size frees its excess for the others; ordering sources by limit over weight finds
    those at their limit in one pass instead of sharing again and again.
    """
    listed = F.array(*(F.lit(float(w)) for w in weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * max_epochs
    first_full = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = first_full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = first_full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = first_full.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.get(listed, place))
        # Words per unit of weight if this source and all after it stay below their limits.
        .withColumn(
            "_level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / F.sum("weight").over(rest),
        )
        .withColumn("_fits", limit / F.col("weight") >= F.col("_level"))
        .withColumn(
            "_level", F.first(F.when(F.col("_fits"), F.col("_level")), True).over(everything)
        )
        .withColumn(
            "target",
            F.least(limit.cast("double"), F.coalesce(F.col("_level") * F.col("weight"), limit)),
        )
        .select("source", "source_size", "target")
    )


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weight (doc_id, weight) of every document with a ``quality`` label of 0 or 1.

    Contradicting labels of a document are averaged.
    """
    weight = F.when(F.col("quality") > 0, GOOD_WEIGHT).otherwise(POOR_WEIGHT)
    return labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.avg(weight).alias("weight")
    )


def sample_mixture(
    documents: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    quality: DataFrame | None = None,
    seed: int = 17,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns doc_id, size, source_size, target, taken and the columns ``keep``. ``quality``
    has a positive ``weight`` per doc_id, 1 where it has none: documents of higher weight are
    likelier to be in the fractional part. Keys depend on
    doc_id (on the text where that is null) and seed alone, so reruns agree. A null source is a source of its own; null and
    empty texts have size 0 and take 0; the last document may pass the budget by less than its
    own size if that comes closer to the target.
    """
    # Uniform in (0, 1), from the upper 53 bits of a hash.
    draw = (F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(draw)).alias("key"), *keep
    )
    if quality is not None:
        weighted = sized.join(quality.select("doc_id", "weight"), "doc_id", "left")
        sized = weighted.withColumn("key", F.col("key") / F.coalesce("weight", F.lit(1.0))).drop("weight")
    keyed = stored(sized, "mixing").withColumn("band", F.floor((1 - F.exp(-F.col("key"))) * KEY_BANDS))

    bands = stored(
        keyed.groupBy("source", "band").agg(F.sum("size").alias("band_size")), "mixing_bands"
    )
    sizes = bands.groupBy("source").agg(F.sum("band_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0)
        .alias("epochs"),
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = stored(targets, "mixing_targets")

    in_order = Window.partitionBy("source").orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cuts = (
        bands.withColumn("before", F.coalesce(F.sum("band_size").over(in_order), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("band_size") > F.col("rest")))
        .select("_source", F.col("band").alias("cut_band"), "before")
    )
    plan = targets.alias("t").join(
        cuts.alias("c"), F.col("t._source").eqNullSafe(F.col("c._source")), "left"
    ).select("t.*", "cut_band", "before")

    joined = keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    at_cut = F.col("band") == F.col("cut_band")
    within = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sorted_band = joined.where(at_cut).withColumn(
        "_start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    )
    # A document is in if at least half of it fits the budget that is left.
    fraction = (F.col("_start") + F.col("size") / 2 <= F.col("rest")).cast("long")
    whole_band = F.coalesce(F.col("band") < F.col("cut_band"), F.lit(False)).cast("long")
    result = lambda extra: [
        "doc_id", "size", "source_size", "target", ((F.col("epochs") + extra) * F.col("size")).alias("taken"),
        *keep,
    ]
    return joined.where(~F.coalesce(at_cut, F.lit(False))).select(*result(whole_band)).unionByName(
        sorted_band.select(*result(fraction))
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed 5 : 2 : 1, repeating."""
    weights = quality_weights(read_input(spark, tables_dir, "labels"))
    return sample_mixture(read_input(spark, tables_dir, "documents"), quality=weights)
