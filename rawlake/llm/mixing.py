"""Mix document sources to target weights, with no sort of the documents.

Every document has a place on a line, given by a hash. A source that is to give
fewer words than it has gives those of its documents before a threshold; one
that is to give more gives all, and those before a threshold once more. So a
larger target only adds documents to a smaller one.

The threshold comes from histograms. Words are summed by source and range of
hashes, and the range in which the target is reached is cut into finer ranges,
until it holds a single hash. Only that range's documents are summed again.
Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawlake.llm.saved import saved

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 64
# Each histogram cuts a range of hashes into 2^12.
STEP_BITS = 12


def weights_in_turn(sources: DataFrame, weights=(3, 1, 2)) -> DataFrame:
    """``source`` and ``weight``: weights dealt in turn to the sources in code point order, null last.

    ``sources`` has one column with one row per source.
    """
    source = F.col(sources.columns[0])
    place = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.select(source.alias("source"), dealt.cast("double").alias("weight"))


def source_targets(sizes: DataFrame, share: float, most: int) -> DataFrame:
    """Words that each source is to give: ``sizes`` (source, source_size, weight) with ``target``.

    All targets add up to ``share`` times all sizes. They are in proportion to
    the weights, but none is above ``most`` times the source's size: what a
    source cannot give is shared among the others. So there is one number of
    words per unit of weight for all sources below their limit. It is the
    largest that follows from taking the sources that reach their limit first
    as full, for any number of them.
    """
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unit = (share * F.sum("source_size").over(everything) - most * full) / others
    return (sizes.withColumn("unit", unit).withColumn("unit", F.max("unit").over(everything))
            .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("unit") * F.col("weight")))
            .drop("unit"))


def _range_of(bits: int) -> Column:
    """A hash's range when the line is cut into 2^bits ranges, in the hashes' own order."""
    return F.shiftright("hash", HASH_BITS - bits)


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's budget is reached: source_key, threshold (a hash) and part.

    ``sized`` has source_key, hash and size, ``budgets`` source_key and budget,
    which is above 0 and at most the source's size. Documents before the
    threshold are in the budget. ``part`` is the share of the documents at the
    threshold that is in it too.
    """
    # A range is open while it holds several hashes; budget is what it still has to give.
    found, bits = None, 0
    ranges = budgets.select("source_key", F.lit(0).cast("long").alias("range"), "budget")
    while True:
        inside = sized if not bits else sized.withColumn("range", _range_of(bits)).join(
            ranges.select("source_key", "range"), ["source_key", "range"], "left_semi").drop("range")
        bits = min(bits + STEP_BITS, HASH_BITS)
        histogram = (inside.groupBy("source_key", _range_of(bits).alias("range"))
                     .agg(F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last")))
        upto = F.sum("size").over(Window.partitionBy("source_key").orderBy("range"))
        reached = (histogram.where("size > 0").withColumn("upto", upto).join(ranges.select("source_key", "budget"), "source_key")
                   .where("upto >= budget AND upto - size < budget")
                   .withColumn("budget", F.col("budget") - F.col("upto") + F.col("size")))
        reached = saved(reached, "mix-ranges")
        done = reached.where("first = last").select(
            "source_key", F.col("first").alias("threshold"), (F.col("budget") / F.col("size")).alias("part"))
        found = done if found is None else found.union(done)
        ranges = reached.where("first < last").select("source_key", "range", "budget")
        if ranges.isEmpty():
            return found


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document go into a mix with given source weights.

    The mix has ``share`` times the words of ``docs``; ``weights`` has source
    and weight (above 0) for every source, by default weights_in_turn(). No
    document is taken more than ``most`` times. Returns per row of ``docs``: the
    id column, source, size (words of the text), source_size, target (its
    source's words in the mix) and taken (words of the document in the mix,
    repeats counted). ``taken`` is a multiple of size, except for the document
    at its source's threshold, which is cut so that the target is met. Rows that
    agree in id and text share a place; if it is the threshold, each gives the
    same part.

    Which documents are taken follows from ids and texts alone, so reruns agree.
    Null and empty texts have no words and give none. Documents without a source
    are a source of their own. An empty table gives no rows; other columns are
    ignored.
    """
    if not 0 < share <= most:
        raise ValueError("share must be above 0 and at most most")
    place = F.xxhash64(F.col(id_col).cast("string"), F.lit(0), F.col(text_col))
    sized = saved(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), place.alias("hash"),
        # Joins and groups need a key that is never null.
        F.struct(F.isnull(source_col).alias("none"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"))
        .alias("source_key")), "document-sizes")
    sizes = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    weights = weights_in_turn(sizes.select("source")) if weights is None else weights
    weighted = sizes.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")))
    targets = source_targets(weighted.drop("named"), share, most)
    whole = F.coalesce(F.floor(F.try_divide(F.round("target"), F.col("source_size"))), F.lit(0))
    targets = saved(targets.withColumn("copies", whole).withColumn(
        "budget", (F.round("target") - F.col("copies") * F.col("source_size")).cast("long")), "mix-targets")
    thresholds = hash_thresholds(sized.select("source_key", "hash", "size"),
                                 targets.where("budget > 0").select("source_key", "budget"))
    plan = saved(targets.join(thresholds, "source_key", "left").drop("source", "weight", "budget"), "mix-plan")
    once_more = (F.when(F.col("hash") < F.col("threshold"), F.col("size"))
                 .when(F.col("hash") == F.col("threshold"), F.round(F.col("size") * F.col("part"))).otherwise(0))
    return sized.join(plan, "source_key").select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + once_more).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that every document gives to a mix of all sources with weights 3, 1, 2 in turn."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken")
