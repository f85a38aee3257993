"""Pairing rows: one to one within equal keys, and by similar names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_one_to_one(left: DataFrame, right: DataFrame, keys, order) -> DataFrame:
    """Each row of ``left`` with at most one row of ``right`` that has equal ``keys``, as column ``match``.

    The first row takes the first, the second the second, and so on, both in
    ``order`` (column names, NULLs last). NULL keys are equal to NULL. ``match``
    is a struct of the right row, or NULL if none is left.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    # Joins never match NULL, so each key also says whether it is there.
    def keyed(rows: DataFrame, name: str) -> DataFrame:
        whole = F.struct(*rows.columns).alias(name)
        present = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_k{i}") for i, k in enumerate(keys)]
        absent = [F.isnull(k).alias(f"_n{i}") for i, k in enumerate(keys)]
        return rows.select(whole, *present, *absent, place.alias("_place"))

    on = [*(f"_k{i}" for i in range(len(keys))), *(f"_n{i}" for i in range(len(keys))), "_place"]
    return keyed(left, "row").join(keyed(right, "match"), on, "left").select("row.*", "match")


def name_parts(name: Column, size: int = 3) -> Column:
    """The distinct substrings of ``size`` characters; a shorter name is its own only part."""
    count = F.greatest(F.char_length(name) - size + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), count), lambda at: F.substring(name, at, size)))


def similar_names(names: DataFrame, least: float = 0.7) -> DataFrame:
    """Pairs of different names that share at least ``least`` of their parts: name_a < name_b and similarity.

    ``names`` has one column of distinct names. The similarity is the number of
    parts in both by that in either. Names that similar must share one of their
    rarest parts: all but the last few of a name's parts, rarest first, are too
    few to miss each other. Only these parts are joined, and only names of
    similar length, so common parts cost nothing.
    """
    parts = names.toDF("name").withColumn("part", F.explode(name_parts(F.col("name"))))
    frequency = parts.groupBy("part").agg(F.count(F.lit(1)).alias("names"))
    ranked = (parts.join(frequency, "part").groupBy("name")
              .agg(F.array_sort(F.collect_list(F.struct("names", "part"))).alias("ranked"))
              .select("name", F.transform("ranked", lambda p: p["part"]).alias("parts")))
    # The tolerance keeps exact bounds such as 0.7 * 10 from being rounded up.
    needed = F.ceil(F.size("parts") * least - 1e-9)
    prefix = F.slice("parts", F.lit(1), (F.size("parts") - needed + 1).cast("int"))
    keyed = ranked.select("name", "parts", F.posexplode(prefix).alias("place", "part"))
    one, other = (keyed.select("part", *(F.col(c).alias(f"{c}_{side}") for c in ("name", "parts", "place"))) for side in "ab")
    short, long = (pick(F.size("parts_a"), F.size("parts_b")) for pick in (F.least, F.greatest))
    # What the parts behind this one can still add must suffice as well.
    left = F.least(F.size("parts_a") - F.col("place_a"), F.size("parts_b") - F.col("place_b"))
    total = F.size("parts_a") + F.size("parts_b")
    met = one.join(other, "part").where(
        (F.col("name_a") < F.col("name_b")) & (short >= long * least - 1e-9)
        & ((F.least(F.col("place_a"), F.col("place_b")) + left) * (1 + least) >= total * least - 1e-9))
    shared = F.size(F.array_intersect("parts_a", "parts_b"))
    return (met.withColumn("shared", shared).withColumn("similarity", F.col("shared") / (total - F.col("shared")))
            .where(F.col("similarity") >= least).select("name_a", "name_b", "similarity").distinct())
