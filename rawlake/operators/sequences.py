"""Find keys whose events come in a rare order, by mining frequent sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rare_sequences(events: DataFrame, key: str, value: str, order, longest: int = 3, below: float = 0.5) -> DataFrame:
    """The rarest sequences of 2 to ``longest`` consecutive values, and the keys that have them.

    A sequence is rare if fewer keys have it than ``below`` times the average of
    all sequences of its length that occur. One row per key and rare sequence:
    the key, sequence (array) and n_keys (how many have it).
    A longer sequence is reported only if none of its parts is rare, so each row
    shows the shortest order that is unusual. Values that repeat
    the one before them, and rows without key or value, are left out. A key's
    events are never gathered: each row only sees the values just before it.
    """
    by_key = Window.partitionBy(key).orderBy(*order)
    steps = (events.dropna(subset=[key, value]).withColumn("_before", F.lag(value).over(by_key))
             .where(~F.col(value).eqNullSafe(F.col("_before"))))
    before = [F.lag(value, back).over(by_key) for back in reversed(range(longest))]
    runs = steps.select(key, F.array(*before).alias("run"))
    # The values up to each row, for each length that it has.
    ends = F.transform(F.sequence(F.lit(2), F.lit(longest)), lambda size: F.slice("run", longest + 1 - size, size))
    whole = F.filter(ends, lambda run: ~F.exists(run, lambda v: v.isNull()))
    held = runs.select(key, F.explode(whole).alias("sequence")).distinct()
    counts = held.groupBy("sequence").agg(F.count(F.lit(1)).alias("n_keys"))
    usual = F.avg("n_keys").over(Window.partitionBy(F.size("sequence")))
    found = counts.withColumn("usual", usual).where(F.col("n_keys") < below * F.col("usual")).drop("usual")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("sequence") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("sequence") - size + 1), lambda start: F.slice("sequence", start, size))))
    parts = found.where(F.size("sequence") > 2).select("sequence", F.explode(inner).alias("part"))
    explained = parts.join(found.select(F.col("sequence").alias("part")), "part", "left_semi").select("sequence").distinct()
    found = found.join(explained, "sequence", "left_anti")
    return held.join(found, "sequence").select(key, "sequence", "n_keys")
