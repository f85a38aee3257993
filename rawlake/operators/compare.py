"""Differences between two states of a table and between two mapping versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changed_groups(old: DataFrame, new: DataFrame, keys) -> DataFrame:
    """Per combination of ``keys``: n_removed and n_added rows, where there are any.

    Rows are compared in all columns of ``old`` as multisets, NULL equal to
    NULL. Both sides are counted in one pass: equal rows cancel out before
    the groups are formed.
    """
    both = (old.withColumn("_change", F.lit(-1))
            .unionByName(new.select(*old.columns).withColumn("_change", F.lit(1))))
    left = both.groupBy(*old.columns).agg(F.sum("_change").alias("_change")).where("_change <> 0")
    return left.groupBy(*keys).agg(F.sum(F.greatest(-F.col("_change"), F.lit(0))).alias("n_removed"),
                                   F.sum(F.greatest(F.col("_change"), F.lit(0))).alias("n_added"))


def _full_type() -> Column:
    """The declared type with the length that counts for it."""
    kind = F.lower(F.trim("data_type"))
    length = F.nullif(F.trim("length"), F.lit(""))
    text = F.concat(F.lit("("), F.coalesce(length, F.lit("255")), F.lit(")"))
    number = F.concat(F.lit("("), F.replace(F.coalesce(length, F.lit("18,2")), F.lit("."), F.lit(",")), F.lit(")"))
    return (F.when(kind.isin("char", "varchar"), F.concat(kind, text))
            .when(kind.isin("array<char>", "array<varchar>"),
                  F.concat(F.regexp_replace(kind, ">$", ""), text, F.lit(">")))
            .when(kind == "decimal", F.concat(kind, number)).otherwise(kind))


def _named_columns(flow_columns: DataFrame, side: str) -> DataFrame:
    """One row per flow, table and column name, the lowest position counting."""
    rows = flow_columns.where("trim(source_name) <> '' AND trim(new_name) <> ''").select(
        "flow", "target_table", F.lower(F.trim("new_name")).alias("name"),
        F.struct("position", F.lower(F.trim("source_name")).alias("source"),
                 _full_type().alias("type")).alias(side))
    return rows.groupBy("flow", "target_table", "name").agg(F.min(side).alias(side))


def mapping_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Columns added, dropped, renamed or retyped from one mapping version to the next.

    A name in both versions stays the same column. Of the others, those with
    the same source pair up in position order as renamed.
    """
    table = ["flow", "target_table"]
    both = _named_columns(old, "old").join(_named_columns(new, "new"), table + ["name"], "full")
    retyped = both.where("old IS NOT NULL AND new IS NOT NULL AND NOT (old.type <=> new.type)").select(
        *table, F.lit("retyped").alias("change"), F.col("name").alias("old_name"),
        F.col("name").alias("new_name"), F.col("old.type").alias("old_type"), F.col("new.type").alias("new_type"))

    def unmatched(side: str, other: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*table, f"{side}.source").orderBy(f"{side}.position"))
        return both.where(F.col(other).isNull()).select(
            *table, F.col(f"{side}.source").alias("source"), place.alias("place"),
            F.col("name").alias(f"{side}_name"), F.col(f"{side}.type").alias(f"{side}_type"))

    moved = unmatched("old", "new").join(unmatched("new", "old"), table + ["source", "place"], "full")
    change = (F.when(F.col("old_name").isNull(), "added").when(F.col("new_name").isNull(), "dropped")
              .otherwise("renamed"))
    return retyped.unionByName(moved.select(*table, change.alias("change"), "old_name", "new_name",
                                            "old_type", "new_type"))
