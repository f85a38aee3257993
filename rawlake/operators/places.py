"""Places of rows in sorted groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawlake.session import new_run_folder


def with_places(rows: DataFrame, group, order) -> DataFrame:
    """``rows`` with ``place`` (from 0) in their group by ``order``, and the group's ``total``.

    A window function would sort each group in one task. Here all rows are
    sorted over all tasks, and a row's place is its index within the task plus
    the group's rows in earlier tasks. Both ``group`` and ``order`` are column
    names; NULLs come first, and rows that tie take any order. The sorted rows
    are written, so that a repeated task numbers them alike.
    """
    group, spark = list(group), rows.sparkSession
    path = new_run_folder(spark, "places")
    keys = [*group, *order]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(path))
    numbered = spark.read.parquet(path).withColumn("_task", F.shiftright("_id", 33))
    parts = numbered.groupBy("_task", *group).agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    by_task = Window.partitionBy(*group).orderBy("_task")
    earlier = F.coalesce(F.sum("_rows").over(by_task.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_task", *[F.col(c).alias(f"_{c}") for c in group], "_first", earlier.alias("_earlier"),
                         F.sum("_rows").over(Window.partitionBy(*group)).alias("total"))
    same = F.col("_task") == F.col("_at")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    place = (F.col("_id") - F.col("_first") + F.col("_earlier")).alias("place")
    return numbered.join(parts.withColumnRenamed("_task", "_at"), same).select(*rows.columns, place, "total")
