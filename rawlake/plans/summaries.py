"""Small stored summaries per lake partition, from which any range of partitions is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of about 0.8 %, in 16 kB. Small counts are exact.
SKETCH_SIZE = 14


def write_summaries(rows: DataFrame, location: str, partitions, column: str) -> None:
    """Store the number of rows and a sketch of the distinct values of ``column`` for each partition in ``rows``.

    Only the summaries of these partitions are replaced.
    """
    summary = rows.groupBy(*partitions).agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.hll_sketch_agg(column, F.lit(SKETCH_SIZE)).alias("sketch"))
    (summary.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(location))


def range_estimates(spark: SparkSession, location: str, partitions) -> DataFrame:
    """Rows and distinct values of every range of partitions, from the stored summaries alone.

    Columns: ``from_`` and ``to_`` each partition column, n_rows and n_distinct;
    partitions are in the text order of their values. Each range adds one
    summary to the range before it.
    """
    partitions = list(partitions)
    schema = ", ".join(["n_rows bigint", "sketch binary", *(f"{p} string" for p in partitions)])
    ordered = spark.read.schema(schema).parquet(location).withColumn(
        "place", F.row_number().over(Window.orderBy(*partitions)))
    names = ordered.select("place", F.struct(*partitions).alias("start"))
    upto = Window.partitionBy("from_place").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ordered.withColumn("from_place", F.explode(F.sequence(F.lit(1), "place"))).select(
        "from_place", *partitions, F.sum("n_rows").over(upto).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto)).alias("n_distinct"))
    return ranges.join(names.withColumnRenamed("place", "from_place"), "from_place").select(
        *[F.col(f"start.{p}").alias(f"from_{p}") for p in partitions], *[F.col(p).alias(f"to_{p}") for p in partitions],
        "n_rows", "n_distinct")
