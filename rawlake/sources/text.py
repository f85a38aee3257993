"""Raw text files as lines: partition layouts, codecs and line numbers.

Raw files are read with Spark's text source, one row per physical line, so
NULL checks and line numbers see exactly what is in the file (Spark's CSV
reader would honour quotes, drop blank lines and turn ``''`` into NULL).
The codec follows the file extension, so gzip and plain files can sit in one
folder; gzip files are read whole by one task, plain files are split.

Partition folders come in two layouts:

* hive: ``year=2024/month=12/``; values are read as strings with an explicit
  schema, so ``01`` stays ``01``;
* positional: bare ``2024/12/``; values are taken from the file path and
  named by the mapping's partition list.

A requested partition prefix is turned into the folder to list, so other
partitions are never listed or read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlake.session import new_run_folder
from rawlake.sources import storage

# Largest written size of the per-split line offsets (one row per file split)
# that is broadcast to the scan; beyond it the offsets are joined with a
# shuffle.
BROADCAST_OFFSETS_BYTES = 32 * 1024 * 1024


def partition_folder(location: str, prefix: list[tuple[str, str]], hive: bool) -> str:
    parts = [f"{k}={v}" if hive else v for k, v in prefix]
    return "/".join([location.rstrip("/")] + parts)


def _empty(spark: SparkSession, partitions) -> DataFrame:
    schema = T.StructType(
        [T.StructField("file_path", T.StringType()), T.StructField("file_name", T.StringType()),
         T.StructField("line", T.StringType()), T.StructField("_block", T.LongType())]
        + [T.StructField(p, T.StringType()) for p in partitions])
    return spark.createDataFrame([], schema)


def file_name() -> Column:
    """The name of the file that a row was read from; Spark gives it in URL encoding."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(F.contains(name, F.lit("%")), decoded).otherwise(name).alias("file_name")


def scan_lines(spark: SparkSession, location: str, partitions=(), hive: bool = True,
               prefix: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every physical line under ``location`` (or under a partition prefix).

    Columns: ``file_path``, ``file_name``, ``line``, ``_block`` (start of the
    file split the line was read from) and the partition columns as strings.
    """
    partitions = list(partitions)
    prefix = list(prefix or [])
    folder = partition_folder(location, prefix, hive)
    if not storage.has_data_files(spark, folder):
        return _empty(spark, partitions)
    meta = [F.col("_metadata.file_path").alias("file_path"),
            file_name(),
            F.col("value").alias("line"),
            F.col("_metadata.file_block_start").alias("_block")]
    if hive:
        schema = T.StructType([T.StructField("value", T.StringType())]
                              + [T.StructField(p, T.StringType()) for p in partitions])
        df = (spark.read.format("text").schema(schema)
              .option("basePath", location.rstrip("/")).load(folder))
        return df.select(*meta, *[F.col(p) for p in partitions])
    depth = len(partitions) - len(prefix)
    pattern = folder + "/*" * depth
    df = spark.read.format("text").load(pattern)
    levels = "/".join(["([^/]+)"] * len(partitions))
    regex = f"/{levels}/[^/]+$"
    cols = []
    for i, p in enumerate(partitions):
        if i < len(prefix):
            cols.append(F.lit(prefix[i][1]).alias(p))
        else:
            cols.append(F.regexp_extract(F.col("_metadata.file_path"), regex, i + 1).alias(p))
    return df.select(*meta, *cols)


def with_row_numbers(df: DataFrame, broadcast_bytes: int = BROADCAST_OFFSETS_BYTES) -> DataFrame:
    """Add ``row_num``: the 1-based position of each line within its file.

    Lines of one file split arrive in file order within a task, so a line's
    position is the number of lines in earlier splits of its file plus its
    index within its split. The per-split counts are a small table (one row
    per file split), computed in one job and written to the shared
    checkpoint folder, which also cuts the lineage. It is broadcast to the
    scan when its written size is at most ``broadcast_bytes``, and
    shuffle-joined otherwise. No data row is shuffled in the common case, and
    a file of any size is numbered exactly.

    Must be applied directly to the result of ``scan_lines`` (after at most
    a partition filter), before anything that reorders rows.
    """
    spark = df.sparkSession
    if df.isEmpty():
        return df.withColumn("row_num", F.lit(None).cast("bigint"))
    base = df.withColumn("_rid", F.monotonically_increasing_id())
    per_split = (base.groupBy("file_path", "_block")
                 .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (per_split.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .select("file_path", "_block", "_first", "_offset", "_n"))
    location = new_run_folder(spark, "line-offsets")
    offsets.write.parquet(location)
    size = sum(n for _, n in storage.file_listing(spark, location))
    offsets = spark.read.parquet(location)
    if size <= broadcast_bytes:
        offsets = F.broadcast(offsets)
    numbered = base.join(offsets, ["file_path", "_block"], "left")
    index = F.col("_rid") - F.col("_first")
    # A split without counted lines, or a line outside its split's count,
    # means the files or their splits changed between the two jobs: fail
    # rather than misnumber or lose lines.
    consistent = F.col("_first").isNotNull() & (index >= 0) & (index < F.col("_n"))
    row_num = F.when(consistent, index + F.col("_offset") + 1).otherwise(F.raise_error(F.lit(
        "file splits changed between counting and reading lines; rerun the load")))
    return (numbered.withColumn("row_num", row_num.cast("bigint"))
            .drop("_rid", "_first", "_offset", "_n"))
