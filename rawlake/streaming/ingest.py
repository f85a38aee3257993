"""Continuous ingestion of raw files as they arrive.

A file stream source picks up whole files (landing renames each file into
place when it is complete, and hidden temporary names are never read). Each
micro-batch is converted exactly as a batch load converts a partition, line
numbers included, inside ``foreachBatch``.

Exactly once: the stream's checkpoint records which files belong to which
batch. A batch's rows are first staged beside the checkpoint. Once the stage
is complete and marked, its files move into the lake's own ``year=/month=``
folders. A batch re-run after a stop rewrites an incomplete stage, or moves
the files that a complete one still holds. Streams and loads therefore share
one lake: a later load replaces streamed months like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rawlake.functions.convert import LoadOptions
from rawlake.operators.checks import check_not_null
from rawlake.plans.load import convert_lines
from rawlake.plans.sinks import overwrite_lake, read_lake
from rawlake.sources import storage
from rawlake.sources.text import file_name
from rawlake.spec import TableSpec

BATCH = "batch"
STAGED_MARKER = "_STAGED"


def stream_lines(spark: SparkSession, table: TableSpec, raw_location: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw files of a table as a stream of lines with their file metadata."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    meta = [F.col("_metadata.file_path").alias("file_path"),
            file_name(),
            F.col("value").alias("line"),
            F.col("_metadata.file_block_start").alias("_block")]
    if table.is_hive or not table.partitions:
        schema = T.StructType([T.StructField("value", T.StringType())]
                              + [T.StructField(p, T.StringType()) for p in table.partitions])
        df = reader.schema(schema).load(raw_location)
        return df.select(*meta, *[F.col(p) for p in table.partitions])
    pattern = raw_location.rstrip("/") + "/*" * len(table.partitions)
    df = reader.schema("value string").load(pattern)
    regex = "/" + "/".join(["([^/]+)"] * len(table.partitions)) + "/[^/]+$"
    parts = [F.regexp_extract(F.col("_metadata.file_path"), regex, i + 1).alias(p)
             for i, p in enumerate(table.partitions)]
    return df.select(*meta, *parts)


def write_batch(rows: DataFrame, location: str, partitions, batch_id: int) -> None:
    (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, BATCH).parquet(location))


def start_ingest(spark: SparkSession, table: TableSpec, raw_location: str, lake_location: str,
                 checkpoint: str, options: LoadOptions | None = None,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 null_counts_location: str | None = None) -> StreamingQuery:
    """Start ingesting ``table``'s raw files into its lake.

    With ``null_counts_location``, each batch also records its NULL counts
    per partition and non-nullable column (see ``running_null_counts``).
    """
    checked = [c for c in table.not_null_columns if c not in table.partitions]

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staged = f"{checkpoint.rstrip('/')}-staged/{BATCH}={batch_id}"
        if storage.read_marker(session, f"{staged}/{STAGED_MARKER}") is None:
            overwrite_lake(convert_lines(batch, table, options), staged, table)
            if null_counts_location is not None:
                counts = check_not_null(read_lake(session, staged, table), checked, table.partitions)
                write_batch(counts, null_counts_location, table.partitions, batch_id)
            storage.write_marker(session, f"{staged}/{STAGED_MARKER}")
        storage.move_files(session, staged, lake_location)

    writer = (stream_lines(spark, table, raw_location, max_files_per_trigger)
              .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()


def running_null_counts(spark: SparkSession, location: str, table: TableSpec) -> DataFrame:
    """Current NULL counts per partition and column: the sum over committed batches."""
    parts = list(table.partitions)
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("null_count", T.LongType())]
                          + [T.StructField(p, T.StringType()) for p in parts]
                          + [T.StructField(BATCH, T.LongType())])
    df = spark.read.schema(schema).option("basePath", location.rstrip("/")).parquet(location)
    return df.groupBy(*parts, "column_name").agg(F.sum("null_count").cast("bigint").alias("null_count"))
