"""Upkeep of declared lake tables: moving to a new mapping and compacting files.

Neither job changes or deletes an existing file. New files are complete before
the catalog points to them, so a stop at any moment loses and doubles no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.operators.places import with_places
from rawlake.plans.sinks import lake_folder
from rawlake.plans.tables import read_folders, set_partition_location
from rawlake.spec import TableSpec, partition_prefix

FILE_BYTES = 256 * 1024 * 1024


def carry_over(rows: DataFrame, old: TableSpec, new: TableSpec) -> DataFrame:
    """Lake rows of mapping ``old`` as rows of mapping ``new``.

    A column keeps its name or is found under its old one by the source that
    both versions name; a column that is new holds NULL. Values that the new
    type can't hold become NULL, texts are cut to a shorter new length.
    """
    names = {c.name for c in old.columns}
    kept = names & {c.name for c in new.columns}
    by_source = {c.source_name.lower(): c.name for c in reversed(old.columns) if c.name not in kept}
    columns = []
    for column in new.columns:
        source = column.name if column.name in names else by_source.pop(column.source_name.lower(), None)
        value = F.lit(None) if source is None else F.col(source)
        if source is not None and column.data_type in ("char", "varchar"):
            value = F.substring(value.cast("string"), 1, column.text_length)
        columns.append(value.try_cast(column.spark_type).alias(column.name))
    return rows.select(*columns, *new.partitions)


def compact_table(spark: SparkSession, name: str, table: TableSpec, location: str,
                  file_bytes: int = FILE_BYTES, partition=None) -> int:
    """Rewrite partitions with more files than their size needs; returns how many.

    ``partition`` limits this to a partition or prefix.

    ``location`` is a new folder for the rewritten partitions. Each partition
    moves there in one catalog step; its old files stay for readers that
    still use them.
    """
    parts = list(table.partitions)
    rows = spark.table(name)
    for level, value in partition_prefix(parts, partition):
        rows = rows.where(F.col(level) == value)
    files = (rows.select(*parts, F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_size").alias("size"))
             .groupBy(*parts, "file").agg(F.max("size").alias("size")))
    wanted = F.greatest(F.lit(1), F.ceil(F.sum("size") / file_bytes)).cast("int")
    # One row per partition of the table.
    chosen = (files.groupBy(*parts).agg(F.count(F.lit(1)).alias("files"), wanted.alias("wanted"))
              .where("wanted < files").dropna(subset=parts).select(*parts, "wanted")).toArrow()
    if not chosen.num_rows:
        return 0
    # A row's place follows from its values, so a repeated task writes the same rows.
    place = F.pmod(F.xxhash64(*rows.columns), F.col("wanted"))
    (rows.join(spark.createDataFrame(chosen), parts).withColumn("place", place)
     .repartition(*parts, "place").select(*rows.columns)
     .write.partitionBy(*parts).parquet(location))
    for values in chosen.select(parts).to_pylist():
        set_partition_location(spark, name, values, lake_folder(location, values.items()))
    return chosen.num_rows


def cluster_table(spark: SparkSession, name: str, table: TableSpec, location: str, columns: tuple[str, str],
                  files: int = 4) -> int:
    """Lay out each partition in a grid of ``files`` x ``files`` files by two columns; returns the partitions' number.

    A partition is cut into equal slices by the first column, and each slice by
    the second. So a filter on either column finds few files whose range of
    values can hold it. Partitions with few rows get fewer files. ``location``
    is a new folder; as in ``compact_table``, each partition moves there in one
    catalog step, and its old files stay.
    """
    parts = list(table.partitions)
    rows = spark.table(name).dropna(subset=parts)
    order = rows.columns
    for level, column in enumerate(columns):
        placed = with_places(rows, [*parts, *(f"_slice{n}" for n in range(level))], [column])
        rows = placed.withColumn(f"_slice{level}", F.expr(f"place * {files} div total")).drop("place", "total")
    # One row per partition of the table; each file is written by a task of its own.
    moved = spark.table(name).select(*parts).dropna().distinct().toArrow()
    if not moved.num_rows:
        return 0
    numbers = spark.createDataFrame([(*values.values(), number) for number, values in enumerate(moved.to_pylist())],
                                    ", ".join([*(f"`{p}` string" for p in parts), "_number int"]))
    cell = (F.col("_number") * files + F.col("_slice0")) * files + F.col("_slice1")
    (rows.join(numbers, parts).repartitionById(moved.num_rows * files * files, cell.cast("int")).select(*order)
     .write.partitionBy(*parts).parquet(location))
    for values in moved.to_pylist():
        set_partition_location(spark, name, values, lake_folder(location, values.items()))
    return moved.num_rows


def unread_files(spark: SparkSession, locations, partitions) -> DataFrame:
    """Data files below the folders ``locations`` that no registered table or partition reads.

    One row per file: the partition columns (from its folders), file, n_rows and
    size_bytes. Nothing is changed.
    """
    files = (spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "false").parquet(*locations)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size_bytes"))
             .groupBy("file", "size_bytes").agg(F.count(F.lit(1)).alias("n_rows")))
    read = spark.createDataFrame([(folder,) for folder in set(read_folders(spark))], "folder string")
    # Every folder above a file; a scheme's slashes don't matter.
    plain = lambda path: F.regexp_replace(path, r"^([a-z0-9]+:)/+", "$1/")
    steps = F.split(plain(F.col("file")), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    used = (files.select("file", F.explode(above).alias("folder")).join(read.select(plain(F.col("folder")).alias("folder")), "folder")
            .select("file").distinct())
    values = [F.regexp_extract("file", f"/{p}=([^/]*)/", 1).alias(p) for p in partitions]
    return files.join(used, "file", "left_anti").select(*values, "file", "n_rows", "size_bytes")
