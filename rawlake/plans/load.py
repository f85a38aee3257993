"""Loading raw partitions into lake tables.

``lake_rows`` is the whole row-level plan of one table as one DataFrame:

    scan (partition prefix only) -> number lines (only if ``row_num`` is used)
    -> split or parse fields -> clean -> free SQL filter -> convert and project

``load_table`` writes it with one static overwrite of the partition prefix
(or the whole table) and reports the rows written; a dry run returns the
rows instead and touches nothing. ``load_flow`` loads the tables of a flow in
mapping order and stops at the first failure.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rawlake.functions.convert import LoadOptions
from rawlake.operators.shape import clean_raw, filter_where, project_lake
from rawlake.plans.sinks import append_lake, overwrite_lake
from rawlake.sources import storage
from rawlake.sources.fields import delimited_fields, json_object, keyed_fields, non_blank
from rawlake.sources.text import partition_folder, scan_lines, with_row_numbers
from rawlake.spec import FlowSpec, MappingError, TableSpec, partition_prefix


@dataclass
class LoadResult:
    table: str
    rows_written: int | None = None
    rows: DataFrame | None = None
    error: Exception | None = None


def raw_fields(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Raw lines to the table's raw string columns.

    Keeps ``file_path``, ``file_name``, ``line``, ``row_num`` (when present)
    and the partition columns. JSON sources drop blank lines.
    """
    keep = [c for c in ("file_path", "file_name", "line", "row_num") if c in lines.columns]
    if table.is_json:
        # Each line is parsed once, whatever the number of keys.
        lines = lines.where(non_blank(F.col("line"))).withColumn("_object", json_object(F.col("line")))
        fields = keyed_fields(F.col("_object"), table.raw_columns)
    else:
        fields = delimited_fields(F.col("line"), len(table.raw_columns), table.field_delimiter)
    return lines.select(*keep, *fields, *[F.col(p) for p in table.partitions])


def scan_raw(spark: SparkSession, table: TableSpec, raw_location: str, prefix=(),
             row_numbers: bool = False) -> DataFrame:
    """The raw table: string columns read from the files of a partition prefix."""
    lines = scan_lines(spark, raw_location, table.partitions, table.is_hive, list(prefix))
    if row_numbers:
        lines = with_row_numbers(lines)
    return raw_fields(lines, table)


def convert_lines(lines: DataFrame, table: TableSpec, options: LoadOptions | None = None) -> DataFrame:
    """Lines with their file metadata to lake rows, numbered first if the filter or a formula asks."""
    options = options or LoadOptions()
    where = table.where_condition or options.where_condition
    if table.needs_row_number(where):
        lines = with_row_numbers(lines)
    return project_lake(filter_where(clean_raw(raw_fields(lines, table), table), where), table, options)


def lake_rows(spark: SparkSession, table: TableSpec, raw_location: str, partition=None,
              options: LoadOptions | None = None, keep=(), with_sources: bool = False,
              row_numbers: bool | None = None,
              mend: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Converted lake rows for one partition prefix (or the whole source).

    The table's own filter replaces the caller's; both see cleaned raw
    strings and ``row_num``. Line numbers are computed only when the filter
    or a formula uses them, unless ``row_numbers`` asks for them. ``mend`` may
    change the raw fields before they are cleaned.
    """
    options = options or LoadOptions()
    prefix = partition_prefix(table.partitions, partition)
    where = table.where_condition or options.where_condition
    if row_numbers is None:
        row_numbers = table.needs_row_number(where)
    raw = scan_raw(spark, table, raw_location, prefix, row_numbers)
    if mend:
        raw = mend(raw)
    cleaned = filter_where(clean_raw(raw, table), where)
    return project_lake(cleaned, table, options, keep=keep, with_sources=with_sources)


def load_table(spark: SparkSession, table: TableSpec, raw_location: str, lake_location: str,
               partition=None, options: LoadOptions | None = None, dry_run: bool = False,
               mode: str = "overwrite") -> LoadResult:
    """Load one table for one partition prefix.

    Every argument and formula is checked (the plan is analysed) before the
    target is cleared, so a mapping error never deletes data.
    """
    prefix = partition_prefix(table.partitions, partition)
    rows = lake_rows(spark, table, raw_location, dict(prefix), options)
    rows.schema  # analysis errors surface here, before any write
    if dry_run:
        return LoadResult(table.name, None, rows)
    has_input = storage.has_data_files(
        spark, partition_folder(raw_location, list(prefix), table.is_hive))
    observation = Observation(f"load_{table.name}")
    # With no raw file the plan is an empty relation that is optimised away,
    # observation included; nothing is written then but the overwrite.
    counted = rows.observe(observation, F.count(F.lit(1)).alias("rows")) if has_input else rows
    if mode == "append":
        append_lake(counted, lake_location, table)
    else:
        overwrite_lake(counted, lake_location, table, prefix)
    return LoadResult(table.name, int(observation.get["rows"]) if has_input else 0)


def load_with_quarantine(spark: SparkSession, table: TableSpec, raw_location: str,
                         lake_location: str, quarantine_location: str, staging_location: str,
                         partition=None, options: LoadOptions | None = None) -> DataFrame:
    """Load a partition prefix, diverting lines with a failed conversion.

    A kept line fails when any mapped column has a present raw value that
    converts to NULL. Converted rows are staged once (cutting the lineage so
    the raw files are read once); clean rows replace the lake partition and
    failing lines go to the quarantine table with the raw text, the line
    number and the failing column names in mapping order. Returns the
    quarantine rows written by this load.
    """
    from rawlake.operators.profile import failed_columns

    prefix = partition_prefix(table.partitions, partition)
    rows = lake_rows(spark, table, raw_location, dict(prefix), options,
                     keep=("file_name", "row_num", "line"), with_sources=True, row_numbers=True)
    tagged = rows.withColumn("failed_columns", failed_columns(table))
    tagged.write.mode("overwrite").parquet(staging_location)
    staged = spark.read.parquet(staging_location)
    overwrite_lake(staged.where(F.size("failed_columns") == 0), lake_location, table, prefix)
    quarantined = staged.where(F.size("failed_columns") > 0).select(
        "file_name", F.col("row_num").alias("line_no"), "line", "failed_columns", *table.partitions)
    writer = quarantined.write.mode("overwrite")
    if table.partitions:
        writer = writer.partitionBy(*table.partitions)
    writer.parquet(quarantine_location)
    return spark.read.parquet(quarantine_location)


def load_partitions(spark: SparkSession, table: TableSpec, raw_location: str, lake_location: str,
                    partitions, options: LoadOptions | None = None) -> LoadResult:
    """Reload several complete partitions in one job.

    One scan reads only the listed partition folders and one write replaces
    exactly the partitions that receive rows (a dynamic partition overwrite);
    no other partition is touched. Meant for partitions known to have kept
    raw lines, such as stale ones found by reconciling counts; a partition
    whose lines are all filtered out keeps its old rows, so empty partitions
    must be cleared with ``load_table``.
    """
    parts = list(table.partitions)
    wanted = []
    for values in partitions:
        prefix = partition_prefix(parts, values)
        if len(prefix) != len(parts):
            raise MappingError(f"Missing partition: {parts[len(prefix)]}")
        wanted.append("/".join(v for _, v in prefix))
    if not wanted:
        return LoadResult(table.name, 0)
    lines = scan_lines(spark, raw_location, parts, table.is_hive)
    # A predicate on partition columns only: the scan lists and reads just these folders.
    lines = lines.where(F.concat_ws("/", *[F.col(p) for p in parts]).isin(wanted))
    rows = convert_lines(lines, table, options)
    observation = Observation(f"reload_{table.name}")
    counted = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    (counted.select(*[F.col(f.name) for f in table.lake_schema().fields])
     .hint("rebalance", *parts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(lake_location))
    return LoadResult(table.name, int(observation.get["rows"]))


def load_flow(spark: SparkSession, flow: FlowSpec, raw_location_of, lake_location_of,
              partition=None, options: LoadOptions | None = None, tables=None) -> list[LoadResult]:
    """Load every chosen (default: every non-excluded) table in mapping order.

    ``raw_location_of`` and ``lake_location_of`` map a table spec to its
    folders. The first failure stops the run: earlier tables stay loaded,
    later ones are not attempted, and the error is re-raised after the
    results so far are recorded in ``FlowLoadError.results``.
    """
    results = []
    for table in flow.select(tables):
        try:
            results.append(load_table(spark, table, raw_location_of(table),
                                      lake_location_of(table), partition, options))
        except Exception as exc:  # stop at the first failing table
            results.append(LoadResult(table.name, None, None, exc))
            raise FlowLoadError(table.name, results) from exc
    return results


class FlowLoadError(RuntimeError):
    def __init__(self, table: str, results: list[LoadResult]):
        super().__init__(f"loading table {table!r} failed")
        self.table = table
        self.results = results
