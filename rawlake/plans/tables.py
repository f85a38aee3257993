"""Catalog tables over raw and lake folders.

Raw files become queryable by name without moving them: a text table over
the raw folder (one ``value`` string per physical line, string partition
columns) plus a view that cuts each line into the mapping's raw columns. Lake
folders are declared as typed Parquet tables with the mapping's table and
column descriptions. Every table is external (declared with a location), so
dropping it never deletes a file.

Hive-style folders are discovered with ``MSCK REPAIR TABLE``; positional
folders (``2024/12``) are registered one by one with their location, mapping
logical partition names to bare folder levels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlake.functions.convert import LoadOptions
from rawlake.sources import storage
from rawlake.sources.fields import NULL_FIELD
from rawlake.sources.text import file_name
from rawlake.spec import MappingError, TableSpec, partition_prefix, partition_width

LINES_SUFFIX = "_lines"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _partition_clause(table: TableSpec) -> str:
    if not table.partitions:
        return ""
    return "PARTITIONED BY (" + ", ".join(f"`{p}`" for p in table.partitions) + ")"


def create_raw_table(spark: SparkSession, name: str, table: TableSpec, location: str) -> None:
    """Declare the raw table ``name`` over the files in ``location``.

    ``<name>_lines`` is the text table (one row per physical line); ``name``
    is a view exposing the raw string columns and the partition columns.
    """
    lines = name + LINES_SUFFIX
    columns = ", ".join(["`value` STRING"] + [f"`{p}` STRING" for p in table.partitions])
    spark.sql(f"CREATE TABLE {_ident(lines)} ({columns}) USING text "
              f"{_partition_clause(table)} LOCATION {_quote(location)}")
    source = _ident(lines)
    if table.is_json:
        # As in sources.fields.json_object: the line must be all there is before a mark made of its hash.
        mark = """concat('{"end":"', xxhash64(value), '"}')"""
        parsed = (f"from_json(concat('[', value, ',', {mark}, ']'), 'array<map<string,string>>', "
                  "map('allowSingleQuotes', 'false'))")
        read = f"filter(array({parsed}), v -> size(v) = 2 AND to_json(get(v, 1)) = {mark})"
        source = f"(SELECT *, get(get({read}, 0), 0) AS _object FROM {source} WHERE trim(value) <> '')"
        fields = [f"get(map_values(map_filter(_object, (k, v) -> lower(k) = {_quote(c)})), 0)"
                  for c in table.raw_columns]
    else:
        pattern = "".join(f"[{ch}]" if ch not in "]\\^" else f"\\{ch}"
                          for ch in table.field_delimiter)
        cut = f"split(value, {_quote(pattern)}, -1)"
        fields = [f"nullif(get({cut}, {i}), {_quote(NULL_FIELD)})"
                  for i in range(len(table.raw_columns))]
    select = ", ".join(f"{e} AS `{c}`" for e, c in zip(fields, table.raw_columns))
    parts = "".join(f", `{p}`" for p in table.partitions)
    spark.sql(f"CREATE VIEW {_ident(name)} AS SELECT {select}{parts} "
              f"FROM {source}")


def _sql_type(t: T.DataType) -> str:
    if isinstance(t, T.TimestampNTZType):
        return "TIMESTAMP_NTZ"
    return t.simpleString().upper()


def create_lake_table(spark: SparkSession, name: str, table: TableSpec, location: str) -> None:
    """Declare the typed Parquet lake table ``name`` over ``location``.

    The table comment is the mapping's description, each column carries its
    description, and the mapping's tags become table properties.
    """
    cols = []
    for c in table.columns:
        comment = f" COMMENT {_quote(c.description)}" if c.description else ""
        cols.append(f"`{c.name}` {_sql_type(c.spark_type)}{comment}")
    cols += [f"`{p}` STRING" for p in table.partitions]
    comment = f" COMMENT {_quote(table.description)}" if table.description else ""
    props = ", ".join([f"'tags' = {_quote(','.join(table.tags))}"]
                      + [f"'tag.{t}' = 'true'" for t in table.tags])
    spark.sql(f"CREATE TABLE {_ident(name)} ({', '.join(cols)}) USING parquet "
              f"{_partition_clause(table)}{comment} TBLPROPERTIES ({props}) "
              f"LOCATION {_quote(location)}")


def drop_tables(spark: SparkSession, names) -> None:
    """Drop tables and raw views if they exist; external files stay."""
    for name in names:
        if not spark.catalog.tableExists(name):
            continue
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {_ident(name)}")


def drop_raw_table(spark: SparkSession, name: str) -> None:
    drop_tables(spark, [name, name + LINES_SUFFIX])


def add_partition(spark: SparkSession, name: str, table: TableSpec, location: str,
                  values) -> None:
    """Register one partition of a table, mapping logical names to folders.

    Every partition level must be given; a missing level raises "Missing
    partition" and registers nothing. Registering twice is no error.
    """
    values = dict(values or {})
    spec = []
    for p in table.partitions:
        value = values.get(p)
        if value is None or str(value).strip() == "":
            raise MappingError(f"Missing partition: {p}")
        text = f"{value:0{partition_width(p)}d}" if isinstance(value, int) else str(value)
        spec.append((p, text))
    folder = "/".join([location.rstrip("/")] + [
        f"{k}={v}" if table.is_hive else v for k, v in spec])
    parts = ", ".join(f"`{k}` = {_quote(v)}" for k, v in spec)
    spark.sql(f"ALTER TABLE {_ident(name)} ADD IF NOT EXISTS PARTITION ({parts}) "
              f"LOCATION {_quote(folder)}")


def set_partition_location(spark: SparkSession, name: str, values, folder: str) -> None:
    """Let a registered partition read another folder from now on."""
    parts = ", ".join(f"`{k}` = {_quote(v)}" for k, v in dict(values).items())
    spark.sql(f"ALTER TABLE {_ident(name)} PARTITION ({parts}) SET LOCATION {_quote(folder)}")


def positional_folders(spark: SparkSession, location: str, depth: int) -> list[list[str]]:
    """Bare partition folders (as lists of level values) holding files."""
    return [levels for levels in storage.subfolders(spark, location, depth)
            if storage.has_data_files(spark, "/".join([location.rstrip("/")] + levels))]


def repair_partitions(spark: SparkSession, name: str, table: TableSpec, location: str,
                      lines_table: bool = False) -> int:
    """Make partitions already on storage visible; returns how many exist.

    Unpartitioned tables and folders without files are skipped. Hive-style
    folders are found by
    ``MSCK REPAIR TABLE``; positional folders are listed and registered.
    """
    if not table.partitions or not storage.has_data_files(spark, location):
        return 0
    target = name + LINES_SUFFIX if lines_table else name
    if table.is_hive:
        spark.sql(f"MSCK REPAIR TABLE {_ident(target)}")
    else:
        for levels in positional_folders(spark, location, len(table.partitions)):
            add_partition(spark, target, table, location, dict(zip(table.partitions, levels)))
    return spark.sql(f"SHOW PARTITIONS {_ident(target)}").count()


def raw_table_lines(spark: SparkSession, name: str, table: TableSpec, prefix=()) -> DataFrame:
    """Physical lines of the registered partitions behind a raw table, with their file metadata."""
    df = spark.table(name + LINES_SUFFIX)
    for k, v in prefix:
        df = df.where(F.col(k) == v)
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     file_name(),
                     F.col("value").alias("line"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     *[F.col(p) for p in table.partitions])


def load_declared(spark: SparkSession, raw_name: str, lake_name: str, table: TableSpec, raw_location: str,
                  partition=None, options: LoadOptions | None = None) -> None:
    """Load a declared raw table into a declared lake table, both by name.

    ``partition`` may name one partition, a prefix such as a year, or nothing;
    an unpartitioned table is always loaded whole. Raw folders found there are
    registered first. The load replaces exactly what lies under the prefix, and
    what it wrote is visible under the table's name at once, with no repair.
    """
    from rawlake.plans.load import convert_lines

    prefix = partition_prefix(table.partitions, partition)
    if prefix and len(prefix) == len(table.partitions):
        add_partition(spark, raw_name + LINES_SUFFIX, table, raw_location, dict(prefix))
    else:
        repair_partitions(spark, raw_name, table, raw_location, lines_table=True)
    rows = convert_lines(raw_table_lines(spark, raw_name, table, prefix), table, options).drop(*dict(prefix))
    open_levels = list(table.partitions[len(prefix):])
    if open_levels:
        rows = rows.hint("rebalance", *open_levels)
    clause = ", ".join([*(f"`{k}` = {_quote(v)}" for k, v in prefix), *(f"`{k}`" for k in open_levels)])
    view = f"loaded_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_ident(lake_name)} {f'PARTITION ({clause})' if clause else ''} "
                  f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def load_declared_partition(spark: SparkSession, raw_name: str, lake_name: str, table: TableSpec,
                            raw_location: str, partition, options: LoadOptions | None = None) -> None:
    """Load one whole partition by name (see ``load_declared``).

    A partition with a missing level raises "Missing partition" before anything
    is registered or written.
    """
    add_partition(spark, raw_name + LINES_SUFFIX, table, raw_location, partition)
    load_declared(spark, raw_name, lake_name, table, raw_location, partition, options)


def read_folders(spark: SparkSession) -> list[str]:
    """Every folder that a table or partition registered in the session's catalog reads."""
    catalog, folders = spark._jsparkSession.sessionState().catalog(), []
    for database in spark.catalog.listDatabases():
        for found in spark.catalog.listTables(database.name):
            if found.isTemporary or found.tableType == "VIEW":
                continue
            name = spark._jvm.org.apache.spark.sql.catalyst.TableIdentifier(
                found.name, spark._jvm.scala.Option.apply(database.name))
            table = catalog.getTableMetadata(name)
            places = [table]
            if table.partitionColumnNames().nonEmpty():
                listed = catalog.listPartitions(name, spark._jvm.scala.Option.empty())
                places = [listed.apply(i) for i in range(listed.size())]
            folders += [place.location().toString().rstrip("/") for place in places]
    return folders


def read_raw_table(spark: SparkSession, name: str, table: TableSpec, prefix=()) -> DataFrame:
    """Rows of a raw table with ``file_name`` and ``line_no`` (position in file).

    Reads the text table behind the view, so line positions can be computed
    from the file splits (see ``with_row_numbers``).
    """
    from rawlake.plans.load import raw_fields
    from rawlake.sources.text import with_row_numbers

    numbered = with_row_numbers(raw_table_lines(spark, name, table, prefix))
    return raw_fields(numbered, table).withColumnRenamed("row_num", "line_no")
