"""ERP raw-zone jobs: landing, scanning, line numbers and row shaping.

Every job reads the landed raw files (landing them first if needed), so the
work is done on files exactly as a source system delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.jobs.common import ErpData
from rawlake.operators.shape import (clean_raw, empty_array_to_null, filter_where,
                                     project_partitions, remove_quotes, source_of)
from rawlake.plans.load import raw_fields, scan_raw
from rawlake.sources.fields import delimited_fields, non_blank
from rawlake.sources.landing import land_raw
from rawlake.sources.text import scan_lines, with_row_numbers
from rawlake.spec import partition_prefix

LEDGER_FIELDS = [f"col{i}" for i in range(1, 12)]


def _landed_lines(erp: ErpData, source: str, partitions, hive: bool, prefix=()) -> DataFrame:
    """Physical lines of a landed raw source with their position in the file."""
    lines = scan_lines(erp.spark, erp.raw_location(source), partitions, hive, list(prefix))
    return with_row_numbers(lines).withColumnRenamed("row_num", "line_no")


def land_ledger_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ledger lines as hive-style files in a fresh raw folder, read back."""
    erp = ErpData(spark, data_dir)
    location = f"{erp.run_folder('land-ledger')}/raw/gl"
    land_raw(erp.table("ledger_lines"), location, ("year", "month"), hive=True)
    lines = with_row_numbers(scan_lines(spark, location, ("year", "month"), True))
    return lines.select("year", "month", "file_name", F.col("row_num").alias("line_no"), "line")


def land_movements_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the movement lines into bare year/month folders, read back."""
    erp = ErpData(spark, data_dir)
    location = f"{erp.run_folder('land-movements')}/raw/mv"
    levels = ("partition_0", "partition_1")
    land_raw(erp.table("movement_lines"), location, levels, hive=False)
    lines = with_row_numbers(scan_lines(spark, location, levels, False))
    return lines.select(*levels, "file_name", F.col("row_num").alias("line_no"), "line")


def land_partners_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the partner master lines as unpartitioned files, read back."""
    erp = ErpData(spark, data_dir)
    location = f"{erp.run_folder('land-partners')}/raw/partners"
    land_raw(erp.table("partner_lines"), location)
    lines = with_row_numbers(scan_lines(spark, location))
    return lines.select("file_name", F.col("row_num").alias("line_no"), "line")


def scan_ledger_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw ledger line cut at '|' into col1..col11, headers and blanks included."""
    erp = ErpData(spark, data_dir)
    lines = _landed_lines(erp, "ledger", ("year", "month"), True)
    return lines.select("year", "month", "file_name", "line_no",
                        *delimited_fields(F.col("line"), 11, "|"))


def scan_movements_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw movement JSON lines as lower-case string columns, keys in any case."""
    erp = ErpData(spark, data_dir)
    spec = erp.declared("movements")
    lines = _landed_lines(erp, "movements", ("partition_0", "partition_1"), False)
    fields = raw_fields(lines.withColumnRenamed("line_no", "row_num"), _positional(spec))
    return fields.select("partition_0", "partition_1", "file_name",
                         F.col("row_num").alias("line_no"), *spec.raw_columns)


def _positional(spec):
    """The movements mapping with its folder levels named as they are stored."""
    from dataclasses import replace

    return replace(spec, partitions=("partition_0", "partition_1"))


def scan_compressed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger files read whether gzip-compressed or plain, mixed in one folder."""
    erp = ErpData(spark, data_dir)
    lines = _landed_lines(erp, "ledger", ("year", "month"), True)
    return lines.select("year", "month", "file_name", "line_no", "line")


def scan_hive_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """year=/month= folders of the raw ledger as strings, with their line counts."""
    erp = ErpData(spark, data_dir)
    lines = scan_lines(spark, erp.raw_location("ledger"), ("year", "month"), True)
    return lines.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_lines"))


def scan_positional_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare year/month folders of raw movements named by the mapping, with line counts."""
    erp = ErpData(spark, data_dir)
    spec = erp.declared("movements")
    lines = scan_lines(spark, erp.raw_location("movements"), spec.partitions, spec.is_hive)
    return lines.groupBy(*spec.partitions).agg(F.count(F.lit(1)).alias("n_lines"))


def file_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw ledger line with its 1-based position within its file."""
    erp = ErpData(spark, data_dir)
    lines = with_row_numbers(scan_lines(spark, erp.raw_location("ledger"), ("year", "month"), True))
    return lines.select("year", "month", "file_name", "line", "row_num")


def filter_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the raw ledger lines of folder year=2022/month=02."""
    erp = ErpData(spark, data_dir)
    prefix = partition_prefix(("year", "month"), {"year": "2022", "month": "02"})
    lines = _landed_lines(erp, "ledger", ("year", "month"), True, prefix)
    return lines.select("file_name", "line_no", "line")


def filter_where_header_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reversals mapping's free SQL filter over cleaned raw strings and row numbers."""
    erp = ErpData(spark, data_dir)
    spec = erp.declared("ledger_reversals")
    raw = scan_raw(spark, spec, erp.raw_location("ledger"), (), row_numbers=True)
    kept = filter_where(clean_raw(raw, spec), spec.where_condition)
    return kept.select("year", "month", "file_name", F.col("row_num").alias("line_no"),
                       "col2", "col11")


def remove_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger fields with every configured quote string deleted."""
    erp = ErpData(spark, data_dir)
    spec = erp.declared("ledger")
    lines = _landed_lines(erp, "ledger", ("year", "month"), True)
    fields = lines.select("year", "month", "file_name", "line_no",
                          *delimited_fields(F.col("line"), 11, spec.field_delimiter))
    return fields.select("year", "month", "file_name", "line_no",
                         *[remove_quotes(F.col(c), spec.remove_quotes).alias(c)
                           for c in LEDGER_FIELDS])


def empty_array_to_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement tags as arrays of strings; empty, missing or non-arrays are NULL."""
    raw = _movement_fields(spark, data_dir)
    return raw.select("partition_0", "partition_1", "file_name", "line_no",
                      empty_array_to_null(F.col("tags")).alias("tags"))


def _movement_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_movements_json(spark, data_dir)


def ledger_data_lines(erp: ErpData, table: str = "ledger") -> DataFrame:
    """Cleaned raw fields of ledger data lines (line 2 onward), with line_no."""
    spec = erp.declared(table)
    raw = scan_raw(erp.spark, spec, erp.raw_location("ledger"), (), row_numbers=True)
    cleaned = clean_raw(raw, spec).where(F.col("row_num") > 1)
    return cleaned.withColumnRenamed("row_num", "line_no")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw positional ledger columns renamed to the mapping's target names, unconverted."""
    erp = ErpData(spark, data_dir)
    spec = erp.declared("ledger")
    rows = ledger_data_lines(erp)
    return rows.select("file_name", "line_no",
                       *[source_of(c, spec).alias(c.name) for c in spec.columns],
                       *project_partitions(spec))


def partner_data_lines(erp: ErpData) -> DataFrame:
    """Cleaned raw partner fields of data lines (line 2 onward), with line_no."""
    spec = erp.declared("partners")
    raw = scan_raw(erp.spark, spec, erp.raw_location("partners"), (), row_numbers=True)
    cleaned = clean_raw(raw, spec).where(F.col("row_num") > 1)
    return cleaned.withColumnRenamed("row_num", "line_no")


def project_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner name and country computed from the mapping's SQL formulas."""
    from rawlake.functions.convert import convert

    erp = ErpData(spark, data_dir)
    spec = erp.declared("partners")
    rows = partner_data_lines(erp)
    cols = [convert(spec.column(n), spec, source_of(spec.column(n), spec)).alias(n)
            for n in ("name", "country")]
    return rows.select("file_name", "line_no", *cols)


def project_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement rows with year and month appended from their folders at fixed widths."""
    erp = ErpData(spark, data_dir)
    spec = erp.declared("movements")
    lines = _landed_lines(erp, "movements", ("partition_0", "partition_1"), False)
    rows = lines.where(non_blank(F.col("line")))
    return rows.select("partition_0", "partition_1", "file_name", "line_no",
                       F.substring("partition_0", 1, 4).alias(spec.partitions[0]),
                       F.substring("partition_1", 1, 2).alias(spec.partitions[1]))


# Expected-result SQL, DuckDB dialect, over the raw line tables.
LEDGER_FIELDS_SQL = ("SELECT year, month, file_name, line_no, "
                     + ", ".join(f"nullif(string_split(line, '|')[{i}], '\\N') AS col{i}"
                                 for i in range(1, 12))
                     + " FROM ledger_lines")

LEDGER_UNQUOTED_FIELDS_SQL = ("SELECT year, month, file_name, line_no, "
                              + ", ".join(f"replace(col{i}, '\"', '') AS col{i}" for i in range(1, 12))
                              + f" FROM ({LEDGER_FIELDS_SQL})")

LEDGER_LINES_SQL = "SELECT year, month, file_name, line_no, line FROM ledger_lines"

PARTNER_LINES_SQL = "SELECT file_name, line_no, line FROM partner_lines"

MOVEMENT_LINES_SQL = ("SELECT partition_0, partition_1, file_name, line_no, line "
                      "FROM movement_lines")

LEDGER_FOLDER_LINES_SQL = ("SELECT year, month, count(*) AS n_lines FROM ledger_lines "
                           "GROUP BY year, month")

MOVEMENT_FOLDER_LINES_SQL = ("SELECT partition_0 AS year, partition_1 AS month, count(*) AS n_lines "
                             "FROM movement_lines GROUP BY 1, 2")

LEDGER_ROW_NUMBERS_SQL = ("SELECT year, month, file_name, line, line_no AS row_num "
                          "FROM ledger_lines")

LEDGER_FOLDER_2022_02_SQL = ("SELECT file_name, line_no, line FROM ledger_lines "
                             "WHERE year = '2022' AND month = '02'")

REVERSAL_FILTER_SQL = (f"SELECT year, month, file_name, line_no, col2, col11 "
                       f"FROM ({LEDGER_UNQUOTED_FIELDS_SQL}) "
                       "WHERE line_no > 1 AND col11 IN ('1', 'T', 'true', 'TRUE')")

LEDGER_RENAMED_SQL = ("SELECT file_name, line_no, col1 AS company, col2 AS doc_no, col3 AS item, "
                      "col4 AS account, col5 AS partner, col6 AS amount, col7 AS currency, "
                      "col8 AS posting_date, col9 AS entry_ts, col10 AS item_text, col11 AS reversed, "
                      f"year, month FROM ({LEDGER_UNQUOTED_FIELDS_SQL}) WHERE line_no > 1")

PARTNER_FORMULA_SQL = r"""
SELECT file_name, line_no,
       left(trim(replace(nullif(string_split(line, ';')[2], '\N'), '"', ''), ' '), 60) AS name,
       rpad(trim(upper(replace(nullif(string_split(line, ';')[3], '\N'), '"', '')), ' '), 2, ' ')
         AS country
FROM partner_lines WHERE line_no > 1
"""

MOVEMENT_PARTITIONS_SQL = ("SELECT partition_0, partition_1, file_name, line_no, "
                           "left(partition_0, 4) AS year, left(partition_1, 2) AS month "
                           "FROM movement_lines WHERE trim(line) <> ''")

# Expected-result SQL, DuckDB dialect: the nine mapped keys of every non-blank
# movement line as text, keys matched in any case (first match wins).
MOVEMENT_KEYS = ("id", "shipment", "partner", "status", "tags", "at", "sent", "qty", "ok")


def _movement_key_sql(key: str) -> str:
    path = f"""'$."' || list_filter(json_keys(j), lambda x: lower(x) = '{key}')[1] || '"'"""
    value = f"json_extract(j, {path})"
    return (f"CASE json_type({value}) WHEN 'VARCHAR' THEN json_extract_string(j, {path}) "
            f"WHEN 'NULL' THEN NULL ELSE CAST({value} AS VARCHAR) END AS \"{key}\"")


MOVEMENT_JSON_FIELDS_SQL = (
    "SELECT partition_0, partition_1, file_name, line_no, "
    + ", ".join(_movement_key_sql(k) for k in MOVEMENT_KEYS)
    + " FROM (SELECT *, CASE WHEN json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT' "
      "THEN CAST(line AS JSON) END AS j FROM movement_lines WHERE trim(line) <> '')")

# Expected-result SQL: movement tags as arrays, empty or non-arrays NULL, uncut.
MOVEMENT_TAGS_SQL = f"""
SELECT partition_0, partition_1, file_name, line_no,
       CASE WHEN json_type(CAST(t AS JSON)) = 'ARRAY' AND json_array_length(CAST(t AS JSON)) > 0
            THEN CAST(CAST(t AS JSON) AS VARCHAR[]) END AS tags
FROM (SELECT *, CASE WHEN json_valid(tags) THEN tags END AS t FROM ({MOVEMENT_JSON_FIELDS_SQL}))
"""

MOVEMENT_FIELDS_SQL = MOVEMENT_JSON_FIELDS_SQL
