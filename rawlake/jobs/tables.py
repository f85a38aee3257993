"""ERP catalog jobs: declare, drop, repair and register the flow's tables,
re-declare after a mapping change, and validate the mappings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.jobs.common import ErpData, result_frame
from rawlake.jobs.flows import RAW_SOURCE
from rawlake.operators.validate import mapping_violations
from rawlake.plans import tables as catalog
from rawlake.plans.provision import Catalog, load_provisioned_flow, provision_flow, raw_owner
from rawlake.plans.sinks import overwrite_lake
from rawlake.sources import storage
from rawlake.spec import ColumnSpec, FlowSpec, MappingError, TableSpec, partition_prefix


class ErpCatalogRun:
    def __init__(self, spark: SparkSession, data_dir: str, purpose: str):
        self.erp = ErpData(spark, data_dir)
        self.run = self.erp.run_folder(purpose)
        self.cat = Catalog(spark, f"{self.run}/catalog")
        self.ledger_lake = f"{self.run}/lake/ledger"

    def raw_location(self, table: TableSpec) -> str:
        return self.erp.raw_location(RAW_SOURCE[table.name])

    def lake_location(self, table: TableSpec) -> str:
        return f"{self.run}/lake/{table.name}"

    def seed_ledger_files(self) -> None:
        overwrite_lake(self.erp.table("lake_ledger"), self.ledger_lake, self.erp.declared("ledger"))


REPORT_SCHEMA = "table_name string, zone string, n_columns int, n_partitions bigint"


def provision_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare raw and lake tables of every active erp table over existing files."""
    run = ErpCatalogRun(spark, data_dir, "provision")
    run.seed_ledger_files()
    flow = run.erp.flow()
    provision_flow(spark, flow, run.cat, run.raw_location, run.lake_location)
    report = provision_flow(spark, flow, run.cat, run.raw_location, run.lake_location)
    return result_frame(spark, report, REPORT_SCHEMA)


def create_raw_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ledger files as an all-string, year/month-partitioned table."""
    run = ErpCatalogRun(spark, data_dir, "raw-table")
    spec = run.erp.spec("ledger")
    name = run.cat.raw("ledger")
    catalog.create_raw_table(spark, name, spec, run.raw_location(spec))
    catalog.repair_partitions(spark, name, spec, run.raw_location(spec), lines_table=True)
    rows = catalog.read_raw_table(spark, name, spec)
    return rows.select("file_name", "line_no", *spec.raw_columns, *spec.partitions)


def create_lake_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ledger lake table declared over existing Parquet folders."""
    run = ErpCatalogRun(spark, data_dir, "lake-table")
    run.seed_ledger_files()
    spec = run.erp.spec("ledger")
    name = run.cat.lake("ledger")
    catalog.create_lake_table(spark, name, spec, run.ledger_lake)
    catalog.repair_partitions(spark, name, spec, run.ledger_lake)
    return spark.table(name)


def repair_lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions that arrived after the lake table was declared, made visible."""
    run = ErpCatalogRun(spark, data_dir, "repair")
    spec = run.erp.declared("ledger")
    name = run.cat.lake("ledger")
    catalog.create_lake_table(spark, name, spec, run.ledger_lake)
    run.seed_ledger_files()
    catalog.repair_partitions(spark, name, spec, run.ledger_lake)
    return spark.table(name).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))


def drop_flow_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the erp raw and lake tables, keeping every data file."""
    run = ErpCatalogRun(spark, data_dir, "drop")
    run.seed_ledger_files()
    flow = run.erp.flow()
    provision_flow(spark, flow, run.cat, run.raw_location, run.lake_location)
    before = {}
    targets = []
    for t in flow.active_tables():
        owner = raw_owner(flow, t)
        targets.append((t.name, "raw", run.cat.raw(owner.name), run.raw_location(owner)))
        targets.append((t.name, "lake", run.cat.lake(t.name), run.lake_location(t)))
    for _, _, name, location in targets:
        before[location] = storage.content_summary(spark, location)
    for _, zone, name, _ in targets:
        if zone == "raw":
            catalog.drop_raw_table(spark, name)
        else:
            catalog.drop_tables(spark, [name])
    rows = []
    for table, zone, name, location in targets:
        kept = storage.content_summary(spark, location) == before[location]
        exists = spark.catalog.tableExists(name) or spark.catalog.tableExists(
            name + catalog.LINES_SUFFIX)
        rows.append((table, zone, exists, kept))
    return result_frame(spark, rows,
                        "table_name string, zone string, exists_after boolean, files_kept boolean")


def register_raw_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw movements partition 2024/12 (a bare folder) and read it back."""
    run = ErpCatalogRun(spark, data_dir, "register")
    spec = run.erp.declared("movements")
    name = run.cat.raw("movements")
    location = run.raw_location(spec)
    catalog.create_raw_table(spark, name, spec, location)
    lines = name + catalog.LINES_SUFFIX
    try:
        catalog.add_partition(spark, lines, spec, location, {"month": "12"})
    except MappingError:
        pass  # an incomplete partition is rejected before anything is registered
    for _ in range(2):
        catalog.add_partition(spark, lines, spec, location, {"year": "2024", "month": "12"})
    prefix = partition_prefix(spec.partitions, {"year": "2024", "month": "12"})
    rows = catalog.read_raw_table(spark, name, spec, prefix)
    return rows.select("file_name", "line_no", *spec.partitions)


def load_movements_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every movements month through its declared tables and read the lake by name."""
    run = ErpCatalogRun(spark, data_dir, "by-name")
    spec = run.erp.spec("movements")
    raw, lake, location = run.cat.raw(spec.name), run.cat.lake(spec.name), run.raw_location(spec)
    catalog.create_raw_table(spark, raw, spec, location)
    catalog.create_lake_table(spark, lake, spec, run.lake_location(spec))
    for levels in catalog.positional_folders(spark, location, len(spec.partitions)):
        catalog.load_declared_partition(spark, raw, lake, spec, location,
                                        dict(zip(spec.partitions, levels)))
    return spark.table(lake)


def load_flow_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole erp flow and then 2023 again through declared tables; rows per table and partition."""
    run = ErpCatalogRun(spark, data_dir, "flow-by-name")
    run.seed_ledger_files()
    flow = run.erp.flow()
    provision_flow(spark, flow, run.cat, run.raw_location, run.lake_location)
    load_provisioned_flow(spark, flow, run.cat, run.raw_location)
    loaded = load_provisioned_flow(spark, flow, run.cat, run.raw_location, {"year": "2023"})
    counts = None
    for result in loaded:
        parts = [F.col(p) if p in result.rows.columns else F.lit(None).cast("string").alias(p) for p in ("year", "month")]
        one = result.rows.select(F.lit(result.table).alias("table_name"), *parts).groupBy("table_name", "year", "month").count()
        counts = one if counts is None else counts.union(one)
    return counts.withColumnRenamed("count", "n_rows")


def schema_change_reprovision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a nullable column to the ledger mapping and re-declare its tables.

    No file is rewritten: the re-declared lake table reads the new column as
    NULL from the existing Parquet files.
    """
    run = ErpCatalogRun(spark, data_dir, "reprovision")
    run.seed_ledger_files()
    flow = run.erp.flow()
    provision_flow(spark, flow, run.cat, run.raw_location, run.lake_location, tables=["ledger"])
    ledger = flow.table("ledger")
    added = ColumnSpec(position=max(c.position for c in ledger.columns) + 1, source_name="COST_CENTER",
                       name="cost_center", data_type="varchar", length="10", nullable=True,
                       description="Cost center", raw_name=f"col{len(ledger.columns) + 1}")
    changed = FlowSpec(flow.name, tuple(t.with_column(added) if t.name == "ledger" else t
                                        for t in flow.tables))
    provision_flow(spark, changed, run.cat, run.raw_location, run.lake_location, tables=["ledger"])
    return spark.table(run.cat.lake("ledger"))


def validate_flow_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule violation of every flow's table and column mappings."""
    erp = ErpData(spark, data_dir)
    return mapping_violations(erp.table("flow_tables"), erp.table("flow_columns"))


# Expected-result SQL, DuckDB dialect.
LAKE_LEDGER_ROWS_SQL = ("SELECT company, doc_no, item, account, partner, amount, currency, "
                        "posting_date, entry_ts, item_text, reversed, year, month FROM lake_ledger")

LAKE_LEDGER_PARTITIONS_SQL = ("SELECT year, month, count(*) AS n_rows FROM lake_ledger "
                              "GROUP BY year, month")

LAKE_LEDGER_WITH_COST_CENTER_SQL = (
    "SELECT company, doc_no, item, account, partner, amount, currency, posting_date, entry_ts, "
    "item_text, reversed, CAST(NULL AS VARCHAR) AS cost_center, year, month FROM lake_ledger")

RAW_LEDGER_TABLE_SQL = ("SELECT file_name, line_no, "
                        + ", ".join(f"nullif(string_split(line, '|')[{i}], '\\N') AS col{i}"
                                    for i in range(1, 12))
                        + ", year, month FROM ledger_lines")

RAW_MOVEMENTS_2024_12_SQL = ("SELECT file_name, line_no, partition_0 AS year, partition_1 AS month "
                             "FROM movement_lines WHERE partition_0 = '2024' AND partition_1 = '12' "
                             "AND trim(line) <> ''")

_ACTIVE_ERP_TABLES = ("SELECT target_table FROM flow_tables WHERE flow = 'erp' AND "
                      "lower(coalesce(exclude_table, '')) NOT IN ('yes', 'y', 'true', 't', 'si', '1')")

DROPPED_TABLES_SQL = (f"SELECT target_table AS table_name, 'raw' AS zone, false AS exists_after, "
                      f"true AS files_kept FROM ({_ACTIVE_ERP_TABLES}) UNION ALL "
                      f"SELECT target_table, 'lake', false, true FROM ({_ACTIVE_ERP_TABLES})")

# Expected-result SQL: tables declared by provisioning the erp flow over existing files.
PROVISIONED_TABLES_SQL = """
SELECT 'ledger' AS table_name, 'raw' AS zone, 13 AS n_columns,
       (SELECT count(*) FROM (SELECT DISTINCT year, month FROM ledger_lines)) AS n_partitions
UNION ALL SELECT 'partners', 'raw', 7, 0
UNION ALL SELECT 'movements', 'raw', 11,
       (SELECT count(*) FROM (SELECT DISTINCT partition_0, partition_1 FROM movement_lines))
UNION ALL SELECT 'ledger', 'lake', 13, (SELECT count(*) FROM (SELECT DISTINCT year, month FROM lake_ledger))
UNION ALL SELECT 'ledger_reversals', 'lake', 6, 0
UNION ALL SELECT 'partners', 'lake', 7, 0
UNION ALL SELECT 'movements', 'lake', 11, 0
"""

# Expected-result SQL: mapping rule violations of every flow.
MAPPING_VIOLATIONS_SQL = """
WITH t AS (
  SELECT *, row_number() OVER () AS ord FROM flow_tables
), active AS (
  SELECT * FROM t WHERE lower(trim(coalesce(exclude_table, ''))) NOT IN ('yes', 'y', 'true', 't', 'si', '1')
), c AS (
  SELECT fc.flow, fc.target_table, fc.position, lower(trim(coalesce(fc.new_name, ''))) AS name,
         regexp_replace(lower(coalesce(fc.data_type, '')), '\\s+', '', 'g') AS kind,
         list_transform(list_filter(string_split(coalesce(a.partitions, ''), ','),
                                    lambda p: trim(p) <> ''), lambda p: lower(trim(p))) AS parts
  FROM flow_columns fc JOIN active a ON fc.flow = a.flow AND fc.target_table = a.target_table
  WHERE trim(coalesce(fc.source_name, '')) <> ''
), d AS (
  SELECT *, row_number() OVER (PARTITION BY flow, target_table, name ORDER BY position) AS dup FROM c
)
SELECT flow, target_table, CAST(NULL AS INTEGER) AS position, 'bad_style' AS rule FROM active
WHERE lower(trim(coalesce(partitions_style, ''))) NOT IN ('hive', 'non-hive', '')
UNION ALL
SELECT flow, target_table, NULL, 'duplicate_table' FROM (
  SELECT *, row_number() OVER (PARTITION BY flow, lower(trim(target_table)) ORDER BY ord) AS n FROM active)
WHERE n > 1
UNION ALL SELECT flow, target_table, position, 'blank_name' FROM d WHERE name = ''
UNION ALL SELECT flow, target_table, position, 'bad_name' FROM d WHERE name <> '' AND regexp_matches(name, '[. -]')
UNION ALL SELECT flow, target_table, position, 'duplicate_name' FROM d WHERE name <> '' AND dup > 1
UNION ALL SELECT flow, target_table, position, 'partition_clash' FROM d WHERE list_contains(parts, name)
UNION ALL SELECT flow, target_table, position, 'bad_type' FROM d
WHERE kind NOT IN ('char', 'varchar', 'decimal', 'float', 'double', 'date', 'timestamp', 'boolean',
                   'tinyint', 'smallint', 'integer', 'bigint', 'array<char>', 'array<varchar>')
"""


def _flow_partitions_sql() -> str:
    from rawlake.jobs.loads import CONVERTED_LEDGER_SQL, LEDGER_REVERSALS_ALL_SQL, MOVEMENTS_LAKE_SQL, PARTNERS_FULL_SQL

    return " UNION ALL ".join([
        *(f"SELECT '{name}' AS table_name, year, month, count(*) AS n_rows FROM ({rows}) GROUP BY ALL" for name, rows in (
            ("ledger", CONVERTED_LEDGER_SQL), ("ledger_reversals", LEDGER_REVERSALS_ALL_SQL), ("movements", MOVEMENTS_LAKE_SQL))),
        f"SELECT 'partners', NULL, NULL, count(*) FROM ({PARTNERS_FULL_SQL})"])


# Expected-result SQL: rows per table and partition after a full load of the flow.
FLOW_PARTITION_ROWS_SQL = _flow_partitions_sql()
