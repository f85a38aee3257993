"""ERP upkeep jobs: preview a reload, compare mappings and headers, migrate and compact the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.jobs.common import FLOW, ErpData
from rawlake.jobs.loads import LAKE_COLUMNS, LEDGER_FULL_RELOAD_SQL
from rawlake.jobs.tables import ErpCatalogRun
from rawlake.operators.compare import changed_groups, mapping_changes
from rawlake.plans import tables as catalog
from rawlake.plans.load import lake_rows
from rawlake.plans.sinks import overwrite_lake
from rawlake.plans.upkeep import carry_over, cluster_table, compact_table
from rawlake.spec import load_flow


def ledger_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger documents that a full reload would change, with their removed and added rows."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("ledger")
    old = erp.table("lake_ledger").select(*[f.name for f in spec.lake_schema()])
    new = lake_rows(spark, spec, erp.raw_location("ledger"))
    return changed_groups(old, new, ["year", "month", "company", "doc_no"])


def compare_mapping_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next mapping version changes in each table's columns."""
    erp = ErpData(spark, data_dir)
    return mapping_changes(erp.table("flow_columns"), erp.table("flow_columns_next"))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw ledger file starts with the mapping's labels, and which are absent."""
    erp = ErpData(spark, data_dir)
    mapped = (erp.table("flow_columns")
              .where((F.col("flow") == FLOW) & (F.col("target_table") == "ledger") & (F.trim("source_name") != "")))
    names = [row.source_name for row in mapped.orderBy("position").select("source_name").collect()]
    labels = F.array(*map(F.lit, names)).cast("array<string>")
    first = (erp.table("ledger_lines").groupBy("year", "month", "file_name")
             .agg(F.min_by("line", "line_no").alias("line")))
    fields = F.split(F.replace("line", F.lit('"'), F.lit("")), "[|]", -1)
    header = (F.when(F.col("fields") == labels, "ok")
              .when(~F.arrays_overlap("fields", labels), "missing").otherwise("changed"))
    return first.withColumn("fields", fields).select(
        "year", "month", "file_name", header.alias("header"),
        F.filter(labels, lambda label: ~F.array_contains("fields", label)).alias("absent_labels"))


def migrate_ledger_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger lake under the next mapping version, made from the lake alone."""
    run = ErpCatalogRun(spark, data_dir, "migrate")
    old = run.erp.declared("ledger")
    new = load_flow(run.erp.table("flow_tables"), run.erp.table("flow_columns_next"), FLOW).table("ledger")
    name, location = run.cat.lake("ledger"), run.lake_location(new)
    overwrite_lake(carry_over(run.erp.table("lake_ledger"), old, new), location, new)
    catalog.create_lake_table(spark, name, new, location)
    catalog.repair_partitions(spark, name, new, location)
    return spark.table(name)


def compact_ledger(erp: ErpData, name: str) -> DataFrame:
    """The declared ledger lake table ``name`` after its small files were put together."""
    compact_table(erp.spark, name, erp.declared("ledger"), f"{erp.run_folder('compact')}/lake/ledger")
    return erp.spark.table(name)


def cluster_ledger_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared ledger lake table after its files were laid out by account and partner."""
    run = ErpCatalogRun(spark, data_dir, "cluster")
    run.seed_ledger_files()
    spec, name = run.erp.declared("ledger"), run.cat.lake("ledger")
    catalog.create_lake_table(spark, name, spec, run.ledger_lake)
    catalog.repair_partitions(spark, name, spec, run.ledger_lake)
    cluster_table(spark, name, spec, f"{run.run}/clustered/ledger", ("account", "partner"))
    return spark.table(name)


# Expected-result SQL, DuckDB dialect: documents whose rows differ from a full reload.
LEDGER_RELOAD_DIFF_SQL = f"""
SELECT year, month, company, doc_no, sum(greatest(-change, 0)) AS n_removed, sum(greatest(change, 0)) AS n_added
FROM (SELECT {LAKE_COLUMNS}, sum(one) AS change
      FROM (SELECT {LAKE_COLUMNS}, -1 AS one FROM lake_ledger
            UNION ALL SELECT {LAKE_COLUMNS}, 1 FROM ({LEDGER_FULL_RELOAD_SQL}))
      GROUP BY ALL)
WHERE change <> 0 GROUP BY ALL
"""

# Expected-result SQL: the first line of each ledger file against the mapping's labels.
LEDGER_HEADERS_SQL = """
SELECT year, month, file_name,
       CASE WHEN fields = labels THEN 'ok' WHEN NOT list_has_any(fields, labels) THEN 'missing' ELSE 'changed' END
         AS header,
       list_filter(labels, lambda label: NOT list_contains(fields, label)) AS absent_labels
FROM (SELECT year, month, file_name, string_split(replace(arg_min(line, line_no), '"', ''), '|') AS fields
      FROM ledger_lines GROUP BY ALL),
     (SELECT list(source_name ORDER BY position) AS labels FROM flow_columns
      WHERE flow = 'erp' AND target_table = 'ledger' AND trim(source_name) <> '')
"""

# Expected-result SQL: the ledger lake with its account column renamed and a cost centre added.
MIGRATED_LEDGER_SQL = """
SELECT company, doc_no, item, account AS gl_account, partner, amount, currency, posting_date, entry_ts, item_text,
       reversed, CAST(NULL AS VARCHAR) AS cost_center, year, month FROM lake_ledger
"""
