"""ERP check jobs: not-null and key checks on the lake and raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.jobs.common import ErpData
from rawlake.operators.checks import check_not_null, check_unique, check_unique_combination
from rawlake.plans.load import load_table, scan_raw
from rawlake.plans.sinks import read_lake


def _ledger_lake(erp: ErpData) -> DataFrame:
    """``lake_ledger`` read as the ledger lake table, with its declared types."""
    spec = erp.spec("ledger")
    return erp.table("lake_ledger").select(*[F.col(f.name).cast(f.dataType)
                                            for f in spec.lake_schema().fields])


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per partition in each non-nullable ledger lake column."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("ledger")
    columns = [c for c in spec.not_null_columns if c not in spec.partitions]
    return check_not_null(_ledger_lake(erp), columns, spec.partitions)


def check_raw_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL raw fields per folder for the raw columns of non-nullable ledger columns."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("ledger")
    raw = scan_raw(spark, spec, erp.raw_location("ledger"), ())
    columns = [c.raw_name for c in spec.columns if not c.nullable]
    return check_not_null(raw, columns, spec.partitions)


def check_raw_not_null_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing raw keys per movements folder for the non-nullable mapped keys."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("movements")
    raw = scan_raw(spark, spec, erp.raw_location("movements"), ())
    columns = [c.raw_name for c in spec.columns if not c.nullable]
    return check_not_null(raw, columns, spec.partitions)


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated movement event ids within each partition of the movements lake."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("movements")
    lake = f"{erp.run_folder('movements-all')}/lake/{spec.name}"
    load_table(spark, spec, erp.raw_location("movements"), lake, None)
    key = spec.key_columns[0]
    return check_unique(read_lake(spark, lake, spec), key, spec.partitions).select(
        *spec.partitions, key, "occurrences")


def check_unique_combination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ledger key tuples within each lake partition; NULLs group together."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("ledger")
    return check_unique_combination(_ledger_lake(erp), spec.key_columns, spec.partitions).select(
        *spec.partitions, *spec.key_columns, "occurrences")


# Expected-result SQL, DuckDB dialect.
LEDGER_NOT_NULL_SQL = """
SELECT year, month, column_name, null_count FROM (
  SELECT year, month,
         count(*) FILTER (WHERE company IS NULL) AS company, count(*) FILTER (WHERE doc_no IS NULL) AS doc_no,
         count(*) FILTER (WHERE item IS NULL) AS item, count(*) FILTER (WHERE account IS NULL) AS account,
         count(*) FILTER (WHERE amount IS NULL) AS amount, count(*) FILTER (WHERE currency IS NULL) AS currency,
         count(*) FILTER (WHERE posting_date IS NULL) AS posting_date
  FROM lake_ledger GROUP BY year, month)
UNPIVOT (null_count FOR column_name IN (company, doc_no, item, account, amount, currency, posting_date))
"""

LEDGER_RAW_NOT_NULL_SQL = r"""
SELECT year, month, column_name, null_count FROM (
  SELECT year, month,
         count(*) FILTER (WHERE nullif(f[1], '\N') IS NULL) AS col1,
         count(*) FILTER (WHERE nullif(f[2], '\N') IS NULL) AS col2,
         count(*) FILTER (WHERE nullif(f[3], '\N') IS NULL) AS col3,
         count(*) FILTER (WHERE nullif(f[4], '\N') IS NULL) AS col4,
         count(*) FILTER (WHERE nullif(f[6], '\N') IS NULL) AS col6,
         count(*) FILTER (WHERE nullif(f[7], '\N') IS NULL) AS col7,
         count(*) FILTER (WHERE nullif(f[8], '\N') IS NULL) AS col8
  FROM (SELECT year, month, string_split(line, '|') AS f FROM ledger_lines) GROUP BY year, month)
UNPIVOT (null_count FOR column_name IN (col1, col2, col3, col4, col6, col7, col8))
"""

LEDGER_KEY_REPEATS_SQL = """
SELECT year, month, company, doc_no, item, count(*) AS occurrences
FROM lake_ledger GROUP BY year, month, company, doc_no, item HAVING count(*) > 1
"""


def _movement_repeats_sql() -> str:
    from rawlake.jobs.loads import MOVEMENTS_LAKE_SQL

    return (f"SELECT year, month, event_id, count(*) AS occurrences FROM ({MOVEMENTS_LAKE_SQL}) "
            "WHERE event_id IS NOT NULL GROUP BY year, month, event_id HAVING count(*) > 1")


# Expected-result SQL: repeated event ids within each movements lake partition.
MOVEMENT_ID_REPEATS_SQL = _movement_repeats_sql()


def _movement_raw_nulls_sql() -> str:
    from rawlake.jobs.scans import MOVEMENT_JSON_FIELDS_SQL

    return " UNION ALL ".join(
        f"SELECT partition_0 AS year, partition_1 AS month, '{k}' AS column_name, "
        f"count(*) FILTER (WHERE \"{k}\" IS NULL) AS null_count FROM ({MOVEMENT_JSON_FIELDS_SQL}) "
        "GROUP BY ALL" for k in ("id", "shipment", "status", "at"))


# Expected-result SQL: missing raw keys per movements folder.
MOVEMENT_RAW_NOT_NULL_SQL = _movement_raw_nulls_sql()
