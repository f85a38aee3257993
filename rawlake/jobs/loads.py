"""ERP load jobs: monthly, yearly and full reloads, dry runs and backfills.

Each job lands the raw exports (once), seeds a fresh lake from the table
earlier loads left behind, runs the load and returns the lake afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.jobs.common import FLOW, ErpData
from rawlake.plans.load import load_table
from rawlake.plans.sinks import overwrite_lake, read_lake
from rawlake.spec import load_flow

LEDGER_MONTH = {"year": "2024", "month": "12"}


def load_ledger_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace lake partition 2024/12 of the ledger from its raw files."""
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("ledger-month")
    lake = erp.seed_ledger_lake(run)
    load_table(spark, erp.spec("ledger"), erp.raw_location("ledger"), lake, LEDGER_MONTH)
    return erp.lake(lake, "ledger")


def load_ledger_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace one day of a ledger lake that has the default partitions: year, month and day."""
    erp = ErpData(spark, data_dir)
    tables = erp.table("flow_tables").withColumn(
        "partitions", F.when(F.col("target_table") != "ledger", F.col("partitions")))
    spec = load_flow(tables, erp.table("flow_columns"), FLOW,
                     default_partitions="year,month,day").table("ledger")
    raw = erp.landed("ledger_day_lines", spec.partitions, spec)
    lake = f"{erp.run_folder('ledger-day')}/lake/ledger"
    overwrite_lake(erp.table("lake_ledger_day"), lake, spec)
    load_table(spark, spec, raw, lake, {"year": 2024, "month": 3, "day": 5})
    return read_lake(spark, lake, spec)


def reload_ledger_year(spark: SparkSession, data_dir: str, year: str = "2023") -> DataFrame:
    """Replace every lake partition under one year, months without data included."""
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("ledger-year")
    lake = erp.seed_ledger_lake(run)
    load_table(spark, erp.spec("ledger"), erp.raw_location("ledger"), lake, {"year": year})
    return erp.lake(lake, "ledger")


def reload_ledger_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh: the whole ledger lake rebuilt from all raw files."""
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("ledger-full")
    lake = erp.seed_ledger_lake(run)
    load_table(spark, erp.spec("ledger"), erp.raw_location("ledger"), lake, None)
    return erp.lake(lake, "ledger")


def append_ledger_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the converted rows of 2024/12 without clearing anything."""
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("ledger-append")
    lake = erp.seed_ledger_lake(run)
    load_table(spark, erp.spec("ledger"), erp.raw_location("ledger"), lake, LEDGER_MONTH,
               mode="append")
    return erp.lake(lake, "ledger")


def dry_run_ledger_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a 2024/12 load into the existing ledger lake would write; the lake stays as it is."""
    erp = ErpData(spark, data_dir)
    lake = erp.seed_ledger_lake(erp.run_folder("ledger-dry-run"))
    result = load_table(spark, erp.spec("ledger"), erp.raw_location("ledger"), lake,
                        LEDGER_MONTH, dry_run=True)
    return result.rows


def clear_empty_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload 2020/12, which has no raw files: the partition ends up empty."""
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("ledger-clear")
    lake = erp.seed_ledger_lake(run)
    load_table(spark, erp.spec("ledger"), erp.raw_location("ledger"), lake,
               {"year": "2020", "month": "12"})
    return erp.lake(lake, "ledger")


def monthly_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload 2024 twice, then monthly rows, undated rows and signed total."""
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("ledger-totals")
    lake = erp.seed_ledger_lake(run)
    for _ in range(2):
        load_table(spark, erp.spec("ledger"), erp.raw_location("ledger"), lake, {"year": "2024"})
    rows = erp.lake(lake, "ledger").where(F.col("year") == "2024")
    return (rows.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("posting_date").isNull()).alias("n_undated"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount_total")))


def backfill_ledger_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2021/01 to 2024/12 one month at a time, oldest first.

    Each month is one partition overwrite, so a stopped backfill can restart
    from any month and ends in the same table.
    """
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("ledger-backfill")
    lake = erp.seed_ledger_lake(run)
    spec, raw = erp.spec("ledger"), erp.raw_location("ledger")
    for year in range(2021, 2025):
        for month in range(1, 13):
            load_table(spark, spec, raw, lake, {"year": year, "month": month})
    return erp.lake(lake, "ledger")


def load_ledger_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second target on the ledger files: reversed items of 2024/12 only."""
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("reversals")
    spec = erp.spec("ledger_reversals")
    lake = f"{run}/lake/{spec.name}"
    load_table(spark, spec, erp.raw_location("ledger"), lake, LEDGER_MONTH)
    return read_lake(spark, lake, spec).where(
        (F.col("year") == "2024") & (F.col("month") == "12"))


def load_partners_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the unpartitioned partner master from its raw files."""
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("partners")
    spec = erp.spec("partners")
    lake = f"{run}/lake/{spec.name}"
    load_table(spark, spec, erp.raw_location("partners"), lake, LEDGER_MONTH)
    return read_lake(spark, lake, spec)


def reload_movements_year(spark: SparkSession, data_dir: str, year: str = "2024") -> DataFrame:
    """Reload a whole year of movement events from bare year/month folders.

    Starts from a lake holding every folder, then replaces every partition
    under the year; the other years keep their rows.
    """
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("movements-year")
    spec = erp.spec("movements")
    lake = f"{run}/lake/{spec.name}"
    raw = erp.raw_location("movements")
    load_table(spark, spec, raw, lake, None)
    load_table(spark, spec, raw, lake, {"year": year})
    return read_lake(spark, lake, spec)


def load_movements_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2024/12 movement events from bare year/month JSON folders."""
    erp = ErpData(spark, data_dir)
    run = erp.run_folder("movements")
    spec = erp.spec("movements")
    lake = f"{run}/lake/{spec.name}"
    load_table(spark, spec, erp.raw_location("movements"), lake, LEDGER_MONTH)
    return read_lake(spark, lake, spec).where(
        (F.col("year") == "2024") & (F.col("month") == "12"))


# Expected-result SQL, DuckDB dialect, over the tables registered under their own
# names: the lake rows the ledger mapping makes of every data line. Fields are
# cut at '|', '\N' is NULL, '"' is deleted, line 1 of each file is dropped and
# every column is converted by its declared type.
CONVERTED_LEDGER_SQL = r"""
SELECT left(col1, 4) AS company,
       CASE WHEN regexp_full_match(col2, '[+-]?[0-9]+') THEN TRY_CAST(col2 AS BIGINT) END AS doc_no,
       CASE WHEN regexp_full_match(col3, '[+-]?[0-9]+') THEN TRY_CAST(col3 AS SMALLINT) END AS item,
       CASE WHEN regexp_full_match(col4, '[+-]?[0-9]+') THEN TRY_CAST(col4 AS INTEGER) END AS account,
       left(col5, 10) AS partner,
       CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END AS amount,
       rpad(col7, 3, ' ') AS currency,
       CASE WHEN regexp_full_match(col8, '[0-9]{8}') THEN CAST(TRY_STRPTIME(col8, '%Y%m%d') AS DATE) END
         AS posting_date,
       CASE WHEN regexp_full_match(col9, '[0-9]{8} [0-9]{2}[.][0-9]{2}[.][0-9]{2}')
            THEN TRY_STRPTIME(col9, '%Y%m%d %H.%M.%S') END AS entry_ts,
       left(col10, 200) AS item_text,
       CASE WHEN lower(col11) IN ('true', 't', '1') THEN TRUE
            WHEN lower(col11) IN ('false', 'f', '0') THEN FALSE END AS reversed,
       year, month, file_name, line_no, line,
       col1 AS src_company, col2 AS src_doc_no, col3 AS src_item, col4 AS src_account,
       col5 AS src_partner, col6 AS src_amount, col7 AS src_currency, col8 AS src_posting_date,
       col9 AS src_entry_ts, col10 AS src_item_text, col11 AS src_reversed
FROM (
  SELECT *, trim(replace(replace(
           CASE WHEN col6 LIKE '%-' THEN '-' || trim(left(col6, length(col6) - 1)) ELSE col6 END,
           '.', ''), ',', '.')) AS amount_text
  FROM (
    SELECT year, month, file_name, line_no, line,
           replace(nullif(f[1], '\N'), '"', '') AS col1, replace(nullif(f[2], '\N'), '"', '') AS col2,
           replace(nullif(f[3], '\N'), '"', '') AS col3, replace(nullif(f[4], '\N'), '"', '') AS col4,
           replace(nullif(f[5], '\N'), '"', '') AS col5, replace(nullif(f[6], '\N'), '"', '') AS col6,
           replace(nullif(f[7], '\N'), '"', '') AS col7, replace(nullif(f[8], '\N'), '"', '') AS col8,
           replace(nullif(f[9], '\N'), '"', '') AS col9, replace(nullif(f[10], '\N'), '"', '') AS col10,
           replace(nullif(f[11], '\N'), '"', '') AS col11
    FROM (SELECT *, string_split(line, '|') AS f FROM ledger_lines WHERE line_no > 1)
  )
)
"""

LAKE_COLUMNS = ("company, doc_no, item, account, partner, amount, currency, posting_date, "
                "entry_ts, item_text, reversed, year, month")

# Expected-result SQL: the ledger lake after reloading 2024/12.
LEDGER_MONTH_RELOAD_SQL = f"""
SELECT {LAKE_COLUMNS} FROM lake_ledger WHERE NOT (year = '2024' AND month = '12')
UNION ALL
SELECT {LAKE_COLUMNS} FROM ({CONVERTED_LEDGER_SQL}) WHERE year = '2024' AND month = '12'
"""

# Expected-result SQL: the daily ledger lake after reloading 2024/03/05.
_CONVERTED_DAYS_SQL = (CONVERTED_LEDGER_SQL.replace("ledger_lines", "ledger_day_lines")
                       .replace("year, month, file_name", "year, month, day, file_name"))
LEDGER_DAY_RELOAD_SQL = f"""
SELECT {LAKE_COLUMNS}, day FROM lake_ledger_day WHERE NOT (year = '2024' AND month = '03' AND day = '05')
UNION ALL
SELECT {LAKE_COLUMNS}, day FROM ({_CONVERTED_DAYS_SQL}) WHERE year = '2024' AND month = '03' AND day = '05'
"""

# Expected-result SQL: the ledger lake after reloading the year 2023.
LEDGER_YEAR_RELOAD_SQL = f"""
SELECT {LAKE_COLUMNS} FROM lake_ledger WHERE year <> '2023'
UNION ALL
SELECT {LAKE_COLUMNS} FROM ({CONVERTED_LEDGER_SQL}) WHERE year = '2023'
"""

# Expected-result SQL: the ledger lake after a full refresh.
LEDGER_FULL_RELOAD_SQL = f"SELECT {LAKE_COLUMNS} FROM ({CONVERTED_LEDGER_SQL})"

# Expected-result SQL: the ledger lake after appending 2024/12 once.
LEDGER_MONTH_APPEND_SQL = f"""
SELECT {LAKE_COLUMNS} FROM lake_ledger
UNION ALL
SELECT {LAKE_COLUMNS} FROM ({CONVERTED_LEDGER_SQL}) WHERE year = '2024' AND month = '12'
"""

# Expected-result SQL: rows a dry run of the 2024/12 load returns.
LEDGER_MONTH_DRY_RUN_SQL = (f"SELECT {LAKE_COLUMNS} FROM ({CONVERTED_LEDGER_SQL}) "
                            "WHERE year = '2024' AND month = '12'")

# Expected-result SQL: the ledger lake after reloading 2020/12, which has no raw files.
LEDGER_EMPTY_RELOAD_SQL = (f"SELECT {LAKE_COLUMNS} FROM lake_ledger "
                           "WHERE NOT (year = '2020' AND month = '12')")

# Expected-result SQL: the ledger lake after backfilling every month of 2021 to 2024.
LEDGER_BACKFILL_SQL = f"""
SELECT {LAKE_COLUMNS} FROM lake_ledger WHERE year NOT IN ('2021', '2022', '2023', '2024')
UNION ALL
SELECT {LAKE_COLUMNS} FROM ({CONVERTED_LEDGER_SQL})
WHERE year IN ('2021', '2022', '2023', '2024')
"""

# Expected-result SQL: monthly totals of 2024 after reloading the year.
MONTHLY_LEDGER_TOTALS_SQL = f"""
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE posting_date IS NULL) AS n_undated,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM ({CONVERTED_LEDGER_SQL}) WHERE year = '2024' GROUP BY month
"""

# Expected-result SQL: the reversals lake rows of every kept ledger line.
LEDGER_REVERSALS_ALL_SQL = f"""
SELECT doc_no, item,
       CASE WHEN amount IS NULL THEN NULL ELSE TRY_CAST(amount AS DECIMAL(15,2)) END AS reversed_amount,
       posting_date, year, month
FROM ({CONVERTED_LEDGER_SQL})
WHERE replace(nullif(string_split(line, '|')[11], '\\N'), '"', '') IN ('1', 'T', 'true', 'TRUE')
"""

# Expected-result SQL: the reversals lake partition 2024/12.
LEDGER_REVERSALS_SQL = (f"SELECT * FROM ({LEDGER_REVERSALS_ALL_SQL}) "
                        "WHERE year = '2024' AND month = '12'")

# Expected-result SQL: the partner lake rows of every partner data line. Fields are
# cut at ';', '"' is deleted from col1..col6, col7 is parsed as a JSON array
# whose elements are cleaned and cut to eight characters.
PARTNERS_LAKE_SQL = r"""
SELECT CASE WHEN regexp_full_match(col1, '[+-]?[0-9]+') THEN TRY_CAST(col1 AS BIGINT) END AS partner_id,
       left(trim(col2, ' '), 60) AS name,
       rpad(trim(upper(col3), ' '), 2, ' ') AS country,
       CASE WHEN regexp_full_match(col4, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(col4 AS DECIMAL(12,2)) END AS credit_limit,
       CASE WHEN regexp_full_match(col5, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(TRY_STRPTIME(col5, '%d/%m/%Y') AS DATE) END AS created_on,
       CASE WHEN lower(col6) IN ('true', 't', '1') THEN TRUE
            WHEN lower(col6) IN ('false', 'f', '0') THEN FALSE END AS blocked,
       CASE WHEN json_type(CAST(g AS JSON)) = 'ARRAY' AND json_array_length(CAST(g AS JSON)) > 0
            THEN list_transform(CAST(CAST(g AS JSON) AS VARCHAR[]), lambda e: left(replace(e, '"', ''), 8))
       END AS groups,
       file_name, line_no
FROM (
  SELECT file_name, line_no,
         replace(nullif(f[1], '\N'), '"', '') AS col1, replace(nullif(f[2], '\N'), '"', '') AS col2,
         replace(nullif(f[3], '\N'), '"', '') AS col3, replace(nullif(f[4], '\N'), '"', '') AS col4,
         replace(nullif(f[5], '\N'), '"', '') AS col5, replace(nullif(f[6], '\N'), '"', '') AS col6,
         CASE WHEN json_valid(nullif(f[7], '\N')) THEN nullif(f[7], '\N') END AS g
  FROM (SELECT *, string_split(line, ';') AS f FROM partner_lines WHERE line_no > 1)
)
"""

PARTNER_COLUMNS = "partner_id, name, country, credit_limit, created_on, blocked, groups"

# Expected-result SQL: the partner lake after a full refresh.
PARTNERS_FULL_SQL = f"SELECT {PARTNER_COLUMNS} FROM ({PARTNERS_LAKE_SQL})"


def _movements_lake_sql() -> str:
    from rawlake.jobs.conversions import (MOVEMENT_AT_SQL, MOVEMENT_QUANTITIES_SQL,
                                          MOVEMENT_SENT_SQL, MOVEMENT_TAGS_CUT_SQL)
    from rawlake.jobs.scans import MOVEMENT_FIELDS_SQL

    key = "partition_0, partition_1, file_name, line_no"
    return f"""
SELECT CASE WHEN regexp_full_match(f.id, '[+-]?[0-9]+') THEN TRY_CAST(f.id AS BIGINT) END AS event_id,
       left(f.shipment, 12) AS shipment, left(f.partner, 10) AS partner, left(f.status, 10) AS status,
       t.tags, a."at", s.sent, q.qty_double AS qty,
       CASE WHEN lower(f.ok) IN ('true', 't', '1') THEN TRUE
            WHEN lower(f.ok) IN ('false', 'f', '0') THEN FALSE END AS ok,
       left(f.partition_0, 4) AS year, left(f.partition_1, 2) AS month,
       f.partition_0, f.partition_1, f.file_name, f.line_no
FROM ({MOVEMENT_FIELDS_SQL}) f
JOIN ({MOVEMENT_TAGS_CUT_SQL}) t USING ({key})
JOIN ({MOVEMENT_AT_SQL}) a USING ({key})
JOIN ({MOVEMENT_SENT_SQL}) s USING ({key})
JOIN ({MOVEMENT_QUANTITIES_SQL}) q USING ({key})
"""


# Expected-result SQL: the movement lake rows of every non-blank movement line.
MOVEMENTS_LAKE_SQL = _movements_lake_sql()

MOVEMENT_COLUMNS = "event_id, shipment, partner, status, tags, \"at\", sent, qty, ok, year, month"

# Expected-result SQL: the movements lake partition 2024/12 after its load.
MOVEMENTS_MONTH_SQL = (f"SELECT {MOVEMENT_COLUMNS} FROM ({MOVEMENTS_LAKE_SQL}) "
                       "WHERE year = '2024' AND month = '12'")

# Expected-result SQL: the movements lake after a full load and a reload of 2024.
MOVEMENTS_ALL_SQL = f"SELECT {MOVEMENT_COLUMNS} FROM ({MOVEMENTS_LAKE_SQL})"
