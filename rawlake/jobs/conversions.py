"""ERP conversion jobs: each declared type applied to its raw ledger,
partner or movement field, keyed by the line it came from.

The raw values are the cleaned fields a load sees (quotes removed, header
lines dropped for delimited files, blank lines dropped for JSON), so each job
shows exactly what the load writes for that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.functions import convert as cv
from rawlake.jobs.common import ErpData
from rawlake.jobs.scans import (MOVEMENT_FIELDS_SQL, MOVEMENT_TAGS_SQL, ledger_data_lines,
                                partner_data_lines, scan_movements_json)

LEDGER_KEY = ("year", "month", "file_name", "line_no")
MOVEMENT_KEY = ("partition_0", "partition_1", "file_name", "line_no")


def _ledger(spark, data_dir, *cols):
    erp = ErpData(spark, data_dir)
    return ledger_data_lines(erp).select(*LEDGER_KEY, *cols)


def _movements(spark, data_dir, *cols):
    return scan_movements_json(spark, data_dir).select(*MOVEMENT_KEY, *cols)


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document, item and account numbers as bigint, smallint and int."""
    return _ledger(spark, data_dir,
                   cv.cast_integer("col2", "bigint").alias("doc_no"),
                   cv.cast_integer("col3", "smallint").alias("item"),
                   cv.cast_integer("col4", "integer").alias("account"))


def cast_decimal_sap(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAP-formatted ledger amounts as decimal(18,2)."""
    return _ledger(spark, data_dir, cv.cast_decimal_sap("col6", 18, 2).alias("amount"))


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger reversal flags as booleans."""
    return _ledger(spark, data_dir, cv.cast_boolean("col11").alias("reversed"))


def cast_varchar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger texts cut to their declared lengths."""
    spec = ErpData(spark, data_dir).declared("ledger")
    return _ledger(spark, data_dir,
                   *[cv.cast_varchar(spec.column(n).raw_name, spec.column(n).text_length).alias(n)
                     for n in ("company", "partner", "item_text")])


def cast_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger currency codes fitted to char(3)."""
    return _ledger(spark, data_dir, cv.cast_char("col7", 3).alias("currency"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger posting dates in the default compact pattern."""
    return _ledger(spark, data_dir, cv.parse_date("col8").alias("posting_date"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entry times in the default pattern, without zone."""
    return _ledger(spark, data_dir, cv.parse_timestamp("col9").alias("entry_ts"))


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner credit limits in dot-decimal text as decimal(12,2)."""
    erp = ErpData(spark, data_dir)
    return partner_data_lines(erp).select(
        "file_name", "line_no", cv.cast_decimal("col4", 12, 2).alias("credit_limit"))


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement quantities as double and float."""
    return _movements(spark, data_dir,
                      cv.cast_float("qty", double=True).alias("qty_double"),
                      cv.cast_float("qty", double=False).alias("qty_float"))


def cast_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement tags as arrays of strings cut to the declared element length."""
    spec = ErpData(spark, data_dir).declared("movements")
    tags = spec.column("tags")
    return _movements(spark, data_dir,
                      cv.cast_array(cv.parse_array(F.col("tags")), tags.text_length).alias("tags"))


def parse_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement send times in epoch seconds as timestamps to the millisecond."""
    return _movements(spark, data_dir, cv.parse_epoch_seconds("sent").alias("sent"))


def parse_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement event times in epoch milliseconds as whole-second timestamps."""
    return _movements(spark, data_dir, cv.parse_epoch_millis("at").alias("at"))


# Expected-result SQL, DuckDB dialect: cleaned raw ledger fields of data lines.
_LEDGER_DATA_SQL = r"""
SELECT year, month, file_name, line_no,
       replace(nullif(f[2], '\N'), '"', '') AS col2, replace(nullif(f[3], '\N'), '"', '') AS col3,
       replace(nullif(f[4], '\N'), '"', '') AS col4, replace(nullif(f[6], '\N'), '"', '') AS col6,
       replace(nullif(f[7], '\N'), '"', '') AS col7, replace(nullif(f[8], '\N'), '"', '') AS col8,
       replace(nullif(f[9], '\N'), '"', '') AS col9, replace(nullif(f[11], '\N'), '"', '') AS col11,
       replace(nullif(f[1], '\N'), '"', '') AS col1, replace(nullif(f[5], '\N'), '"', '') AS col5,
       replace(nullif(f[10], '\N'), '"', '') AS col10
FROM (SELECT *, string_split(line, '|') AS f FROM ledger_lines WHERE line_no > 1)
"""

# Expected-result SQL: ledger integer fields.
LEDGER_INTEGERS_SQL = f"""
SELECT year, month, file_name, line_no,
       CASE WHEN regexp_full_match(col2, '[+-]?[0-9]+') THEN TRY_CAST(col2 AS BIGINT) END AS doc_no,
       CASE WHEN regexp_full_match(col3, '[+-]?[0-9]+') THEN TRY_CAST(col3 AS SMALLINT) END AS item,
       CASE WHEN regexp_full_match(col4, '[+-]?[0-9]+') THEN TRY_CAST(col4 AS INTEGER) END AS account
FROM ({_LEDGER_DATA_SQL})
"""

# Expected-result SQL: SAP amounts.
LEDGER_SAP_AMOUNTS_SQL = f"""
SELECT year, month, file_name, line_no,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t AS DECIMAL(18,2)) END AS amount
FROM (SELECT *, trim(replace(replace(
        CASE WHEN col6 LIKE '%-' THEN '-' || trim(left(col6, length(col6) - 1)) ELSE col6 END,
        '.', ''), ',', '.')) AS t FROM ({_LEDGER_DATA_SQL}))
"""

# Expected-result SQL: reversal flags.
LEDGER_FLAGS_SQL = f"""
SELECT year, month, file_name, line_no,
       CASE WHEN lower(col11) IN ('true', 't', '1') THEN TRUE
            WHEN lower(col11) IN ('false', 'f', '0') THEN FALSE END AS reversed
FROM ({_LEDGER_DATA_SQL})
"""

# Expected-result SQL: texts cut to their lengths.
LEDGER_TEXTS_SQL = f"""
SELECT year, month, file_name, line_no, left(col1, 4) AS company, left(col5, 10) AS partner,
       left(col10, 200) AS item_text
FROM ({_LEDGER_DATA_SQL})
"""

# Expected-result SQL: currency codes as char(3).
LEDGER_CURRENCIES_SQL = (f"SELECT year, month, file_name, line_no, rpad(col7, 3, ' ') AS currency "
                         f"FROM ({_LEDGER_DATA_SQL})")

# Expected-result SQL: posting dates.
LEDGER_POSTING_DATES_SQL = f"""
SELECT year, month, file_name, line_no,
       CASE WHEN regexp_full_match(col8, '[0-9]{{8}}') THEN CAST(TRY_STRPTIME(col8, '%Y%m%d') AS DATE) END
         AS posting_date
FROM ({_LEDGER_DATA_SQL})
"""

# Expected-result SQL: entry timestamps.
LEDGER_ENTRY_TIMES_SQL = f"""
SELECT year, month, file_name, line_no,
       CASE WHEN regexp_full_match(col9, '[0-9]{{8}} [0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{2}}')
            THEN TRY_STRPTIME(col9, '%Y%m%d %H.%M.%S') END AS entry_ts
FROM ({_LEDGER_DATA_SQL})
"""

# Expected-result SQL: partner credit limits.
PARTNER_CREDIT_LIMITS_SQL = r"""
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t AS DECIMAL(12,2)) END AS credit_limit
FROM (SELECT file_name, line_no, replace(nullif(string_split(line, ';')[4], '\N'), '"', '') AS t
      FROM partner_lines WHERE line_no > 1)
"""

# Expected-result SQL: movement quantities as double and float.
MOVEMENT_QUANTITIES_SQL = f"""
SELECT partition_0, partition_1, file_name, line_no,
       CASE WHEN ok_text THEN TRY_CAST(qty AS DOUBLE) END AS qty_double,
       CASE WHEN ok_text THEN TRY_CAST(qty AS FLOAT) END AS qty_float
FROM (SELECT *, regexp_full_match(qty, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS ok_text
      FROM ({MOVEMENT_FIELDS_SQL}))
"""

# Expected-result SQL: movement tags cut to three characters.
MOVEMENT_TAGS_CUT_SQL = (f"SELECT partition_0, partition_1, file_name, line_no, "
                         f"list_transform(tags, lambda e: left(e, 3)) AS tags "
                         f"FROM ({MOVEMENT_TAGS_SQL})")

# Expected-result SQL: movement send times from epoch seconds.
MOVEMENT_SENT_SQL = f"""
SELECT partition_0, partition_1, file_name, line_no,
       CASE WHEN s BETWEEN -62135596800 AND 253402300799.999
            THEN make_timestamp(CAST(s * 1000 AS BIGINT) * 1000) END AS sent
FROM (SELECT *, CASE WHEN regexp_full_match(sent, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(sent AS DECIMAL(38,3)) END AS s
      FROM ({MOVEMENT_FIELDS_SQL}))
"""

# Expected-result SQL: movement event times from epoch milliseconds, milliseconds dropped.
MOVEMENT_AT_SQL = f"""
SELECT partition_0, partition_1, file_name, line_no,
       CASE WHEN secs BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(secs * 1000000) END AS "at"
FROM (SELECT *, (ms - ms % 1000) // 1000 AS secs
      FROM (SELECT *, CASE WHEN regexp_full_match("at", '[+-]?[0-9]+') THEN TRY_CAST("at" AS BIGINT) END AS ms
            FROM ({MOVEMENT_FIELDS_SQL})))
"""
