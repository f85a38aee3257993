"""ERP ledger jobs: realigned lines, balances, reversals, key discovery and file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawlake.jobs.common import ErpData, result_frame
from rawlake.jobs.loads import CONVERTED_LEDGER_SQL, LAKE_COLUMNS
from rawlake.operators.keys import minimal_keys
from rawlake.operators.pairs import match_one_to_one
from rawlake.plans.load import lake_rows
from rawlake.plans.sinks import overwrite_lake
from rawlake.plans.summaries import range_estimates, write_summaries
from rawlake.sources.fields import rejoin_text_field

# Spellings of the reversal flag, quotes and spaces aside; "\n" is the lower-cased NULL field.
FLAG_TEXTS = ("0", "1", "t", "f", "true", "false", "yes", "x", "\\n", "")


def _is_flag(value: Column) -> Column:
    return F.lower(F.trim(F.replace(value, F.lit('"'), F.lit("")))).isin(*FLAG_TEXTS)


def repair_shifted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger lake with lines realigned whose item text holds a '|'; returns what changed in them."""
    erp = ErpData(spark, data_dir)
    spec, run = erp.spec("ledger"), erp.run_folder("shifted-fields")
    text = [column.name for column in spec.columns].index("item_text") + 1
    rows = lake_rows(spark, spec, erp.raw_location("ledger"), keep=("file_name", "row_num", "realigned"), row_numbers=True,
                     mend=lambda raw: rejoin_text_field(raw, text, spec.field_delimiter, _is_flag))
    # Read once, for the lake and for the report.
    rows.write.parquet(f"{run}/rows")
    staged = spark.read.schema(rows.schema).parquet(f"{run}/rows")
    overwrite_lake(staged, f"{run}/lake/ledger", spec)
    return staged.where("realigned").select("year", "month", "file_name", F.col("row_num").alias("line_no"),
                                            "item_text", "reversed")


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly movement and running balance per company, account and currency, re-sent lines counted once."""
    erp = ErpData(spark, data_dir)
    spec = erp.declared("ledger")
    raw_currency = F.upper(F.trim(F.replace("_src_currency", F.lit('"'), F.lit(""))))
    rows = lake_rows(spark, spec, erp.raw_location("ledger"), keep=("line",), with_sources=True)
    period = F.coalesce(F.date_format("posting_date", "yyyy-MM"), F.concat_ws("-", "year", "month"))
    once = (rows.where("amount IS NOT NULL")
            .select("company", "account", F.rpad(raw_currency, 3, " ").alias("currency"), period.alias("period"), "amount",
                    "year", "month", F.sha2("line", 256).alias("line"))
            .dropDuplicates(["year", "month", "line"]))
    keys = ["company", "account", "currency"]
    monthly = once.groupBy(*keys, "period").agg(F.sum("amount").cast("decimal(28,2)").alias("amount"))
    upto = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("balance", F.sum("amount").over(upto).cast("decimal(28,2)"))


def match_reversals(postings: DataFrame) -> DataFrame:
    """Each reversed posting with the original that it takes back, if one is left for it.

    The original has the same company, account, partner and currency and the
    opposite amount. Among equals, the first reversal takes the first original.
    """
    reversals = postings.where("reversed").withColumn("opposite", -F.col("amount"))
    originals = postings.where("reversed IS NOT TRUE AND amount IS NOT NULL").withColumn("opposite", F.col("amount"))
    found = match_one_to_one(reversals, originals, ["company", "account", "partner", "currency", "opposite"],
                             ["posting_date", "doc_no", "item", "year", "month"])
    return found.select("year", "month", "doc_no", "item", "posting_date", "amount",
                        F.col("match.doc_no").alias("original_doc_no"), F.col("match.item").alias("original_item"),
                        F.col("match.posting_date").alias("original_date"))


def discover_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All smallest sets of columns that identify a row of the ledger lake within its partition."""
    ledger = ErpData(spark, data_dir).table("lake_ledger")
    parts = ["year", "month"]
    found = minimal_keys(ledger, LAKE_COLUMNS.removesuffix(", year, month").split(", "), parts)
    return result_frame(spark, [(",".join(key), len(key)) for key in found], "key_columns string, n_columns int")


def partition_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and about how many partners every range of lake partitions has, from one summary per partition."""
    erp = ErpData(spark, data_dir)
    location, parts = f"{erp.run_folder('partner-sketches')}/ledger", ["year", "month"]
    write_summaries(erp.table("lake_ledger"), location, parts, "partner")
    return range_estimates(spark, location, parts).withColumnRenamed("n_distinct", "approx_partners")


# Expected-result SQL, DuckDB dialect: lines whose reversal flag lies behind field 11.
SHIFTED_FIELDS_SQL = r"""
SELECT year, month, file_name, line_no, left(replace(array_to_string(f[10:9 + taken], '|'), '"', ''), 200) AS item_text,
       CASE WHEN lower(replace(f[10 + taken], '"', '')) IN ('true', 't', '1') THEN TRUE
            WHEN lower(replace(f[10 + taken], '"', '')) IN ('false', 'f', '0') THEN FALSE END AS reversed
FROM (SELECT *, list_position(list_transform(f[11:], lambda v: lower(trim(replace(v, '"', ''), ' ')) IN
                              ('0', '1', 't', 'f', 'true', 'false', 'yes', 'x', '\n', '')), true) AS taken
      FROM (SELECT *, string_split(line, '|') AS f FROM ledger_lines WHERE line_no > 1))
WHERE taken > 1
"""

# Expected-result SQL: movements and balances of the converted ledger lines.
ACCOUNT_BALANCES_SQL = f"""
SELECT *, sum(amount) OVER (PARTITION BY company, account, currency ORDER BY period) AS balance
FROM (SELECT company, account, rpad(upper(trim(src_currency, ' ')), 3, ' ') AS currency,
             coalesce(strftime(posting_date, '%Y-%m'), year || '-' || month) AS period, sum(amount) AS amount
      FROM (SELECT * FROM ({CONVERTED_LEDGER_SQL})
            QUALIFY row_number() OVER (PARTITION BY year, month, line) = 1)
      WHERE amount IS NOT NULL GROUP BY ALL)
"""
