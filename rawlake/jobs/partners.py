"""ERP business-partner jobs: current partners, their history, references to them and similar names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.jobs.common import ErpData
from rawlake.jobs.loads import PARTNER_COLUMNS, PARTNERS_FULL_SQL, PARTNERS_LAKE_SQL
from rawlake.operators.checks import reference_number, unknown_references
from rawlake.operators.pairs import similar_names
from rawlake.plans.history import add_delivery, read_history, with_valid_version
from rawlake.plans.load import lake_rows


def merge_partner_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per partner: the values of its last line, files taken in name order."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("partners")
    rows = lake_rows(spark, spec, erp.raw_location("partners"), keep=("file_name", "row_num"), row_numbers=True)
    values = [c.name for c in spec.columns if c.name != "partner_id"]
    last = F.max_by(F.struct(*values), F.struct("file_name", "row_num"))
    return (rows.where("partner_id IS NOT NULL").groupBy("partner_id").agg(last.alias("last"))
            .select(*[F.col("partner_id" if c.name == "partner_id" else f"last.{c.name}")
                      for c in spec.columns]))


def partner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each partner, with the file that brought it and the one that replaced it."""
    erp = ErpData(spark, data_dir)
    spec, run = erp.spec("partners"), erp.run_folder("partner-history")
    rows = lake_rows(spark, spec, erp.raw_location("partners"), keep=("file_name", "row_num"), row_numbers=True)
    names = [c.name for c in spec.columns]
    last = F.max_by(F.struct(*names), "row_num").alias("last")
    # Converted once; each update then reads its own file's partners.
    (rows.where("partner_id IS NOT NULL").groupBy("partner_id", "file_name").agg(last).select("last.*", "file_name")
     .write.parquet(f"{run}/deliveries"))
    deliveries = spark.read.parquet(f"{run}/deliveries")
    files = sorted(row.file_name for row in deliveries.select("file_name").distinct().collect())
    for file in files:
        add_delivery(deliveries.where(F.col("file_name") == file).select(*names), f"{run}/history", "partner_id", file)
    return read_history(spark, f"{run}/history", "partner_id", deliveries.select(*names).schema)


def postings_with_partner(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Ledger rows with name, country and block of the partner version valid on their posting date.

    ``versions`` is a partner history with ``valid_from`` dates.
    """
    values = F.struct("name", "country", "blocked").alias("values")
    known = versions.select(F.col("partner_id").cast("string").alias("number"), "version", "valid_from", values)
    found = with_valid_version(ledger.withColumn("number", reference_number("partner")), known, "number", "posting_date")
    return found.select("year", "month", "company", "doc_no", "item", "partner", "posting_date", "amount",
                        F.col("values.name").alias("partner_name"), F.col("values.country").alias("partner_country"),
                        F.col("values.blocked").alias("partner_blocked"))


def similar_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of partner names that nearly agree, with the number of partners of each."""
    name = F.trim(F.regexp_replace(F.lower("name"), r"\s+", " ")).alias("name")
    partners = merge_partner_updates(spark, data_dir).select(name).where("name != ''").groupBy("name").count()
    named = [partners.select(F.col("name").alias(f"name_{side}"), F.col("count").alias(f"partners_{side}")) for side in "ab"]
    return (similar_names(partners.select("name")).join(named[0], "name_a").join(named[1], "name_b")
            .select("name_a", "name_b", "similarity", "partners_a", "partners_b"))


def check_partner_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows per partition and partner that the partner master doesn't know."""
    erp = ErpData(spark, data_dir)
    master = lake_rows(spark, erp.spec("partners"), erp.raw_location("partners")).select("partner_id")
    return unknown_references(erp.table("lake_ledger"), "partner", master, ["year", "month"])


# Expected-result SQL, DuckDB dialect: the last line of each partner.
CURRENT_PARTNERS_SQL = f"""
SELECT {PARTNER_COLUMNS} FROM ({PARTNERS_LAKE_SQL}) WHERE partner_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY file_name DESC, line_no DESC) = 1
"""

# Expected-result SQL: ledger partners without a master line.
UNKNOWN_PARTNERS_SQL = f"""
SELECT year, month, partner, count(*) AS n_rows FROM lake_ledger
WHERE partner IS NOT NULL AND NOT coalesce(
  regexp_full_match(partner, '[0-9]+') AND TRY_CAST(partner AS BIGINT) IN (
    SELECT partner_id FROM ({PARTNERS_FULL_SQL}) WHERE partner_id IS NOT NULL), false)
GROUP BY ALL
"""

# Expected-result SQL: a version for each change of a partner's last values per file.
PARTNER_HISTORY_SQL = f"""
SELECT partner_id, row_number() OVER versions AS version, file_name AS from_file,
       lead(file_name) OVER versions AS to_file, name, country, credit_limit, created_on, blocked, groups
FROM (SELECT *, row_number() OVER files = 1 OR
             row(name, country, credit_limit, created_on, blocked, groups) IS DISTINCT FROM
             lag(row(name, country, credit_limit, created_on, blocked, groups)) OVER files AS opens
      FROM (SELECT * FROM ({PARTNERS_LAKE_SQL}) WHERE partner_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY partner_id, file_name ORDER BY line_no DESC) = 1)
      WINDOW files AS (PARTITION BY partner_id ORDER BY file_name))
WHERE opens WINDOW versions AS (PARTITION BY partner_id ORDER BY file_name)
"""

# Expected-result SQL: all pairs of names that share at least 0.7 of their three-character parts.
SIMILAR_PARTNERS_SQL = f"""
WITH names AS (
  SELECT name, count(*) AS partners, list_distinct(list_transform(
           range(1, greatest(length(name) - 1, 2)), lambda i: substr(name, i, 3))) AS parts
  FROM (SELECT trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS name FROM ({CURRENT_PARTNERS_SQL}))
  WHERE name <> '' GROUP BY name
)
SELECT name_a, name_b, shared / (n_a + n_b - shared) AS similarity, partners_a, partners_b
FROM (SELECT a.name AS name_a, b.name AS name_b, len(a.parts) AS n_a, len(b.parts) AS n_b, a.partners AS partners_a,
             b.partners AS partners_b, len(list_intersect(a.parts, b.parts)) AS shared
      FROM names a JOIN names b ON a.name < b.name)
WHERE shared / (n_a + n_b - shared) >= 0.7
"""
