"""Mapping rules, checked as one Spark job over the configuration tables.

Every rule violation of every flow is reported, so a user fixes a mapping in
one pass instead of one error at a time. Excluded tables are not checked;
column rows with a blank source name are skipped, as the loader skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawlake.spec import DECLARED_TYPES, TRUE_FLAGS

RULES = ("blank_name", "bad_name", "duplicate_name", "partition_clash",
         "bad_type", "bad_style", "duplicate_table")


def _flag(c):
    return F.coalesce(F.lower(F.trim(c)).isin(*TRUE_FLAGS), F.lit(False))


def _blank(c):
    return c.isNull() | (F.trim(c) == "")


def mapping_violations(flow_tables: DataFrame, flow_columns: DataFrame) -> DataFrame:
    """One row per violation: flow, target_table, position, rule.

    ``position`` is NULL for table rules. A repeated name or table is reported
    at its later row only.
    """
    tables = (flow_tables
              .withColumn("_order", F.monotonically_increasing_id())
              .where(~_flag(F.col("exclude_table"))))
    style = F.coalesce(F.lower(F.trim("partitions_style")), F.lit(""))
    bad_style = (tables.where(~style.isin("hive", "non-hive", ""))
                 .select("flow", "target_table", F.lit(None).cast("int").alias("position"),
                         F.lit("bad_style").alias("rule")))
    by_name = Window.partitionBy("flow", F.lower(F.trim("target_table"))).orderBy("_order")
    dup_table = (tables.withColumn("_n", F.row_number().over(by_name))
                 .where(F.col("_n") > 1)
                 .select("flow", "target_table", F.lit(None).cast("int").alias("position"),
                         F.lit("duplicate_table").alias("rule")))

    parts = tables.select(
        "flow", "target_table",
        F.filter(F.transform(F.split(F.coalesce("partitions", F.lit("")), ","),
                             lambda p: F.lower(F.trim(p))),
                 lambda p: p != "").alias("_partitions")).dropDuplicates(["flow", "target_table"])
    cols = (flow_columns.where(~_blank(F.col("source_name")))
            .join(parts, ["flow", "target_table"], "inner"))
    name = F.lower(F.trim(F.coalesce("new_name", F.lit(""))))
    kind = F.regexp_replace(F.lower(F.coalesce("data_type", F.lit(""))), r"\s+", "")
    by_col = Window.partitionBy("flow", "target_table", name).orderBy("position")
    cols = cols.withColumn("_name", name).withColumn("_dup", F.row_number().over(by_col))
    checks = [
        ("blank_name", F.col("_name") == ""),
        ("bad_name", (F.col("_name") != "") & F.col("_name").rlike(r"[. \-]")),
        ("duplicate_name", (F.col("_name") != "") & (F.col("_dup") > 1)),
        ("partition_clash", F.array_contains("_partitions", F.col("_name"))),
        ("bad_type", ~kind.isin(*DECLARED_TYPES)),
    ]
    col_rules = cols.select(
        "flow", "target_table", F.col("position").cast("int").alias("position"),
        F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks])))
        .alias("rule"))
    return bad_style.unionByName(dup_table).unionByName(col_rules)
