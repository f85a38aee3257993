"""Data-quality checks declared by a mapping, run as aggregations.

Checks are scoped by the table's partition columns: a key may repeat across
partitions without being a violation. Grouping by the partition columns
checks every partition in one job, and map-side partial aggregation keeps
the shuffle to one small row per group and task, so a hot key or partition
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlake.spec import FlowSpec, TableSpec, partition_prefix


def check_not_null(df: DataFrame, columns, partition_columns=()) -> DataFrame:
    """NULL count per partition and column, zeros included.

    Columns: the partition columns, ``column_name``, ``null_count``.
    """
    columns, parts = list(columns), list(partition_columns)
    counts = df.groupBy(*parts).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot(parts, columns, "column_name", "null_count")


def check_unique(df: DataFrame, key: str, partition_columns=()) -> DataFrame:
    """Values of a single key column held by more than one row of a partition.

    NULL keys are ignored. Columns: partitions, the key, ``occurrences``.
    """
    parts = list(partition_columns)
    return (df.where(F.col(key).isNotNull())
            .groupBy(*parts, key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_unique_combination(df: DataFrame, keys, partition_columns=()) -> DataFrame:
    """Key tuples held by more than one row of a partition; NULLs group together."""
    parts = list(partition_columns)
    return (df.groupBy(*parts, *keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


REPORT_SCHEMA = "table_name string, check_name string, columns string, failures bigint, passed boolean"


def table_checks(df: DataFrame, table: TableSpec) -> DataFrame:
    """Every declared check of one table as report rows.

    ``df`` is the part of the table to check (e.g. one partition). Not-null
    checks cover non-nullable columns; one key column gets ``unique``, several
    get ``unique_combination``; failures are NULL rows or distinct repeated
    key values.
    """
    checked = [c for c in table.not_null_columns if c not in table.partitions]
    reports = []
    if checked:
        nulls = check_not_null(df, checked)
        reports.append(nulls.select(
            F.lit(table.name).alias("table_name"), F.lit("not_null").alias("check_name"),
            F.col("column_name").alias("columns"), F.col("null_count").alias("failures")))
    keys = list(table.key_columns)
    if keys:
        parts = [p for p in table.partitions if p in df.columns]
        if len(keys) == 1:
            repeated = check_unique(df, keys[0], parts)
            name = "unique"
        else:
            repeated = check_unique_combination(df, keys, parts)
            name = "unique_combination"
        reports.append(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table.name).alias("table_name"), F.lit(name).alias("check_name"),
            F.lit(",".join(keys)).alias("columns"), "failures"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0)


PARTITION_REPORT_SCHEMA = ("table_name string, year string, month string, check_name string, "
                           "columns string, failures bigint, passed boolean")


def partition_checks(df: DataFrame, table: TableSpec, report_partitions=("year", "month")) -> DataFrame:
    """Every declared check of one table, per partition, in one report.

    One row per partition present in ``df`` and check; key checks report the
    number of repeated key values in that partition, zeros included. The
    report's partition columns are ``report_partitions``; a table without
    them (an unpartitioned one) reports NULL there.
    """
    parts = list(table.partitions)
    checked = [c for c in table.not_null_columns if c not in parts]
    present = df.select(*parts).distinct() if parts else None
    reports = []
    if checked:
        nulls = check_not_null(df, checked, parts)
        reports.append(nulls.select(*parts, F.lit("not_null").alias("check_name"),
                                    F.col("column_name").alias("columns"),
                                    F.col("null_count").alias("failures")))
    keys = list(table.key_columns)
    if keys:
        if len(keys) == 1:
            repeated, name = check_unique(df, keys[0], parts), "unique"
        else:
            repeated, name = check_unique_combination(df, keys, parts), "unique_combination"
        # Without partition columns this is a global count: one row, 0 if none.
        counts = repeated.groupBy(*parts).agg(F.count(F.lit(1)).alias("failures"))
        if parts:
            counts = present.join(counts, parts, "left").fillna(0, ["failures"])
        reports.append(counts.select(*parts, F.lit(name).alias("check_name"),
                                     F.lit(",".join(keys)).alias("columns"), "failures"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    labels = [F.col(p) if p in parts else F.lit(None).cast("string").alias(p)
              for p in report_partitions]
    return out.select(F.lit(table.name).alias("table_name"), *labels, "check_name", "columns",
                      F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


class ChecksFailed(RuntimeError):
    """At least one check failed; ``report`` holds every check's result."""

    def __init__(self, report: DataFrame, failed: int):
        super().__init__(f"{failed} data-quality check(s) failed")
        self.report = report
        self.failed = failed


def enforce(report: DataFrame) -> DataFrame:
    """Return ``report`` if every check passed, else raise ``ChecksFailed``.

    The report is small (one row per check); only its failure count is read.
    """
    failed = report.where(~F.col("passed")).count()
    if failed:
        raise ChecksFailed(report, failed)
    return report


def check_flow(flow: FlowSpec, rows_of: Callable[[TableSpec], DataFrame], partition=None,
               report_location: str | None = None) -> DataFrame:
    """Run every declared check of a flow's active tables and return the report, or raise ``ChecksFailed`` with it.

    ``rows_of`` gives a table's lake rows. ``partition`` limits partitioned
    tables to a partition or prefix. With ``report_location`` the report is
    saved there first, so that the checks run once, whoever reads it.
    """
    report = None
    for table in flow.active_tables():
        rows = rows_of(table)
        for name, value in partition_prefix(table.partitions, partition):
            rows = rows.where(F.col(name) == value)
        one = table_checks(rows, table)
        report = one if report is None else report.unionByName(one)
    if report_location:
        report.write.mode("overwrite").parquet(report_location)
        report = report.sparkSession.read.schema(REPORT_SCHEMA).parquet(report_location)
    return enforce(report)


def reference_number(column: str) -> Column:
    """The number that a text refers to, as text: its digits without leading zeros; NULL for other texts."""
    return F.when(F.col(column).rlike(r"\A[0-9]+\z"), F.regexp_replace(column, r"\A0+(?=[0-9])", ""))


def unknown_references(rows: DataFrame, column: str, master: DataFrame, partition_columns) -> DataFrame:
    """Texts per partition that refer to no number of ``master``, with their ``n_rows``.

    Only digits refer to a number, leading zeros aside; any other text refers
    to none, and NULL is no reference. ``master`` has one integer column, in
    which NULLs and repeats don't matter.
    """
    known = master.select(F.col(master.columns[0]).cast("string").alias("_number")).dropna().distinct()
    # Counting first leaves few rows of a text that very many rows hold.
    return (rows.where(F.col(column).isNotNull()).groupBy(*partition_columns, column)
            .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_number", reference_number(column))
            .join(known, "_number", "left_anti").select(*partition_columns, column, "n_rows"))
