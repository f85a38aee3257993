"""Provisioning: re-declare a flow's raw and lake tables over existing files.

This is how a mapping change is applied: existing tables are dropped (their
files stay), each distinct raw table is declared once, every lake table is
declared with the mapping's types and descriptions, and partitions already on
storage are discovered once per distinct table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from rawlake.functions.convert import LoadOptions
from rawlake.plans import tables as catalog
from rawlake.plans.load import FlowLoadError, LoadResult
from rawlake.spec import FlowSpec, TableSpec


class Catalog:
    """Two fresh databases of one run: one for raw tables, one for lake tables.

    With ``location`` the databases' own folders go there instead of the
    session's warehouse folder; the tables themselves are external and live
    where their files are.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        tag = uuid.uuid4().hex[:10]
        self.spark = spark
        self.raw_db = f"raw_{tag}"
        self.lake_db = f"lake_{tag}"
        for db in (self.raw_db, self.lake_db):
            where = f" LOCATION '{location.rstrip('/')}/{db}'" if location else ""
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")

    def raw(self, name: str) -> str:
        return f"{self.raw_db}.{name}"

    def lake(self, name: str) -> str:
        return f"{self.lake_db}.{name}"


def raw_owner(flow: FlowSpec, table: TableSpec) -> TableSpec:
    """The first active table in mapping order that reads the same raw files."""
    for t in flow.active_tables():
        if t.raw_key == table.raw_key:
            return t
    return table


def load_provisioned_flow(spark: SparkSession, flow: FlowSpec, cat: Catalog, raw_location_of, partition=None,
                          options: LoadOptions | None = None, tables=None) -> list[LoadResult]:
    """Load the chosen (default: active) tables by name, in mapping order, for a partition, a prefix or whole.

    The tables must be declared. Unpartitioned ones are loaded whole in any
    case. The first failure stops the run and is raised as ``FlowLoadError``.
    """
    results = []
    for table in flow.select(tables):
        owner = raw_owner(flow, table)
        try:
            catalog.load_declared(spark, cat.raw(owner.name), cat.lake(table.name), table, raw_location_of(owner),
                                  partition, options)
        except Exception as exc:  # stop at the first failing table
            results.append(LoadResult(table.name, error=exc))
            raise FlowLoadError(table.name, results) from exc
        results.append(LoadResult(table.name, rows=spark.table(cat.lake(table.name))))
    return results


def provision_flow(spark: SparkSession, flow: FlowSpec, cat: Catalog, raw_location_of,
                   lake_location_of, tables=None, repair: bool = True) -> list[tuple]:
    """Re-declare raw and lake tables of the chosen (default: active) tables.

    Existing tables are dropped first (files stay), then each distinct raw
    table is declared once under its first reader's name, each lake table is
    declared, and partitions are discovered once per distinct table.
    Returns ``(table_name, zone, n_columns, n_partitions)`` per declared table.
    """
    chosen = flow.select(tables)
    owners = []
    for t in chosen:
        owner = raw_owner(flow, t)
        if owner.name not in [o.name for o in owners]:
            owners.append(owner)
    for owner in owners:
        catalog.drop_raw_table(spark, cat.raw(owner.name))
    catalog.drop_tables(spark, [cat.lake(t.name) for t in chosen])
    for owner in owners:
        catalog.create_raw_table(spark, cat.raw(owner.name), owner, raw_location_of(owner))
    for t in chosen:
        catalog.create_lake_table(spark, cat.lake(t.name), t, lake_location_of(t))
    report = []
    for owner in owners:
        n = catalog.repair_partitions(spark, cat.raw(owner.name), owner, raw_location_of(owner),
                                      lines_table=True) if repair else 0
        report.append((owner.name, "raw", len(owner.raw_columns) + len(owner.partitions), n))
    for t in chosen:
        n = catalog.repair_partitions(spark, cat.lake(t.name), t, lake_location_of(t)) if repair else 0
        report.append((t.name, "lake", len(t.columns) + len(t.partitions), n))
    return report
