"""ERP flow jobs: load every table of the flow for a partition, resume an
interrupted flow run, and check the loaded partition.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.jobs.common import ErpData, result_frame
from rawlake.operators.checks import ChecksFailed, check_flow, partition_checks
from rawlake.plans.load import load_flow, load_table
from rawlake.plans.sinks import read_lake
from rawlake.sources import storage
from rawlake.spec import TableSpec

FLOW_MONTH = {"year": "2024", "month": "12"}
STOP_ATTEMPTS = 20

RAW_SOURCE = {"ledger": "ledger", "ledger_reversals": "ledger", "partners": "partners",
              "movements": "movements"}


class FlowRun:
    """Lake folders of one run of the erp flow; the ledger lake starts from
    the table earlier loads left behind, the others start empty."""

    def __init__(self, erp: ErpData, purpose: str, seed_ledger: bool = True):
        self.erp = erp
        self.run = erp.run_folder(purpose)
        self.ledger_lake = (erp.seed_ledger_lake(self.run) if seed_ledger
                            else f"{self.run}/lake/ledger")

    def raw_location(self, table: TableSpec) -> str:
        return self.erp.raw_location(RAW_SOURCE[table.name])

    def lake_location(self, table: TableSpec) -> str:
        if table.name == "ledger":
            return self.ledger_lake
        return f"{self.run}/lake/{table.name}"

    def lake(self, table: TableSpec) -> DataFrame:
        return read_lake(self.erp.spark, self.lake_location(table), table)


def _written(spark, results) -> DataFrame:
    return result_frame(spark, [(r.table, r.rows_written) for r in results],
                        "table_name string, rows_written bigint")


def load_flow_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every non-excluded erp table for 2024/12 in mapping order."""
    erp = ErpData(spark, data_dir)
    run = FlowRun(erp, "flow-month")
    results = load_flow(spark, erp.flow(), run.raw_location, run.lake_location, FLOW_MONTH)
    return _written(spark, results)


def _interrupted_load(spark: SparkSession, run: FlowRun, table: TableSpec) -> bool:
    """Load ``table`` and cancel the load once it has begun to write; False if it got through all the same."""
    group = f"interrupted-{uuid.uuid4().hex[:8]}"
    errors = []

    def work():
        spark.sparkContext.setJobGroup(group, "load stopped midway", interruptOnCancel=True)
        try:
            load_table(spark, table, run.raw_location(table), run.lake_location(table), FLOW_MONTH)
        except Exception as exc:  # the cancellation surfaces here
            errors.append(exc)

    # This folder is there from the write's start until it is committed.
    unfinished = f"{run.lake_location(table)}/_temporary"
    worker = threading.Thread(target=work)
    worker.start()
    try:
        while worker.is_alive():
            # The write's job may start a little later than its folder appears, so this is repeated.
            if storage.exists(spark, unfinished):
                spark.sparkContext.cancelJobGroup(group)
            time.sleep(0.001)
    finally:
        spark.sparkContext.cancelJobGroup(group)
        worker.join()
    if errors and "cancel" not in str(errors[0]).lower():
        raise errors[0]
    return bool(errors)


def resume_flow_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a flow run midway through partners, then rerun the whole flow.

    Every load is a partition (or table) overwrite, so the rerun replaces
    whatever the stopped run left and the lakes end as after one clean run.
    """
    erp = ErpData(spark, data_dir)
    flow = erp.flow()
    run = FlowRun(erp, "flow-resume")
    load_flow(spark, flow, run.raw_location, run.lake_location, FLOW_MONTH,
              tables=["ledger", "ledger_reversals"])
    # A small write may end before the cancellation arrives; then it is done again.
    if not any(_interrupted_load(spark, run, flow.table("partners")) for _ in range(STOP_ATTEMPTS)):
        raise RuntimeError("every load of partners ended before it could be stopped")
    load_flow(spark, flow, run.raw_location, run.lake_location, FLOW_MONTH)
    counts = None
    for table in flow.active_tables():
        one = run.lake(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table.name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def check_flow_all_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every erp table in full, then run every declared check per partition."""
    erp = ErpData(spark, data_dir)
    run = FlowRun(erp, "flow-all-checks")
    load_flow(spark, erp.flow(), run.raw_location, run.lake_location, None)
    report = None
    for table in erp.flow().active_tables():
        one = partition_checks(run.lake(table), table)
        report = one if report is None else report.unionByName(one)
    return report


def check_flow_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flow for 2024/12 and run every declared lake check; the report is returned even if checks fail."""
    erp = ErpData(spark, data_dir)
    run = FlowRun(erp, "flow-checks")
    load_flow(spark, erp.flow(), run.raw_location, run.lake_location, FLOW_MONTH)
    try:
        return check_flow(erp.flow(), run.lake, FLOW_MONTH, f"{run.run}/reports/checks")
    except ChecksFailed as failed:
        return failed.report


def _flow_sql():
    from rawlake.jobs.loads import (CONVERTED_LEDGER_SQL, LEDGER_REVERSALS_SQL,
                                    MOVEMENTS_MONTH_SQL, PARTNERS_FULL_SQL)

    month = "year = '2024' AND month = '12'"
    written = f"""
SELECT 'ledger' AS table_name, count(*) AS rows_written FROM ({CONVERTED_LEDGER_SQL}) WHERE {month}
UNION ALL SELECT 'ledger_reversals', count(*) FROM ({LEDGER_REVERSALS_SQL})
UNION ALL SELECT 'partners', count(*) FROM ({PARTNERS_FULL_SQL})
UNION ALL SELECT 'movements', count(*) FROM ({MOVEMENTS_MONTH_SQL})
"""
    counts = f"""
SELECT 'ledger' AS table_name,
       (SELECT count(*) FROM lake_ledger WHERE NOT ({month}))
       + (SELECT count(*) FROM ({CONVERTED_LEDGER_SQL}) WHERE {month}) AS row_count
UNION ALL SELECT 'ledger_reversals', count(*) FROM ({LEDGER_REVERSALS_SQL})
UNION ALL SELECT 'partners', count(*) FROM ({PARTNERS_FULL_SQL})
UNION ALL SELECT 'movements', count(*) FROM ({MOVEMENTS_MONTH_SQL})
"""

    def not_null(table, source, columns):
        return " UNION ALL ".join(
            f"SELECT '{table}' AS table_name, 'not_null' AS check_name, '{c}' AS columns, "
            f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS failures FROM ({source})" for c in columns)

    def repeated(table, source, keys, name):
        cols = ", ".join(keys)
        where = f"WHERE {keys[0]} IS NOT NULL" if name == "unique" else ""
        return (f"SELECT '{table}', '{name}', '{','.join(keys)}', count(*) FROM "
                f"(SELECT {cols} FROM ({source}) {where} GROUP BY {cols} HAVING count(*) > 1)")

    ledger = f"SELECT * FROM ({CONVERTED_LEDGER_SQL}) WHERE {month}"
    checks = " UNION ALL ".join([
        not_null("ledger", ledger, ["company", "doc_no", "item", "account", "amount", "currency",
                                    "posting_date"]),
        repeated("ledger", ledger, ["company", "doc_no", "item"], "unique_combination"),
        not_null("ledger_reversals", LEDGER_REVERSALS_SQL, ["doc_no", "item", "reversed_amount"]),
        repeated("ledger_reversals", LEDGER_REVERSALS_SQL, ["doc_no", "item"], "unique_combination"),
        not_null("partners", PARTNERS_FULL_SQL, ["partner_id", "name"]),
        repeated("partners", PARTNERS_FULL_SQL, ["partner_id"], "unique"),
        not_null("movements", MOVEMENTS_MONTH_SQL, ["event_id", "shipment", "status", "at"]),
        repeated("movements", MOVEMENTS_MONTH_SQL, ["event_id"], "unique"),
    ])
    report = f"SELECT *, failures = 0 AS passed FROM ({checks})"
    return written, counts, report


# Expected-result SQL: rows each table's load writes for 2024/12, the row count of
# each lake afterwards, and the check report of the loaded partition.
FLOW_ROWS_WRITTEN_SQL, FLOW_ROW_COUNTS_SQL, FLOW_CHECKS_SQL = _flow_sql()


def _partition_checks_sql():
    from rawlake.jobs.loads import (CONVERTED_LEDGER_SQL, LEDGER_REVERSALS_ALL_SQL,
                                    MOVEMENTS_LAKE_SQL, PARTNERS_FULL_SQL)

    def not_null(table, source, columns, parts):
        return " UNION ALL ".join(
            f"SELECT '{table}' AS table_name, {parts} 'not_null' AS check_name, '{c}' AS columns, "
            f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS failures FROM ({source}) GROUP BY ALL"
            for c in columns)

    def repeated(table, source, keys, name, partitioned):
        cols = ", ".join(keys)
        where = f"WHERE {keys[0]} IS NOT NULL" if name == "unique" else ""
        if not partitioned:
            return (f"SELECT '{table}', NULL, NULL, '{name}', '{','.join(keys)}', count(*) FROM "
                    f"(SELECT {cols} FROM ({source}) {where} GROUP BY {cols} HAVING count(*) > 1)")
        return (f"SELECT '{table}', p.year, p.month, '{name}', '{','.join(keys)}', "
                f"coalesce(r.n, 0) FROM (SELECT DISTINCT year, month FROM ({source})) p "
                f"LEFT JOIN (SELECT year, month, count(*) AS n FROM (SELECT year, month, {cols} "
                f"FROM ({source}) {where} GROUP BY year, month, {cols} HAVING count(*) > 1) "
                f"GROUP BY year, month) r USING (year, month)")

    ledger = f"SELECT * FROM ({CONVERTED_LEDGER_SQL})"
    movements = f"SELECT * FROM ({MOVEMENTS_LAKE_SQL})"
    parts = "year, month,"
    none = "CAST(NULL AS VARCHAR) AS year, CAST(NULL AS VARCHAR) AS month,"
    checks = " UNION ALL ".join([
        not_null("ledger", ledger, ["company", "doc_no", "item", "account", "amount", "currency",
                                    "posting_date"], parts),
        repeated("ledger", ledger, ["company", "doc_no", "item"], "unique_combination", True),
        not_null("ledger_reversals", LEDGER_REVERSALS_ALL_SQL, ["doc_no", "item", "reversed_amount"],
                 parts),
        repeated("ledger_reversals", LEDGER_REVERSALS_ALL_SQL, ["doc_no", "item"],
                 "unique_combination", True),
        not_null("partners", PARTNERS_FULL_SQL, ["partner_id", "name"], none),
        repeated("partners", PARTNERS_FULL_SQL, ["partner_id"], "unique", False),
        not_null("movements", movements, ["event_id", "shipment", "status", "at"], parts),
        repeated("movements", movements, ["event_id"], "unique", True),
    ])
    return f"SELECT *, failures = 0 AS passed FROM ({checks})"


# Expected-result SQL: the per-partition check report after a full load of the flow.
FLOW_PARTITION_CHECKS_SQL = _partition_checks_sql()
