"""Shared set-up of the ERP ingestion jobs.

The jobs run the ``erp`` flow of a mapping against a data folder holding the
raw exports as line tables (``ledger_lines``, ``partner_lines``,
``movement_lines``), the lake table earlier loads left behind
(``lake_ledger``) and the mapping itself (``flow_tables``, ``flow_columns``),
each as ``<name>.parquet``.

Raw line tables are landed once as real files (exact names, gzip by
extension, hive or positional folders) under the shared checkpoint folder and
reused by later jobs; each job that writes a lake works in a fresh run folder
of its own, seeded from ``lake_ledger``, so reruns start from the same state.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rawlake.plans.sinks import overwrite_lake, read_lake
from rawlake.session import new_run_folder, prepare_session, shared_root
from rawlake.sources import storage
from rawlake.sources.landing import land_raw
from rawlake.spec import DECLARED_TYPES, FlowSpec, TableSpec, load_flow

FLOW = "erp"

# Which raw line table feeds which mapping, and the columns holding its
# folder levels.
LINE_TABLES = {
    "ledger": ("ledger_lines", ("year", "month")),
    "partners": ("partner_lines", ()),
    "movements": ("movement_lines", ("partition_0", "partition_1")),
}

LANDED_MARKER = "_LANDED"

# Validated flows by mapping version; mappings are small and fixed.
_FLOWS: dict = {}


class ErpData:
    """Access to one data folder's tables, mapping, raw files and lakes."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir.rstrip("/")
        self._flow: FlowSpec | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def flow(self) -> FlowSpec:
        """The validated erp flow, read once per mapping version in this process."""
        if self._flow is None:
            key = tuple(storage.fingerprint(self.spark, f"{self.data_dir}/{name}.parquet")
                        for name in ("flow_tables", "flow_columns"))
            if key not in _FLOWS:
                _FLOWS[key] = load_flow(self.table("flow_tables"), self.table("flow_columns"), FLOW)
            self._flow = _FLOWS[key]
        return self._flow

    def spec(self, name: str) -> TableSpec:
        return self.flow().table(name)

    def declared(self, name: str) -> TableSpec:
        """A mapping for jobs that only read raw files or a lake; loads take spec().

        A ledger column without a valid type has the one that earlier loads
        gave it in the lake.
        """
        table = self.flow().declared(name)
        if name != "ledger" or all(c.data_type in DECLARED_TYPES for c in table.columns):
            return table
        kinds = dict(self.table("lake_ledger").dtypes)
        return replace(table, columns=tuple(
            c if c.data_type in DECLARED_TYPES else replace(c, data_type=kinds.get(c.name, ""))
            for c in table.columns))

    def keyed_columns(self, name: str, *columns: str) -> TableSpec:
        """The mapping of a JSON source for jobs that read only some of its columns."""
        table = self.flow().declared(name)
        return replace(table, columns=tuple(c for c in table.columns if c.name in columns))

    def _fingerprint(self, name: str) -> str:
        text = storage.fingerprint(self.spark, f"{self.data_dir}/{name}.parquet")
        return hashlib.sha1(text.encode()).hexdigest()[:16]

    def raw_location(self, source: str) -> str:
        """Raw folder of the mapping ``source`` reads, landed if not yet there."""
        return self.landed(*LINE_TABLES[source], self.declared(source))

    def landed(self, line_table: str, levels, spec: TableSpec) -> str:
        """Folder with a line table's files, laid out as ``spec`` reads them."""
        folder = (f"{shared_root(self.spark)}/rawlake-landed/"
                  f"{self._fingerprint(line_table)}/{spec.raw_key}")
        marker = f"{folder}/{LANDED_MARKER}"
        if storage.read_marker(self.spark, marker) is None:
            stats = land_raw(self.table(line_table), folder, levels, hive=spec.is_hive)
            storage.write_marker(self.spark, marker, repr(stats))
        return folder

    def run_folder(self, purpose: str) -> str:
        return new_run_folder(self.spark, purpose)

    def seed_ledger_lake(self, run: str) -> str:
        """A fresh copy of ``lake_ledger`` as a partitioned lake in ``run``."""
        location = f"{run}/lake/ledger"
        spec = self.declared("ledger")
        overwrite_lake(self.table("lake_ledger"), location, spec)
        return location

    def lake(self, location: str, name: str) -> DataFrame:
        return read_lake(self.spark, location, self.declared(name))


def result_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small report (one row per table or check) as a DataFrame."""
    return spark.createDataFrame(rows, schema)

