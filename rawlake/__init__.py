"""Mapping-driven ingestion of raw text exports into typed, partitioned Parquet lakes.

A declarative column mapping describes raw delimited or JSON-lines files and
the typed lake tables they become. The library lands and scans partitioned
raw files, cleans and filters rows, converts text without failing on bad
values, replaces lake partitions repeatably, manages the tables on both sides
and reports not-null and key violations, all with Spark DataFrame and SQL
operations.
"""

__version__ = "0.1.0"
