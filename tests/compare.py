"""Multiset comparison of a Spark result with expected-result SQL run in DuckDB.

The Spark result is handed to DuckDB through Arrow; the expected result is
cast to the Spark result's column types, and both differences (EXCEPT ALL)
must be empty.
"""

from __future__ import annotations

import glob
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``folder`` as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def differences(con: duckdb.DuckDBPyConnection, result, expected_sql: str, limit: int = 5):
    """(rows only in the Spark result, rows only in the expected result), at most ``limit`` each."""
    got = result.toArrow()
    con.register("spark_result", got)
    types = con.sql("DESCRIBE spark_result").fetchall()
    casts = ", ".join(f'CAST("{name}" AS {kind}) AS "{name}"' for name, kind, *_ in types)
    con.sql(f"CREATE OR REPLACE TEMP VIEW expected_result AS SELECT {casts} FROM ({expected_sql})")
    extra = con.sql(
        f"SELECT * FROM spark_result EXCEPT ALL SELECT * FROM expected_result LIMIT {limit}").fetchall()
    missing = con.sql(
        f"SELECT * FROM expected_result EXCEPT ALL SELECT * FROM spark_result LIMIT {limit}").fetchall()
    counts = con.sql(
        "SELECT (SELECT count(*) FROM spark_result), (SELECT count(*) FROM expected_result)").fetchall()[0]
    con.unregister("spark_result")
    return extra, missing, counts
