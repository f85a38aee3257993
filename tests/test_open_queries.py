"""Queries whose output is open or approximate, checked against brute force
computed in DuckDB over the same tables (sf0.01)."""

import math
import os

import pytest

from compare import duckdb_over
from rawlake.jobs import conversions, loads, scans


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb_over(data_dir)


def test_movement_fields_match_except_number_spelling(spark, data_dir, con):
    text = ("partition_0", "partition_1", "file_name", "line_no", "id", "shipment", "partner",
            "status", "tags", "ok")
    got = scans.scan_movements_json(spark, data_dir)
    expected = con.sql(f"SELECT * FROM ({scans.MOVEMENT_JSON_FIELDS_SQL})").fetchall()
    cols = [c[0] for c in con.sql(f"SELECT * FROM ({scans.MOVEMENT_JSON_FIELDS_SQL}) LIMIT 0").description]

    def number(v):
        try:
            return float(v) if v is not None else None
        except ValueError:
            return v

    def key(row, names):
        return tuple(row[names.index(c)] for c in text) + tuple(
            number(row[names.index(c)]) for c in ("at", "sent", "qty"))

    got_rows = sorted((key(list(r), got.columns) for r in got.collect()), key=repr)
    want_rows = sorted((key(list(r), cols) for r in expected), key=repr)
    assert got_rows == want_rows


def test_conversion_columns_are_typed(spark, data_dir):
    schema = {f.name: f.dataType.simpleString() for f in conversions.cast_integer(spark, data_dir).schema}
    assert (schema["doc_no"], schema["item"], schema["account"]) == ("bigint", "smallint", "int")
