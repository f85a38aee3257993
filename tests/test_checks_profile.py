"""Checks and profiles on small made-up tables, against brute force."""

import random
from rawlake.operators.checks import (ChecksFailed, check_not_null, check_unique,
                                      check_unique_combination, enforce, table_checks)
from rawlake.spec import table_from_rows

# Made-up lake rows: NULL keys, repeated tuples, the same key in two partitions.
ROWS = [("2021", "01", "A", 1, None), ("2021", "01", "A", 1, None), ("2021", "01", None, 2, 5),
        ("2021", "01", None, 2, 6), ("2021", "02", "A", 1, 7), ("2021", "02", None, None, None),
        ("2021", "02", None, None, None)]
SCHEMA = "year string, month string, company string, doc long, amount int"


def test_not_null_counts_zeros_included(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.month, r.column_name): r.null_count
           for r in check_not_null(df, ["company", "doc", "amount"], ["year", "month"]).collect()}
    assert got == {("01", "company"): 2, ("01", "doc"): 0, ("01", "amount"): 2,
                   ("02", "company"): 2, ("02", "doc"): 2, ("02", "amount"): 2}


def test_unique_ignores_nulls_and_other_partitions(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in check_unique(df, "company", ["year", "month"]).collect())
    assert got == [("2021", "01", "A", 2)]


def test_unique_combination_groups_nulls(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {tuple(r) for r in check_unique_combination(df, ["company", "doc"], ["year", "month"])
           .collect()}
    assert got == {("2021", "01", "A", 1, 2), ("2021", "01", None, 2, 2),
                   ("2021", "02", None, None, 2)}


def test_table_report_and_enforcement(spark):
    spec = table_from_rows({"flow": "f", "target_table": "t", "partitions": "year,month"},
                           [{"position": 1, "source_name": "C", "new_name": "company", "data_type": "varchar",
                             "key": "y"},
                            {"position": 2, "source_name": "D", "new_name": "doc", "data_type": "bigint",
                             "key": "y"},
                            {"position": 3, "source_name": "A", "new_name": "amount", "data_type": "integer",
                             "nullable": "yes"}])
    df = spark.createDataFrame(ROWS, SCHEMA).where("month = '01'")
    report = {(r.check_name, r.columns): (r.failures, r.passed) for r in table_checks(df, spec).collect()}
    assert report == {("not_null", "company"): (2, False), ("not_null", "doc"): (0, True),
                      ("unique_combination", "company,doc"): (2, False)}
    try:
        enforce(table_checks(df, spec))
        raise AssertionError("expected a failure")
    except ChecksFailed as failed:
        assert failed.failed == 2


def test_unknown_references(spark):
    from rawlake.operators.checks import unknown_references

    texts = ["007", "7", "0", "000", "8", "08", "", " 7", "-7", "7\n", "x", None, "x", "00", "99999999999999999999"]
    rows = spark.createDataFrame([("2021", text) for text in texts], "year string, partner string")
    master = spark.createDataFrame([(7,), (7,), (None,), (0,), (-7,)], "partner_id long")
    found = unknown_references(rows, "partner", master, ["year"])
    assert {(r.partner, r.n_rows) for r in found.collect()} == {
        ("8", 1), ("08", 1), ("", 1), (" 7", 1), ("-7", 1), ("7\n", 1), ("x", 2), ("99999999999999999999", 1)}
