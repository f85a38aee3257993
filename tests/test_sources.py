"""Landing and scanning raw files: exact round trips and exact line numbers."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from rawlake.plans.provision import Catalog
from rawlake.plans.tables import create_raw_table
from rawlake.sources.fields import delimited_fields, json_fields, rejoin_text_field
from rawlake.sources.landing import land_raw
from rawlake.sources.text import scan_lines, with_row_numbers
from rawlake.spec import table_from_rows

# Made-up raw lines with odd content: blanks, '\N', quotes, Unicode, a lone '|'.
ODD_LINES = ["H1|H2|H3", "1|\"a|b\"|x", "", "2|\\N|", "3", "naïve|倉庫|Ωmega|extra", "  ", "|"]


def _lines(spark):
    rows = []
    for folder in (("2024", "01"), ("2024", "02")):
        for name in ("a.csv", "b.csv.gz"):
            for i, text in enumerate(ODD_LINES, start=1):
                rows.append((folder[0], folder[1], name, i, text))
    return spark.createDataFrame(rows, "year string, month string, file_name string, line_no long, line string")


def test_land_and_read_back_exactly(spark, scratch):
    lines = _lines(spark)
    stats = land_raw(lines, scratch, ("year", "month"))
    assert stats["files"] == 4 and stats["lines"] == 4 * len(ODD_LINES)
    with gzip.open(os.path.join(scratch, "year=2024/month=01/b.csv.gz"), "rt", encoding="utf-8") as f:
        assert f.read() == "\n".join(ODD_LINES) + "\n"
    back = with_row_numbers(scan_lines(spark, scratch, ("year", "month"), True))
    got = sorted(back.select("year", "month", "file_name", "row_num", "line").collect())
    assert got == sorted(lines.collect())


def test_landing_keeps_existing_files(spark, scratch):
    land_raw(_lines(spark).where("file_name = 'a.csv'"), scratch, ("year", "month"))
    land_raw(_lines(spark).where("file_name = 'b.csv.gz'"), scratch, ("year", "month"))
    assert scan_lines(spark, scratch, ("year", "month"), True).count() == 4 * len(ODD_LINES)


def test_row_numbers_exact_across_many_splits(spark, scratch):
    n = 5000
    rows = [("big.txt", i, f"line {i:05d} " + "x" * (i % 37)) for i in range(1, n + 1)]
    land_raw(spark.createDataFrame(rows, "file_name string, line_no long, line string"), scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = scan_lines(spark, scratch)
        assert lines.select("_block").distinct().count() > 10
        got = with_row_numbers(lines).select("row_num", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted((r.row_num, r.line) for r in got) == [(i, t) for _, i, t in rows]


def test_positional_folders(spark, scratch):
    rows = [("2024", "12", "e.json", 1, '{"ID": 1}'), ("2023", "01", "f.json", 1, '{"id": 2}')]
    lines = spark.createDataFrame(rows, "p0 string, p1 string, file_name string, line_no long, line string")
    land_raw(lines, scratch, ("p0", "p1"), hive=False)
    assert os.path.exists(os.path.join(scratch, "2024", "12", "e.json"))
    got = scan_lines(spark, scratch, ("year", "month"), False)
    assert sorted((r.year, r.month) for r in got.collect()) == [("2023", "01"), ("2024", "12")]
    only = scan_lines(spark, scratch, ("year", "month"), False, [("year", "2024"), ("month", "12")])
    assert [(r.year, r.month, r.file_name) for r in only.collect()] == [("2024", "12", "e.json")]


def test_missing_partition_folder_is_empty(spark, scratch):
    assert scan_lines(spark, scratch, ("year", "month"), True, [("year", "1999")]).count() == 0


def test_delimited_fields(spark):
    df = spark.createDataFrame([(t,) for t in ODD_LINES], "line string")
    got = {r.line: (r.col1, r.col2, r.col3) for r in
           df.select("line", *delimited_fields(F.col("line"), 3, "|")).collect()}
    assert got['1|"a|b"|x'] == ("1", '"a', 'b"')
    assert got[""] == ("", None, None)
    assert got["2|\\N|"] == ("2", None, "")
    assert got["3"] == ("3", None, None)
    assert got["|"] == ("", "", None)


def test_json_fields_match_keys_in_any_case(spark):
    # Made-up JSON lines with varying key case, types and a truncated line.
    lines = ['{"ID": 7, "Tags": ["a", null], "ok": true, "qty": "1,5"}', '{"id": "8", "x": null}',
             '[1, 2]', '{"id": 1, "trunc', '{"id": null, "ok": false}']
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = [tuple(r) for r in df.select(*json_fields(F.col("line"), ["id", "tags", "ok", "qty"])).collect()]
    assert got == [("7", '["a",null]', "true", "1,5"), ("8", None, None, None),
                   (None, None, None, None), (None, None, None, None), (None, None, "false", None)]


def test_row_numbers_without_broadcast(spark, scratch):
    land_raw(_lines(spark), scratch, ("year", "month"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        lines = scan_lines(spark, scratch, ("year", "month"), True)
        numbered = with_row_numbers(lines, broadcast_bytes=0)
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        got = sorted(numbered.select("year", "month", "file_name", "row_num", "line").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in plan
    assert got == sorted(_lines(spark).collect())


def test_changed_splits_fail_instead_of_misnumbering(spark, scratch):
    import pytest

    rows = [(f"f{k}.txt", i, f"{k}-{i} " + "y" * 50) for k in range(3) for i in range(1, 400)]
    land_raw(spark.createDataFrame(rows, "file_name string, line_no long, line string"), scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        numbered = with_row_numbers(scan_lines(spark, scratch))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        with pytest.raises(Exception, match="file splits changed"):
            numbered.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_with_one_number_are_copies_or_an_error(spark, scratch):
    schema = "file_name string, line_no bigint, line string"
    copies = spark.createDataFrame([("a.csv", 1, "x"), ("a.csv", 1, "x"), ("a.csv", 2, "x")], schema)
    assert land_raw(copies, f"{scratch}/copies")["lines"] == 2
    with pytest.raises(Exception, match="two texts for line 3"):
        land_raw(spark.createDataFrame([("a.csv", 3, "t1"), ("a.csv", 3, "t2")], schema), f"{scratch}/two")


def test_a_used_file_name_is_not_replaced(spark, scratch):
    schema = "file_name string, line_no bigint, line string"
    first = spark.createDataFrame([("a.csv.gz", 1, "first"), ("b.csv", 1, "b")], schema)
    land_raw(first, scratch)
    assert land_raw(first, scratch)["files"] == 2  # a repeated landing finds its own files
    with pytest.raises(Exception, match="landed before with other lines"):
        land_raw(spark.createDataFrame([("a.csv.gz", 1, "second")], schema), scratch)
    assert [row.value for row in spark.read.text(f"{scratch}/a.csv.gz").collect()] == ["first"]


def test_a_line_must_be_one_json_object(spark, scratch):
    lines = ['{"ID": 1, "tags": ["a"]}', "{'id': 1}", '{"id":1} junk', '{"id":1}{"id":2}', "[1]", "", '  {"id":"x"} ',
             '{"id":1}}', '{"id":1},"z":2', '5,"line":{"id":7}', '{"id":1},{"id":2}', '{"id":1}],[{"id":2}',
             '{"id":1},{"end":"0"}', "null", ",", '{"id":"{}"}']
    frame = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    got = frame.select("n", *json_fields(F.col("line"), ["id", "tags"])).orderBy("n").collect()
    expected = ["1", None, None, None, None, None, "x", *[None] * 8, "{}"]
    assert [row.id for row in got] == expected
    assert got[0].tags == '["a"]'
    spec = table_from_rows({"flow": "demo", "target_table": "t", "source_format": "json", "partitions": ""},
                           [{"position": 1, "source_name": "id", "new_name": "id", "data_type": "varchar"}])
    land_raw(frame.select(F.lit("a.json").alias("file_name"), F.col("n").alias("line_no"), "line"), f"{scratch}/raw")
    name = Catalog(spark, f"{scratch}/catalog").raw("t")
    create_raw_table(spark, name, spec, f"{scratch}/raw")
    assert [row.id for row in spark.table(name).collect()] == [value for line, value in zip(lines, expected) if line]


def test_text_fields_that_hold_the_delimiter_are_realigned(spark):
    lines = ["a|text|0|x", "a|te|xt|1", "a|te|x|t|\\N|y", "a|no flag|here", "a", "", "a||0", "a|b|c|0|1"]
    raw = spark.createDataFrame([(line,) for line in lines], "line string")
    raw = raw.select("line", *delimited_fields(F.col("line"), 4, "|"))
    found = rejoin_text_field(raw, 2, "|", lambda value: value.isin("0", "1", "\\N")).drop("line")
    assert [tuple(row) for row in found.collect()] == [
        ("a", "text", "0", "x", False), ("a", "te|xt", "1", "1", True), ("a", "te|x|t", None, "t", True),
        ("a", "no flag", "here", None, False), ("a", None, None, None, False), ("", None, None, None, False),
        ("a", "", "0", None, False), ("a", "b|c", "0", "0", True)]


def test_file_names_are_read_as_they_were_landed(spark, scratch):
    names = ["a b.csv", "ü%20+x.csv", "c#1.csv.gz"]
    lines = spark.createDataFrame([("2024", name, n, name) for name in names for n in (1, 2)],
                                  "year string, file_name string, line_no long, line string")
    land_raw(lines, scratch, ("year",))
    found = with_row_numbers(scan_lines(spark, scratch, ("year",))).select("year", "file_name", "row_num", "line")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, lines.collect()))


@pytest.mark.parametrize("text", ["a\rb", "a\n", "\r"])
def test_a_line_with_a_line_break_is_refused(spark, scratch, text):
    lines = spark.createDataFrame([("a.csv", 1, text)], "file_name string, line_no long, line string")
    with pytest.raises(Exception, match="line 1 of .*a.csv holds a line break"):
        land_raw(lines, scratch)
    assert not [name for name in os.listdir(scratch) if not name.startswith(".")]


def test_landing_writes_a_file_that_spans_several_row_batches(spark, scratch):
    rows = [("2021", name, i, None if i == 3 else f"{name} Ω {i}")
            for name in ("a.csv", "b.csv.gz") for i in range(1, 8) for _ in range(3 if i in (1, 4) else 1)]
    lines = spark.createDataFrame(rows, "year string, file_name string, line_no long, line string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        stats = land_raw(lines, f"{scratch}/in", ("year",))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {name: "".join("\n" if i == 3 else f"{name} Ω {i}\n" for i in range(1, 8)).encode()
                for name in ("a.csv", "b.csv.gz")}
    assert stats == {"files": 2, "lines": 14, "bytes": sum(len(text) for text in expected.values())}
    with open(f"{scratch}/in/year=2021/a.csv", "rb") as plain, gzip.open(f"{scratch}/in/year=2021/b.csv.gz") as packed:
        assert {"a.csv": plain.read(), "b.csv.gz": packed.read()} == expected
