"""Comparing, migrating and compacting small made-up tables."""

import glob
import os
import random
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq

from rawlake.operators.compare import changed_groups, mapping_changes
from rawlake.plans import tables
from rawlake.plans.provision import Catalog
from rawlake.plans.sinks import append_lake, overwrite_lake
from rawlake.plans.upkeep import carry_over, cluster_table, compact_table, unread_files
from rawlake.sources import storage
from rawlake.spec import table_from_rows


def _mapping(*columns):
    return table_from_rows(
        {"flow": "demo", "target_table": "t", "partitions": "year"},
        [{"position": i, "source_name": source, "new_name": name, "data_type": kind, "length": length}
         for i, (source, name, kind, length) in enumerate(columns, 1)])


def test_changed_groups_match_multiset_differences(spark):
    old = [("a", 1), ("a", 1), ("a", 1), ("b", None), ("c", 3), (None, 4)]
    new = [("a", 1), ("b", None), ("c", 5), ("c", 3), ("d", 1), (None, 5)]
    removed, added = Counter(old) - Counter(new), Counter(new) - Counter(old)
    expected = {key: (sum(n for row, n in removed.items() if row[0] == key),
                      sum(n for row, n in added.items() if row[0] == key))
                for key in {row[0] for row in (*removed, *added)}}
    kind = "k string, v int"
    found = changed_groups(spark.createDataFrame(old, kind), spark.createDataFrame(new, kind), ["k"])
    assert {row.k: (row.n_removed, row.n_added) for row in found.collect()} == expected


def test_mapping_changes(spark):
    kind = ("flow string, target_table string, position int, source_name string, new_name string, "
            "data_type string, length string")

    def version(*columns):
        return spark.createDataFrame([("f", "t", i, *column) for i, column in enumerate(columns)], kind)

    old = version(("A", "a", "varchar", None), ("B", "b", "decimal", "15.2"), ("C", "c", "date", "YYYY"),
                  ("D", "d", "integer", None), ("D", "e", "integer", None), ("F", "f", None, None), ("", "x", "date", None))
    new = version(("A", "A", "VARCHAR", "255"), ("B", "b", "decimal", None), ("C", "c", "date", None),
                  ("d", "d2", "bigint", None), ("G", "g", "array<char>", "8"), ("F", "f", None, None))
    assert {tuple(row)[2:] for row in mapping_changes(old, new).collect()} == {
        ("retyped", "b", "b", "decimal(15,2)", "decimal(18,2)"), ("renamed", "d", "d2", "integer", "bigint"),
        ("dropped", "e", None, "integer", None), ("added", None, "g", None, "array<char(8)>")}


def test_carry_over_renames_retypes_and_adds(spark):
    old = _mapping(("A", "a", "smallint", None), ("B", "b", "varchar", "9"), ("C", "c", "date", None))
    new = _mapping(("A", "number", "bigint", None), ("B", "b", "varchar", "3"), ("D", "d", "varchar", "3"))
    rows = spark.createDataFrame([(1, "longer", None, "2021"), (None, None, None, "2022")], old.lake_schema())
    moved = carry_over(rows, old, new)
    assert moved.schema == new.lake_schema()
    assert [tuple(row) for row in moved.collect()] == [(1, "lon", None, "2021"), (None, None, None, "2022")]


def test_compaction_keeps_rows_in_fewer_files(spark, scratch):
    spec, lake = _mapping(("A", "a", "integer", None)), f"{scratch}/lake"
    rows = spark.createDataFrame([(i % 7, str(2020 + i % 2)) for i in range(40)], spec.lake_schema())
    overwrite_lake(spark.createDataFrame([(9, "2019")], spec.lake_schema()), lake, spec)
    for _ in range(3):
        append_lake(rows, lake, spec)
    name = Catalog(spark, f"{scratch}/catalog").lake("t")
    tables.create_lake_table(spark, name, spec, lake)
    tables.repair_partitions(spark, name, spec, lake)
    before, files = Counter(spark.table(name).collect()), storage.file_listing(spark, lake)
    assert compact_table(spark, name, spec, f"{scratch}/compacted") == 2
    assert Counter(spark.table(name).collect()) == before
    assert spark.table(name).select("_metadata.file_path").distinct().count() == 3
    assert storage.file_listing(spark, lake) == files
    assert compact_table(spark, name, spec, f"{scratch}/again") == 0


def test_clustered_files_can_be_skipped_by_either_column(spark, scratch):
    chance = random.Random(5)
    rows = [("2023", chance.choice([None, *range(40), *[7] * 8]), chance.choice([None, *map(str, range(1000, 1030)), *["1002"] * 6]), n)
            for n in range(1000)] + [("2024", 1, "x", n) for n in range(5)]
    rows += rows[:20]
    spec = table_from_rows({"flow": "demo", "target_table": "t", "partitions": "year"},
                           [{"position": i, "source_name": name, "new_name": name, "data_type": kind, "length": "9"}
                            for i, (name, kind) in enumerate((("a", "integer"), ("b", "varchar"), ("n", "integer")), 1)])
    name = Catalog(spark, f"{scratch}/catalog").lake("t")
    overwrite_lake(spark.createDataFrame(rows, "year string, a int, b string, n int"), f"{scratch}/lake", spec)
    tables.create_lake_table(spark, name, spec, f"{scratch}/lake")
    tables.repair_partitions(spark, name, spec, f"{scratch}/lake")
    for run in range(2):
        assert cluster_table(spark, name, spec, f"{scratch}/clustered{run}", ("a", "b")) == 2
        assert Counter(map(tuple, spark.table(name).select("year", "a", "b", "n").collect())) == Counter(rows)
    files = glob.glob(f"{scratch}/clustered1/year=2023/*.parquet")
    assert len(files) == 16 and len(glob.glob(f"{scratch}/clustered1/year=2024/*.parquet")) <= 16
    held = [pq.read_table(file, columns=["a", "b"]) for file in files]
    for column in ("a", "b"):
        ranges = [(pc.min(t[column]).as_py(), pc.max(t[column]).as_py()) for t in held]
        counts = Counter(value for t in held for value in t[column].to_pylist() if value is not None)
        for value, count in counts.items():
            skipped = sum(low is None or not low <= value <= high for low, high in ranges)
            assert count > len(rows) / 5 or skipped >= 4, (column, value, count, skipped)
    unread = unread_files(spark, [f"{scratch}/lake", f"{scratch}/clustered0", f"{scratch}/clustered1"], ["year"]).collect()
    sizes = Counter()
    for row in unread:
        assert "clustered1" not in row.file and os.path.getsize(row.file.removeprefix("file:")) == row.size_bytes
        sizes[row.year] += row.n_rows
    assert sizes == {"2023": 2 * 1020, "2024": 2 * 5}


def test_declared_tables_keep_comments_and_tags(spark, scratch):
    spec = table_from_rows(
        {"flow": "demo", "target_table": "t", "partitions": "year", "description": "It's a \\ test", "tags": "erp daily"},
        [{"position": 1, "source_name": "A", "new_name": "a", "data_type": "integer", "description": "first 'one'"},
         {"position": 2, "source_name": "B", "new_name": "b", "data_type": "date"}])
    name = Catalog(spark, f"{scratch}/catalog").lake("t")
    tables.create_lake_table(spark, name, spec, f"{scratch}/lake")
    assert spark.catalog.getTable(name).description == "It's a \\ test"
    assert {c.name: c.description for c in spark.catalog.listColumns(name)} == {"a": "first 'one'", "b": None, "year": None}
    properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert properties["tags"] == "erp,daily" and properties["tag.erp"] == properties["tag.daily"] == "true"
