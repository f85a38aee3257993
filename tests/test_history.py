"""Versioned rows against a history kept in Python, on random deliveries made up for these tests."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from rawlake.plans.history import add_delivery, changed_rows, read_history, with_valid_version

SCHEMA = "id long, name string, tags array<string>"


def deliveries():
    chance = random.Random(7)
    return {name: [(key, chance.choice(["a", "b", None]), chance.choice([None, ["x"], ["x", None]]))
                   for key in (1, 2, 3, None) if chance.random() < 0.7]
            for name in ("p 01.txt", "p 02%.txt", "p 03.txt", "p 04/x.txt", "p 05.txt")}


def expected_versions(files):
    versions = {}
    for name, rows in sorted(files.items()):
        for key, *values in rows:
            known = versions.setdefault(key, [])
            if key is not None and (not known or known[-1][1] != values):
                known.append((name, values))
    return sorted((key, number, name, known[number][0] if number < len(known) else None, *values)
                  for key, known in versions.items() for number, (name, values) in enumerate(known, 1))


def test_history_is_the_same_however_often_a_delivery_is_added(spark, scratch):
    files, location = deliveries(), f"{scratch}/history"
    empty = spark.createDataFrame([], SCHEMA)
    assert read_history(spark, location, "id", empty.schema).count() == 0
    for name in [*sorted(files), max(files)]:
        add_delivery(spark.createDataFrame(files[name], SCHEMA), location, "id", name)
    found = sorted(map(tuple, read_history(spark, location, "id", empty.schema).collect()))
    assert found == expected_versions(files)
    add_delivery(empty, location, "id", "p 06.txt")
    assert sorted(map(tuple, read_history(spark, location, "id", empty.schema).collect())) == found


def joins_of(frame):
    return set(re.findall(r"\w+Join\b", frame._jdf.queryExecution().executedPlan().toString()))


def test_a_delivery_never_gathers_the_history_in_the_driver(spark, scratch):
    rows = spark.createDataFrame([(1, "a", None), (2, "b", ["x"])], SCHEMA)
    add_delivery(rows, f"{scratch}/history", "id", "p 01.txt")
    changed = changed_rows(rows.withColumn("name", F.lit("b")), f"{scratch}/history", "id", "p 02.txt")
    assert joins_of(changed) == {"SortMergeJoin"}
    assert [row.id for row in changed.collect()] == [1]


def test_rows_get_the_version_of_their_day(spark):
    chance, day = random.Random(8), lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    versions = [(key, number, day(chance.randint(0, 9)), f"{key}-{number}") for key in "abc" for number in range(1, 6)]
    rows = [(place, chance.choice(["a", "a", "b", "c", "d", None]), chance.choice([None, *map(day, range(-2, 14))]))
            for place in range(300)]
    frame = spark.createDataFrame(rows, "place int, key string, on date")
    known = spark.createDataFrame(versions, "key string, version int, valid_from date, label string")
    found = with_valid_version(frame, known.select("key", "version", "valid_from", F.struct("label").alias("values")), "key", "on")
    assert joins_of(found) == {"SortMergeJoin"}
    expected = {place: max(((number, label) for name, number, start, label in versions
                            if name == key and on and start <= on), default=(None, None))[1] for place, key, on in rows}
    got = found.select("place", "values.label").collect()
    assert len(got) == len(rows) and {row["place"]: row["label"] for row in got} == expected
