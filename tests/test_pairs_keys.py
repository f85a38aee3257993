"""Matching, similar names, minimal keys, places and partition summaries against brute force on made-up rows."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rawlake.operators import keys as key_search
from rawlake.operators.keys import minimal_keys
from rawlake.operators.pairs import match_one_to_one, similar_names
from rawlake.operators.places import with_places
from rawlake.plans.summaries import range_estimates, write_summaries


def test_rows_are_matched_once_in_order(spark):
    chance = random.Random(1)
    left, right = ([(place, chance.choice(["a", "b", "", None]), chance.choice([1, None]), chance.choice([None, 1, 2, 3]))
                    for place in range(60)] for _ in range(2))
    frames = [spark.createDataFrame(rows, "place int, k string, n int, day int") for rows in (left, right)]
    found = match_one_to_one(*frames, ["k", "n"], ["day", "place"]).select("place", "match.place").collect()

    def in_order(rows, key):
        return [row[0] for row in sorted((r for r in rows if r[1:3] == key), key=lambda r: (r[3] is None, r[3] or 0, r[0]))]

    expected = {}
    for key in {row[1:3] for row in left}:
        originals = in_order(right, key)
        for number, place in enumerate(in_order(left, key)):
            expected[place] = originals[number] if number < len(originals) else None
    assert len(found) == 60 and {row[0]: row[1] for row in found} == expected


@pytest.mark.parametrize("least", [0.5, 0.7, 1.0])
def test_no_similar_pair_is_missed(spark, least):
    chance = random.Random(2)
    names = {"a", "ab", "é", "éa", "aaaa", "aaaaa", "müller & co", "mueller & co"}
    while len(names) < 250:
        name = "".join(chance.choices("abc ", k=chance.randint(1, 16)))
        names |= {name, name[:-1] + "x", "the " + name}
    parts = {name: {name[i:i + 3] for i in range(max(1, len(name) - 2))} for name in names}
    expected = {(a, b): len(parts[a] & parts[b]) / len(parts[a] | parts[b]) for a, b in combinations(sorted(names), 2)}
    found = similar_names(spark.createDataFrame([(name,) for name in names], "name string"), least).collect()
    assert len(found) == len({(row.name_a, row.name_b) for row in found})
    assert {(row.name_a, row.name_b): row.similarity for row in found} == {
        pair: value for pair, value in expected.items() if value >= least}


@pytest.mark.parametrize("seed", range(3))
def test_minimal_keys_equal_those_of_trying_all_sets(spark, monkeypatch, seed):
    chance, columns = random.Random(seed), ("a", "b", "c", "d", "e")
    monkeypatch.setattr("rawlake.operators.keys.FIRST_ROWS", 40)
    rows = [(chance.randint(1, 6), *(chance.choice([None, *range(width)]) for width in (2, 3, 5, 9, 1))) for _ in range(120)]
    distinct = set(rows)
    keys = []
    for size in range(1, 6):
        for places in combinations(range(1, 6), size):
            if any(set(key) <= set(places) for key in keys):
                continue
            if len({(row[0], *(row[p] for p in places)) for row in distinct}) == len(distinct):
                keys.append(places)
    frame = spark.createDataFrame(rows, "part int, a int, b int, c int, d int, e int")
    assert minimal_keys(frame, columns, ["part"]) == sorted(
        (tuple(columns[p - 1] for p in key) for key in keys), key=lambda key: (len(key), key))


def test_candidates_are_tested_on_few_rows_only(spark, monkeypatch):
    """Most rows have a number of their own, so that no candidate needs to be tested on them."""
    rows = [(place % 2, place - place % 50 // 48, place % 7, place % 3) for place in range(4000)]
    monkeypatch.setattr(key_search, "FIRST_ROWS", 100)
    tested, test = [], key_search.differing_columns

    def counted(part, *others):
        tested.append(part.count())
        return test(part, *others)

    monkeypatch.setattr(key_search, "differing_columns", counted)
    frame = spark.createDataFrame(rows, "part int, number int, a int, b int")
    found = minimal_keys(frame, ["number", "a", "b"], ["part"])
    keys = []
    for size in (1, 2, 3):
        for places in combinations((1, 2, 3), size):
            if not any(set(key) <= set(places) for key in keys) and len({(r[0], *(r[p] for p in places)) for r in rows}) == len(rows):
                keys.append(places)
    assert found == [tuple(["number", "a", "b"][p - 1] for p in key) for key in keys]
    assert max(tested) < len(rows) / 2


def test_keys_of_a_single_row(spark):
    one = spark.createDataFrame([(1, 2), (1, 2)], "a int, b int")
    assert minimal_keys(one, ["a", "b"]) == minimal_keys(one.where("false"), ["a", "b"]) == [("a",), ("b",)]


def test_places_in_groups_that_span_tasks(spark):
    chance = random.Random(3)
    rows = [(chance.choice(["x"] * 8 + ["y", None]), chance.choice([None, *range(50)]), number) for number in range(500)]
    found = with_places(spark.createDataFrame(rows, "k string, v int, n int"), ["k"], ["v"]).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.k, []).append((row.place, -1 if row.v is None else row.v, row.total))
    assert sorted(row.n for row in found) == list(range(500))
    for group in groups.values():
        group.sort()
        assert [place for place, _, _ in group] == list(range(len(group)))
        assert [value for _, value, _ in group] == sorted(value for _, value, _ in group)
        assert {total for _, _, total in group} == {len(group)}


def test_ranges_are_estimated_from_stored_summaries(spark, scratch):
    chance, location = random.Random(4), f"{scratch}/summaries"
    months = {("2023", f"{month:02}"): [chance.choice([None, *range(3000)]) for _ in range(size)]
              for month, size in ((1, 30), (2, 5000), (3, 0), (4, 2000), (11, 40))}

    def frame(chosen):
        return spark.createDataFrame([(*key, value) for key in chosen for value in months[key]], "year string, month string, v int")

    write_summaries(frame(months), location, ["year", "month"], "v")
    months["2023", "04"] = [7] * 10
    write_summaries(frame([("2023", "04")]), location, ["year", "month"], "v")
    present = sorted(key for key, values in months.items() if values)
    found = {(row.from_month, row.to_month): (row.n_rows, row.n_distinct)
             for row in range_estimates(spark, location, ["year", "month"]).collect()}
    assert len(found) == len(present) * (len(present) + 1) // 2
    for (start, end), (n_rows, estimate) in found.items():
        values = [v for key in present if start <= key[1] <= end for v in months[key]]
        exact = len(set(values) - {None})
        assert n_rows == len(values)
        assert estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact
