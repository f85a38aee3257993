"""Source mixing on small made-up documents, against targets worked out by hand and by filling step by step."""

import random

import pytest
from pyspark.sql import functions as F

from rawlake.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target int"


def frame(spark, rows):
    """Documents (id, number of words or None, source), with extra columns named like results."""
    return spark.createDataFrame([(number, words if words is None else "w " * words, source, "x", 0)
                                  for number, words, source in rows], SCHEMA)


def filled(sizes, weights, share, most):
    """Targets by sharing out again and again what full sources can't take."""
    targets, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        able = [source for source in sizes if targets[source] < most * sizes[source] - 1e-9]
        total = sum(weights[source] for source in able)
        shares = {source: left * weights[source] / total for source in able}
        left = 0.0
        for source, words in shares.items():
            room = most * sizes[source] - targets[source]
            targets[source] += min(words, room)
            left += max(0.0, words - room)
    return targets


def test_targets_are_met_and_no_document_is_taken_too_often(spark):
    chance = random.Random(1)
    sources = ["b", "a", "é", None, "c"]
    rows = [(number, chance.choice([0, 1, 5, 40, 300]), chance.choice(sources[:2] * 4 + sources)) for number in range(300)]
    rows += [(300, None, "a"), (301, 900, "c"), (302, 0, "empty"), (None, 7, "a"), (None, 7, "a")]
    docs = frame(spark, rows)
    found = mixing.mix_sources(docs).collect()
    sizes = {}
    for _, words, source in rows:
        sizes[source] = sizes.get(source, 0) + (words or 0)
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    expected = filled(sizes, {source: (3, 1, 2)[place % 3] for place, source in enumerate(order)}, 1.5, 2)
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        assert row["target"] == pytest.approx(expected[row["source"]])
        assert row["source_size"] == sizes[row["source"]]
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[row["source"]] += row["taken"]
    assert len(found) == len(rows)
    assert all(abs(taken[source] - expected[source]) <= 1 for source in sizes)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_a_larger_share_only_adds_documents(spark):
    docs = frame(spark, [(number, 10, "ab"[number % 2]) for number in range(200)])
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    small, large = ({row["doc_id"]: row["taken"] for row in mixing.mix_sources(docs, weights, share=share).collect()}
                    for share in (0.3, 0.7))
    assert all(small[number] <= large[number] for number in small)
    assert (sum(small.values()), sum(large.values())) == (600, 1400)


def test_equal_rows_at_the_threshold_share_the_rest(spark):
    docs = frame(spark, [(1, 10, "a")] * 8)
    assert [row["taken"] for row in mixing.mix_sources(docs, share=0.5).collect()] == [5] * 8


def test_no_documents_and_no_words(spark):
    assert mixing.mix_sources(frame(spark, []).where("false")).count() == 0
    row, = mixing.mix_sources(frame(spark, [(1, None, None)])).collect()
    assert (row["size"], row["target"], row["taken"]) == (0, 0.0, 0)
    with pytest.raises(ValueError):
        mixing.mix_sources(frame(spark, [(1, 1, "a")]), share=3)


def test_nothing_runs_in_python(spark):
    plan = mixing.mix_sources(frame(spark, [(1, 5, "a"), (2, 9, "b")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
