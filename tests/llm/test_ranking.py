"""Ranked search against scoring every document for every item, on made-up texts."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from rawlake.llm import ranking

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def scored(docs, items, count):
    """(item, rank, document, score) by brute force."""
    counts = [(number, Counter(TERM.findall((text or "").translate(LOWER)))) for number, text in docs]
    counts = [(number, terms) for number, terms in counts if terms]
    total = sum(terms.total() for _, terms in counts)
    holding = Counter(term for _, terms in counts for term in terms)
    out = []
    for item, text in items:
        found = []
        for number, terms in counts:
            norm = 25 + 75 * terms.total() * len(counts) // total
            score = sum(floor(1000 * log((2 * len(counts) + 2) / (2 * holding[term] + 1)))
                        * (10**9 * terms[term] // (1000 * terms[term] + 8 * norm))
                        for term in TERM.findall((text or "").translate(LOWER)) if terms[term])
            if score:
                found.append((-score, number))
        out += [(item, rank, number, -score) for rank, (score, number) in enumerate(sorted(found)[:count], 1)]
    return sorted(out)


def ranked(spark, docs, items, **options):
    found = ranking.rank_documents(
        spark.createDataFrame([(*row, -1) for row in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*row, "x") for row in items], "item_id long, text string, rank string"), **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(4)
    words = [f"w{number}" for number in range(60)] + ["É", "ß", "The", "THE", "x-y", "a_b", "10"]
    docs = [(number, " ".join(chance.choices(words, weights=range(len(words), 0, -1), k=chance.choice([1, 4, 30, 200]))))
            for number in range(400)]
    docs += [(400 + number, docs[3][1]) for number in range(20)]
    docs += [(500, None), (501, ""), (502, " .,\n"), (503, "The long one " * 3000), (504, "q" * 5000)]
    items = [(number, " ".join(chance.choices(words, k=12))) for number in range(15)]
    return docs, items + [(20, None), (21, ""), (22, "nowhere"), (23, docs[3][1]), (24, "the THE the")]


@pytest.mark.parametrize("depth", [1, 128])
def test_ranks_equal_those_of_scoring_everything(spark, texts, monkeypatch, depth):
    docs, items = texts
    assert ranked(spark, docs, items) == scored(docs, items, 10)
    lists = ranking.ImpactLists(*(ranking.np.array(column) for column in ([1, 1, 2, 2], [0, 1, 1, 2], [9, 5, 7, 7])), 3)
    monkeypatch.setattr(ranking, "FIRST_DEPTH", depth)
    places, scores = lists.best([(1, 2), (2, 1), (3, 8)], 1)
    assert dict(zip(places.tolist(), scores.tolist())) == {0: 18} or (places[scores.argmax()], scores.max()) == (0, 18)


def test_items_in_several_blocks(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 200)
    assert ranked(spark, docs, items, count=3) == scored(docs, items, 3)


def test_terms_of_long_texts_are_not_cut(monkeypatch):
    text = ("some words, Others " * 50 + "x" * 300).encode()
    whole = ranking.term_counts(text)
    monkeypatch.setattr(ranking, "PART_BYTES", 7)
    assert ranking.term_counts(text) == whole and whole[b"others"] == 50


def test_nothing_to_rank(spark, texts):
    docs, items = texts
    assert ranked(spark, docs, [(1, None)]) == []
    assert ranked(spark, [(1, None)], items) == []
