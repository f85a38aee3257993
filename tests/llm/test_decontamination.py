"""Benchmark passages in documents, compared with a search for every span. All texts are made up."""

import hashlib
import random
import re

from rawlake.llm import decontamination


def brute_force(text, items, span):
    """(words, hit words, items) by comparing each span of a text with each of every item."""
    split = lambda value: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    words, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(span, len(item))
        windows = {tuple(item[at:at + size]) for at in range(len(item) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                names.add(name)
    return len(words), hit, sorted(names - {None})


def test_random_texts_against_brute_force(spark):
    chance = random.Random(7)
    vocabulary = ["a", "B", "été", "x1", "ß", "same"]
    text = lambda most: "".join(word + chance.choice([" ", ", ", "\n"]) for word in chance.choices(
        vocabulary, [1, 1, 1, 1, 1, 4], k=chance.randrange(most)))
    docs = [text(90) for _ in range(150)] + [None, "", "...", "same " * 300, "same " * 300, "\U0001F600 a"]
    items = [(str(number % 35), text(25)) for number in range(40)] + [
        (None, text(25)), ("x", None), ("y", "!"), ("z", "same " * 60), ("short", "\U0001F600")]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for span, gram in ((5, 3), (13, 8)):
        for row in decontamination.benchmark_overlaps(frame, benchmark, span, gram).collect():
            hit = {word for start, end in row["spans"] for word in range(start, end)}
            assert (row["n_words"], hit, row["items"]) == brute_force(docs[row["doc_id"]], items, span)


def test_verdict_of_documents(spark, tmp_path):
    passage = " ".join(f"q{number}" for number in range(13))
    fill = lambda count: " ".join(f"w{number}" for number in range(count))
    docs = {1: f"{passage} {fill(247)}", 2: f"{passage} {fill(248)}", 3: None, 4: fill(20), 5: passage}
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b10", passage), ("b9", f"so {passage} it"), ("c", "other words")],
                          "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row["doc_id"]: tuple(row)[1:] for row in decontamination.document_contamination(spark, str(tmp_path)).collect()}
    both, none = (hashlib.sha256(names).hexdigest() for names in (b"b10,b9", b""))
    assert found == {1: (260, 13, 2, both, True), 2: (261, 13, 2, both, False), 3: (0, 0, 0, none, False),
                     4: (20, 0, 0, none, False), 5: (13, 13, 2, both, True)}


def test_passages_anywhere_in_a_very_long_text(spark):
    passage = [f"q{number}" for number in range(13)]
    words = [f"w{number}" for number in range(300_000)]
    places = [0, decontamination.WORDS_AT_ONCE - 6, 2 * decontamination.WORDS_AT_ONCE - 1, len(words) - 13]
    for place in places:
        words[place:place + 13] = passage
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " " * 2_000_000), (3, "x" * 2_000_000)],
                                  "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    found = {row["doc_id"]: row for row in decontamination.benchmark_overlaps(frame, items).collect()}
    assert [tuple(span) for span in found[1]["spans"]] == [(place, place + 13) for place in places]
    assert [found[number]["n_words"] for number in (1, 2, 3)] == [300_000, 0, 1]
