"""Find licence notices in documents with a positional index of rare words.

Of each licence notice, the words that fewest documents contain are its
anchors. A document is looked at closely only if it has anchors. If several of
a notice's anchors stand as far apart in the document as in the notice, and a
phrase that the notice cannot do without is near them, the document carries
that licence. Where a licence has versions, the phrase names the version.
Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _of_version(name: str, number: str) -> tuple[str, ...]:
    """The usual ways to write a licence's name with its version, as words."""
    return (*(f"{name} {between}{number}" for between in ("", "v", "v ", "version ", "license ", "license v",
                                                          "license v ", "license version ")),
            f"version {number} of the {name}")


# Label: the wording of the notice, and phrases of which it must contain one.
NOTICES = {
    "apache-2.0": ("licensed under the apache license version 2 0", *_of_version("apache license", "2 0"),
                   "apache license version 2"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", *_of_version("cc by nc", "4 0"),
                     *_of_version("attribution noncommercial", "4 0")),
    "cc-by-sa-4.0": ("licensed under a creative commons attribution sharealike 4 0 international license",
                     *_of_version("attribution sharealike", "4 0")),
    "gpl-3.0": ("licensed under the gnu general public license version 3",
                *_of_version("gnu general public license", "3"), "gnu general public license either version 3",
                "gnu general public license as published by the free software foundation version 3",
                "gnu general public license as published by the free software foundation either version 3"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted", "with or without fee is hereby granted"),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "free of charge to any person obtaining a copy"),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0",
                *_of_version("mozilla public license", "2 0")),
    "unlicense": ("this is free and unencumbered software released into the public domain",
                  "unencumbered software"),
}
# Phrases that count wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANCHORS = 5
ANCHORS_IN_PLACE = 3
# Words before and behind a notice in which its phrase may stand, if it is worded differently.
AROUND = 16


def _words(text_col: str) -> Column:
    """Lower-case words. Beyond A-Z, lower() changes no word into one of a notice or phrase."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), NOT_IN_WORDS), "")


def _texts(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def document_frequencies(worded: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many of all documents each of the given words occurs."""
    found = (worded.select(F.explode(F.array_intersect(_texts(words), "words")).alias("word"))
             .groupBy("word").count().collect())
    return dict.fromkeys(words, 0) | {row["word"]: row["count"] for row in found}


def anchor_postings(frequencies: dict[str, int], notices: dict[str, tuple[str, ...]]) -> list[tuple[str, str, int]]:
    """(word, label, place in the notice) of each notice's rarest words."""
    postings = []
    for label, (wording, *_) in notices.items():
        words = wording.split()
        rarest = sorted(set(words), key=lambda word: (frequencies[word], word))[:ANCHORS]
        postings += [(word, label, place) for place, word in enumerate(words) if word in rarest]
    return postings


def _phrase_places(phrases: list[str]) -> Column:
    """(label's phrase, first word's place) wherever a phrase's words stand in a row."""

    def phrase_at(place: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase in phrases:
            here = F.lit(True)
            for step, word in enumerate(phrase.split()):
                here = here & F.get("words", place + step).eqNullSafe(word)
            found = F.when(here, phrase).otherwise(found)
        return found

    # The last words of phrases are the rarer ones: most documents have none.
    possible = F.arrays_overlap("words", _texts([phrase.split()[-1] for phrase in phrases])) & F.arrays_overlap(
        "words", _texts([phrase.split()[0] for phrase in phrases]))
    places = F.transform("words", lambda _, place: F.struct(phrase_at(place).alias("phrase"), place.alias("place")))
    return F.when(possible, F.filter(places, lambda found: found["phrase"].isNotNull())).otherwise(
        F.expr("CAST(array() AS array<struct<phrase:string,place:int>>)"))


def scan_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None,
                  phrases: dict[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id column, n_words, phrases, notices.

    ``phrases`` lists each place of a known phrase (phrase, place in words).
    ``notices`` lists the licences whose notice was found (label, place, and
    share of its rare words that stand in their places). No phrase may begin
    inside another. Null and empty texts have neither. Repeated rows are
    scanned alike, an empty table gives no rows, other columns are ignored.
    """
    notices = NOTICES if notices is None else notices
    phrases = PHRASES if phrases is None else phrases
    worded = docs.select(F.col(id_col).alias("id"), _words(text_col).alias("words"))
    vocabulary = sorted({word for wording, *_ in notices.values() for word in wording.split()})
    postings = anchor_postings(document_frequencies(worded, vocabulary), notices)
    index = F.array(*(F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"), F.lit(place).alias("place"))
                      for word, label, place in postings))
    anchors = _texts(sorted({word for word, _, _ in postings}))

    # Where would the notice begin, by each anchor that the document has?
    anchored = F.filter(F.transform("words", lambda word, place: F.struct(word.alias("word"), place.alias("place"))),
                        lambda found: F.array_contains(anchors, found["word"]))
    begins = F.flatten(F.transform(anchored, lambda found: F.transform(
        F.filter(index, lambda entry: entry["word"] == found["word"]),
        lambda entry: F.struct(entry["label"].alias("label"), (found["place"] - entry["place"]).alias("place")))))
    enough = F.size(F.array_intersect(anchors, "words")) >= ANCHORS_IN_PLACE
    looked_up = worded.select("id", "words", _phrase_places(list(phrases)).alias("phrases"),
                              F.when(enough, F.array_sort(begins)).alias("begins"))

    # Sorted, equal beginnings stand together: the first of a run tells its length.
    sizes = F.create_map(*(part for label in notices for part in (
        F.lit(label), F.lit(sum(entry[1] == label for entry in postings)))))
    last = ANCHORS_IN_PLACE - 1
    runs = F.filter("begins", lambda begin, i: begin.eqNullSafe(F.get("begins", i + last))
                    & ~begin.eqNullSafe(F.get("begins", i - 1)))
    required = F.create_map(*(part for label, (wording, *needed) in notices.items() for part in (
        F.lit(label), F.struct(F.lit(len(wording.split()) + 2 * AROUND).alias("size"),
                               _texts([f" {phrase} " for phrase in needed]).alias("phrases")))))

    def has_phrase(run: Column) -> Column:
        near = F.slice("words", F.greatest(run["place"] - AROUND, F.lit(0)) + 1, required[run["label"]]["size"])
        text = F.concat(F.lit(" "), F.array_join(near, " "), F.lit(" "))
        return F.exists(required[run["label"]]["phrases"], lambda phrase: F.contains(text, phrase))

    matched = looked_up.withColumn("runs", F.when(F.size("begins") > 0, runs))
    verified = F.when(F.size("runs") > 0, F.transform(
        F.filter("runs", has_phrase),
        lambda run: F.struct(run["label"].alias("label"), run["place"].alias("place"),
                             (F.size(F.filter("begins", lambda begin: begin == run)) / sizes[run["label"]]).alias("share"))))
    return matched.select(
        F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"), "phrases",
        F.coalesce(verified, F.expr("CAST(array() AS array<struct<label:string,place:int,share:double>>)")).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with labels and a score of how sure they are."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    label_of = F.create_map(*(F.lit(part) for pair in PHRASES.items() for part in pair))
    base = F.transform("phrases", lambda found: label_of[found["phrase"]])
    places = F.transform("phrases", lambda found: found["place"].cast("long"))
    noticed = F.transform("notices", lambda notice: notice["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    surest = F.array_max(F.transform("notices", lambda notice: notice["share"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, noticed)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(surest, F.lit(0.0))).alias("score"))
