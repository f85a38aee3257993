"""Rank documents for text queries, reading only as far as the best scores need.

Each task holds the postings of its own documents, sorted by what a term adds
to a document's score (its impact). The lists of a query's terms are read side
by side from the highest impact on, with no access to single documents. What
was read of a document is the lower end of its score; the upper end adds, for
each list in which it did not turn up yet, the impact at which that list
stands. Reading goes on until the best documents are certain, ties included,
and both ends of their scores meet.

The best of all tasks are few rows per query and are ranked by Spark. Queries
are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlake.llm.batches import chunks, rows
from rawlake.llm.saved import saved
from rawlake.session import estimated_bytes

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
# Text cut into terms at a time, query text in a block, and stored postings of a task.
PART_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20
TASK_BYTES = 8 << 20
ROWS_PER_BATCH = 2000
# Postings first read of each list; each further turn reads up to four times as deep.
FIRST_DEPTH = 128

# A term's share of a score is its weight times SCALE * tf / (1000 * tf + 8 * norm): it grows with
# its occurrences (tf), ever more slowly. The norm is 100 for a text of average length, of which
# LENGTH_PART follows the length.
SCALE, LENGTH_PART = 1_000_000_000, 75


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a text of any length."""
    counts, start = Counter(), 0
    while start < len(text):
        gap = GAP.search(text, start + PART_BYTES)
        end = gap.start() if gap else len(text)
        counts.update(TERM.findall(text[start:end].lower()))
        start = end
    return counts


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` have; rare terms weigh more."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


class ImpactLists:
    """The postings of some documents, per term by falling impact."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, documents: int):
        order = np.lexsort((-impacts, terms))
        self.terms, self.places, self.impacts = terms[order], places[order], impacts[order]
        self.documents = documents

    def best(self, query: list[tuple[int, int]], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the ``count`` best documents above 0, with all that tie with the last.

        ``query`` has the distinct terms with their weights.
        """
        numbers = np.array([term for term, _ in query])
        starts, ends = (np.searchsorted(self.terms, numbers, side) for side in ("left", "right"))
        lists = [(start, end, weight) for start, end, (_, weight) in zip(starts, ends, query) if start < end and weight]
        lower = np.zeros(self.documents, np.int64)
        unseen = np.ones((len(lists), self.documents), bool)
        read, depth = 0, FIRST_DEPTH
        while True:
            standing = np.zeros(len(lists), np.int64)
            for number, (start, end, weight) in enumerate(lists):
                upto = min(start + depth, end)
                places = self.places[start + read:upto]
                lower[places] += weight * self.impacts[start + read:upto]
                unseen[number, places] = False
                if upto < end:
                    standing[number] = weight * self.impacts[upto - 1]
            upper = lower.copy()
            for number in np.flatnonzero(standing):
                upper += standing[number] * unseen[number]
            least = np.partition(lower, -count)[-count] if count < self.documents else 0
            open_places = np.flatnonzero(upper >= max(least, 1))
            if np.array_equal(upper[open_places], lower[open_places]):
                return open_places, lower[open_places]
            read, depth = depth, depth * 4


def _postings(docs: DataFrame, terms) -> DataFrame:
    """Per document its id, n (terms of the whole text), and the numbers and counts of those in ``terms``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = terms.value
        for batch in batches:
            sizes, found, counts = [], [], []
            for text, in rows(batch, "text"):
                counted = term_counts(text) if text else {}
                held = [(numbers[term], times) for term, times in counted.items() if term in numbers]
                sizes.append(sum(counted.values()))
                found.append([number for number, _ in held])
                counts.append([times for _, times in held])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["id", "n", "terms", "counts"])

    schema = T.StructType([docs.schema["id"], T.StructField("n", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(count, schema)


def _holding(postings: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the block's terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    counted = (postings.select("terms").mapInArrow(count, "term long, documents long")
               .groupBy("term").agg(F.sum("documents").alias("documents")).toArrow())
    total = np.zeros(terms, np.int64)
    total[counted["term"].to_numpy()] = counted["documents"].to_numpy()
    return total


def _ranked(postings: DataFrame, queries, count: int, documents: int, length: int) -> DataFrame:
    """The best documents of each task for each query: place (of the query), id, score."""

    def held(batches: Iterable[pa.RecordBatch]) -> tuple[ImpactLists, pa.ChunkedArray]:
        ids, parts, before = [], [], 0
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            norms = np.array([100 - LENGTH_PART + LENGTH_PART * n * documents // length if n else 0
                              for n in batch.column("n").to_pylist()], np.int64)
            times = batch.column("counts").flatten().to_numpy().astype(np.int64)
            parts.append((batch.column("terms").flatten().to_numpy(), np.repeat(np.arange(before, before + len(sizes)), sizes),
                          SCALE * times // (1000 * times + 8 * np.repeat(norms, sizes))))
            ids.append(batch.column("id"))
            before += len(sizes)
        return ImpactLists(*map(np.concatenate, zip(*parts)), before), pa.chunked_array(ids)

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        lists, ids = held(batches)

        def best() -> Iterator[tuple]:
            for place, query in queries.value:
                places, scores = lists.best(query, count)
                found = zip((-scores).tolist(), ids.take(pa.array(places)).to_pylist())
                for score, doc in sorted(found, key=lambda pair: (pair[0], pair[1] is None, pair[1]))[:count]:
                    yield place, doc, -score

        for part in chunks(best(), ROWS_PER_BATCH):
            places, docs, scores = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int64()), pa.array(docs, ids.type), pa.array(scores, pa.int64())],
                ["place", "id", "score"])

    schema = T.StructType([T.StructField("place", T.LongType()), postings.schema["id"], T.StructField("score", T.LongType())])
    return postings.mapInArrow(rank, schema)


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``count`` highest-scoring documents of each item: item_id, rank (from 1), the id column, score.

    An item's score for a document adds up over the item's terms, repeats
    included: rare terms weigh more (see term_weight), and so do frequent ones of
    short texts. Terms are runs of letters, digits and non-ASCII characters, with
    A-Z lower-cased. Only scores above 0 count. Equal scores are ranked by id,
    rows without one last.

    Null and empty texts have no terms: as documents they are never found nor
    counted, as items they find nothing. Each row of ``items`` is an item and each
    row of ``docs`` a document of its own, whatever its id. Without items or
    documents there are no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("binary").alias("text")).where("length(text) > 0")
    blocks = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    asked = saved(asked.withColumn("place", F.monotonically_increasing_id()), "ranked-items")
    best = None
    for block in range(blocks):
        queries = asked.where(F.pmod("place", F.lit(blocks)) == block).select("place", "text").toArrow()
        counted = [term_counts(text) for text in queries["text"].to_pylist()]
        numbers = {term: number for number, term in enumerate(sorted(set().union(*counted)))}
        postings = saved(_postings(source, spark.sparkContext.broadcast(numbers)), "postings")
        documents, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = [term_weight(documents, int(holding)) for holding in _holding(postings, len(numbers))]
        weighted = [(place, [(numbers[term], times * weights[numbers[term]]) for term, times in terms.items()])
                    for place, terms in zip(queries["place"].to_pylist(), counted)]
        tasks = max(spark.sparkContext.defaultParallelism, -(-estimated_bytes(postings) // TASK_BYTES))
        found = _ranked(postings.coalesce(tasks), spark.sparkContext.broadcast(weighted), count, documents, length)
        best = found if best is None else best.union(found)
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.join(asked, "place").select("item_id", "rank", F.col("id").alias(id_col), "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
