"""Find benchmark passages inside training documents by winnowing.

A passage shared by two texts need not start at the same place, so neither side
can keep every n-th word sequence. Winnowing keeps, of each run of consecutive
k-word hashes, the smallest. Both sides then keep the same hash from any span
they share that is as long as a run, so no such span is missed.

Kept hashes of documents are joined with those of the benchmark, and each hit is
extended to the spans around it that both sides have. A bit filter of fixed size
tells tasks which hashes the benchmark may have, so only those leave them: what
is shuffled grows with the shared passages, and texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.llm.batches import chunks, rows
from rawlake.llm.saved import saved

# Text hashed at a time; a longer text is hashed in parts of so many words.
SLICE_BYTES = 1 << 20
WORDS_AT_ONCE = 1 << 17
ROWS_PER_BATCH = 10_000
# Bits of the filter (8 MB). A benchmark with more hashes only lets more rows through to the join.
FILTER_BITS = 1 << 26

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
# Bytes as they count in words: A-Z lower-cased, and 0 for what separates words.
WORD_BYTES = np.array([byte + 32 if 65 <= byte <= 90 else
                       byte if WORD.match(bytes([byte])) else 0 for byte in range(256)], np.uint8)

TEXT_KEY = "benchmark_text_key"
FOUND = "text_key string, spans array<struct<start:long,end:long>>, items array<string>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts that lie one behind the other, and each text's first word.

    ``offsets`` has each text's first byte and the end of the last. A word's
    hash is the difference of running sums at its two ends.
    """
    letters = np.zeros(len(data) + 2, np.uint8)
    letters[1:-1] = WORD_BYTES[data]
    inside = letters != 0
    begins = inside[1:] & ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[1:][cuts]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | begins[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[1:-1] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes, np.searchsorted(starts, offsets)


def winnow(hashes: np.ndarray, firsts: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the kept ``gram``-word hashes.

    Every span of ``span`` words of one text keeps the smallest hash of the
    ``gram``-word sequences in it, with all ties.
    """
    count = len(hashes) - span + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = np.zeros(len(hashes) - gram + 1, np.uint64)
    for step in range(gram):
        grams = grams * np.uint64(0x100000001B3) + hashes[step:step + len(grams)]
    grams ^= grams >> np.uint64(31)
    least = grams[:count].copy()
    for step in range(1, span - gram + 1):
        np.minimum(least, grams[step:step + count], out=least)
    # A span must end in the text in which it starts.
    ends = np.repeat(firsts[1:], np.diff(firsts))[:count]
    whole = np.arange(count) + span <= ends
    kept = np.zeros(len(grams), bool)
    for step in range(span - gram + 1):
        kept[step:step + count] |= whole & (grams[step:step + count] == least)
    places = np.flatnonzero(kept)
    return places, grams[places]


class Shape(NamedTuple):
    """How items are matched: the shortest shared span, and the words per hash."""

    span: int
    gram: int


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _slices(texts: pa.BinaryArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive texts, about SLICE_BYTES at a time."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def _parts(texts: pa.BinaryArray, span: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, words before, bytes, offsets) of texts; very long ones in parts that overlap by a span."""
    for row, data, offsets in _slices(texts):
        if len(data) <= SLICE_BYTES:
            yield row, 0, data, offsets
            continue
        inside = WORD_BYTES[data] != 0
        starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        for first in range(0, max(len(starts) - span + 1, min(len(starts), 1)), WORDS_AT_ONCE):
            last = first + WORDS_AT_ONCE + span - 1
            part = data[starts[first]:starts[last] if last < len(starts) else len(data)]
            yield row, first, part, np.array([0, len(part)])


def _kept_spans(texts: pa.BinaryArray, shapes: list[Shape], may_be_shared: np.ndarray | None) -> Iterator[tuple]:
    """(row, kept hash, first word, end word, digest) of the spans around each kept hash.

    With a filter, only hashes that it lets through count. Without one, each
    text has the shape of its own length, as benchmark items do.
    """
    longest = max(shape.span for shape in shapes)
    for row, before, data, offsets in _parts(texts, longest):
        hashes, firsts = word_hashes(data, offsets)
        lengths, words = np.minimum(np.diff(firsts), longest), {}
        for shape in shapes:
            places, values = winnow(hashes, firsts, *shape)
            values = values ^ np.uint64(shape.span * _BASE % (1 << 64))
            owners = np.searchsorted(firsts, places, "right") - 1
            if may_be_shared is None:
                found = np.flatnonzero(lengths[owners] == shape.span)
            else:
                slots = values & np.uint64(FILTER_BITS - 1)
                found = np.flatnonzero(may_be_shared[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
            for owner, place, value in zip(owners[found].tolist(), (places - firsts[owners])[found].tolist(),
                                           values[found].view(np.int64).tolist()):
                if owner not in words:
                    words[owner] = words_of(data[offsets[owner]:offsets[owner + 1]].tobytes())
                text = words[owner]
                for start in range(max(0, place - shape.span + shape.gram), min(place, len(text) - shape.span) + 1):
                    end = start + shape.span
                    yield (row + owner, value, before + start, before + end,
                           xxhash.xxh3_128_digest(b" ".join(text[start:end])))


def _spans(texts: DataFrame, shapes: list[Shape], may_be_shared: Broadcast | None = None) -> DataFrame:
    """The spans around kept hashes of ``texts`` (owner, text), one row each."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _kept_spans(batch.column("text"), shapes, may_be_shared and may_be_shared.value)
            for some in chunks(found, ROWS_PER_BATCH):
                rows, *columns = zip(*some)
                types = pa.int64(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("owner").take(pa.array(rows)), *map(pa.array, columns, types)],
                    ["owner", "kept", "start", "end", "digest"])

    return texts.mapInArrow(find, "owner string, kept long, start long, end long, digest binary")


def _filter(kept: DataFrame) -> np.ndarray:
    """One bit for each remainder of the kept hashes, FILTER_BITS in all, whatever their number."""
    slot = F.col("kept").bitwiseAND(F.lit(FILTER_BITS - 1))
    found = (kept.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("place"))
             .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def _merge_spans(found: DataFrame) -> DataFrame:
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"start": start, "end": end} for start, end in merged((s["start"], s["end"]) for s in row)]
                     for row, in rows(batch, "spans")]
            place = batch.schema.get_field_index("spans")
            yield batch.set_column(place, "spans", pa.array(spans, SPANS))

    return found.mapInArrow(merge, FOUND)


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, span: int = 13, gram: int = 8,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Mark what documents share with benchmark items.

    Returns per row of ``docs``: the id column, n_words, spans (array of start
    and end word, merged) and items (sorted ids of the items, as strings). A
    span is shared if it has ``span`` or more consecutive words of an item, or
    all words of an item that has fewer. Words are runs of a-z, 0-9 and
    non-ASCII characters, with A-Z lower-cased.

    Null and empty texts have no words. Items without words match nothing; of
    items with the same id any may match, and items without an id mark words
    but are not listed. An empty benchmark marks nothing. Repeated documents
    are marked alike, and other columns are ignored.
    """
    if not 0 < gram <= span:
        raise ValueError("gram must be between 1 and span")
    # Items shorter than a span must occur whole, so each of their lengths is an own shape.
    shapes = [Shape(length, length) for length in range(1, span)] + [Shape(span, gram)]
    items = benchmark.select(F.col(item_col).cast("string").alias("owner"),
                             _text(item_text_col).cast("binary").alias("text"))
    shared = saved(_spans(items, shapes).select("kept", "digest", F.col("owner").alias("item"),
                                                (F.col("end") - F.col("start")).alias("size")).distinct(), "items")
    sizes = {row["size"] for row in shared.select("size").distinct().collect()}
    shapes = [shape for shape in shapes if shape.span in sizes]

    # Equal texts share what is found, so rows need no key of their own.
    key = F.md5(_text(text_col).cast("binary"))
    found = docs.sparkSession.createDataFrame([], FOUND)
    if shapes:
        texts = docs.select(key.alias("owner"), _text(text_col).cast("binary").alias("text"))
        hits = _spans(texts, shapes, docs.sparkSession.sparkContext.broadcast(_filter(shared)))
        found = saved(_merge_spans(
            hits.join(shared, ["kept", "digest"]).groupBy(F.col("owner").alias("text_key"))
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"),
                 F.array_sort(F.collect_set("item")).alias("items"))), "overlaps")
    return (docs.select(F.col(id_col).alias("id"), key.alias("text_key"),
                        F.regexp_count(_text(text_col), F.lit(WORD_PATTERN)).cast("long").alias("n_words"))
            .join(found, "text_key", "left")
            .select(F.col("id").alias(id_col), "n_words",
                    *(F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name)
                      for name in ("spans", "items"))))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and whether it is contaminated.

    A document is contaminated if at least a twentieth of its words is shared.
    """
    found = benchmark_overlaps(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return (found.withColumn("n_hit", _hit_words())
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    _contaminated().alias("contaminated")))


def _hit_words():
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def _contaminated():
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those of which a twentieth or more is benchmark text, each row judged by its own text."""
    keyed = docs.withColumn(TEXT_KEY, F.md5(_text("text").cast("binary")))
    found = benchmark_overlaps(keyed, benchmark, id_col=TEXT_KEY).withColumn("n_hit", _hit_words())
    return keyed.join(found.where(_contaminated()).select(TEXT_KEY).distinct(), TEXT_KEY, "left_anti").drop(TEXT_KEY)
