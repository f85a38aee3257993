"""Remove passages that already occur earlier in the corpus, byte by byte.

A suffix array of all texts would not fit anywhere, so texts first agree on
places to compare. Every string of the minimum length keeps the short byte
sequence with the smallest hash in it as an anchor; equal strings share one.
Around an anchor lies its context: the neighbouring strings that have it.

One shuffle brings equal anchors together. Equal contexts are repeats as they
are. Only different contexts of one anchor need their text: they go through a
Burrows-Wheeler transform, on which backward steps find the places where
neighbours in sorted order share 0, 1, 2, ... bytes. The search stops at the
minimum length, and what is still together then is a repeat.

An anchor next to a widespread passage has as many contexts as the passage has
places. Those are too many for one task: their strings are grouped by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlake.llm.batches import rows
from rawlake.llm.decontamination import merged
from rawlake.llm.saved import saved

GRAM = 32
# Context text that goes through one transform.
CHUNK_BYTES = 1 << 18
# Context text of one anchor that a task may hold; the transform needs over 50 times as much.
ANCHOR_BYTES = 1 << 21
ROWS_PER_BATCH = 50_000


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class SpanHashes:
    """Hashes of any spans of a text, from running sums."""

    def __init__(self, data: np.ndarray, base: int):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers(base, len(data)), out=self.sums[1:])
        self.inverse = _powers(pow(base, -1, 1 << 64), len(data) + 1)

    def of(self, starts, ends) -> np.ndarray:
        hashes = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        return hashes ^ (hashes >> np.uint64(32))


def _over_runs(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``size`` neighbours, by doubling."""
    run = 1
    while run * 2 <= size:
        values = pick(values[:-run], values[run:])
        run *= 2
    return pick(values[:run - size], values[size - run:]) if run < size else values


def anchored_contexts(text: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, context hash, start, anchor's place in it, size) of a text's contexts.

    A string's anchor is the first of its sequences with the smallest hash.
    Neighbouring strings with one anchor form its context, so each string is in
    exactly one, and a context never holds a string twice.
    """
    if len(text) < length:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    window = length - gram + 1
    grams = np.arange(len(data) - gram + 1)
    hashes = SpanHashes(data, 0x9E3779B97F4A7C15).of(grams, grams + gram)
    least = _over_runs(hashes, window, np.minimum)
    # Strings in a row with the same smallest hash: first, last, and the hash.
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], len(least)] - 1
    smallest = least[first]
    # Where these hashes are: a sequence is the smallest of a window that holds
    # it if it is no larger than the largest of those windows' minima.
    padded = np.zeros(len(hashes) + window - 1, np.uint64)
    padded[window - 1:len(hashes)] = least
    places = np.flatnonzero(hashes <= _over_runs(padded, window, np.maximum))
    kinds, kind = np.unique(hashes[places], return_inverse=True)
    ordered, step = np.sort(kind * (len(data) + 1) + places), len(data) + 1
    kind = np.searchsorted(kinds, smallest) * step
    # A hash that occurs again and again has several anchors in a row of strings.
    low, high = np.searchsorted(ordered, kind + first), np.searchsorted(ordered, kind + last)
    row = np.repeat(np.arange(len(first)), high - low + 1)
    number = np.arange(len(row)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1)
    anchors = ordered[low[row] + number] % step
    starts = np.where(number == 0, first[row], np.r_[0, anchors[:-1] + 1])
    ends = np.minimum(anchors, last[row]) + length
    contexts = SpanHashes(data, 0xD6E8FEB86659FD93).of(starts, ends)
    return smallest[row], contexts, starts, anchors - starts, ends - starts


# What identifies a document: rows that share an id but not their text are two.
DOCUMENT = ("id", "version")


def _places(docs: DataFrame, length: int) -> DataFrame:
    """All contexts of all texts: gram, context (hashes), id, version, start, place (of the anchor in it), size."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "context", *DOCUMENT, "start", "place", "size"]
        held, count = [], 0

        def flush():
            grams, contexts, ids, versions, starts, places, sizes = (np.concatenate(part) for part in zip(*held))
            return pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(contexts.view(np.int64)), pa.array(ids), pa.array(versions),
                 pa.array(starts), pa.array(places.astype(np.int32)), pa.array(sizes.astype(np.int32))], names)

        for batch in batches:
            for *document, text in rows(batch, *DOCUMENT, "text"):
                grams, contexts, *where = anchored_contexts(text, length, GRAM)
                held.append((grams, contexts, *(np.full(len(grams), part, np.int64) for part in document), *where))
                count += len(grams)
                if count >= ROWS_PER_BATCH:
                    yield flush()
                    held, count = [], 0
        if held:
            yield flush()

    return docs.mapInArrow(find, "gram long, context long, id long, version long, start long, place int, size int")


def _met(places: DataFrame, most: int) -> DataFrame:
    """What is known once equal anchors meet.

    ``seen`` rows have a context that occurs earlier, as a whole. The others are
    the first places of contexts whose anchor also has different contexts; if
    those are more than ``most``, one of them is marked ``crowded``. Anchors that
    occur once are gone. Of one anchor, at most one place is held back.
    """
    names = ["gram", "context", *DOCUMENT, "start", "place", "size"]
    kept = [name for name in names if name != "context"]

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = {name: np.zeros(0, np.int64) for name in names}
        last, gram, given = None, None, 0

        def out(table: dict, chosen: np.ndarray, seen: bool, crowded: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [*(pa.array(table[name][chosen]) for name in kept),
                 pa.array(np.full(int(chosen.sum()), seen)), pa.array(crowded[chosen])], [*kept, "seen", "crowded"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = {name: batch.column(name).to_numpy().astype(np.int64) for name in names}
            key = np.stack([table[name] for name in names[:5]])
            before = np.concatenate([key[:, :1] if last is None else last, key[:, :-1]], axis=1)
            changed = key != before
            changed[:, 0] |= last is None
            last = key[:, -1:]
            # Equal rows of the table count once.
            once = changed.any(axis=0)
            table = {name: column[once] for name, column in table.items()}
            new = changed[:2, once].any(axis=0)
            yield out(table, ~new, True, np.zeros(len(new), bool))
            firsts = {name: np.concatenate([alone[name], table[name][new]]) for name in names}
            grams = firsts["gram"]
            if not len(grams):
                continue
            # Each context's number among those of its anchor, with those given out before.
            begins = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
            number = np.arange(len(grams)) - np.repeat(begins, np.diff(np.r_[begins, len(grams)]))
            if given:
                number[grams == gram] += given
            chosen = _shared(grams) | (number > 0)
            yield out(firsts, chosen, False, number == most)
            # The last anchor's only context may get company in the next batch.
            gram, given = grams[-1], int(number[-1]) + 1 if chosen[-1] else 0
            alone = {name: column[len(grams) - (not chosen[-1]):] for name, column in firsts.items()}

    return (places.repartition("gram").sortWithinPartitions("gram", "context", *DOCUMENT, "start")
            .mapInArrow(meet, ", ".join([*(f"{name} long" for name in kept), "seen boolean, crowded boolean"])))


def _shared(ordered: np.ndarray) -> np.ndarray:
    """Which of the sorted values occur more than once."""
    same = ordered[1:] == ordered[:-1]
    return np.r_[False, same][:len(ordered)] | np.r_[same, False][:len(ordered)]


def _longest_shared(sides: list[bytes]) -> list[int]:
    """For each string, the longest prefix that it shares with any other of the list."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    width = max(map(len, sides))
    numbers = [int.from_bytes(sides[i].ljust(width, b"\0")) for i in order]
    longest = [0] * len(sides)
    for at, (one, other) in enumerate(zip(order, order[1:])):
        differing = (numbers[at] ^ numbers[at + 1]).bit_length()
        shared = min(width - (differing + 7) // 8, len(sides[one]), len(sides[other]))
        longest[one] = max(longest[one], shared)
        longest[other] = shared
    return longest


def shared_parts(contexts: list[bytes], places: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """(number, start, end) of the parts of one anchor's contexts that others may repeat.

    What a context shares with others reaches from the anchor as far as its
    nearest neighbours in sorted order do, to the left and to the right.
    """
    left = _longest_shared([context[:place][::-1] for context, place in zip(contexts, places)])
    right = _longest_shared([context[place:] for context, place in zip(contexts, places)])
    for number, place in enumerate(places):
        if left[number] + right[number] >= length:
            yield number, place - left[number], place + right[number]


def sorted_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes at least, by doubling."""
    # The first key is eight bytes at once.
    padded, known = np.append(data, np.zeros(8, np.uint8)), 8
    keys = np.zeros(len(data), np.uint64)
    for step in range(known):
        keys = (keys << np.uint64(8)) | padded[step:step + len(data)]
    while True:
        order = np.argsort(keys)
        if known >= min(depth, len(data)):
            return order
        ordered = keys[order]
        ranks = np.empty(len(data), np.int64)
        ranks[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        keys = ranks * (len(data) + 1)
        keys[:-known] += ranks[known:]
        known *= 2


def groups_by_prefix(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and for each the number of its group with equal ``length``-byte prefix.

    Neighbours that differ in their first byte share 0 bytes. Putting the byte
    before each suffix in front of it (the transform's backward step) turns a
    split after n shared bytes into one after n + 1. So splits are found by
    increasing length, all of one length at a time.
    """
    order = sorted_suffixes(data, length + 1)
    place = np.empty(len(data) + 1, np.int64)
    place[order] = np.arange(len(data))
    place[-1] = 0  # behind the end; such suffixes are too short to count
    step = place[order + 1]
    first = data[order]
    split = np.r_[True, first[1:] != first[:-1]]
    together = np.flatnonzero(~split)
    above, below = step[together - 1], step[together]
    for _ in range(length - 1):
        groups = np.cumsum(split)
        apart = groups[above] != groups[below]
        if apart.any():
            split[together[apart]] = True
            together, above, below = together[~apart], above[~apart], below[~apart]
        else:
            break
    return order, np.cumsum(split)


def repeated_strings(texts: list[bytes], docs: np.ndarray, starts: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, start) of each string of ``length`` bytes that starts earlier in another place.

    ``texts`` are parts of documents; ``docs`` (numbers in order) and starts tell where they are from.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    order, groups = groups_by_prefix(data, length)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[owner]
    whole = (inside + length <= sizes[owner])[order]
    order, groups = order[whole], groups[whole]
    several = _shared(groups)
    order, groups = order[several], groups[several]
    doc, start = docs[owner[order]], starts[owner[order]] + inside[order]
    ranked = np.lexsort((start, doc, groups))
    doc, start, groups = doc[ranked], start[ranked], groups[ranked]
    begins = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][:len(groups)])
    first = np.repeat(begins, np.diff(np.r_[begins, len(groups)]))
    later = (doc != doc[first]) | (start != start[first])
    return doc[later], start[later]


def _compared(contexts: DataFrame, length: int) -> DataFrame:
    """Repeats among different contexts of one anchor, as (id, version, start, end)."""

    def found(texts: list, documents: list, starts: list) -> pa.RecordBatch:
        known = np.array(documents, np.int64).reshape(-1, 2)
        known, docs = np.unique(known, axis=0, return_inverse=True)
        doc, start = repeated_strings(texts, docs.reshape(-1), np.array(starts, np.int64), length)
        ranked = np.lexsort((start, doc))
        doc, start = doc[ranked], start[ranked]
        # Overlapping strings of a document leave as one span.
        begins = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + length)][:len(doc)])
        ends = np.r_[begins[1:], len(doc)][:len(begins)] - 1
        return pa.RecordBatch.from_arrays(
            [*(pa.array(part) for part in known[doc[begins]].T), pa.array(start[begins]), pa.array(start[ends] + length)],
            [*DOCUMENT, "start", "end"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, documents, starts, size = [], [], [], 0
        names = ("gram", *DOCUMENT, "start", "text", "place")
        for group in _by_gram(row for batch in batches for row in rows(batch, *names)):
            parts = shared_parts([row[4] for row in group], [row[5] for row in group], length)
            for number, start, end in parts:
                texts.append(group[number][4][start:end])
                documents.append(group[number][1:3])
                starts.append(group[number][3] + start)
                size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield found(texts, documents, starts)
                texts, documents, starts, size = [], [], [], 0
        if texts:
            yield found(texts, documents, starts)

    return (contexts.repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(compare, "id long, version long, start long, end long"))


def _by_gram(found: Iterable[tuple]) -> Iterator[list[tuple]]:
    group: list[tuple] = []
    for row in found:
        if group and row[0] != group[0][0]:
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def _grouped(contexts: DataFrame, length: int) -> DataFrame:
    """Repeats among different contexts of one anchor, as (id, version, start, end), for any number of contexts.

    Strings are equal if two 64-bit hashes are. Only the first and last place of
    each string are gathered, so no task holds an anchor's contexts.
    """
    string = F.substring("text", F.col("at") + 1, F.lit(length))
    strings = (contexts.withColumn("at", F.explode(F.sequence(F.lit(0), F.octet_length("text") - length)))
               .select(F.xxhash64(string).alias("hash"), F.xxhash64(F.lit(1), string).alias("check"),
                       F.struct(*DOCUMENT, (F.col("start") + F.col("at")).alias("start")).alias("found")))
    keys = ["hash", "check"]
    repeated = (strings.groupBy(*keys).agg(F.min("found").alias("first"), F.max("found").alias("last"))
                .where("first != last").drop("last"))
    return (strings.join(repeated, keys).where("found != first")
            .select("found.*", (F.col("found.start") + length).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    one. Strings are judged on the input, not on what is left, and never cross
    documents. Returns per row of ``docs``: the id column, n_bytes, removed
    (array of start and end byte, merged) and kept (the remaining bytes).

    Ids are integers. Null texts count as empty. Rows without an id are
    returned whole and repeat nothing. Equal rows count as one document, so none
    of them is the other's repeat; rows that share an id but not their text are
    documents of their own, in a fixed order. Other columns are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    # Only ids that several texts share need more than the id to tell them apart.
    content = F.xxhash64("text")
    shared = saved(texts.groupBy("id").agg(F.min(content).alias("one"), F.max(content).alias("other")).where("one != other")
                   .select(F.col("id").alias("shared")), "shared-ids")
    texts = (texts.join(shared, F.col("id") == F.col("shared"), "left")
             .select("id", F.when(F.isnotnull("shared"), content).otherwise(0).alias("version"), "text"))
    most = max(2, ANCHOR_BYTES // (2 * length - GRAM))
    # All joins below take the texts in this form, so that Spark deals them out once.
    known = texts.where("id IS NOT NULL")
    met = saved(_met(_places(known, length), most), "anchors")

    def contexts(firsts: DataFrame) -> DataFrame:
        wanted = firsts.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("gram", "place", "start", "size")).alias("wanted"))
        return (known.join(wanted, [*DOCUMENT]).select(*DOCUMENT, F.explode(F.transform("wanted", lambda w: F.struct(
            w["gram"].alias("gram"), w["start"].alias("start"), w["place"].alias("place"),
            F.substring("text", w["start"].cast("int") + 1, w["size"].cast("int")).alias("text")))).alias("c"))
            .select(*DOCUMENT, "c.*"))

    firsts = met.where("NOT seen")
    found = met.where("seen").select(*DOCUMENT, "start", (F.col("start") + F.col("size")).alias("end"))
    crowded = saved(met.where("crowded").select("gram"), "crowded-anchors")
    if not crowded.isEmpty():
        found = found.union(_grouped(contexts(firsts.join(crowded, "gram", "left_semi")), length))
        firsts = firsts.join(crowded, "gram", "left_anti")
    found = found.union(_compared(contexts(firsts), length))
    spans = found.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("removed", T.ArrayType(T.StructType([
                               T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
                           T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            removed, kept = [], []
            for text, spans in rows(batch, "text", "spans"):
                gone = merged((s["start"], s["end"]) for s in spans or ())
                edges = [0, *(edge for pair in gone for edge in pair), len(text)]
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes = [len(text) for text, in rows(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    unknown = texts.where("id IS NULL").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return (known.join(spans, [*DOCUMENT], "left").union(unknown).drop("version").mapInArrow(cut, schema)
            .withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document already occurs earlier in 100-byte strings, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
