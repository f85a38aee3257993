"""Pack documents into fixed-size training sequences without padding.

Harmonic packing: a bin class ``k`` holds exactly ``k`` pieces of ``capacity /
k`` tokens. Documents may be cut, so each is cut into whole sequences and then
into pieces of halving lengths, longest first; every piece fits its class
exactly, and a class fills its bins by counting pieces. Each Spark task fills
its own bins, so packing needs no shuffle and no shared state. What a task has
left in part-filled bins at its end (under one bin per class) is packed
together, in sequences whose lengths are powers of two.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.llm.batches import chunks, rows
from rawlake.llm.bpe import Vocabulary, default_vocabulary_path, read_vocabulary, vocabulary

ID_BYTES = 4
ROWS_PER_BATCH = 2000

# White space and control characters, wider than any library's own class.
SPACES = (r"\s\x00-\x1f\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064"
          r"\u3000\ufeff")
SPACE_IN_A_RUN = re.compile(f"[{SPACES}] (?:[{SPACES}]|$)")
SINGLE_SPACE = re.compile(f"(?<![{SPACES}]) (?![{SPACES}])")


class ChunkIds(dict):
    """Ids, as little-endian bytes, of a space and the chunk of text behind it.

    A token never reaches across a single space between other characters, so a
    text's ids are those of its chunks in a row. The cache is bounded: it
    starts anew when full and keeps no long chunks.
    """

    LIMIT = 400_000
    LONGEST = 40

    def __init__(self, words: Vocabulary):
        super().__init__()
        self.encode = words.encode

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(" " + chunk)).tobytes()
        if len(chunk) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.clear()
            self[chunk] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        split = SINGLE_SPACE.split(text) if SPACE_IN_A_RUN.search(text) else text.split(" ")
        first = array("I", self.encode(split[0])).tobytes()
        return first + b"".join(map(self.__getitem__, split[1:]))


_caches: dict[int, ChunkIds] = {}


def _chunk_ids(words: Vocabulary) -> ChunkIds:
    """One cache per Python worker."""
    if id(words) not in _caches:
        _caches.clear()
        _caches[id(words)] = ChunkIds(words)
    return _caches[id(words)]


def cut_lengths(tokens: int, capacity: int) -> Iterator[int]:
    """Whole sequences, then halving lengths: 2500 of 1024 gives 1024 1024 256 128 64 4."""
    for _ in range(tokens // capacity):
        yield capacity
    rest, length = tokens % capacity, capacity // 2
    while rest:
        if rest >= length:
            yield length
            rest -= length
        length //= 2


class HarmonicBins:
    """Fills one task's bins; a bin of a class takes a fixed number of equal pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.open: dict[int, list] = {}

    def add(self, piece: tuple, length: int) -> list[tuple]:
        """The pieces of the bin that this piece completes, with sequence and offset, or nothing."""
        held = self.open.setdefault(length, [])
        held.append(piece)
        if len(held) * length < self.capacity:
            return []
        self.open[length] = []
        return self._placed([(p, length) for p in held])

    def _placed(self, pieces: list[tuple]) -> list[tuple]:
        placed, offset = [], 0
        for piece, length in pieces:
            placed.append((*piece, self.next_sequence, offset))
            offset += length
        self.next_sequence += 1
        return placed

    def rest(self) -> Iterator[tuple]:
        """Pack what part-filled bins hold, longest pieces first.

        Every length divides all longer ones, so each sequence can be filled
        exactly to the largest power of two that the remaining pieces reach.
        """
        left = [(piece, length) for length in sorted(self.open, reverse=True)
                for piece in self.open[length]]
        total, start = sum(length for _, length in left), 0
        while total:
            target = min(self.capacity, 1 << (total.bit_length() - 1))
            end, filled = start, 0
            while filled < target:
                filled += left[end][1]
                end += 1
            yield from self._placed(left[start:end])
            start, total = end, total - target


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = 1024,
                   end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id column, start (the document's tokens
    before the piece), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset (place in the sequence, gapless from 0). Each document
    ends with ``end_id``. ``capacity`` must be a power of two; sequences are
    full, except for a few per task whose lengths are smaller powers of two.

    A null text counts as empty and gives the end token alone. Repeated rows
    are packed once each. An empty table gives no rows. Other columns are
    ignored, whatever their names.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        read_vocabulary(vocabulary_path or default_vocabulary_path()))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    last = array("I", [end_id]).tobytes()

    def pieces(batches: Iterable[pa.RecordBatch], ids: ChunkIds, bins: HarmonicBins):
        for batch in batches:
            for doc, text in rows(batch, "id", "text"):
                encoded = (ids.of_text(text) if text else b"") + last
                tokens, start = len(encoded) // ID_BYTES, 0
                for length in cut_lengths(tokens, capacity):
                    part = encoded[start * ID_BYTES:(start + length) * ID_BYTES]
                    yield from bins.add((doc, start, length, part, tokens), length)
                    start += length
        yield from bins.rest()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task's sequences are numbered from its own range of 2^40.
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 40)
        ids = _chunk_ids(vocabulary(definition.value))
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for part in chunks(pieces(batches, ids, bins), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*part)], names)

    return source.mapInArrow(
        pack, f"id {id_type}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
