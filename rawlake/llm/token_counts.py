"""Count a tokenizer's tokens in every document without tokenizing most of the text.

Before the scan, each vocabulary string is encoded alone; those that come out
as one token are whole tokens. A text is then only split into pre-tokens: one
that is a whole token counts as one, and only the rest is merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.llm.batches import rows
from rawlake.llm.bpe import (LONG_RUN, PRE_TOKEN, UNSETTLED, Vocabulary, default_vocabulary_path,
                             read_vocabulary, vocabulary)

SPLIT = regex.compile(PRE_TOKEN)


class PreTokenCounts(dict):
    """Tokens per pre-token: 1 for whole tokens, merged and remembered for others.

    Remembered counts are bounded: when full, only the whole tokens stay.
    """

    LIMIT = 500_000
    LONGEST = 40

    def __init__(self, words: Vocabulary, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.words, self.whole = words, whole

    def __missing__(self, piece: str) -> int:
        count = len(self.words.encode(piece) if len(piece) >= LONG_RUN else self.words.merger.encode_ordinary(piece))
        if len(piece) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[piece] = count
        return count

    def of_text(self, text: str) -> int:
        if UNSETTLED.search(text):
            return len(self.words.library.encode(text, add_special_tokens=False).ids)
        total, start = 0, 0
        for special in self.words.special_pattern.finditer(text):
            total += 1 + sum(map(self.__getitem__, SPLIT.findall(text[start:special.start()])))
            start = special.end()
        return total + sum(map(self.__getitem__, SPLIT.findall(text[start:] if start else text)))


_counters: dict[int, PreTokenCounts] = {}


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id column, n_bytes (UTF-8) and n_tokens of the whole text.

    Counts equal those of the vocabulary's own library without added begin or
    end tokens; strings of special tokens inside a text count as one token. A
    null text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted
    once each, an empty table gives no rows, and other columns are ignored.
    """
    definition = read_vocabulary(vocabulary_path or default_vocabulary_path())
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, frozenset(vocabulary(definition).whole_tokens())))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, whole = shared.value
        words = vocabulary(definition)
        if id(words) not in _counters:
            _counters.clear()
            _counters[id(words)] = PreTokenCounts(words, whole)
        counts = _counters[id(words)]
        for batch in batches:
            tokens = [counts.of_text(text) if text else 0 for text, in rows(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    sized = source.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return (sized.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
