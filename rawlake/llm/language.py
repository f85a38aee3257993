"""Language identification trained on the corpus's own labels.

Texts become counts of hashed character n-grams, weighted by how few documents
have them. A multinomial logistic regression is fitted on a bounded sample with
follow-the-regularised-leader updates, whose elastic-net penalty keeps most
weights at zero, and a temperature fitted on texts set aside turns its scores
into honest probabilities. Document frequencies cover all labelled documents.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlake.llm.batches import chunks, rows

UNDETERMINED = "und"
GRAMS = (1, 2, 3)
BUCKETS = 1 << 16
# Characters turned into n-grams at a time.
SLICE = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 for anything but a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def gram_buckets(text: str) -> np.ndarray:
    """The bucket of every character n-gram; none for a text without letters.

    What lies between words counts as one boundary character.
    """
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    parts = []
    for size in GRAMS:
        grams = np.full(len(codes) - size + 1, size, np.uint32)
        for step in range(size):
            grams = (grams ^ codes[step:step + len(grams)]) * np.uint32(0x9E3779B1)
            grams ^= grams >> np.uint32(15)
        parts.append(grams % np.uint32(BUCKETS))
    return np.concatenate(parts).astype(np.int64)


@dataclass
class LanguageModel:
    """languages, and per bucket and language the weight times the bucket's rarity."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scaled = scores / self.temperature
        shares = np.exp(scaled - scaled.max(axis=-1, keepdims=True))
        return shares / shares.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        total, count = np.zeros(len(self.languages)), 0
        # Slices of a long text are cut without regard to words: a boundary each.
        for start in range(0, len(text or ""), SLICE):
            buckets = gram_buckets(text[start:start + SLICE])
            count += len(buckets)
            if self.languages:
                total += self.weights[buckets].sum(axis=0, dtype=np.float64)
        if not count or not self.languages:
            return UNDETERMINED, 0.0
        shares = self.probabilities(total / count + self.bias)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


class FollowTheLeader:
    """FTRL-proximal updates for multinomial logistic regression over sparse rows."""

    def __init__(self, features: int, classes: int, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.leads = np.zeros((features, classes))
        self.squares = np.zeros((features, classes))

    def weights(self, places=slice(None)) -> np.ndarray:
        leads = self.leads[places]
        shrunk = np.sign(leads) * np.maximum(np.abs(leads) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.squares[places])) / self.rate + self.l2)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        scores = values @ weights
        errors = np.exp(scores - scores.max())
        errors /= errors.sum()
        errors[label] -= 1
        steps = values[:, None] * errors
        squares = self.squares[places]
        grown = squares + steps * steps
        self.leads[places] += steps - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self.squares[places] = grown


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which texts set aside are most likely.

    One more text is assumed to have gone wrong, or a faultless sample would
    make the model certain of everything.
    """
    doubt = 1 / (len(labels) + 2)

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        top = scaled.max(axis=1, keepdims=True)
        total = np.log(np.exp(scaled - top).sum(axis=1)) + top[:, 0]
        right = scaled[np.arange(len(labels)), labels]
        return float((total - (1 - doubt) * right - doubt * scaled.mean(axis=1)).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=loss)) if len(labels) else 1.0


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all rows, and the number of texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts texts.
        found, seen = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS, bool)
        for batch in batches:
            for text, in rows(batch, "text"):
                seen[gram_buckets(text)] = True
                places = np.flatnonzero(seen)
                found[places] += 1
                found[-1] += 1
                seen[places] = False
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found[places])], ["bucket", "texts"])

    counts = (texts.mapInArrow(count, "bucket long, texts long")
              .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())
    found = np.zeros(BUCKETS + 1, np.int64)
    found[counts["bucket"].to_numpy(np.int64)] = counts["texts"].to_numpy(np.int64)
    return found[:-1], int(found[-1])


def train_language_model(labelled: DataFrame, rows_per_language: int = 1000, updates: int = 15_000,
                         rate: float = 3.0, l1: float = 0.001, l2: float = 0.001,
                         id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "lang") -> LanguageModel:
    """Fit a model on rows with a text and a label; other rows are ignored.

    The regression sees a sample of about ``rows_per_language`` rows of each
    label, picked by a hash of the id, and makes ``updates`` steps over it; a
    fifth of the sample only sets the temperature.
    N-gram rarity is counted over all labelled rows. Without any such row the
    model knows no language and answers ``und``.
    """
    source = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                             F.col(label_col).alias("label")).where("text IS NOT NULL AND label IS NOT NULL")
    sizes = {row["label"]: row["count"] for row in source.groupBy("label").count().toLocalIterator()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    frequencies, texts = _document_frequencies(source.select("text"))
    rarity = np.log((1 + texts) / (1 + frequencies)) + 1

    parts = 1 << 30
    picked = F.create_map(*(F.lit(part) for label, size in sizes.items()
                            for part in (label, int(min(1, rows_per_language / size) * parts))))
    sample = source.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < picked[F.col("label")])

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(rows(batch, "id", "text", "label"), 100):
                found = [np.unique(gram_buckets(text), return_counts=True) for _, text, _ in part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name for name, _, _ in part]), pa.array([label for _, _, label in part]),
                     pa.array([places.astype(np.int32) for places, _ in found], pa.list_(pa.int32())),
                     pa.array([(counts / max(1, counts.sum())).astype(np.float32) for _, counts in found],
                              pa.list_(pa.float32()))], ["id", "label", "places", "shares"])

    examples = sample.mapInArrow(features, "id string, label string, places array<int>, shares array<float>")
    table = examples.toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    number = {label: place for place, label in enumerate(languages)}
    labels = np.array([number[label] for label in table["label"].to_pylist()], np.int64)
    inputs = []
    for places, shares in zip(table["places"], table["shares"]):
        places, shares = places.values.to_numpy(), shares.values.to_numpy()
        # The constant feature behind the buckets is the bias.
        inputs.append((np.append(places, BUCKETS), np.append(shares * rarity[places], 1.0)))

    order = np.random.default_rng(0).permutation(len(inputs))
    aside, fitted = order[:len(order) // 5], order[len(order) // 5:]
    leader = FollowTheLeader(BUCKETS + 1, len(languages), rate, l1, l2)
    for step in range(updates if len(fitted) else 0):
        place = fitted[step % len(fitted)]
        leader.learn(*inputs[place], labels[place])
    weights = leader.weights()
    scores = np.array([values @ weights[places] for places, values in (inputs[place] for place in aside)])
    # The text's n-gram shares sum to 1 whatever its length, as in predict().
    return LanguageModel(languages, (weights[:-1] * rarity[:, None]).astype(np.float32), weights[-1],
                         fitted_temperature(scores, labels[aside]))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id column, lang_pred and score, its probability.

    Only the text is looked at, and all of it. Null texts and those without a
    letter get ``und`` with score 0. Repeated rows get the same answer, an
    empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(text) for text, in rows(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([name for name, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["id", "lang_pred", "score"])

    return source.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def _held_out(id_col: str = "doc_id") -> Column:
    """A third of all ids, by checksum, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted by a model that never saw a third of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.where(~_held_out()))
    return identify_language(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` without texts that have no letters or resemble none of the labelled languages."""
    found = identify_language(docs.select(F.struct("*").alias("row"), "text"), train_language_model(docs), "row")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select("row.*")
