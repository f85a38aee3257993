"""Find secrets in documents by their form and by how hard they are to guess.

Access keys, long hexadecimal strings and credential assignments have a form of
their own. Passwords do not: a value behind ``password:`` may be a placeholder
or a real one. The guess cost tells them apart. A value is split into words,
dates, repeats, keyboard walks and characters to try one by one, so that the
guesses needed for all parts are fewest; only a value that is hard to guess
even then counts as a password.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlake.llm.batches import rows

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
SHORTEST_ASSIGNED = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Wider than ASSIGN: more names, "is" for a sign, any characters in the value.
CREDENTIAL = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|token|api[_-]?key)["']?\s*(?:[:=]|(\bis\b))\s*"""
    r"""(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"'<>,;]+))""", re.IGNORECASE | re.ASCII)
CREDENTIAL_NAMES = ("passw", "passphrase", "pwd", "secret", "token", "apikey", "api_key", "api-key")

KINDS = ("assign", "access", "hex", "password")
BASE_KINDS = KINDS[:3]

# Words that people use in passwords and placeholders, most common first.
COMMON_WORDS = """password admin welcome letmein login secret changeme test user guest master hello
dragon monkey shadow sunshine princess football baseball summer winter spring autumn love root pass
example sample default demo temp dummy none null true false your my the token key here value string
enter insert redacted hidden required optional unknown public private system server database company
""".split()
LOOK_ALIKE = str.maketrans("013457@$!", "oleastasi")
# Runs along these lines are walks: keyboard rows and columns, the alphabet, digits.
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm",
         "abcdefghijklmnopqrstuvwxyz", "01234567890")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
# Longer units that repeat are hard to guess by themselves.
LONGEST_UNIT = 40
REPEAT = re.compile(rf"(.{{1,{LONGEST_UNIT}}}?)\1+")

DAYS_TO_TRY = 365 * 100
GUESSES_PER_CHARACTER = 10
# Starting the next part at the right place has its price, or splitting would be free.
GUESSES_PER_PART = 2


class GuessCost:
    """log10 of the guesses that the cheapest segmentation of a value needs."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        self.words = {word: log10(rank) for rank, word in enumerate(words, 2)}
        self.longest = max(map(len, self.words), default=0)
        self.steps = {a + b for line in WALKS for way in (line, line[::-1]) for a, b in zip(way, way[1:])}

    def _parts(self, value: str, start: int, whole: bool, known: dict) -> Iterator[tuple[int, float]]:
        """(end, cost) of every part that may begin at ``start``.

        ``known`` has the last walk and repeat, so that long ones are not
        followed again from each of their characters.
        """
        yield start + 1, log10(GUESSES_PER_CHARACTER)
        lower = value[start:start + self.longest].lower()
        plain = lower.translate(LOOK_ALIKE)
        for length in range(3, len(lower) + 1):
            for word, extra in ((lower[:length], 0.0), (plain[:length], log10(2))):
                if word in self.words:
                    cased = 0.0 if value[start:start + length].islower() else log10(2)
                    yield start + length, self.words[word] + extra + cased
                    break
        date = DATE.match(value, start)
        if date:
            yield date.end(), log10(DAYS_TO_TRY)
        end = max(start + 1, known.get("walk", 0))
        while end < len(value) and value[end - 1:end + 1].lower() in self.steps:
            end += 1
        known["walk"] = end
        if end - start >= 3:
            yield end, log10(sum(map(len, WALKS)) * 2 * (end - start))
        since, until = known.get("repeat", (0, 0))
        inside = since + LONGEST_UNIT < start < until
        repeat = REPEAT.match(value, start) if whole and not inside else None
        if repeat:
            if repeat.end() > until:
                known["repeat"] = repeat.span()
            unit = repeat[1]
            yield repeat.end(), self.of(unit, False) + log10(len(repeat[0]) // len(unit))

    def of(self, value: str, repeats: bool = True) -> float:
        """The cost of a whole value; 0 for an empty one."""
        best, known = [0.0] + [float("inf")] * len(value), {}
        for start in range(len(value)):
            for end, cost in self._parts(value, start, repeats, known):
                best[end] = min(best[end], best[start] + cost + (log10(GUESSES_PER_PART) if start else 0.0))
        return best[-1]


def secret_spans(text: str, cost: GuessCost, hard: float) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, log10 of guesses) of the secrets in a text, by start and then kind."""
    found = [("access", *match.span(), None) for match in ACCESS.finditer(text)]
    found += [("hex", *match.span(), None) for match in HEX.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in CREDENTIAL_NAMES):
        found += [("assign", *match.span(), cost.of(match[2])) for match in ASSIGN.finditer(text)
                  if len(match[2]) >= SHORTEST_ASSIGNED]
        for match in CREDENTIAL.finditer(text):
            value = match[match.lastindex].rstrip(".)]}")
            # "The password is incorrect" tells no password.
            if match[1] and value.isalpha() and value[1:].islower():
                continue
            guesses = cost.of(value)
            if guesses >= hard:
                start = match.start(match.lastindex)
                found.append(("password", start, start + len(value), guesses))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("log10_guesses", T.DoubleType())]))


def find_secrets(docs: DataFrame, hard: float = 8.0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id column and ``secrets``, an array of spans in the whole text.

    A span has kind, start and end (in characters, end exclusive) and, for
    credential values, log10 of the guesses they withstand. Kinds: assign (name
    and value of 8 or more characters), access (key ids), hex (32 or more
    digits) and password (a value in a credential's place that takes 10^hard
    guesses or more). Kinds may overlap.

    Null and empty texts have no spans. Repeated rows are searched alike; an
    empty table gives no rows; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("secrets", SPANS)])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = GuessCost()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("log10_guesses", pa.float64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "log10_guesses"), span))
                      for span in secret_spans(text, cost, hard)] if text else []
                     for text, in rows(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "secrets"])

    return source.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", hard: float = 8.0) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``n_chars`` follows where it exists."""
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"), hard, id_col="row")
    # Overlapping spans are one gap: copying goes on behind the furthest end so far.
    text = F.col("row")["text"]
    begin = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def copied(done, span):
        gap = F.when(span["start"] >= done["at"], F.concat(
            F.substring(text, done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int")), F.lit(mask)))
        return F.struct(F.concat(done["text"], F.coalesce(gap, F.lit(""))).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    rest = F.aggregate("secrets", begin, copied, lambda done: F.concat(
        done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))
    masked = found.select("row.*", F.when(F.size("secrets") > 0, rest).otherwise(text).alias("masked text"))
    columns = {"text": F.col("masked text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("masked text").cast(docs.schema["n_chars"].dataType)
    return masked.select(*(columns.get(name, F.col(f"`{name}`")).alias(name) for name in docs.columns))


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
