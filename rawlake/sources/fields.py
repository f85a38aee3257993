"""Raw lines to positional or keyed string columns.

Delimited lines are cut at every delimiter with no quoting rules: a quote
never protects a delimiter, missing fields and the field ``\\N`` are NULL,
extra fields are ignored and an empty field stays ``''``.

JSON lines become one string column per wanted top-level key, matched in any
case. A string gives its text, an integer its digits, ``true``/``false``
their words, arrays and objects their JSON text; a missing key or JSON null
gives NULL, and a line that is not a JSON object gives NULL everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlake.functions.convert import whole_json

NULL_FIELD = "\\N"


def delimiter_regex(delimiter: str) -> str:
    """Java regex matching ``delimiter`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in delimiter)


def delimited_fields(line: Column, count: int, delimiter: str) -> list[Column]:
    """``col1..colN`` cut from ``line``."""
    parts = F.split(line, delimiter_regex(delimiter), -1)
    out = []
    for i in range(count):
        field = F.get(parts, i)
        out.append(F.when(field != NULL_FIELD, field).alias(f"col{i + 1}"))
    return out


def rejoin_text_field(raw: DataFrame, text: int, delimiter: str, follows: Callable[[Column], Column]) -> DataFrame:
    """Realign delimited lines in which a free text holds the delimiter itself.

    ``raw`` has ``line`` and its fields ``col1..colN``; field ``text`` (from 1)
    is free text, and ``follows`` tells whether a value can be that of the field
    behind it. If the first such value lies further back, all before it is text:
    the two columns get their values from there, and ``realigned`` is true.
    Columns behind them keep what they had.
    """
    parts = F.split("line", delimiter_regex(delimiter), -1)
    # How many fields the text takes; 0 if no value can follow it.
    taken = F.array_position(F.transform(F.slice("parts", text + 1, F.greatest(F.size("parts") - text, F.lit(0))), follows),
                             F.lit(True)).cast("int")
    placed = raw.withColumn("parts", parts).withColumn("taken", taken).withColumn("realigned", F.col("taken") > 1)
    behind = F.get("parts", F.lit(text - 1) + F.col("taken"))
    found = {f"col{text}": F.array_join(F.slice("parts", F.lit(text), F.col("taken")), delimiter),
             f"col{text + 1}": F.when(behind != NULL_FIELD, behind)}
    return placed.withColumns({name: F.when(F.col("realigned"), value).otherwise(F.col(name))
                               for name, value in found.items()}).drop("parts", "taken")


def json_object(line: Column) -> Column:
    """A line that is exactly one JSON object as a map of texts; NULL for any other line."""
    return whole_json(line, "map<string,string>", ('{"end":"', '"}'))


def keyed_fields(parsed: Column, keys) -> list[Column]:
    """One string column per key (lower-case names) of a ``json_object``, matched in any case."""
    return [F.get(F.map_values(F.map_filter(parsed, _key_is(key.lower()))), 0).alias(key.lower()) for key in keys]


def json_fields(line: Column, keys) -> list[Column]:
    """One string column per key of a JSON line; with many keys, parse once with ``json_object``."""
    return keyed_fields(json_object(line), keys)


def _key_is(wanted: str):
    return lambda k, v: F.lower(k) == wanted


def non_blank(line: Column) -> Column:
    return F.trim(line) != ""
