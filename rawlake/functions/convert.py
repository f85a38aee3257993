"""Error-tolerant conversions from raw text to typed columns.

Every function takes and returns a ``Column`` built from Spark's own
expressions, so a load stays inside whole-stage code generation and no row
passes through Python. One rule covers them all: a value that does not convert
becomes NULL and its row is kept.

Casts are guarded by an explicit shape test before ``try_cast``: Spark's own
cast also accepts forms the mapping does not (``1.5d`` as a double, ``yes`` as
a boolean), and the guard makes the result independent of the session's ANSI
setting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rawlake.functions.patterns import fraction_offset, spark_pattern
from rawlake.spec import (DEFAULT_DATE_FORMAT, DEFAULT_DATETIME_FORMAT,
                          EPOCH_MILLIS, EPOCH_SECONDS, ColumnSpec, TableSpec)

# Text shapes accepted by the conversions.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Boolean spellings accepted by a boolean column, in lower case.
TRUE_TEXT = ("true", "t", "1")
FALSE_TEXT = ("false", "f", "0")

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the range
# of representable timestamps.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

INTEGER_TYPES = ("tinyint", "smallint", "integer", "bigint")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_integer(c, type_name: str = "bigint") -> Column:
    """Optional sign and digits; fractions, exponents and overflow give NULL."""
    c = _col(c)
    spark_type = "int" if type_name == "integer" else type_name
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(spark_type))


def cast_float(c, double: bool = True) -> Column:
    """Decimal or exponent notation with a point; a comma gives NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double" if double else "float"))


def cast_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Dot-decimal text, rounded half away from zero; overflow gives NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def sap_number_text(c) -> Column:
    """Normalise SAP amount text to plain decimal text.

    A trailing minus moves to the front (the rest trimmed of spaces), thousands
    dots are deleted, the decimal comma becomes a point, and spaces are
    trimmed: ``1.234,56-`` becomes ``-1234.56``.
    """
    c = _col(c)
    moved = F.when(c.endswith("-"), F.concat(F.lit("-"), F.trim(c.substr(F.lit(1), F.length(c) - 1)))
                   ).otherwise(c)
    cleaned = F.replace(F.replace(moved, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.trim(cleaned)


def cast_decimal_sap(c, precision: int = 18, scale: int = 2) -> Column:
    """SAP amounts: thousands dots, decimal comma, trailing minus."""
    return cast_decimal(sap_number_text(c), precision, scale)


def cast_boolean(c) -> Column:
    """true/t/1 and false/f/0 in any case; anything else is NULL."""
    low = F.lower(_col(c))
    return F.when(low.isin(*TRUE_TEXT), F.lit(True)).when(low.isin(*FALSE_TEXT), F.lit(False))


def cast_varchar(c, length: int) -> Column:
    """Cut to ``length`` characters; shorter text is kept as it is."""
    return F.substring(_col(c), 1, length)


def cast_char(c, length: int) -> Column:
    """Cut or right-pad with spaces to exactly ``length`` characters."""
    return F.rpad(_col(c), length, " ")


def whole_json(text: Column, kind: str, end: tuple[str, str]) -> Column:
    """``text`` as one JSON value of type ``kind``; NULL if it is none, or more than one.

    Spark's parser ignores what follows a value. So the text is read as the
    first of two elements, and the second is a mark that no text can hold, since
    it follows from the text's hash. ``end`` is what encloses the mark in a
    value of the same type.
    """
    mark = F.concat(F.lit(end[0]), F.xxhash64(text).cast("string"), F.lit(end[1]))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), f"array<{kind}>",
                       {"allowSingleQuotes": "false"})
    # As the variable of a lambda, the parsed value is computed once.
    read = F.transform(F.array(both), lambda v: F.when((F.size(v) == 2) & (F.to_json(F.get(v, 1)) == mark), F.get(v, 0)))
    return F.get(read, 0)


def parse_array(c) -> Column:
    """JSON array text to ``array<string>``; an empty array or non-array is NULL."""
    arr = whole_json(_col(c), "array<string>", ('["', '"]'))
    return F.get(F.filter(F.array(arr), lambda a: F.size(a) > 0), 0)


def cast_array(arr, length: int, kind: str = "varchar") -> Column:
    """Apply the element type's cut (or pad, for char) to every element."""
    arr = _col(arr)
    fit = cast_char if kind == "char" else cast_varchar
    return F.when(F.size(arr) > 0, F.transform(arr, lambda e: fit(e, length)))


def parse_timestamp(c, pattern: str = DEFAULT_DATETIME_FORMAT) -> Column:
    """Text in a mapping pattern to a timestamp without zone.

    Offsets in the text are honoured and the instant is kept as UTC wall
    clock; the session zone must be UTC (see ``prepare_session``).
    """
    c = _col(c)
    offset = fraction_offset(pattern)
    if offset is not None:
        c = F.concat(c.substr(1, offset), F.lit("."), c.substr(offset + 1, 1 << 20))
        pattern = pattern[:offset] + "." + pattern[offset:]
    parsed = F.try_to_timestamp(c, F.lit(spark_pattern(pattern))).cast("timestamp_ntz")
    return _plain_year(c, parsed)


def parse_date(c, pattern: str = DEFAULT_DATE_FORMAT) -> Column:
    """Text in a mapping pattern to a date; impossible dates are NULL."""
    c = _col(c)
    return _plain_year(c, F.call_function("try_to_date", c, F.lit(spark_pattern(pattern))))


def _plain_year(text: Column, parsed: Column) -> Column:
    """``parsed`` unless the text has a signed year or one outside 1 to 9999."""
    return F.when(~text.rlike(r"^\s*[+-]") & F.year(parsed).between(1, 9999), parsed)


def parse_epoch_seconds(c) -> Column:
    """Epoch seconds, possibly fractional, to a timestamp kept to the millisecond."""
    c = _col(c)
    seconds = F.when(c.rlike(NUMBER_TEXT), c.try_cast("decimal(38,3)"))
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS + 0.999)
    millis = (seconds * 1000).cast("bigint")
    return F.when(in_range, F.timestamp_add("MILLISECOND", millis, _epoch()))


def parse_epoch_millis(c) -> Column:
    """Epoch milliseconds to a timestamp; the division drops the milliseconds."""
    c = _col(c)
    millis = F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))
    # Integral division truncates toward zero: -1500 ms is -1 s.
    seconds = F.call_function("div", millis, F.lit(1000))
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_add("SECOND", seconds, _epoch()))


@dataclass(frozen=True)
class LoadOptions:
    """Defaults a caller may give; a table's own options take precedence."""

    datetime_format: str | None = None
    date_format: str | None = None
    decimal_format: str | None = None
    where_condition: str | None = None


def convert(column: ColumnSpec, table: TableSpec, source: Column,
            options: LoadOptions | None = None) -> Column:
    """Convert one raw value to its declared type.

    Formats come from the column, then the table, then the caller, then the
    defaults. A SAP decimal format applies to all decimals of the table.
    """
    options = options or LoadOptions()
    kind = column.data_type
    if kind in INTEGER_TYPES:
        return cast_integer(source, kind)
    if kind in ("float", "double"):
        return cast_float(source, double=(kind == "double"))
    if kind == "decimal":
        p, s = column.decimal_precision
        decimal_format = table.decimal_format or options.decimal_format
        if decimal_format == "sap":
            return cast_decimal_sap(source, p, s)
        return cast_decimal(source, p, s)
    if kind == "boolean":
        return cast_boolean(source)
    if kind == "varchar":
        return cast_varchar(source, column.text_length)
    if kind == "char":
        return cast_char(source, column.text_length)
    if kind in ("array<varchar>", "array<char>"):
        return cast_array(source, column.text_length, kind[6:-1])
    if kind == "timestamp":
        fmt = (column.own_format or table.datetime_format or options.datetime_format
               or DEFAULT_DATETIME_FORMAT)
        if fmt.lower() == EPOCH_SECONDS:
            return parse_epoch_seconds(source)
        if fmt.lower() == EPOCH_MILLIS:
            return parse_epoch_millis(source)
        return parse_timestamp(source, fmt)
    if kind == "date":
        fmt = column.own_format or table.date_format or options.date_format or DEFAULT_DATE_FORMAT
        return parse_date(source, fmt)
    raise ValueError(f"unsupported type {kind!r} for column {column.name!r}")
