"""Row shaping between the raw scan and the lake write.

Order of work for one table: keep the requested partitions, number lines,
clean (remove the quote string, turn empty arrays into NULL), apply the
table's free SQL filter over cleaned raw strings and ``row_num``, then
project: rename or compute each mapped column, convert it, and append the
partition columns at their fixed widths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlake.functions.convert import LoadOptions, convert, parse_array
from rawlake.spec import ColumnSpec, TableSpec, partition_width


def remove_quotes(c: Column, quote: str | None) -> Column:
    """Delete every occurrence of ``quote`` from a string."""
    if not quote:
        return c
    return F.replace(c, F.lit(quote), F.lit(""))


def remove_quotes_in_array(c: Column, quote: str | None) -> Column:
    if not quote:
        return c
    return F.transform(c, lambda e: F.replace(e, F.lit(quote), F.lit("")))


def empty_array_to_null(c: Column) -> Column:
    """JSON array text to an array of strings; empty or non-array is NULL."""
    return parse_array(c)


def _array_sources(table: TableSpec) -> set[str]:
    """Raw columns that feed array columns directly; parsed before cleaning."""
    raw = set(table.raw_columns)
    out = set()
    for c in table.columns:
        if not c.is_array:
            continue
        source = c.source_name.strip().lower() if table.uses_formulas else c.raw_name
        if source in raw:
            out.add(source)
    return out


def clean_raw(df: DataFrame, table: TableSpec) -> DataFrame:
    """Parse array sources and delete the quote string from every raw column.

    Partition columns are cleaned too. Arrays are parsed first and their
    elements cleaned, so quotes never break the JSON; the text of any but an
    empty array stays as ``_text_<name>``, to tell a failed parse from an
    absent value.
    """
    arrays = _array_sources(table)
    quote = table.remove_quotes
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in arrays:
            c = remove_quotes_in_array(empty_array_to_null(c), quote)
        elif name in table.raw_columns or name in table.partitions:
            c = remove_quotes(c, quote)
        cols.append(c.alias(name))
    texts = [F.when(~F.col(name).rlike(r"^\s*\[\s*\]\s*$"), F.col(name)).alias(f"_text_{name}")
             for name in sorted(arrays)]
    return df.select(*cols, *texts)


def filter_where(df: DataFrame, condition: str | None) -> DataFrame:
    """Apply a free SQL predicate over cleaned raw strings and ``row_num``."""
    if not condition:
        return df
    return df.where(F.expr(condition))


def source_of(column: ColumnSpec, table: TableSpec) -> Column:
    """The raw value of a mapped column: its formula or its raw column."""
    if table.uses_formulas:
        src = F.expr(column.source_name)
        if column.is_array and column.source_name.strip().lower() not in _array_sources(table):
            src = parse_array(src)
        return src
    return F.col(column.raw_name)


def project_partitions(table: TableSpec) -> list[Column]:
    """Partition columns at their fixed widths, from the folder values."""
    return [F.substring(F.col(p), 1, partition_width(p)).alias(p) for p in table.partitions]


def project_lake(df: DataFrame, table: TableSpec, options: LoadOptions | None = None,
                 keep=(), with_sources: bool = False) -> DataFrame:
    """Renamed, computed and converted columns, then partition columns.

    ``keep`` carries extra raw columns along (for reports); with
    ``with_sources`` each column's pre-conversion value is kept as
    ``_src_<name>``.
    """
    cols = [F.col(k) for k in keep]
    for c in table.columns:
        src = source_of(c, table)
        cols.append(convert(c, table, src, options).alias(c.name))
        if with_sources:
            raw = c.source_name.strip().lower() if table.uses_formulas else c.raw_name
            text = F.col(f"_text_{raw}") if c.is_array and raw in _array_sources(table) else src
            cols.append(text.alias(f"_src_{c.name}"))
    cols += project_partitions(table)
    return df.select(*cols)
