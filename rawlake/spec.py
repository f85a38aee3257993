"""Declarative mapping model: flows, tables and columns.

A flow is an ordered set of table mappings. Each table mapping pairs a raw
source (delimited or JSON-lines text files, every field a string) with a typed,
partitioned Parquet lake table, and lists the columns with their declared type,
format, key and nullable flags.

Mappings arrive as two small configuration tables (one row per table, one row
per column). They are fixed in size and do not grow with the data, so they are
read to the driver to build the plan; no data row ever is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spellings that make a mapping flag true, compared in lower case.
TRUE_FLAGS = ("yes", "y", "true", "t", "si", "1")

# Declared types a column may have, in lower case.
DECLARED_TYPES = (
    "char", "varchar", "decimal", "float", "double", "date", "timestamp",
    "boolean", "tinyint", "smallint", "integer", "bigint",
    "array<char>", "array<varchar>",
)

# Default date and timestamp patterns of a table, in the mapping's own
# Joda-style spelling, and the default field delimiter of delimited sources.
DEFAULT_DATETIME_FORMAT = "YYYYMMdd HH.mm.ss"
DEFAULT_DATE_FORMAT = "YYYYMMdd"
DEFAULT_DELIMITER = "|"
DEFAULT_TEXT_LENGTH = 255
DEFAULT_DECIMAL = (18, 2)

# Widths of partition columns: year has four characters, the finer time
# levels two, any other partition column up to twenty.
PARTITION_WIDTHS = {"year": 4, "month": 2, "day": 2, "hour": 2, "minute": 2}
OTHER_PARTITION_WIDTH = 20

# Timestamp formats that mean epoch numbers rather than patterns.
EPOCH_SECONDS = "unixtime"
EPOCH_MILLIS = "unixtime_ms"


class MappingError(ValueError):
    """A mapping breaks a rule; raised before anything is read or written."""


def is_true(value) -> bool:
    """Mapping flag semantics: blank or unknown spellings are false."""
    if value is None:
        return False
    return str(value).strip().lower() in TRUE_FLAGS


def _blank(value) -> bool:
    return value is None or str(value).strip() == ""


def _text(value) -> str | None:
    return None if _blank(value) else str(value).strip()


def partition_width(name: str) -> int:
    return PARTITION_WIDTHS.get(name, OTHER_PARTITION_WIDTH)


def split_partitions(value) -> list[str]:
    """Partition option: comma-separated names, spaces allowed; blank is none."""
    if value is None:
        return []
    if isinstance(value, (list, tuple)):
        items = value
    else:
        items = str(value).split(",")
    return [str(p).strip().lower() for p in items if str(p).strip()]


def _int_length(value, default: int) -> int:
    if _blank(value):
        return default
    return int(float(str(value).strip()))


def _decimal_length(value) -> tuple[int, int]:
    if _blank(value):
        return DEFAULT_DECIMAL
    parts = re.split(r"[,.]", str(value).strip())
    precision = int(parts[0])
    scale = int(parts[1]) if len(parts) > 1 and parts[1] != "" else 0
    return precision, scale


@dataclass(frozen=True)
class ColumnSpec:
    """One mapped column: where its text comes from and what it becomes."""

    position: int
    source_name: str
    name: str
    data_type: str
    length: str | None = None
    key: bool = False
    nullable: bool = False
    description: str | None = None
    raw_name: str = ""

    @property
    def text_length(self) -> int:
        return _int_length(self.length, DEFAULT_TEXT_LENGTH)

    @property
    def decimal_precision(self) -> tuple[int, int]:
        return _decimal_length(self.length)

    @property
    def own_format(self) -> str | None:
        if self.data_type in ("date", "timestamp"):
            return _text(self.length)
        return None

    @property
    def spark_type(self) -> T.DataType:
        kind = self.data_type
        if kind in ("char", "varchar"):
            return T.StringType()
        if kind == "decimal":
            p, s = self.decimal_precision
            return T.DecimalType(p, s)
        return {
            "float": T.FloatType(),
            "double": T.DoubleType(),
            "date": T.DateType(),
            "timestamp": T.TimestampNTZType(),
            "boolean": T.BooleanType(),
            "tinyint": T.ByteType(),
            "smallint": T.ShortType(),
            "integer": T.IntegerType(),
            "bigint": T.LongType(),
            "array<char>": T.ArrayType(T.StringType()),
            "array<varchar>": T.ArrayType(T.StringType()),
        }[kind]

    @property
    def is_array(self) -> bool:
        return self.data_type.startswith("array<")


@dataclass(frozen=True)
class TableSpec:
    """One table mapping: raw source options, lake columns and partitions."""

    flow: str
    name: str
    columns: tuple[ColumnSpec, ...]
    source_filename: str | None = None
    source_format: str = "csv"
    field_delimiter: str = DEFAULT_DELIMITER
    compression_type: str | None = None
    partitions: tuple[str, ...] = ()
    partitions_style: str = "hive"
    decimal_format: str | None = None
    remove_quotes: str | None = None
    where_condition: str | None = None
    use_source_name: bool = False
    exclude_table: bool = False
    datetime_format: str | None = None
    date_format: str | None = None
    description: str | None = None
    tags: tuple[str, ...] = ()

    @property
    def is_json(self) -> bool:
        return self.source_format == "json"

    @property
    def is_hive(self) -> bool:
        return self.partitions_style != "non-hive"

    @property
    def uses_formulas(self) -> bool:
        return self.use_source_name and not self.is_json

    @property
    def raw_key(self) -> str:
        """Name of the raw source folder, derived from the file name pattern.

        Templates, wildcards and extensions are dropped; two mappings reading
        the same files share it.
        """
        stem = self.source_filename or self.name
        stem = re.sub(r"\{\{.*?\}\}", "", stem)
        stem = re.sub(r"[*?]", "", stem)
        stem = stem.split(".")[0]
        stem = re.sub(r"[^0-9a-zA-Z]+", "_", stem.replace("-", "_")).strip("_")
        return stem.lower() or self.name

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """Names of the raw string columns the source exposes."""
        if self.is_json:
            seen: list[str] = []
            for c in self.columns:
                if c.raw_name not in seen:
                    seen.append(c.raw_name)
            return tuple(seen)
        count = len(self.columns)
        for text in self.expressions():
            for match in re.finditer(r"\bcol(\d+)\b", text, flags=re.IGNORECASE):
                count = max(count, int(match.group(1)))
        return tuple(f"col{i}" for i in range(1, count + 1))

    def expressions(self) -> list[str]:
        """SQL fragments the mapping supplies: formulas and the filter."""
        out = [c.source_name for c in self.columns] if self.uses_formulas else []
        if self.where_condition:
            out.append(self.where_condition)
        return out

    def needs_row_number(self, where: str | None = None) -> bool:
        texts = self.expressions() + ([where] if where else [])
        return any(re.search(r"\brow_num\b", t, flags=re.IGNORECASE) for t in texts)

    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.key)

    @property
    def not_null_columns(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if not c.nullable)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def lake_schema(self) -> T.StructType:
        fields = [T.StructField(c.name, c.spark_type, True) for c in self.columns]
        fields += [T.StructField(p, T.StringType(), True) for p in self.partitions]
        return T.StructType(fields)

    def raw_schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType(), True) for c in self.raw_columns]
        fields += [T.StructField(p, T.StringType(), True) for p in self.partitions]
        return T.StructType(fields)

    def with_column(self, column: ColumnSpec) -> "TableSpec":
        """A copy with one more mapped column at the end."""
        from dataclasses import replace

        return replace(self, columns=self.columns + (column,))


@dataclass(frozen=True)
class FlowSpec:
    """A flow's tables in mapping order, with the rule violations found in them.

    Asking for a table that breaks a rule raises ``MappingError`` listing its
    violations, so nothing is read or written for it; other tables of the
    flow stay usable.
    """

    name: str
    tables: tuple[TableSpec, ...] = field(default_factory=tuple)
    violations: tuple[tuple[str, int | None, str], ...] = ()

    def _checked(self, table: TableSpec) -> TableSpec:
        bad = [v for v in self.violations if v[0].strip().lower() == table.name]
        if bad:
            text = "; ".join(f"position={p}: {rule}" for _, p, rule in bad)
            raise MappingError(f"table {table.name!r} of flow {self.name!r} is invalid: {text}")
        return table

    def table(self, name: str) -> TableSpec:
        return self._checked(self.declared(name))

    def declared(self, name: str) -> TableSpec:
        """A table as the mapping has it, valid or not: enough to find and read its raw files."""
        for t in self.tables:
            if t.name == name.lower():
                return t
        raise MappingError(f"unknown table {name!r} in flow {self.name!r}")

    def active_tables(self) -> tuple[TableSpec, ...]:
        return tuple(self._checked(t) for t in self.tables if not t.exclude_table)

    def select(self, names=None) -> tuple[TableSpec, ...]:
        """Chosen tables in mapping order; none chosen means every active one."""
        if not names:
            return self.active_tables()
        return tuple(self.table(n) for n in names)


def _column_from_row(row: dict, position: int, is_json: bool) -> ColumnSpec:
    source = str(row["source_name"]).strip()
    data_type = re.sub(r"\s+", "", str(row.get("data_type") or "").lower())
    return ColumnSpec(
        position=int(row["position"]),
        source_name=source,
        name=str(row.get("new_name") or "").strip().lower(),
        data_type=data_type,
        length=_text(row.get("length")),
        key=is_true(row.get("key")),
        nullable=is_true(row.get("nullable")),
        description=_text(row.get("description")),
        raw_name=source.lower() if is_json else f"col{position}",
    )


def table_from_rows(table_row: dict, column_rows: list[dict]) -> TableSpec:
    """Build one table mapping from its option row and its column rows.

    Column rows are taken in position order; a row with a blank source name
    is skipped and takes no raw position.
    """
    fmt = (_text(table_row.get("source_format")) or "csv").lower()
    is_json = fmt == "json"
    columns = []
    ordered = sorted(column_rows, key=lambda r: int(r["position"]))
    for row in ordered:
        if _blank(row.get("source_name")):
            continue
        columns.append(_column_from_row(row, len(columns) + 1, is_json))
    style = (_text(table_row.get("partitions_style")) or "hive").lower()
    return TableSpec(
        flow=str(table_row["flow"]),
        name=str(table_row["target_table"]).strip().lower(),
        columns=tuple(columns),
        source_filename=_text(table_row.get("source_filename")),
        source_format=fmt,
        field_delimiter=(table_row.get("field_delimiter") or DEFAULT_DELIMITER),
        compression_type=_text(table_row.get("compression_type")),
        partitions=tuple(split_partitions(table_row.get("partitions"))),
        partitions_style=style,
        decimal_format=(_text(table_row.get("decimal_format")) or "").lower() or None,
        remove_quotes=table_row.get("remove_quotes") or None,
        where_condition=_text(table_row.get("where_condition")),
        use_source_name=is_true(table_row.get("use_source_name")),
        exclude_table=is_true(table_row.get("exclude_table")),
        datetime_format=_text(table_row.get("datetime_format")),
        date_format=_text(table_row.get("date_format")),
        description=_text(table_row.get("description")),
        tags=tuple((table_row.get("tags") or "").split()),
    )


def load_flow(flow_tables: DataFrame, flow_columns: DataFrame, flow: str,
              validate: bool = True, default_partitions: str = "") -> FlowSpec:
    """Read one flow's mapping from its two configuration tables.

    A table whose partitions option is NULL takes ``default_partitions``; an
    empty option means none.

    With ``validate``, the rule violations of the flow's active tables are
    found in one Spark job over the two configuration tables; a table that
    breaks a rule then raises ``MappingError`` when it is asked for, before
    any of its data is touched.
    """
    flow_tables = flow_tables.withColumn(
        "partitions", F.coalesce("partitions", F.lit(default_partitions)))
    violations = ()
    if validate:
        from rawlake.operators.validate import mapping_violations

        bad = (mapping_violations(flow_tables, flow_columns)
               .where(F.col("flow") == flow)
               .collect())
        violations = tuple((r.target_table, r.position, r.rule) for r in bad)
    tables_rows = (flow_tables.withColumn("_order", F.monotonically_increasing_id())
                   .where(F.col("flow") == flow).orderBy("_order").collect())
    columns_rows = flow_columns.where(F.col("flow") == flow).collect()
    if not tables_rows:
        raise MappingError(f"unknown flow {flow!r}")
    tables = []
    for trow in tables_rows:
        t = trow.asDict()
        cols = [c.asDict() for c in columns_rows if c.target_table == t["target_table"]]
        tables.append(table_from_rows(t, cols))
    return FlowSpec(name=flow, tables=tuple(tables), violations=violations)


def partition_prefix(partitions, values) -> list[tuple[str, str]]:
    """The requested partition values as an ordered, leading prefix.

    Only the table's own partition columns count; absent and empty values
    are omitted; integers are zero-padded to the column width. A level given
    without all levels before it (a month without a year) raises
    ``MappingError`` with "Missing partition", before anything is read or
    written. A value wider than its column is rejected.
    """
    values = dict(values or {})
    given = {}
    for name in partitions:
        value = values.get(name)
        if value is None or (isinstance(value, str) and value.strip() == ""):
            continue
        width = partition_width(name)
        text = f"{value:0{width}d}" if isinstance(value, int) else str(value)
        if len(text) > width:
            raise MappingError(f"partition value {text!r} is wider than {name} ({width})")
        given[name] = text
    prefix = []
    for name in partitions:
        if name in given:
            prefix.append((name, given[name]))
        elif any(later in given for later in partitions[partitions.index(name) + 1:]):
            raise MappingError(f"Missing partition: {name}")
        else:
            break
    return prefix
