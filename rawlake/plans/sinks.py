"""Lake writes: append by name, repeatable partition and table overwrites.

Lake folders are always ``name=value``. An overwrite replaces exactly the
folder of the requested partition prefix (one month, a whole year, or the
whole table when no partition is given), which is the static overwrite of a
partitioned table: months of the prefix that the new data does not contain
are cleared too, and an empty result still clears the partition. Folders
outside the prefix are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.sources import storage
from rawlake.spec import TableSpec


def lake_folder(location: str, prefix) -> str:
    return "/".join([location.rstrip("/")] + [f"{k}={v}" for k, v in prefix])


def _ordered(df: DataFrame, table: TableSpec) -> DataFrame:
    """Lake columns in mapping order, matched by name."""
    return df.select(*[F.col(f.name) for f in table.lake_schema().fields])


def _balanced(df: DataFrame, dynamic, rebalance: bool | None) -> DataFrame:
    """Rows spread for a write into several partition folders.

    Without it every task would write a small file into every folder its
    input touches. The rebalance hint lets adaptive execution size the
    output files and split a folder holding an outsized share of the rows.
    Writes into one folder are left map-only.
    """
    if rebalance is None:
        rebalance = bool(dynamic)
    return df.hint("rebalance", *dynamic) if rebalance and dynamic else df


def append_lake(df: DataFrame, location: str, table: TableSpec,
                rebalance: bool | None = None) -> None:
    """Append rows to the lake by column name, clearing nothing."""
    data = _balanced(_ordered(df, table), list(table.partitions), rebalance)
    writer = data.write.mode("append")
    if table.partitions:
        writer = writer.partitionBy(*table.partitions)
    writer.parquet(location)


def overwrite_lake(df: DataFrame, location: str, table: TableSpec, prefix=(),
                   rebalance: bool | None = None) -> None:
    """Replace the partition prefix (or the whole table) with ``df``.

    ``prefix`` is a leading prefix of the table's partition columns, as made
    by ``partition_prefix``; the rows of ``df`` must lie inside it.
    """
    prefix = list(prefix) if table.partitions else []
    target = lake_folder(location, prefix)
    static = [k for k, _ in prefix]
    dynamic = [p for p in table.partitions if p not in static]
    data = _balanced(_ordered(df, table).drop(*static), dynamic, rebalance)
    writer = data.write.mode("overwrite")
    if dynamic:
        writer = writer.partitionBy(*dynamic)
    writer.parquet(target)


def read_lake(spark: SparkSession, location: str, table: TableSpec) -> DataFrame:
    """The lake table at ``location`` with its declared types.

    Partition values are read as strings, so ``01`` stays ``01``.
    """
    schema = table.lake_schema()
    if not storage.has_data_files(spark, location):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", location.rstrip("/"))
            .parquet(location))
