"""A stored history of versioned rows, updated delivery by delivery.

Only beginnings of versions are stored: the values of a key when a delivery
first brought them, in a folder per delivery. A version's number and end follow
from the next beginning when the history is read. So an update writes the
delivery's own folder and nothing else, and repeating it leaves the same rows.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlake.sources import storage

SOURCE = "from_file"


def _beginnings(spark: SparkSession, location: str, schema: T.StructType, before: str | None = None) -> DataFrame:
    """Stored beginnings of the deliveries before ``before``, or of all."""
    folders = [names[0] for names in storage.subfolders(spark, location, 1)]
    chosen = [f"{location}/{name}" for name in folders if before is None or unquote(name) < before]
    stored = T.StructType([T.StructField(SOURCE, T.StringType()), *schema])
    return spark.read.schema(stored).parquet(*chosen) if chosen else spark.createDataFrame([], stored)


def changed_rows(rows: DataFrame, location: str, key: str, name: str) -> DataFrame:
    """Those of a delivery's rows that differ from their key's latest version before delivery ``name``.

    The history grows with every delivery, so it is joined by a merge, never
    gathered in Spark's driver for a broadcast.
    """
    values = F.struct(*[c for c in rows.columns if c != key])
    latest = (_beginnings(rows.sparkSession, location, rows.schema, name).groupBy(key)
              .agg(F.max_by(values, SOURCE).alias("latest")))
    return (rows.where(F.col(key).isNotNull()).join(latest.hint("merge"), key, "left")
            .where(F.isnull("latest") | ~values.eqNullSafe(F.col("latest"))).select(*rows.columns))


def add_delivery(rows: DataFrame, location: str, key: str, name: str) -> None:
    """Add delivery ``name`` to the history at ``location``: one row per key, with all its values.

    Rows that equal the key's latest version, NULL being equal to NULL, open
    none; those without a key are left out. Deliveries are added in ascending
    order of their names. One that is added again replaces its own beginnings;
    later ones must then be added again too if its content has changed.
    """
    (changed_rows(rows, location, key, name).select(F.lit(name).alias(SOURCE), *rows.columns)
     .write.mode("overwrite").parquet(f"{location}/{quote(name, safe='')}"))


def read_history(spark: SparkSession, location: str, key: str, schema: T.StructType) -> DataFrame:
    """All versions: the key, version (from 1), from_file, to_file (NULL for the latest) and the values."""
    order = Window.partitionBy(key).orderBy(SOURCE)
    return _beginnings(spark, location, schema).select(
        key, F.row_number().over(order).alias("version"), SOURCE, F.lead(SOURCE).over(order).alias("to_file"),
        *[field.name for field in schema if field.name != key])


def with_valid_version(rows: DataFrame, versions: DataFrame, key: str, date: str) -> DataFrame:
    """Each row of ``rows`` with the ``values`` of the version that was valid on its date, or NULL.

    ``versions`` has ``key``, ``version``, ``valid_from`` (a date) and
    ``values``. The highest version that starts on or before the date counts.
    Intervals of a key don't overlap, so no row is lost or multiplied. Versions
    may be too many for a broadcast, so they are merged with the rows. Rows of
    one key may be very many: adaptive execution splits them in the join.
    """
    starts = versions.groupBy(key, "valid_from").agg(F.max(F.struct("version", "values")).alias("latest"))
    # A version that starts before a lower one hides it.
    order = Window.partitionBy(key).orderBy("valid_from")
    starts = (starts.withColumn("highest", F.max("latest").over(order))
              .withColumn("valid_to", F.lead("valid_from").over(order))
              .select(F.col(key).alias("_key"), "valid_from", "valid_to", F.col("highest.values").alias("values")))
    valid = ((F.col(key) == F.col("_key")) & (F.col(date) >= F.col("valid_from"))
             & (F.isnull("valid_to") | (F.col(date) < F.col("valid_to"))))
    return rows.join(starts.hint("merge"), valid, "left").drop("_key", "valid_from", "valid_to")
