"""Intermediate tables on shared storage.

A written table outlives lost executors, cuts the lineage of iterative jobs and
tells Spark its true size, by which joins choose between broadcast and shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rawlake.session import new_run_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
