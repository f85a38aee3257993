"""From raw documents to packed training sequences.

Texts in no known language go, one document of each group of near copies
stays, documents with benchmark passages go, secrets are masked, and what is
left is packed. Each stage's result is written and read again, so a later
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rawlake.llm.decontamination import drop_contaminated
from rawlake.llm.language import keep_known_languages
from rawlake.llm.packing import pack_documents
from rawlake.llm.saved import saved
from rawlake.llm.secrets import mask_secrets
from rawlake.llm.simhash import keep_first_copies


def language_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages."""
    return keep_known_languages(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, at most 3 differing bits."""
    return keep_first_copies(docs, shingle=3, distance=3)


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not made of benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def secrets_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("language", language_stage),
    ("near duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("secrets", secrets_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of ``documents`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
