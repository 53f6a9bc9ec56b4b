"""From raw documents to packed training sequences: five stages, each written as Parquet before the next one starts.

    from corpus_pipeline import run
    run(spark, "/path/to/tables")       # needs documents.parquet and benchmark.parquet there
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonscope.llm.decontamination import without_leaks
from seasonscope.llm.near_duplicates import without_near_duplicates
from seasonscope.llm.packing import pack_documents
from seasonscope.llm.personal_data import redact_personal_data
from seasonscope.llm.quality import of_good_quality
from seasonscope.sources.tables import table
from seasonscope.sources.workspace import scratch_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality suffices."""
    return of_good_quality(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (80% of all five-word runs in common)."""
    return without_near_duplicates(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced."""
    return redact_personal_data(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1,024."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", unleaked_documents),
    ("personal data", private_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the packed pieces with their token ids."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
