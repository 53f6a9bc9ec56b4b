"""The operators of this package over a folder of tables: functions of a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.llm.decontamination import leaked_items
from seasonscope.llm.main_text import main_texts
from seasonscope.llm.near_duplicates import near_duplicates
from seasonscope.llm.nearest_vectors import nearest_vectors
from seasonscope.llm.packing import pack_documents
from seasonscope.llm.personal_data import find_personal_data
from seasonscope.llm.quality import quality_scores
from seasonscope.llm.secrets import find_secrets
from seasonscope.llm.token_counts import token_counts
from seasonscope.llm.token_store import read_token_store, write_token_store
from seasonscope.sources.tables import table
from seasonscope.sources.workspace import scratch_folder


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts(table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and describe each one as read back from its files."""
    store = scratch_folder(spark, "token-store")
    write_token_store(table(spark, folder, "documents"), store)
    return read_token_store(spark, store)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens; ``ids_crc32`` is the CRC-32 of each piece's ids."""
    return pack_documents(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, cards, phone numbers and related identifiers in every document."""
    return find_personal_data(table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates(table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    embeddings = table(spark, folder, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is kept for training."""
    return quality_scores(table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_texts(table(spark, folder, "pages"))
