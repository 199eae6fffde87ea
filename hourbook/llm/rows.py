"""Composite keys for joining results back to documents whose ids may be null or duplicated.

A row's `key` is a struct of its id and a hash of its text. Struct comparison is null-safe, so only
rows with the same id and text share a key, and a result computed for one applies to all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.memory import limit_arrow_batch_size

KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"


def row_key() -> Column:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `key` and `text`, and limit the Arrow batch size for Python workers."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(row_key(), "text")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each row's `key` and nest its columns in a `row` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))
