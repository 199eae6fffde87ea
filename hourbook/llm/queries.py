"""Queries that run each operator with default parameters on the full tables of a corpus folder.

Where an operator returns large values, such as texts or token ids, the query returns their digests,
so that two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm import backoff, bpe, chat, toxicity, warc
from hourbook.llm.contamination import find_contamination
from hourbook.llm.embeddings import link_vectors
from hourbook.llm.jaccard import link_documents
from hourbook.llm.repeats import remove_repeats
from hourbook.llm.surrogates import replace_personal_data
from hourbook.sources.scratch import new_scratch_path

SECRET_KEY_CONF = "spark.hourbook.surrogates.secret"
DEV_SECRET_KEY = "for trial runs only"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents with PII replaced by surrogates."""
    return with_surrogates(read_table(spark, folder, "documents"))


def with_surrogates(docs: DataFrame) -> DataFrame:
    """Replace PII using the session's secret key, and recompute `n_chars` if present."""
    secret_key = docs.sparkSession.conf.get(SECRET_KEY_CONF, None)
    if not secret_key:
        logging.getLogger(__name__).warning(
            "%s is unset: using a public key", SECRET_KEY_CONF
        )
    pseudonymized = replace_personal_data(docs, secret_key or DEV_SECRET_KEY)
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def chat_digests(turns: DataFrame, **options: object) -> DataFrame:
    """Format conversations, parse them back, and summarize each with counts and SHA-256 digests.

    `turns_sha256` covers the role and text of every turn, each followed by a newline. `loss_chars`
    and `loss_sha256` cover the text selected by the loss mask. `options` are passed to
    `chat.format_conversations`.
    """

    def digest_conversation(parts: Iterator[dict]) -> dict:
        totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        hashers = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
        for part in parts:
            if part["is_whole"]:
                return part
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        return (
            part
            | totals
            | {name: hasher.hexdigest() for name, hasher in hashers.items()}
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            digest_conversation(conv_parts)
            for _, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        for chunk in batched(digests, 10_000):
            rows = pa.RecordBatch.from_pylist(list(chunk))
            yield rows.set_column(0, "conv_id", rows["conv_id"].cast(pa.int64()))

    def digest_if_whole(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = chat.parse_conversations(
        chat.format_conversations(turns, **options)
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        digest_if_whole(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        digest_if_whole(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "part",
        "is_whole",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(digest_partition, parts.schema).drop(
        "part", "is_whole"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its component and its keep flag."""
    return link_vectors(read_table(spark, folder, "embeddings"))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and links at Jaccard >= 0.75 over five-word shingles."""
    return link_documents(read_table(spark, folder, "documents"))


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return backoff.score_documents(read_table(spark, folder, "documents"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and hash the remaining text."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    train_labels = read_table(spark, folder, "labels").where(~is_held_out())
    return toxicity.train_model(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_documents(docs, toxicity_model(spark, folder)).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, folder, "documents")).drop("ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return the `token_digests` columns for `docs`, followed by the token `ids`."""
    return bpe.encode_documents(docs, decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def archived_pages(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write pages as WARC files under `location` (default: a new scratch path) and index them."""
    location = location or new_scratch_path(spark, "crawl")
    warc.write_archives(read_table(spark, folder, "pages"), f"{location}/archives")
    pages = warc.index_archives(spark, f"{location}/archives", f"{location}/quarantine")
    return pages.drop("url", "path", "offset")
