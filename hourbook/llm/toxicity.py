"""Document-level toxicity scoring with a recurrent neural network trained on labelled rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.classifier import Model, fit, score
from hourbook.llm.memory import limit_arrow_batch_size, release_memory
from hourbook.sources.scratch import Workspace

THRESHOLD = 0.3


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    bytes_per_label: int = 16 << 20,
    steps: int = 200,
) -> Model:
    """Train a model on the `text` of documents whose `toxic` value in `labels` is 0 or 1.

    Other label values and null ids are ignored, and an id with both labels counts as toxic. With no
    labels, the model classifies nothing as toxic.

    Args:
        rows_per_label: Maximum training sample size per label, sampled by id hash. The toxic base
            rate used to calibrate scores is computed from all labelled rows.
        bytes_per_label: Maximum total size of the sampled texts per label. Texts aren't truncated.
        steps: The number of gradient steps.
    """
    doc_labels = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    texts = docs.select("doc_id", "text").where(F.octet_length("text") > 0)
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    with Workspace(docs.sparkSession) as workspace:
        labelled = workspace.table(sizes.join(doc_labels, "doc_id"))
        base_rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        sampled_rows = [
            (index, label, doc_id)
            for label in (0, 1)
            for index, doc_id in enumerate(
                _sample_ids(labelled, label, rows_per_label, bytes_per_label)
            )
        ]
    sampled_ids = docs.sparkSession.createDataFrame(
        sampled_rows, "place int, toxic int, doc_id bigint"
    )
    sample = (
        texts.join(F.broadcast(sampled_ids), "doc_id")
        .select("place", "toxic", "text")
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    return fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), base_rate, steps
    )


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Return each row's `doc_id` and toxicity `score` from 0 to 1. Texts with no words score 0."""
    return docs.select("doc_id", _toxicity_score_column(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below the threshold, keeping all columns."""
    return docs.where(_toxicity_score_column(docs, model) < threshold)


def _sample_ids(
    labelled: DataFrame, label: int, max_rows: int, max_bytes: int
) -> list[int]:
    """Return the label's document ids in hash order, up to the row and byte limits."""
    eligible = labelled.where((F.col("toxic") == label) & (F.col("bytes") <= max_bytes))
    candidates = eligible.orderBy(F.xxhash64("doc_id"), "doc_id").take(max_rows)
    cumulative_bytes = accumulate(row.bytes for row in candidates)
    return [
        row.doc_id
        for row, size in zip(candidates, cumulative_bytes)
        if size <= max_bytes
    ]


def _toxicity_score_column(docs: DataFrame, model: Model) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score(Model(*broadcast_model.value), texts))
        release_memory()

    return toxicity("text")
