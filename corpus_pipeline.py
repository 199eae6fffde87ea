"""Corpus preparation stages, from raw documents to token ids, and the pipeline runner.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, which
also contains the labels and the benchmark. All stages except the last preserve the input columns.
Null or empty text passes every filter and produces a row with no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.llm import queries
from hourbook.llm.contamination import drop_contaminated
from hourbook.llm.jaccard import drop_near_duplicates
from hourbook.llm.toxicity import drop_toxic
from hourbook.sources.scratch import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped."""
    return queries.with_surrogates(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a digest of the decoded text."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", replace_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            stage_input, docs = docs, workspace.table(stage(spark, docs, sf_dir))
            workspace.free(stage_input)
        return workspace.result(final_stage(spark, docs, sf_dir))
