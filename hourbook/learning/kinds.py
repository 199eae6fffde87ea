"""Predict a project's kind from its name and billing terms with a naive Bayes classifier.

The model is stored as two count tables, so it scales to any number of tokens and kinds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.text import normalize_text, empty_to_null, null_to_empty
from hourbook.operators.joins import join_lookup
from hourbook.sources.schemas import LONG, TEXT, schema
from hourbook.sources.scratch import checkpoint
from hourbook.sources.store import Store, Table
from hourbook.sources.tables import Source, Tables

KIND_SIZES = Table("kind_sizes", schema(known_kind=TEXT, projects=LONG, all_uses=LONG))
KIND_WORDS = Table("kind_words", schema(known_kind=TEXT, word=TEXT, uses=LONG))

SMOOTHING = 0.1

# Projects whose ID is a multiple of this value are held out to measure accuracy.
TEST_SPLIT_MODULUS = 5


def train_kind_classifier(training_df: DataFrame, store: Store) -> None:
    """Compute project and token counts per `known_kind` and commit them to the store."""
    tokenized = training_df.select("known_kind", _project_tokens())
    kind_counts = tokenized.groupBy("known_kind").agg(
        F.count("*").alias("projects"), F.sum(F.size("words")).alias("all_uses")
    )
    token_counts = tokenized.select("known_kind", F.explode("words").alias("word"))
    token_counts = token_counts.groupBy("known_kind", "word").agg(
        F.count("*").alias("uses")
    )
    store.commit(KIND_SIZES.replace(kind_counts), KIND_WORDS.replace(token_counts))


def predict_kinds(projects: DataFrame, store: Store) -> DataFrame:
    """Add `predicted_kind` and `confidence` using the saved model.

    The prediction is the most probable of all kinds, and the confidence is its posterior
    probability. Projects with no in-vocabulary tokens get the most frequent kind and its prior.
    The prediction is null if the model was trained on no labelled projects.
    """
    kind_counts = store.read(KIND_SIZES)
    token_counts = store.read(KIND_WORDS)
    vocab_size = token_counts.agg(F.count_distinct("word")).scalar()
    unseen_log_prob = F.log(SMOOTHING / (F.col("all_uses") + SMOOTHING * vocab_size))
    tokenized = projects.select("*", _project_tokens())
    input_tokens = (
        tokenized.select("words").distinct().withColumn("word", F.explode("words"))
    )
    in_vocab_counts = (
        input_tokens.join(token_counts, "word", "left_semi").groupBy("words").count()
    )
    evidence = (
        input_tokens.join(token_counts, "word")
        .groupBy("words", "known_kind")
        .agg(
            F.sum(F.log1p(F.col("uses") / SMOOTHING).cast("decimal(20,9)")).alias(
                "evidence"
            )
        )
    )
    base_score = (F.log("projects") + F.col("count") * unseen_log_prob).alias("base")
    score = (base_score + F.col("evidence")).alias("score")
    scores = join_lookup(evidence, in_vocab_counts, "words").join(
        kind_counts, "known_kind"
    )
    scores = checkpoint(
        scores.select("words", "count", base_score, score, "known_kind")
    )

    # Token matches only increase a score, so a kind with none can't exceed the top base score.
    best_scores = scores.groupBy("words", "count").agg(_best_kind().alias("best"))
    best_scores = join_lookup(
        best_scores, _compute_base_scores(scores, kind_counts, base_score), "count"
    )
    best_scores = best_scores.withColumn("best", F.greatest("best", "best_base")).drop(
        "count"
    )
    base_mass = F.col("base_sum") * F.exp(
        F.col("best_base.score") - F.col("best.score")
    )
    evidence_mass = F.exp(F.col("score") - F.col("best.score")) - F.exp(
        F.col("base") - F.col("best.score")
    )
    predictions = (
        join_lookup(scores, best_scores, "words")
        .groupBy("words", F.col("best.known_kind").alias("chosen"))
        .agg(
            (1 / F.greatest(F.max(base_mass) + F.sum(evidence_mass), F.lit(1.0))).alias(
                "chance"
            )
        )
    )
    fallback_kind, fallback_prior = kind_counts.agg(
        F.max(F.struct("projects", "known_kind")).known_kind,
        F.max("projects") / F.sum("projects"),
    ).first()
    return join_lookup(tokenized, predictions, "words", "left").select(
        *projects.columns,
        F.coalesce("chosen", F.lit(fallback_kind)).alias("predicted_kind"),
        F.coalesce("chance", F.lit(fallback_prior or 0.0)).alias("confidence"),
    )


def project_kind_prediction(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Train the classifier and predict a kind for every project.

    Without a kind, the jobs would classify the project's client as 'other'. The `subset` column
    holds the project's data split: 'train', 'test' or 'unlabelled'.
    """
    subset = (
        F.when(F.isnull("known_kind"), "unlabelled")
        .when(F.col("project_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    normalized = Tables.open(spark, source).projects.select(
        "project_id",
        "project_name",
        "modality",
        empty_to_null(normalize_text("kind")).alias("known_kind"),
    )
    projects = checkpoint(normalized).withColumn("subset", subset)
    store = Store(spark, location)
    train_kind_classifier(projects.where(F.col("subset") == "train"), store)
    return predict_kinds(projects, store).drop("project_name", "modality")


def _compute_base_scores(
    scores: DataFrame, kind_counts: DataFrame, base_score: Column
) -> DataFrame:
    """Score all kinds assuming no token matches, for each `count` of in-vocabulary tokens.

    A kind's base score depends only on that count. Returns one row per count with `best_base`, the
    top score and its kind, and `base_sum`, the sum of all kinds' probabilities relative to it.
    """
    distinct_counts = scores.agg(F.collect_set("count")).scalar()
    base_scores = kind_counts.withColumn("counts", distinct_counts).withColumn(
        "count", F.explode("counts")
    )
    base_scores = checkpoint(
        base_scores.select("count", base_score.alias("score"), "known_kind")
    )
    best_scores = base_scores.groupBy("count").agg(_best_kind().alias("best_base"))
    return (
        join_lookup(base_scores, best_scores, "count")
        .groupBy("count", "best_base")
        .agg(F.sum(F.exp(F.col("score") - F.col("best_base.score"))).alias("base_sum"))
    )


def _best_kind() -> Column:
    return F.max(F.struct("score", "known_kind"))


def _words(column: str) -> Column:
    tokens = F.regexp_extract_all(
        F.lower(null_to_empty(column)), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    return F.transform(tokens, lambda token: F.concat(F.lit(f"{column}:"), token))


def _project_tokens() -> Column:
    return F.sort_array(
        F.array_union(_words("project_name"), _words("modality"))
    ).alias("words")
