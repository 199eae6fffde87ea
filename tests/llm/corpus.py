"""Synthetic test data and pure Python reference implementations of shared operator logic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "node",
    "size",
    "score",
    "names",
    "spans",
    "ids",
    "part",
    "count",
    "a.b",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns operators must not alter."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def edge_case_documents(first_id: int, text: str) -> list[tuple]:
    """Return rows with null and empty texts, null IDs, a duplicate ID and a duplicate row."""
    texts = [None, None, "", " \t\n", "É\u00a0é\x00 🙂", text, text]
    rows = [(first_id + offset, text) for offset, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (first_id, text + " more"),
        (None, text),
        (None, "by itself"),
        (None, None),
    ]


def tokenize_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component.

    Edges are pairs of row indices, not IDs.
    """
    labels = list(range(len(ids)))
    for left, right in edges:
        if (old_label := labels[left]) != (new_label := labels[right]):
            labels = [new_label if label == old_label else label for label in labels]
    return [
        min(
            (
                id_
                for id_, other_label in zip(ids, labels)
                if other_label == label and id_ is not None
            ),
            default=None,
        )
        for label in labels
    ]


def counted(rows: Iterable) -> Counter:
    return Counter(map(tuple, rows))
