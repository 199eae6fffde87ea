"""Persist fitted models atomically, so that a partially written model is never loaded."""

from __future__ import annotations

import uuid

from pyspark.ml.util import MLReadable, MLWritable

from hourbook.sources.store import Store


def save_model(store: Store, name: str, model: MLWritable, **metadata: object) -> None:
    """Write the model to a new directory, then commit its path and metadata under `name`."""
    model_dir = f"models/{name}-{uuid.uuid4().hex[:12]}"
    model.save(f"{store.location}/{model_dir}")
    store.commit(**{name: {"folder": model_dir, **metadata}})


def load_model[Model: MLReadable](
    store: Store, name: str, model_class: type[Model]
) -> Model:
    """Load the latest model saved under `name`."""
    return model_class.load(f"{store.location}/{store.marks[name]['folder']}")
