"""JSON serialization for classifiers, so a model can be fitted and validated once and reused on later batches.

Model files contain only plain data. Unlike pickles, they cannot execute code when loaded.
"""

from dataclasses import fields
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from starcast.files import read_json, write_json
from starcast.llm.boosting import Tree
from starcast.llm.language import LanguageModel
from starcast.llm.lattice import PieceTrie
from starcast.llm.pii import PiiModel
from starcast.llm.toxicity import ToxicityModel

Classifier = LanguageModel | PiiModel | ToxicityModel

# Bump this whenever a classifier's features or hashing change, since that invalidates saved weights.
FORMAT_VERSION = 1

_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (LanguageModel, PieceTrie, PiiModel, ToxicityModel, Tree)
}


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save a model to any file system that Spark can access. ``path`` must not already exist."""
    write_json(spark, path, {"format": FORMAT_VERSION, "model": _described(model)})


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a model written by ``save_classifier``. Its scores are identical to those of the original model."""
    payload = read_json(spark, path)
    if payload.get("format") != FORMAT_VERSION:
        raise ValueError(
            f"{path} is not a classifier of format {FORMAT_VERSION}; fit the model again"
        )
    return _restored(payload["model"])


def _described(value: Any) -> Any:
    """Serialize a value for JSON. Primitives pass through; other values become a dict with ``type`` and ``content``."""
    match value:
        case None | str() | int() | float():
            return value
        case np.ndarray():
            return {
                "type": "array",
                "dtype": value.dtype.name,
                "shape": value.shape,
                "content": value.ravel().tolist(),
            }
        case list() | tuple():
            content = [*map(_described, value)]
        case dict():
            content = {key: _described(item) for key, item in value.items()}
        case _:
            content = {
                field.name: _described(getattr(value, field.name))
                for field in fields(value)
            }
    return {"type": type(value).__name__, "content": content}


def _restored(description: Any) -> Any:
    match description:
        case {"type": "array", "dtype": dtype, "shape": shape, "content": values}:
            return np.array(values, dtype).reshape(shape)
        case {"type": type_name, "content": list(elements)}:
            return {"list": list, "tuple": tuple}[type_name](map(_restored, elements))
        case {"type": type_name, "content": dict(entries)}:
            return {"dict": dict, **_SERIALIZABLE_CLASSES}[type_name](
                **{key: _restored(item) for key, item in entries.items()}
            )
    return description
