"""Save and load fitted models as JSON, so that later batches of documents can be scored without refitting.

The files are small and can be stored on any file system Spark can access. Loading one never executes code.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from tillcast.llm.language import EncodingConfig, LanguageModel
from tillcast.llm.quality import Condition, RuleEnsemble
from tillcast.llm.toxicity import ToxicityModel
from tillcast.sources import filesystem

Model = LanguageModel | RuleEnsemble | ToxicityModel


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a language, quality or toxicity model to a new file. Raises ``FileExistsError`` if it exists."""
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    filesystem.write_line(
        spark, path, json.dumps(_model_to_dict(model), ensure_ascii=False)
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`. It reproduces the original model's scores exactly."""
    line = filesystem.read_line(spark, path)
    if line is None:
        raise FileNotFoundError(path)
    match json.loads(line):
        case {
            "kind": "language",
            "encoding": settings,
            "languages": languages,
            "prototypes": prototypes,
        }:
            encoding = EncodingConfig(**settings)
            return LanguageModel(
                encoding, languages, np.reshape(prototypes, (-1, encoding.dimensions))
            )
        case {"kind": "quality", "intercept": intercept, "rules": rules}:
            return RuleEnsemble(
                intercept,
                {tuple(map(Condition._make, rule)): weight for rule, weight in rules},
            )
        case {"kind": "toxicity", **fields}:
            return ToxicityModel(**fields)
    raise ValueError(f"{path} holds no language, quality or toxicity model")


def _model_to_dict(model: Model) -> dict:
    match model:
        case LanguageModel():
            return {
                "kind": "language",
                **asdict(model),
                "prototypes": model.prototypes.tolist(),
            }
        case RuleEnsemble():
            return {
                "kind": "quality",
                "intercept": model.intercept,
                "rules": list(model.weights.items()),
            }
        case ToxicityModel():
            return {"kind": "toxicity", **asdict(model)}
    raise TypeError(f"{type(model).__name__} is no language, quality or toxicity model")
