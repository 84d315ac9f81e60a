"""Persist a trained classifier as a single-row Parquet table, so later crawls are scored by the same model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from daybrief.llm.ftrl import LinearWeights
from daybrief.llm.language import LanguageModel


def save_model(
    spark: SparkSession, model: LanguageModel | LinearWeights, path: str
) -> None:
    """Write a language model or toxicity model weights to `path`, which must not already exist."""
    fields = model._asdict()
    if isinstance(model, LanguageModel):
        if not model.languages:
            raise ValueError("the model has learned no language")
        fields |= fields.pop("weights")._asdict()
    row = {
        name: [value.ravel() if isinstance(value, np.ndarray) else value]
        for name, value in fields.items()
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> LanguageModel | LinearWeights:
    """Load a model written by `save_model`."""
    row = spark.read.parquet(path).first()
    values, intercepts = (
        np.array(row[name], np.float32) for name in ("values", "intercepts")
    )
    weights = LinearWeights(
        np.array(row["slots"], np.int32),
        values.reshape(-1, len(intercepts)),
        intercepts,
    )
    if "languages" not in row:
        return weights
    return LanguageModel(
        row["languages"], np.array(row["idf"], np.float32), weights, row["temperature"]
    )
