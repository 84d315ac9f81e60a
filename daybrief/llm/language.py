"""Language identification by sparse multinomial regression on TF-IDF character n-grams."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from daybrief.llm.arrays import (
    Batches,
    Kernel,
    chunks,
    map_batches,
    with_kernel_columns,
)
from daybrief.llm.documents import text_bytes, unused_column_name
from daybrief.llm.features import (
    CHARACTER_SLOTS,
    CHUNK_BYTES,
    SparseVectors,
    character_counts,
)
from daybrief.llm.ftrl import (
    Ftrl,
    Task,
    LinearWeights,
    draw_stratified_sample,
    fit,
    softmax,
)
from daybrief.storage.scratch import cached

UNDETERMINED = "und"

EXAMPLES_PER_LANGUAGE = 4000
# Bounds the model size, since there is one weight per language and n-gram slot.
MAX_LANGUAGES = 256
MIN_SCORE = 0.5
FTRL_PARAMS = Ftrl(alpha=4.0, beta=0.1, l1=0.005, l2=0.001, epochs=3)

# Every Nth example is held out from training to calibrate the temperature.
_CALIBRATION_FOLD = 5
_MIN_CALIBRATION_EXAMPLES = 10
_TEMPERATURE_GRID = np.geomspace(0.1, 10, 201)


class LanguageModel(NamedTuple):
    """Language classifier with one `weights` column per language, per-slot `idf` and a softmax `temperature`."""

    languages: list[str]
    idf: np.ndarray
    weights: LinearWeights | None
    temperature: float = 1.0

    def scorer(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that maps binary texts to their logits and a mask of the texts containing a letter."""
        compute_logits = self.weights.scorer(CHARACTER_SLOTS)

        def score(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            vectors = _tf_idf(self.idf, texts)
            return (
                compute_logits(vectors) / self.temperature,
                np.diff(vectors.bounds) > 0,
            )

        return score


def train_language_model(
    labeled_df: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    settings: Ftrl = FTRL_PARAMS,
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns, skipping rows with a null `lang`.

    Document frequencies are computed over all labeled rows. The weights and temperature are fitted on
    at most `examples_per_language` distinct whole texts per language. If there are no labeled rows,
    the model has no languages.
    """
    labeled_df = labeled_df.filter(col("lang").isNotNull()).select(
        "lang", text_bytes().alias("data")
    )
    language_counts = dict(
        sorted(labeled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    languages = list(language_counts)
    idf = _compute_idf(labeled_df, sum(language_counts.values()))
    if not languages:
        return LanguageModel(languages, idf, None)

    examples_df = labeled_df.withColumn(
        "label", (array_position(lit(languages), col("lang")) - 1).cast("int")
    )
    sample = draw_stratified_sample(
        examples_df, list(language_counts.values()), examples_per_language
    )
    is_holdout = col("rank") % _CALIBRATION_FOLD == 0
    with cached(sample.rows) as sample_df:
        task = Task(partial(_tf_idf, idf), CHARACTER_SLOTS, has_baseline=False)
        model = LanguageModel(
            languages,
            idf,
            fit(sample._replace(rows=sample_df.filter(~is_holdout)), task, settings),
        )
        return model._replace(
            temperature=_fit_temperature(model, sample_df.filter(is_holdout))
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each whole `text`, and `score`, its calibrated probability.

    Null texts and texts with no letters get 'und' and 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Rows are scored independently.
    """
    return _with_prediction(docs, model, "lang_pred", "score")


def filter_language(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language is identified with a score of at least `min_score`.

    A model with no languages cannot score texts, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    language_col, score_col = (
        unused_column_name(docs) + suffix for suffix in ("language", "score")
    )
    scored_df = _with_prediction(docs, model, language_col, score_col)
    return scored_df.filter(
        (col(language_col) != UNDETERMINED) & (col(score_col) >= min_score)
    ).drop(language_col, score_col)


def _with_prediction(
    docs: DataFrame, model: LanguageModel, language_col: str, score_col: str
) -> DataFrame:
    if not model.languages:
        return docs.withColumns({language_col: lit(UNDETERMINED), score_col: lit(0.0)})

    def make_kernel() -> Kernel:
        scorer = model.scorer()
        language_codes = pa.array([UNDETERMINED, *model.languages])

        def predict(texts: pa.Array) -> list[pa.Array]:
            logits, has_letter = scorer(texts)
            predicted_labels = logits.argmax(axis=1)
            probabilities = softmax(logits).max(axis=1)
            return [
                language_codes.take((predicted_labels + 1) * has_letter),
                pa.array(probabilities * has_letter),
            ]

        return predict

    return with_kernel_columns(
        docs,
        text_bytes(),
        make_kernel,
        f"{language_col} string, {score_col} double",
        CHUNK_BYTES,
    )


def _tf_idf(idf: np.ndarray, texts: pa.Array) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors with square-root term frequencies. Repeating a text preserves its vector."""
    counts = character_counts(texts)
    values = np.sqrt(counts.values) * idf.take(counts.slots)
    norms = np.sqrt(counts.row_sums(values**2)).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


def _compute_idf(labeled_df: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(CHARACTER_SLOTS, np.int64)
        for chunk in chunks(batches, CHUNK_BYTES, "data"):
            np.add.at(doc_freqs, character_counts(chunk["data"]).slots, 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freqs), "seen": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = map_batches(
        labeled_df.select("data"), count_doc_freqs, "slot long, seen long"
    )
    totals = (
        partial_counts_df.groupBy("slot").agg(F.sum("seen").alias("seen")).toArrow()
    )
    doc_freqs = np.zeros(CHARACTER_SLOTS)
    doc_freqs[totals["slot"].to_numpy()] = totals["seen"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _fit_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    """Return the temperature that minimizes log loss on `holdout_df`, or 1 if too few examples contain a letter.

    Targets are smoothed as in Platt scaling. Otherwise a perfectly classified sample would drive
    the temperature to 0 and every score to 1.
    """

    def compute_partition_losses(batches: Batches) -> Batches:
        scorer = model.scorer()
        totals = np.zeros((3, len(_TEMPERATURE_GRID)))
        for chunk in chunks(batches, CHUNK_BYTES, "data"):
            logits, has_letter = scorer(chunk["data"])
            labels = chunk["label"].to_numpy()[has_letter]
            scaled_logits = logits[has_letter, None, :] / _TEMPERATURE_GRID[:, None]
            losses = (
                np.logaddexp.reduce(scaled_logits, axis=2, keepdims=True)
                - scaled_logits
            )
            totals[0] += losses[np.arange(len(labels)), :, labels].sum(axis=0)
            totals[1] += losses.sum(axis=(0, 2))
            totals[2] += len(labels)
        yield pa.record_batch(
            [_TEMPERATURE_GRID, *totals],
            names=["temperature", "own", "every", "examples"],
        )

    schema = "temperature double, own double, every double, examples double"
    true_label_loss = F.sum("own")
    n_examples = F.sum("examples")
    other_label_loss = (F.sum("every") - true_label_loss) / max(
        1, len(model.languages) - 1
    )
    loss = when(
        n_examples >= _MIN_CALIBRATION_EXAMPLES,
        (n_examples + 1) * true_label_loss + other_label_loss,
    )
    losses_df = (
        map_batches(holdout_df, compute_partition_losses, schema)
        .groupBy("temperature")
        .agg(loss.alias("loss"))
    )
    best_row = losses_df.dropna().orderBy("loss", "temperature").first()
    return best_row["temperature"] if best_row else 1.0
