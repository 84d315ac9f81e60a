"""Score toxicity with FTRL-proximal logistic regression on hashed words, bigrams and skip-grams."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, xxhash64

from daybrief.llm.arrays import Kernel, with_kernel_columns
from daybrief.llm.documents import materialize, text_bytes
from daybrief.llm.features import CHUNK_BYTES, WORD_SLOTS, word_presence
from daybrief.llm.ftrl import Ftrl, Task, LinearWeights, draw_stratified_sample, fit
from daybrief.storage.scratch import cached

EXAMPLES_PER_LABEL = 12_000
THRESHOLD = 0.3
FTRL_PARAMS = Ftrl(alpha=1.0, beta=1.0, l1=1.0, l2=0.0, epochs=4)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    params: Ftrl = FTRL_PARAMS,
) -> LinearWeights:
    """Train on the `docs` that have `labels` (doc_id, toxic). A document is toxic if any of its labels is 1.

    Null ids and labels other than 0 and 1 are skipped. Training uses at most `examples_per_label`
    distinct, untruncated texts per label and corrects for the sampling rates. The L1 penalty makes the
    weights sparse, so the model is small. With no training examples, it scores every text 0.5.
    """
    label = col("toxic").try_cast("int")
    sampling_hash = xxhash64("doc_id")
    doc_labels = materialize(
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    label_counts = doc_labels.agg(
        *(count_if(col("label") == value) for value in (0, 1))
    ).first()
    sampling_rates = examples_per_label / np.maximum(
        list(label_counts), examples_per_label
    )
    # Sample the labels before joining to the texts. This bounds the broadcast size and avoids shuffling the corpus.
    sampled_labels = doc_labels.filter(
        sampling_hash / 2.0**64 + 0.5 <= lit(sampling_rates.tolist())[col("label")]
    )
    broadcast_labels = broadcast(
        sampled_labels.orderBy(sampling_hash).limit(2 * examples_per_label)
    )
    examples = docs.select("doc_id", text_bytes().alias("data")).join(
        broadcast_labels, "doc_id"
    )
    sample = draw_stratified_sample(
        examples, np.minimum(list(label_counts), examples_per_label), examples_per_label
    )
    with cached(sample.rows):
        return fit(
            sample._replace(rates=sampling_rates),
            Task(word_presence, WORD_SLOTS, has_baseline=True),
            params,
        )


def score_toxicity(
    docs: DataFrame, model: LinearWeights, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and `predicted`: 1 if `score >= threshold`, else 0.

    A null, empty or wordless text is scored from the intercept alone. Rows are scored independently, with
    no shuffle. The weights are broadcast; there are at most `WORD_SLOTS`, and usually a few hundred.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_kernel() -> Kernel:
        scorer = LinearWeights(*broadcast_weights.value).scorer(WORD_SLOTS)

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            scores = np.exp(-np.logaddexp(0, -scorer(word_presence(texts))[:, 0]))
            return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

        return score_batch

    return with_kernel_columns(
        docs, text_bytes(), make_kernel, "score double, predicted int", CHUNK_BYTES
    )
