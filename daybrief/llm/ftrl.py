"""Sparse logistic regression with FTRL-proximal (McMahan et al., 2013), trained on the executors.

Each coordinate has two accumulators: `z` for adjusted gradients and `n` for squared gradients. `n` sets
the per-coordinate learning rate, and the weight is exactly 0 while `z` is within the L1 penalty.

Examples are partitioned into shards. In each epoch, every shard starts from the broadcast accumulators
and makes one online pass over its examples, scaling the updates by the number of shards. Spark then
averages the deltas. Only the accumulators, whose size is fixed by feature hashing, reach the driver.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from daybrief.llm.arrays import Batches, chunks, map_batches
from daybrief.llm.features import CHUNK_BYTES, SparseVectors
from daybrief.operators.skew import top_k

EXAMPLES_PER_SHARD = 4096


class Ftrl(NamedTuple):
    """FTRL hyperparameters.

    The per-coordinate learning rate is `alpha / (beta + sqrt(n))`. The L1 and L2 penalties apply once per epoch.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int

    def weights(self, z: np.ndarray, n: np.ndarray, epoch: int) -> np.ndarray:
        """Compute the weights from the accumulators at the given 1-based epoch."""
        thresholded_z = z - np.clip(z, -self.l1 * epoch, self.l1 * epoch)
        return -thresholded_z / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2 * epoch
        )


class LinearWeights(NamedTuple):
    """Sparse linear model. `values` has one row for each of the nonzero `slots` and one column per output."""

    slots: np.ndarray
    values: np.ndarray
    intercepts: np.ndarray

    def scorer(self, n_slots: int) -> Callable[[SparseVectors], np.ndarray]:
        """Return a function that computes one row of logits per input vector."""
        dense_weights = np.zeros((len(self.intercepts), n_slots), np.float32)
        dense_weights[:, self.slots] = self.values.T
        return (
            lambda vectors: vectors.row_sums(
                dense_weights.take(vectors.slots, axis=1) * vectors.values
            ).T
            + self.intercepts
        )


class TrainingSample(NamedTuple):
    """Deterministically shuffled (label, data) examples, one partition per shard, with per-label sampling rates.

    The `rank` column is the row number within each shard and label.
    """

    rows: DataFrame
    shards: int
    rates: np.ndarray


class Task(NamedTuple):
    """Vectorizer and model shape for a classification task.

    With `has_baseline`, label 0 is the reference class: it has no weights and a logit of 0, as in binary regression.
    """

    vectorize: Callable[[pa.Array], SparseVectors]
    n_slots: int
    has_baseline: bool


def draw_stratified_sample(
    examples_df: DataFrame, label_counts: Sequence[int], max_per_label: int
) -> TrainingSample:
    """Sample at most `max_per_label` distinct texts per label from `examples_df` (label, data), selected by hash.

    Labels are 0-based, and `label_counts` gives the number of examples for each.
    """
    rates = max_per_label / np.maximum(label_counts, max_per_label)
    shards = min(
        max_per_label,
        max(1, math.ceil(np.dot(rates, label_counts) / EXAMPLES_PER_SHARD)),
    )
    row_hash = xxhash64("data", "label")
    sampled_df = examples_df.filter(
        row_hash / 2.0**64 + 0.5 <= lit(rates.tolist())[col("label")]
    ).select("label", "data")
    sharded_df = sampled_df.distinct().withColumns(
        {"draw": xxhash64(row_hash), "shard": pmod(row_hash, lit(shards)).cast("int")}
    )
    capped_df = top_k(
        sharded_df.repartitionById(shards, "shard"),
        ["shard", "label"],
        [col("draw")],
        max_per_label // shards,
    )
    return TrainingSample(capped_df.sortWithinPartitions("draw"), shards, rates)


def fit(sample: TrainingSample, task: Task, settings: Ftrl) -> LinearWeights:
    """Fit weights on a cached `sample`, correcting for its sampling rates to match the source distribution."""
    first_output = int(task.has_baseline)
    n_outputs = len(sample.rates) - first_output
    sc = sample.rows.sparkSession.sparkContext
    # The last slot is the intercept.
    state = np.zeros((2, (task.n_slots + 1) * n_outputs), np.float32)
    for epoch in range(1, settings.epochs + 1):
        active_coords = np.flatnonzero(state[1])
        broadcast_state = sc.broadcast(
            (active_coords.astype(np.uint32), state[:, active_coords])
        )
        train_fn = partial(
            _train_shard,
            broadcast_state,
            task,
            settings,
            epoch,
            sample.shards,
            np.log(sample.rates),
        )
        grouped_deltas = map_batches(
            sample.rows, train_fn, "coordinate int, z float, n float"
        ).groupBy("coordinate")
        mean_deltas = grouped_deltas.agg(
            *((F.sum(name) / sample.shards).cast("float").alias(name) for name in "zn")
        ).toArrow()
        state[:, mean_deltas["coordinate"].to_numpy()] += [
            mean_deltas[name].to_numpy() for name in "zn"
        ]
        broadcast_state.destroy()
    weights = settings.weights(*state, settings.epochs).reshape(-1, n_outputs)
    slots = np.flatnonzero(weights[:-1].any(axis=1))
    return LinearWeights(slots.astype(np.int32), weights[slots], weights[-1].copy())


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_shard(
    shared: Broadcast,
    task: Task,
    settings: Ftrl,
    epoch: int,
    shards: int,
    offsets: np.ndarray,
    batches: Batches,
) -> Batches:
    """Run one online pass over a shard and yield its deltas to the broadcast accumulators."""
    first_output = int(task.has_baseline)
    active_coords, initial_state = shared.value
    state = np.zeros(
        (2, (task.n_slots + 1) * (len(offsets) - first_output)), np.float32
    )
    state[:, active_coords] = initial_state
    all_z, all_n = state.reshape(2, task.n_slots + 1, -1)

    for chunk in chunks(batches, CHUNK_BYTES, "data"):
        vectors = task.vectorize(chunk["data"])
        for label, start, end in zip(
            chunk["label"].to_pylist(), vectors.bounds, vectors.bounds[1:]
        ):
            slots = np.append(vectors.slots[start:end], task.n_slots)
            values = np.append(vectors.values[start:end], np.float32(1))
            z = all_z.take(slots, axis=0)
            n = all_n.take(slots, axis=0)
            weights = settings.weights(z, n, epoch)
            logits = offsets.copy()
            logits[first_output:] += values @ weights
            errors = softmax(logits).astype(np.float32)
            errors[label] -= 1
            gradients = np.outer(values, errors[first_output:])
            all_n[slots] = updated_n = n + shards * gradients**2
            all_z[slots] = (
                z
                + shards * gradients
                - (np.sqrt(updated_n) - np.sqrt(n)) / settings.alpha * weights
            )

    state[:, active_coords] -= initial_state
    changed_coords = np.flatnonzero(state.any(axis=0))
    yield pa.record_batch(
        {
            "coordinate": changed_coords.astype(np.int32),
            "z": state[0, changed_coords],
            "n": state[1, changed_coords],
        }
    )
