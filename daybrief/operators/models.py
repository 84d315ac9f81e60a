"""Language model inference in Spark tasks."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pandas_udf, pmod, xxhash64

from daybrief.functions.text import trimmed
from daybrief.storage.scratch import materialize

# Writing one file per task avoids shuffling each slice. Above this limit, small files cost more than the shuffles.
FILES_PER_SLICE = 32


@dataclass(frozen=True)
class ModelConfig:
    """A language model with its batching, concurrency and commit settings.

    `complete(prompts, max_tokens)` returns one answer per prompt. It runs on the executors, so it
    must be picklable. `concurrency` is the number of tasks that call it; by default one per core.
    Answers are cached under `name`, so they are never reused across models. They are committed in
    batches of about `calls_per_commit`, which bounds the work lost if a run is interrupted.
    """

    complete: Callable[[list[str], int], Sequence[str]]
    name: str = "model"
    batch_size: int = 32
    concurrency: int | None = None
    calls_per_commit: int = 20_000

    def tasks(self, spark: SparkSession) -> int:
        """Return the maximum number of tasks that may call the model concurrently."""
        return self.concurrency or spark.sparkContext.defaultParallelism


def iter_slices(
    df: DataFrame, keys: Sequence[str], model: ModelConfig
) -> Iterator[DataFrame]:
    """Split `df` by a hash of `keys` into slices of about `calls_per_commit` rows, one per commit.

    Each slice is partitioned for the model's concurrency. `df` is read twice, so materialize it if it is expensive.
    """
    num_slices = math.ceil(df.count() / model.calls_per_commit)
    num_tasks = model.tasks(df.sparkSession)
    if num_slices <= 1:
        return iter([df.repartition(num_tasks)] * num_slices)
    num_files = num_tasks if num_tasks <= FILES_PER_SLICE else 1
    bucketed_df = df.withColumn("slice", pmod(F.hash(*keys), lit(num_slices)))
    # Each task writes one file for each of `num_files` slices, so it holds about one slice's worth of rows.
    partition_id = floor(col("slice") / num_files) * num_files + pmod(
        xxhash64(*keys), lit(num_files)
    )
    sliced_df = materialize(
        bucketed_df.repartitionById(
            math.ceil(num_slices / num_files) * num_files, partition_id.cast("int")
        ),
        "slice",
    )
    slices = (
        sliced_df.where(col("slice") == slice_id).drop("slice")
        for slice_id in range(num_slices)
    )
    return (
        (
            slice_df.coalesce(num_tasks)
            if num_files == num_tasks
            else slice_df.repartition(num_tasks)
        )
        for slice_df in slices
    )


def run_inference(
    df: DataFrame, prompt: Column, model: ModelConfig, max_tokens: int
) -> DataFrame:
    """Call the model on each row's prompt and add the trimmed `answer`, or the `error` if the call failed.

    Every action on the result calls the model again, so materialize it before reusing it.
    """
    return make_inference_transform(prompt, model, max_tokens)(
        df.repartition(model.tasks(df.sparkSession))
    )


def make_inference_transform(
    prompt: Column, model: ModelConfig, max_tokens: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable `run_inference` transform for already partitioned input. The model is pickled only once."""

    def infer(prompts: pd.Series) -> pd.DataFrame:
        results = []
        for start in range(0, len(prompts), model.batch_size):
            results += _complete_batch(
                model,
                prompts.iloc[start : start + model.batch_size].tolist(),
                max_tokens,
            )
        return pd.DataFrame(results, columns=["answer", "error"])

    # Marked as nondeterministic so that the optimizer never evaluates it twice for a row.
    inference_udf = pandas_udf(
        infer, "answer string, error string"
    ).asNondeterministic()
    outcome = inference_udf("_prompt")
    answer = trimmed(col("_outcome.answer")).alias("answer")

    def apply_inference(df: DataFrame) -> DataFrame:
        result_df = df.withColumn("_prompt", prompt).withColumn("_outcome", outcome)
        return result_df.select(*df.columns, answer, "_outcome.error")

    return apply_inference


def _complete_batch(
    model: ModelConfig, prompts: list[str], max_tokens: int
) -> list[tuple[str | None, str | None]]:
    """Return (answer, error) per prompt. A failed batch is retried one prompt at a time to isolate bad prompts."""
    try:
        answers = list(model.complete(prompts, max_tokens))
        if len(answers) != len(prompts) or not all(
            isinstance(answer, str) for answer in answers
        ):
            raise ValueError("the model did not return one text per prompt")
    except Exception as exc:
        if len(prompts) == 1:
            return [(None, _strip_surrogates(f"{type(exc).__name__}: {exc}"))]
        return [
            result
            for prompt in prompts
            for result in _complete_batch(model, [prompt], max_tokens)
        ]
    return [(_strip_surrogates(answer), None) for answer in answers]


def _strip_surrogates(text: str) -> str:
    """Remove unpaired surrogates, which truncation at the token limit can leave in `text`."""
    return text.encode(errors="ignore").decode()
