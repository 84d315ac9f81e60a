"""Persistent cache of LLM answers, to avoid paying for repeated calls."""

from collections.abc import Iterable, Sequence
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, struct, xxhash64

from daybrief.operators.models import (
    FILES_PER_SLICE,
    ModelConfig,
    iter_slices,
    make_inference_transform,
)
from daybrief.storage.files import Location
from daybrief.storage.loads import DailyLoadTable
from daybrief.storage.scratch import materialize


class AnswerCache:
    """One model's cached answers for the report dates `days`, stored in `<table>/judge=<model name>` under `out`.

    Answers are cached by day, keys and prompt. A failed call is stored with its error and retried
    on the next run. `unanswered_days` collects the days that still have unanswered prompts.
    """

    def __init__(self, model: ModelConfig, out: Location, days: Iterable[date]) -> None:
        self._model = model
        self._out = out
        self._days = list(days)
        self.unanswered_days: set[date] = set()
        # Serialize model access so that its concurrency limit holds across parallel steps.
        self._turn = Lock()

    def ask(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        prompt: Column,
        max_tokens: int,
    ) -> DataFrame:
        """Add the `answer` or `error` for each row's prompt. Rows must be unique on `keys` and report_date."""
        cache_key = ["day", *keys, "prompt_hash"]
        requests = materialize(
            df.withColumns({"day": col("report_date"), "prompt_hash": xxhash64(prompt)})
        )

        def get_latest_attempts(calls: DataFrame) -> DataFrame:
            latest = calls.groupBy(*cache_key).agg(
                F.max(struct("attempt", "answer", "error")).alias("last")
            )
            return latest.select(*cache_key, "last.*")

        schema = (
            requests.select(*cache_key)
            .schema.add("attempt", "long")
            .add("answer", "string")
            .add("error", "string")
        )
        call_log = DailyLoadTable(
            self._out / table / f"judge={self._model.name}", schema, get_latest_attempts
        )
        cache_misses = requests.join(
            call_log.read(self._days).dropna(subset="answer"), cache_key, "left_anti"
        )
        # Slices run sequentially, so keep any work they share outside the loop.
        prompts = cache_misses.select(*cache_key, prompt.alias("prompt"))
        infer = make_inference_transform(col("prompt"), self._model, max_tokens)
        needs_rebalance = (
            self._model.tasks(df.sparkSession) * len(self._days) > FILES_PER_SLICE
        )
        for attempt, slice_df in enumerate(
            iter_slices(prompts, cache_key, self._model),
            call_log.next_load_id(self._days),
        ):
            calls = infer(slice_df).selectExpr("*", f"{attempt}L AS attempt")
            with self._turn:
                call_log.add(calls, attempt, fold=False, rebalance=needs_rebalance)
        call_log.fold(self._days)

        results = requests.join(call_log.read(self._days), cache_key, "left")
        self.unanswered_days.update(
            results.filter(isnull("answer")).agg(collect_set("day")).first()[0]
        )
        return results.select(*df.columns, "answer", "error")


def get_answer_cache(
    model: ModelConfig | None, out: Location, days: Iterable[date]
) -> AnswerCache | None:
    """Return the answer cache for `model`, or None without a model, as the offline rules are not cached."""
    return None if model is None else AnswerCache(model, out, days)
