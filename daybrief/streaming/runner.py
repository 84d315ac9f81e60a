"""Start checkpointed streaming queries and await their termination."""

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daybrief.storage.files import Location


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Without an `interval`, such as '5 minutes', the query processes all available files and stops;
    the next run resumes from its checkpoint. `max_files` limits the files per micro-batch.
    No query uses a watermark, so files may arrive out of order and arbitrarily late.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_streams(
    out: Location, pace: TriggerConfig, **writers: DataStreamWriter
) -> None:
    """Run the named streaming queries, each with its own checkpoint under `out`.

    With the `availableNow` trigger they run sequentially, so a query can read an earlier one's output.
    With an interval they run concurrently until one of them fails or is stopped.
    """
    trigger = (
        {"availableNow": True}
        if pace.interval is None
        else {"processingTime": pace.interval}
    )
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint = out / "checkpoints" / name
            queries.append(
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )
            if pace.interval is None:
                _await_any(queries[-1:])
        _await_any(queries)
    finally:
        for query in queries:
            query.stop()


def _await_any(queries: list[StreamingQuery]) -> None:
    """Block until any query terminates, and raise its exception if it failed."""
    while not any(query.awaitTermination(timeout=5) for query in queries):
        continue
