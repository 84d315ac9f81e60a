"""Test helpers for building small input tables and comparing results regardless of row order."""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from daybrief.operators.models import ModelConfig
from daybrief.sources.schemas import INPUT_SCHEMAS, input_schema
from daybrief.sql import sql_steps

Rows = list[dict]


def january_utc(day: int, hour: float = 0, micros: int = 0) -> datetime:
    """Return a UTC timestamp in January 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day - 1, hours=hour, microseconds=micros
    )


def make_event(
    day: int = 28, name: str = "page_view", title: str | None = "Home", **overrides
) -> dict:
    """Build a web event at noon on a day in January, nesting `country`, `source` and `medium` in their structs."""
    return {
        "site_id": 1,
        "event_date": date(2024, 1, 1) + timedelta(days=day - 1),
        "event_ts": january_utc(day, 12),
        "received_at": january_utc(day, 12),
        "user_pseudo_id": "visitor",
        "event_name": name,
        "geo": {"country": overrides.pop("country", "Wales")},
        "traffic_source": {
            "source": overrides.pop("source", "search"),
            "medium": overrides.pop("medium", "organic"),
        },
        "event_params": [{"key": "page_title", "value": {"string_value": title}}],
        **overrides,
    }


def make_article(article_id: int, **overrides) -> dict:
    """Build an article that the report in `single_report_tables` selects in the default run."""
    return {
        "article_id": article_id,
        "url": f"https://news.example/{article_id}",
        "title": "Harbour news",
        "description": "The harbour reopens. Boats are back. More follows.",
        "language": "en",
        "published_at": january_utc(29, 7),
        "indexed_at": january_utc(29, 7),
        **overrides,
    }


def single_report_tables() -> dict[str, Rows]:
    """The set-up of report 1, which follows harbours at news.example and reports on site 1."""
    return {
        "subscriptions": [
            {
                "report_id": 1,
                "site_id": 1,
                "recipients": "a@mail.example",
                "themes": ["harbour"],
            }
        ],
        "watch_keywords": [{"report_id": 1, "keyword": "harbour"}],
        "watch_domains": [{"report_id": 1, "domain": "news.example"}],
        "allowed_senders": [{"report_id": 1, "address": "owner@mail.example"}],
    }


def make_reply(
    message_id: int,
    body: str,
    sender: str = "owner@mail.example",
    charset: str = "utf-8",
    **overrides,
) -> dict:
    """Build a plain-text email reply to report 1. The address and body are synthetic test data."""
    raw = f"From: {sender}\r\nContent-Type: text/plain; charset={charset}\r\n\r\n{body}".encode()
    return {
        "message_id": message_id,
        "report_id": 1,
        "received_at": january_utc(28),
        "raw": raw,
        **overrides,
    }


def write_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write `rows` to one Parquet file with the table's declared schema. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(input_schema(table))), path
    )


def write_inputs(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to `data_dir` and return its path. Tables that are not provided are empty."""
    for table in INPUT_SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_stored_rows(path: Path) -> Rows:
    """Read the rows of all committed Parquet files under `path` without using Spark."""
    files = [path] if path.is_file() else sorted(path.rglob("*.parquet"))
    committed_files = [
        file
        for file in files
        if not any(part[0] in "._" for part in file.relative_to(path).parts)
    ]
    return [
        row
        for file in committed_files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def list_data_files(path: Path) -> set[Path]:
    """List the Parquet files under `path`. File names change whenever the data is rewritten."""
    return set(path.rglob("*.parquet"))


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame as plain dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that both inputs contain the same rows. Row order is ignored, but column order must match."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _strict_equal(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def assert_close_estimates(actual: DataFrame, expected: Rows) -> None:
    """Assert that the rows match exactly, except for the last column, `users`, which must be within tolerance."""
    approx_rows = collect_tuples(actual, *expected[0])
    exact_rows = sorted((tuple(row.values()) for row in expected), key=_sort_key)
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    count_pairs = [
        (approx[-1], exact[-1]) for approx, exact in zip(approx_rows, exact_rows)
    ]
    assert all((approx == 0) == (exact == 0) for approx, exact in count_pairs)
    assert all(
        abs(approx - exact) <= max(1, 0.05 * exact) for approx, exact in count_pairs
    )


def group_rows(rows: Iterable[dict], key: str) -> dict[object, Rows]:
    """Group `rows` by the `key` column, preserving order. Missing keys map to an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


class Dataset:
    """A directory of input tables, queried with DuckDB to compute the reference SQL results."""

    def __init__(self, data_dir: Path | str) -> None:
        self.folder = str(data_dir)
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            self._database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)

    def query(self, sql: str, uses: str | None = None) -> Rows:
        """Run a query over the input tables, first materializing the steps of the statement named by `uses`."""
        for step, step_sql in sql_steps(uses).items() if uses else ():
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS (\n{step_sql})"
            )
        return self._database.sql(sql).to_arrow_table().to_pylist()

    def rows(self, name: str) -> Rows:
        """Return the rows of the named input table or reference SQL statement."""
        return self.query(
            f"SELECT * FROM {name}", uses=None if name in INPUT_SCHEMAS else name
        )


class RecordingModel:
    """Factory for stub models that return a fixed reply and record every prompt, across processes."""

    def __init__(self, prompt_dir: Path) -> None:
        self._folder = prompt_dir
        prompt_dir.mkdir()

    def model(
        self, reply: str | None, fail_on: str | None = None, **limits
    ) -> ModelConfig:
        """Create a stub model that returns `reply`, or raises if the prompt contains `fail_on`."""
        prompt_dir = self._folder

        def complete(prompts: list[str], _max_tokens: int) -> list[str | None]:
            (prompt,) = prompts
            (prompt_dir / uuid.uuid4().hex).write_text(prompt, encoding="utf-8")
            if fail_on and fail_on in prompt:
                raise TimeoutError("no answer")
            return [reply]

        return ModelConfig(complete, batch_size=1, **limits)

    def prompts(self) -> list[str]:
        """Return all prompts recorded so far."""
        return [file.read_text(encoding="utf-8") for file in self._folder.iterdir()]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before(
    table_class: type, method: str, table_name: str, after_calls: int = 0
) -> AbstractContextManager:
    """Patch `method` to raise `SimulatedCrash` for the table in directory `table_name` after `after_calls` calls."""
    original_method = getattr(table_class, method)
    call_counter = count()

    def patched_method(table, *args, **kwargs):
        if (
            table.location.path.endswith(f"/{table_name}")
            and next(call_counter) >= after_calls
        ):
            raise SimulatedCrash
        return original_method(table, *args, **kwargs)

    return mock.patch.object(table_class, method, patched_method)


def _strict_equal(got: object, wanted: object) -> bool:
    if isinstance(got, Mapping) and isinstance(wanted, Mapping):
        return list(got) == list(wanted) and _strict_equal(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_strict_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sort_key(value: object) -> tuple:
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (1, value)
