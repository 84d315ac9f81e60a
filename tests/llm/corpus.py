"""Small test corpora and related helpers. All texts defined here are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_digest

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "the ing er and st ly wh ou ble tion".split(),
    "bb": "sch ung keit ü ver pf ä lich zu tz".split(),
    "cc": "пра во ски ны жи де ло ще ру мя".split(),
}

TextRow = tuple[int | None, str | None]


def generate_text(seed: int | str, num_words: int, language: str = "aa") -> str:
    """Generate sentences in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, each optionally followed by a language and a source."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def edge_case_texts() -> list[TextRow]:
    """Return rows with null, empty, blank, long and non-Latin texts, a duplicate row, a duplicate id and null ids."""
    return [
        (-5, generate_text("first", 60)),
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "word"),
        (904, generate_text("long", 30_000)),
        (905, "日本語の文章です。 🙂🙂 naïve café \x00 " * 9),
        (906, generate_text("twice", 50)),
        (906, generate_text("twice", 50)),
        (907, generate_text("one id", 40)),
        (907, generate_text("two texts", 40) + " " + generate_text("one id", 40)),
        (None, generate_text("first", 60)),
        (None, generate_text("no id", 45)),
        (None, None),
    ]


def sort_and_encode_texts(texts: Iterable[TextRow]) -> list[tuple[int | None, bytes]]:
    """Encode the texts as UTF-8 and sort the rows in document order: by doc_id (nulls last), then text hash."""

    def sort_key(row: tuple[int | None, bytes]) -> tuple:
        return (
            row[0] is None,
            row[0] or 0,
            int.from_bytes(xxh64_digest(row[1], 42), signed=True),
        )

    return sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in texts), key=sort_key
    )


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return docs.withColumns(
        {
            name: lit("extra")
            for name in ("doc", "version", "data", "start", "a.b c", *extra_names)
        }
    )


def sample_folder() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_sample_rows(table: str = "documents") -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(f"{sample_folder()}/{table}.parquet").to_pylist()


def read_sample_texts() -> list[TextRow]:
    """Read the sample documents as (doc_id, text) tuples."""
    return [(row["doc_id"], row["text"]) for row in read_sample_rows()]


def tokenizer_path(filename: str) -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def edge_case_strings(count: int) -> list[str]:
    """Generate short strings that exercise the special cases in a tokenizer's split pattern."""
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r\x1c\x85\xa0 　﻿''.,!aalZé日न🙂́12٣",
        "'s",
        "'ll",
        "re",
        " the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]
