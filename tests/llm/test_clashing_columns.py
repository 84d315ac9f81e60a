"""Test that extra input columns do not affect any operator, even when they collide with internal column names."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod

from daybrief import llm
from daybrief.llm import bpe
from daybrief.llm.documents import materialize
from daybrief.llm.language import filter_language, train_language_model
from daybrief.llm.minhash import MinHash
from daybrief.llm.packing import pack_documents
from daybrief.llm.prefix_bpe import Vocabulary
from daybrief.llm.quality import filter_quality
from daybrief.llm.queries import PACKING_TOKENIZER, RANK_FILE
from daybrief.llm.repeats import remove_repeats
from daybrief.llm.sentence_spans import remove_repeated_sentences
from daybrief.llm.simhash import drop_near_duplicates
from daybrief.llm.spans import only_texts
from daybrief.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import SCHEMA, make_documents, edge_case_texts, tokenizer_path
from tests.support import collect_rows


def with_toxicity(docs):
    return score_toxicity(
        docs, train_toxicity_model(docs, docs.withColumn("toxic", pmod("doc_id", 2)))
    )


def with_round_trip(docs):
    vocabulary = Vocabulary.read(tokenizer_path(RANK_FILE))
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


OPERATORS = {
    "simhash": drop_near_duplicates,
    "quality": filter_quality,
    "language": lambda docs: filter_language(docs, train_language_model(docs)),
    "toxicity": with_toxicity,
    "repeats": partial(only_texts, remove_repeats),
    "sentences": partial(only_texts, remove_repeated_sentences),
    "minhash": MinHash().with_fingerprints,
    "bpe": with_round_trip,
    "packing": lambda docs: pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)),
}


def find_internal_names():
    """Collect the quoted identifiers in the package, uppercasing every other one since Spark is case-insensitive."""
    source_code = "".join(
        path.read_text("utf-8") for path in Path(llm.__file__).parent.rglob("*.py")
    )
    names = sorted(
        {*re.findall(r'"([a-z_][a-z_0-9]*)"', source_code), "_0", "_salt", "a.b `c`"}
        - {*SCHEMA.names}
    )
    return [name.upper() if i % 2 else name for i, name in enumerate(names)]


@pytest.fixture(scope="module")
def results(spark):
    """Return futures of each operator's rows without and with extra columns. The jobs are small, so run concurrently."""

    def run_operator(operator, extra_columns):
        docs = make_documents(
            spark.newSession(),
            [row for row in edge_case_texts() if len(row[1] or "") < 10_000],
        )
        return collect_rows(
            operator(
                materialize(
                    docs.withColumns(dict.fromkeys(extra_columns, lit("extra")))
                )
            )
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: [
                pool.submit(run_operator, operator, extra_columns)
                for extra_columns in ([], find_internal_names())
            ]
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("operator", OPERATORS)
def test_extra_columns_pass_through_without_changing_results(results, operator):
    baseline_rows, wide_rows = (future.result() for future in results[operator])
    output_columns = list(baseline_rows[0])
    assert Counter(
        repr([row[name] for name in output_columns]) for row in wide_rows
    ) == Counter(repr([*row.values()]) for row in baseline_rows)
    passthrough_columns = (
        []
        if operator == "packing"
        else [
            name for name in find_internal_names() if name.lower() not in output_columns
        ]
    )
    for row in wide_rows:
        assert {
            name: value for name, value in row.items() if name not in output_columns
        } == dict.fromkeys(passthrough_columns, "extra")
