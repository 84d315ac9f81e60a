"""Test that each corpus pipeline stage removes exactly the bad data injected for that stage."""

from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from daybrief.llm.documents import materialize
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = [
    (n, generate_text(n, 150, language), language)
    for n, language in enumerate(list(SYLLABLES) * 30)
]
INJECTED_DOCS = [
    (100, None),
    (101, "12345 67890 " * 20),
    (102, generate_text("short", 10)),
    (103, generate_text("junk", 90).replace(" ", "$$$ ")),
    (104, CLEAN_DOCS[0][1]),
    (105, generate_text("long", 20_000)),
    (106, generate_text("long", 20_000) + " ending"),
    (107, f"{generate_text('one', 200)}\n{PASSAGE}"),
    (108, f"{PASSAGE}\n{generate_text('two', 200)}"),
    (109, generate_text("twice", 80), None, None),
    (109, generate_text("twice", 80), None, None),
    (None, generate_text("no id", 80)),
]


def test_each_stage_removes_only_its_injected_data(spark, tmp_path: Path):
    docs = with_conflicting_columns(
        make_documents(spark, CLEAN_DOCS + INJECTED_DOCS),
        "score",
        "kept",
        "fingerprint",
        "removed",
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    input_dtypes, expected = docs.dtypes, [
        row[:2] for row in CLEAN_DOCS + INJECTED_DOCS
    ]
    for (_, stage), affected_ids in zip(
        corpus_pipeline.STAGES, ([100, 101], [102, 103], [104, 106, 109], [108])
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in affected_ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        expected += (
            [(108, f"\n{generate_text('two', 200)}")] if affected_ids == [108] else []
        )
        assert docs.dtypes == input_dtypes
        assert sorted(collect_tuples(docs, "doc_id", "text"), key=repr) == sorted(
            expected, key=repr
        )
    assert docs.filter("n_chars != length(text)").isEmpty()

    pieces = collect_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)), "*"
    )
    assert {piece[0] for piece in pieces} == {doc_id for doc_id, _ in expected}
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path)), "*") == pieces


def test_handles_empty_input(spark, tmp_path: Path):
    pq.write_table(make_documents(spark, []).toArrow(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
