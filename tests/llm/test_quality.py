"""Test quality counts against reference SQL, sketches against exact quantiles, and filtering on known low-quality text."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from daybrief.llm import quantiles
from daybrief.llm.quality import (
    compute_adaptive_thresholds,
    filter_quality,
    evaluate_quality,
    build_signal_sketches,
)
from daybrief.llm.queries import quality_verdicts
from tests.llm.corpus import (
    make_documents,
    edge_case_texts,
    generate_text,
    sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import Dataset, assert_same_rows, collect_tuples


def test_quality_verdicts_on_sample_corpus(spark, sample):
    verdicts = quality_verdicts(spark, sample_folder())
    assert_same_rows(
        verdicts.drop("kept", "outliers"), sample.rows("base_quality_counts")
    )
    kept_by_doc_id = dict(
        collect_tuples(verdicts.filter("not base_failed"), "doc_id", "kept")
    )
    for label, min_keep_rate, max_keep_rate in ((1, 0.99, 1), (0, 0, 0.1)):
        labelled_ids = {
            row["doc_id"]
            for row in read_sample_rows("labels")
            if row["quality"] == label
        }
        outcomes = [
            is_kept
            for doc_id, is_kept in kept_by_doc_id.items()
            if doc_id in labelled_ids
        ]
        assert min_keep_rate <= sum(outcomes) / len(outcomes) <= max_keep_rate


def test_counts_on_edge_cases_and_threshold_boundaries(spark, tmp_path: Path):
    def make_distinct_words(start, stop):
        return " ".join(f"w{n}" for n in range(start, stop))

    boundary_cases = [
        (1, make_distinct_words(0, 19)),
        (2, make_distinct_words(0, 20)),
        (3, f"{make_distinct_words(0, 51)} {make_distinct_words(0, 9)}"),
        (4, f"{make_distinct_words(0, 50)} {make_distinct_words(0, 9)}"),
        (5, "a " * 9 + "b " * 8),
        (6, "x #*$\n\n \n \nx #*$\nx #*$\r\n%&|<>"),
    ]
    docs = make_documents(spark, edge_case_texts() + boundary_cases)
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    verdicts = quality_verdicts(spark, str(tmp_path))
    assert_same_rows(
        verdicts.drop("kept", "outliers"), Dataset(tmp_path).rows("base_quality_counts")
    )
    boundary_verdicts = verdicts.filter("doc_id between 1 and 6")
    assert collect_tuples(
        boundary_verdicts, "doc_id", "n_repeat_words", "n_dup_lines", "base_failed"
    ) == [
        (1, 0, 0, True),
        (2, 0, 0, False),
        (3, 18, 0, False),
        (4, 18, 0, True),
        (5, 9, 0, True),
        (6, 0, 1, True),
    ]
    assert verdicts.filter("base_failed and kept or kept is null").isEmpty()


def test_outlier_thresholds_adapt_to_each_source(spark, at_scale):
    def make_code_text(seed):
        return generate_text(seed, 80).replace(" ", " && ")

    baseline_rows = [(n, generate_text(n, 80), "aa", None) for n in range(300)] + [
        (n, make_code_text(n), "aa", "code") for n in range(300, 360)
    ]
    groups = [("aa", "code"), ("aa", None), ("aa", "tiny"), (None, None)]
    probe_rows = [
        (doc_id, make_code_text(0), *group) for doc_id, group in enumerate(groups, 1001)
    ]
    low_quality_rows = [
        (1005, generate_text(1, 80).upper(), "aa", None),
        (1006, " ".join(generate_text(2, 80)), "aa", None),
    ]
    verdicts = evaluate_quality(
        make_documents(spark, baseline_rows + probe_rows + low_quality_rows)
    )
    rejected = dict(collect_tuples(verdicts.filter("not kept"), "doc_id", "outliers"))
    assert sorted(rejected) == [1002, 1003, 1004, 1005, 1006]
    assert (
        rejected[1002] == ["symbols"]
        and rejected[1005] == ["capitals"]
        and "word_length" in rejected[1006]
    )

    # Merging sketches built separately on each half of the data gives the same verdicts.
    partial_sketches = [
        build_signal_sketches(verdicts.filter(col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    thresholds = compute_adaptive_thresholds(
        partial_sketches[0].union(partial_sketches[1])
    )
    assert collect_tuples(
        filter_quality(make_documents(spark, probe_rows), thresholds), "doc_id"
    ) == [(1001,)]


def test_quantile_estimates_are_within_relative_error(spark):
    rng = random.Random(0)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)])
    rows = [("all", n % 5, value) for n, value in enumerate([*values, None])]
    df = spark.createDataFrame(rows, "k string, part int, v double")
    probabilities = {f"q{n}": n / 10 for n in range(1, 11)}
    estimates = quantiles.estimate_quantiles(
        quantiles.build_sketches(df, ["k", "part"], col("v")), ["k"], probabilities
    ).first()
    assert estimates["count"] == len(values)
    for name, probability in probabilities.items():
        exact = values[math.ceil(probability * len(values)) - 1]
        assert abs(estimates[name] - exact) <= quantiles.RELATIVE_ERROR * exact


def test_filter_preserves_passing_rows_and_input_columns(spark):
    rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (1, "short"),
        (None, generate_text(2, 50), None, None),
        (None, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "kept", "n_words", "fences"
    )
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert filter_quality(docs.limit(0)).isEmpty()
