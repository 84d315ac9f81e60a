"""Test the FTRL trainer against the published update rule, and both classifiers on held-out texts."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from daybrief.llm import features
from daybrief.llm.features import WORD_SLOTS, character_counts, word_presence
from daybrief.llm.ftrl import Ftrl, Task, draw_stratified_sample, fit
from daybrief.llm.language import (
    filter_language,
    identify_language,
    train_language_model,
)
from daybrief.llm.model_files import load_model, save_model
from daybrief.llm.queries import language_predictions, toxicity_scores
from daybrief.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    edge_case_texts,
    generate_text,
    sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_tuples

# Nonsense words used as placeholders for real insults.
INSULTS = ["blorg", "snarf", "quux", "zonk"]


def to_binary_array(*texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def in_fold(doc_id, num_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def make_toxic_text(seed, num_words=40):
    return f"{generate_text(seed, num_words)} {' and '.join(random.Random(seed).sample(INSULTS, 2))}! {generate_text(-seed, 5)}"


def make_labelled_documents(spark, rows):
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, toxic int"
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, generate_text(n, 5 + n % 60, language), language)
        for n in range(120)
        for language in SYLLABLES
    ]
    return train_language_model(
        make_documents(spark, [*rows, (1, None, "aa"), (2, generate_text(2, 9), None)])
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (make_toxic_text(n), 1) if n % 6 == 0 else (generate_text(n, 48), 0)
        for n in range(6000)
    ] + [(None, 0), ("blorg", None)]
    labelled_df = make_labelled_documents(spark, rows)
    return train_toxicity_model(labelled_df, labelled_df)


def test_character_counts_match_ngrams_of_normalized_text():
    texts = ["Aa, aa-7 ÉÉ", "", "12 ́", "नमस्ते"]
    counts = character_counts(to_binary_array(*texts))
    for row, normalized in enumerate([" aa aa éé ", "", "", " नमस्ते "]):
        ngrams = Counter(
            normalized[pos : pos + size]
            for size in (1, 2, 3, 4)
            for pos in range(len(normalized) - size + 1)
        )
        assert sorted(
            counts.values[counts.bounds[row] : counts.bounds[row + 1]]
        ) == sorted(ngrams.values())


def test_word_features_are_unigrams_and_skip_bigrams_independent_of_batch():
    texts = ["One two, ONE two 3", "", "?!", "two", generate_text(1, 30)]
    batch_vectors = word_presence(to_binary_array(*texts))
    for row, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        pairs = {(a, b, gap) for gap in (1, 2, 3) for a, b in zip(words, words[gap:])}
        slots = batch_vectors.slots[
            batch_vectors.bounds[row] : batch_vectors.bounds[row + 1]
        ]
        assert (
            len(slots) == len({*words, *pairs})
            and slots.tolist() == word_presence(to_binary_array(text)).slots.tolist()
        )


@pytest.mark.parametrize("vectorize", [character_counts, word_presence])
@pytest.mark.parametrize("piece_bytes", [1, 5, 64])
def test_chunk_size_does_not_change_vectors(monkeypatch, vectorize, piece_bytes):
    texts = to_binary_array(
        generate_text(1, 80),
        "",
        " ? ! . " * 9,
        "a b c d e",
        "1 2 3 4 x",
        "ΟΔΟΣ Σ İ \n 日本語 ",
        generate_text(2, 60, "cc"),
    )
    expected = vectorize(texts)
    monkeypatch.setattr(features, "PIECE_BYTES", piece_bytes)
    assert [array.tolist() for array in vectorize(texts)] == [
        array.tolist() for array in expected
    ]


@pytest.mark.parametrize("vectorize", [character_counts, word_presence])
def test_peak_memory_is_bounded_for_long_text(vectorize):
    text = to_binary_array(f"{generate_text(1, 2000)}\n" * 1000)
    tracemalloc.start()
    try:
        vectorize(text)
        assert tracemalloc.get_traced_memory()[1] < 3 * text.nbytes
    finally:
        tracemalloc.stop()


def test_single_shard_matches_published_ftrl_update(spark):
    rows = [
        (n % 2, (make_toxic_text(n, 3) if n % 2 else generate_text(n, 8)).encode())
        for n in range(60)
    ]
    sample = draw_stratified_sample(
        spark.createDataFrame(rows, "label int, data binary"), [30, 30], 100
    )
    alpha, beta, l1, l2 = 0.5, 1.0, 0.6, 0.1
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= l1
            else (math.copysign(l1, z[i]) - z[i])
            / ((beta + math.sqrt(n[i])) / alpha + l2)
        )

    for row in sample.rows.collect():
        vector = word_presence(pa.array([row["data"]]))
        feature_values = dict(zip(vector.slots.tolist(), vector.values.tolist())) | {
            WORD_SLOTS: 1
        }
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * x for i, x in feature_values.items())
                )
            )
            - row["label"]
        )
        for i, x in feature_values.items():
            gradient = error * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / alpha * compute_weight(i)
            n[i] += gradient**2

    model = fit(
        sample,
        Task(word_presence, WORD_SLOTS, has_baseline=True),
        Ftrl(alpha, beta, l1, l2, epochs=1),
    )
    expected = {
        i: compute_weight(i) for i in list(z) if compute_weight(i) and i != WORD_SLOTS
    }
    assert dict(zip(model.slots, model.values[:, 0])) == pytest.approx(
        expected, abs=1e-4
    )
    assert model.intercepts[0] == pytest.approx(compute_weight(WORD_SLOTS), abs=1e-4)


def test_stratified_sample_is_capped_per_label_and_deduplicated(spark):
    rows = (
        [(0, generate_text(n, 6).encode()) for n in range(900)]
        + [(1, b"copy")] * 20
        + [(1, b"other")]
    )
    sample = draw_stratified_sample(
        spark.createDataFrame(rows, "label int, data binary"), [900, 21], 100
    )
    label_counts = Counter(label for (label,) in collect_tuples(sample.rows, "label"))
    assert 70 <= label_counts[0] <= 100 and label_counts[1] == 2


def test_language_predictions_on_sample_corpus(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows()}
    rows = collect_rows(language_predictions(spark, sample_folder()))
    assert len(rows) == len(true_labels) and all(
        row["held_out"] == in_fold(row["doc_id"], 3, 1) for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out]
    )
    assert (
        accuracy >= 0.98
        and abs(np.mean([row["score"] for row in held_out]) - accuracy) < 0.05
    )


def test_temperature_scaling_calibrates_scores_with_noisy_labels(spark):
    rng, languages = random.Random(0), list(SYLLABLES)
    rows = [
        (
            n,
            generate_text(n, 30, languages[n % 3]),
            rng.choice(languages) if n % 10 < 3 else languages[n % 3],
        )
        for n in range(4000)
    ]
    model = train_language_model(make_documents(spark, rows[:3000]))
    predictions = collect_tuples(
        identify_language(make_documents(spark, rows[3000:]), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert (
        abs(
            np.mean(
                [
                    score - (label == predicted)
                    for label, predicted, score in predictions
                ]
            )
        )
        < 0.05
    )


def test_language_identification_handles_edge_cases(spark, language_model):
    mixed_language_text = (
        generate_text(1, 300, "aa") + " " + generate_text(2, 3000, "bb")
    )
    docs = with_conflicting_columns(
        make_documents(
            spark, [*edge_case_texts(), (1, "12 + 34 🙂"), (2, mixed_language_text)]
        ),
        "score",
        "lang_pred",
    )
    predictions = collect_tuples(
        identify_language(docs, language_model), "doc_id", "lang_pred", "score"
    )
    assert len(predictions) == docs.count() and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert [doc_id for doc_id, language, _ in predictions if language == "und"] == [
        None,
        1,
        900,
        901,
        902,
    ]
    assert {(2, "bb"), (904, "aa"), (906, "aa")} <= {row[:2] for row in predictions}
    assert (
        0
        < len(language_model.weights.slots)
        < np.count_nonzero(language_model.idf < language_model.idf.max())
    )

    filtered_df = filter_language(
        docs.filter("doc_id not in (903, 905)"), language_model
    )
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (-5, 2, 904, 906, 906, 907, 907)
    ]


def test_training_on_single_language_or_empty_input(spark):
    docs = make_documents(spark, [(1, "some text"), (2, "")])
    single_language_model = train_language_model(docs)
    assert collect_tuples(
        identify_language(docs, single_language_model), "lang_pred", "score"
    ) == [("aa", 1), ("und", 0)]
    empty_model = train_language_model(docs.limit(0))
    assert (
        collect_tuples(identify_language(docs, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_tuples(filter_language(docs, empty_model), "doc_id") == [(1,)]
    assert filter_language(docs.limit(0), single_language_model).isEmpty()


@pytest.mark.parametrize("size", [6, 15, 60])
def test_model_trained_on_few_examples_keeps_clean_texts(spark, size):
    rows = [
        (n, generate_text(n, 40, language), language)
        for n, language in enumerate(list(SYLLABLES) * 30)
    ]
    assert (
        filter_language(
            make_documents(spark, rows),
            train_language_model(make_documents(spark, rows[:size])),
        ).count()
        == 90
    )


def test_toxicity_scores_on_sample_corpus(spark):
    true_labels = {row["doc_id"]: row["toxic"] for row in read_sample_rows("labels")}
    rows = collect_rows(toxicity_scores(spark, sample_folder()))
    assert len(rows) == len(read_sample_rows())
    assert all(row["held_out"] == in_fold(row["doc_id"], 4, 2) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    held_out = [
        (true_labels.get(row["doc_id"]), row["score"])
        for row in rows
        if row["held_out"]
    ]
    toxic_scores, clean_scores = (
        [score for label, score in held_out if label == target] for target in (1, 0)
    )
    assert (
        np.mean([toxic > clean for toxic in toxic_scores for clean in clean_scores])
        >= 0.75
    )


def test_multi_shard_model_is_sparse_and_classifies_unseen_texts(spark, toxicity_model):
    rows = [
        (n, make_toxic_text(n) if n % 2 else generate_text(n, 48))
        for n in range(10_000, 10_200)
    ]
    predictions = collect_tuples(
        score_toxicity(make_documents(spark, rows), toxicity_model),
        "doc_id",
        "predicted",
    )
    assert predictions == [(n, n % 2) for n, _ in rows]
    assert len(toxicity_model.slots) < 500


def test_scores_are_corrected_for_per_label_sampling_rates(spark):
    labelled_df = make_labelled_documents(
        spark, [(f"plain text {n}", int(n % 10 == 0)) for n in range(5000)]
    )
    model = train_toxicity_model(labelled_df, labelled_df, examples_per_label=500)
    assert score_toxicity(make_documents(spark, [(1, "plain text")]), model).first()[
        "score"
    ] == pytest.approx(0.1, abs=0.04)


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    docs = with_conflicting_columns(
        make_documents(
            spark, [*edge_case_texts(), (1, "plain " * 50_000 + make_toxic_text(1))]
        ),
        "score",
        "predicted",
    )
    predictions = collect_tuples(
        score_toxicity(docs, toxicity_model), "doc_id", "score", "predicted"
    )
    assert len(predictions) == docs.count() and all(
        0 <= score <= 1 for _, score, _ in predictions
    )
    assert [doc_id for doc_id, _, predicted in predictions if predicted] == [1]
    empty_model = train_toxicity_model(docs, docs.withColumn("toxic", lit(1)).limit(0))
    assert set(collect_tuples(score_toxicity(docs, empty_model), "score")) == {(0.5,)}
    assert score_toxicity(docs.limit(0), empty_model).isEmpty()


def test_save_load_round_trip_preserves_predictions(
    spark, language_model, toxicity_model, tmp_path
):
    docs = make_documents(
        spark, [(1, make_toxic_text(1)), (2, generate_text(2, 3, "bb")), (3, None)]
    )
    for model, predict in (
        (language_model, identify_language),
        (toxicity_model, score_toxicity),
    ):
        path = str(tmp_path / predict.__name__)
        save_model(spark, model, path)
        assert collect_tuples(
            predict(docs, load_model(spark, path)), "*"
        ) == collect_tuples(predict(docs, model), "*")


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    results = []
    for name, corrupt_labels in (("true", False), ("spoiled", True)):
        languages = list(SYLLABLES)
        language_labels = [
            "zz" if corrupt_labels and in_fold(n, 3, 1) else languages[n % 3]
            for n in range(90)
        ]
        rows = [
            (n, generate_text(n, 20, languages[n % 3]), language)
            for n, language in enumerate(language_labels)
        ]
        toxicity_labels = [
            {
                "doc_id": n,
                "toxic": int(n % 3 == 0) ^ (corrupt_labels and in_fold(n, 4, 2)),
            }
            for n in range(90)
        ]
        (folder := tmp_path / name).mkdir()
        pq.write_table(
            make_documents(spark, rows).toArrow(), folder / "documents.parquet"
        )
        pq.write_table(pa.Table.from_pylist(toxicity_labels), folder / "labels.parquet")
        results.append(
            [
                collect_tuples(job(spark, str(folder)), "*")
                for job in (language_predictions, toxicity_scores)
            ]
        )
    assert results[0] == results[1]
