"""Tests for the ML jobs: holdout performance, temporal leakage, and recovery of synthetic topics."""

from collections import Counter
from fractions import Fraction
from itertools import product
from random import Random

import pandas as pd
import regex

from daybrief import plans
from tests.support import (
    make_article,
    assert_same_rows,
    group_rows,
    january_utc,
    single_report_tables,
    collect_rows,
    collect_tuples,
    write_inputs,
)

SCORE_COLUMNS = "report_id", "article_id", "score"


def test_classifier_holdout_auc_exceeds_threshold(spark, sample):
    scored_df = plans.relevance_classifier(spark, sample.folder)
    holdout = sample.query(
        """SELECT report_id, article_id, relevant FROM relevance_verdicts JOIN articles USING (article_id)
           WHERE replied_at >= TIMESTAMPTZ '2024-01-29 00:00:00+00'""",
        uses="relevance_verdicts",
    )
    assert_same_rows(scored_df.select(*holdout[0]), holdout)

    scored_pdf = pd.DataFrame(collect_rows(scored_df))
    assert scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    n_positive = scored_pdf.relevant.sum()
    n_negative = (~scored_pdf.relevant).sum()
    mann_whitney_u = (
        scored_pdf.score.rank()[scored_pdf.relevant].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert mann_whitney_u / (n_positive * n_negative) > 0.72


def test_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, sample, configure, tmp_path
):
    baseline_scores = collect_tuples(
        plans.relevance_classifier(spark, sample.folder), *SCORE_COLUMNS
    )
    replies = sample.rows("model_replies")
    for row in replies:
        if row["replied_at"] >= january_utc(29) and row["reply"] is not None:
            row["reply"] = "Not relevant."
    reversed_tables = {
        name: sample.rows(name)[::-1] for name in ("articles", "subscriptions")
    }
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    rescored_df = plans.relevance_classifier(
        spark, write_inputs(tmp_path, model_replies=replies, **reversed_tables)
    )
    assert collect_tuples(rescored_df, *SCORE_COLUMNS) == baseline_scores


def test_saved_model_scores_without_training_data(spark, sample, tmp_path):
    baseline_scores = set(
        collect_tuples(
            plans.relevance_classifier(spark, sample.folder, out_dir=tmp_path),
            *SCORE_COLUMNS
        )
    )
    holdout_replies = [
        row
        for row in sample.rows("model_replies")
        if row["replied_at"] >= january_utc(29)
    ]
    other_tables = {name: sample.rows(name) for name in ("articles", "subscriptions")}
    data_dir = write_inputs(
        tmp_path / "later", model_replies=holdout_replies, **other_tables
    )
    assert (
        set(
            collect_tuples(
                plans.relevance_classifier(spark, data_dir, out_dir=tmp_path),
                *SCORE_COLUMNS
            )
        )
        >= baseline_scores
    )
    assert set(
        collect_tuples(plans.relevance_classifier(spark, data_dir), "score")
    ) == {(0.5,)}


def test_classifier_handles_missing_text_and_themes(spark, awkward):
    scores = collect_tuples(plans.relevance_classifier(spark, awkward.folder), "score")
    assert scores
    assert all(0 <= score <= 1 for (score,) in scores)


def test_keyword_suggestions(spark, dataset):
    labeled_rows = dataset.query(
        "SELECT report_id, relevant, title FROM relevance_verdicts JOIN articles USING (article_id)",
        uses="relevance_verdicts",
    )
    watched_keywords = {
        (row["report_id"], row["keyword"]) for row in dataset.rows("clean_keywords")
    }
    expected = []
    for report_id, rows in group_rows(labeled_rows, "report_id").items():
        label_counts, word_counts = Counter(row["relevant"] for row in rows), {
            True: Counter(),
            False: Counter(),
        }
        for row in rows:
            word_counts[row["relevant"]].update(
                set(regex.findall(r"\pL+", (row["title"] or "").lower()))
            )
        scores = {
            word: Fraction(n + 1, label_counts[True] + 2)
            / Fraction(word_counts[False][word] + 1, label_counts[False] + 2)
            for word, n in word_counts[True].items()
            if n >= 2 and (report_id, word) not in watched_keywords
        }
        top_words = sorted(
            (-score, word) for word, score in scores.items() if score > 1
        )[:5]
        for rank, (_, word) in enumerate(top_words, 1):
            metrics = {
                "n_relevant": word_counts[True][word],
                "n_other": word_counts[False][word],
                "score": float(scores[word]),
            }
            expected.append(
                {"report_id": report_id, "rank": rank, "word": word, **metrics}
            )
    assert_same_rows(plans.keyword_suggestions(spark, dataset.folder), expected)


def test_news_topics_recovers_and_labels_synthetic_topics(spark, tmp_path):
    rng = Random(0)
    vocabularies = [
        ["boat", "tide", "sail", "anchor", "ferry"],
        ["vote", "mayor", "council", "ballot", "seat"],
    ]
    articles = [
        make_article(n, description=" ".join(rng.choices(vocabularies[n % 2], k=12)))
        for n in range(80)
    ]
    articles.append(make_article(99, title="Unwatched", description="boat tide"))
    topics = collect_rows(
        plans.news_topics(
            spark,
            write_inputs(tmp_path, articles=articles, **single_report_tables()),
            n_topics=2,
        )
    )
    assert sorted(row["article_id"] for row in topics) == list(range(80))
    assert all(
        set(row["topic_words"][:5]) == set(vocabularies[row["article_id"] % 2])
        for row in topics
    )


def test_news_topics_recovers_topic_of_low_frequency_words(spark, tmp_path):
    filler = " ".join(
        "x" + "".join(letters) for letters in product("abcdefghijklm", repeat=4)
    )
    topic_words = ["boat", "tide", "sail", "anchor", "ferry"]
    # All 28,561 filler words have a higher document frequency than the topic words, but still below 50%.
    texts = [filler] * 5 + [" ".join(topic_words)] * 3 + ["vote mayor"] * 4
    articles = [make_article(n, description=text) for n, text in enumerate(texts)]
    topics = collect_rows(
        plans.news_topics(
            spark,
            write_inputs(tmp_path, articles=articles, **single_report_tables()),
            n_topics=3,
        )
    )
    assert sorted(
        row["article_id"]
        for row in topics
        if set(row["topic_words"][:5]) == set(topic_words)
    ) == [5, 6, 7]
