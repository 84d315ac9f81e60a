"""A naive Bayes relevance classifier, trained from counts and stored as a table of weights.

The features are an article's words and the location of the report's themes in the article. Training
and scoring use joins and sums, and give the same result regardless of partitioning. An article is
tokenized once, however many reports labeled it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    signum,
    sqrt,
    when,
)

from daybrief.functions.numbers import zero_fill
from daybrief.functions.phrases import contains_any_phrase
from daybrief.functions.text import article_text, extract_letter_tokens
from daybrief.operators.skew import prepare_skew_join_lookup
from daybrief.storage.scratch import materialize

WEIGHTS_SCHEMA = "feature string, weight decimal(14,9)"

# Weights are soft-thresholded by this many standard errors, so rare or uninformative words get zero weight.
NOISE_STANDARD_ERRORS = 3
PRIOR_EXAMPLES = 2

# Bias term: every example has this feature, and its weight is the prior log odds of relevance.
_BASE_RATE_FEATURE = "#all"

# Examples with equal values in these columns have the same features.
_EXAMPLE_KEYS = ["article_id", "theme_place"]


def with_theme_place(df: DataFrame, articles: DataFrame) -> DataFrame:
    """Replace each row's themes with `theme_place`, their location in the article. Unknown articles are dropped."""
    themes = col("theme_phrases")
    theme_place = (
        when(contains_any_phrase(themes, "title", _scoring_text()), "#theme_in_text")
        .when(contains_any_phrase(themes, "content"), "#theme_in_content")
        .otherwise("#no_theme")
    )
    joined_df = df.join(articles, "article_id").select(
        *df.columns, theme_place.alias("theme_place")
    )
    return joined_df.drop("themes", "theme_phrases")


def train_relevance(examples: DataFrame, articles: DataFrame) -> DataFrame:
    """Train (feature, weight) log odds from examples with an article_id, a `theme_place` and a `relevant` label."""
    relevant = col("relevant")
    label_counts = examples.groupBy(*_EXAMPLE_KEYS).agg(
        count_if(relevant).alias("yes"), count_if(~relevant).alias("no")
    )
    feature_counts = materialize(
        _explode_features(label_counts, articles)
        .groupBy("feature")
        .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    )
    is_base_rate = col("feature") == _BASE_RATE_FEATURE
    n_positive, n_negative = feature_counts.filter(is_base_rate).select(
        "yes", "no"
    ).first() or (0, 0)
    prior = (n_positive + 1) / (n_positive + n_negative + 2)
    prior_log_odds = math.log(prior / (1 - prior))

    smoothed_pos = col("yes") + PRIOR_EXAMPLES * prior
    smoothed_neg = col("no") + PRIOR_EXAMPLES * (1 - prior)
    log_odds_ratio = log(smoothed_pos / smoothed_neg) - prior_log_odds
    shrunk_magnitude = greatest(
        F.abs(log_odds_ratio)
        - NOISE_STANDARD_ERRORS * sqrt(1 / smoothed_pos + 1 / smoothed_neg),
        lit(0),
    )
    weight = when(is_base_rate, prior_log_odds).otherwise(
        signum(log_odds_ratio) * shrunk_magnitude
    )
    return feature_counts.select(
        "feature", weight.cast("decimal(14,9)").alias("weight")
    ).filter(col("weight") != 0)


def score_relevance(
    df: DataFrame, articles: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add the probability of relevance as `score`. `df` must have article_id and `theme_place` columns."""
    scores = (
        _explode_features(df.select(*_EXAMPLE_KEYS).distinct(), articles)
        .join(weights, "feature", "left")
        .groupBy(*_EXAMPLE_KEYS)
        .agg((1 / (1 + exp(-zero_fill(F.sum("weight"))))).alias("score"))
    )
    return df.join(prepare_skew_join_lookup(scores), _EXAMPLE_KEYS)


def _explode_features(examples: DataFrame, articles: DataFrame) -> DataFrame:
    words = array_distinct(
        extract_letter_tokens(concat_ws(" ", "title", _scoring_text()))
    )
    features = concat(array(lit(_BASE_RATE_FEATURE), "theme_place"), "words")
    tokenized_df = examples.join(
        articles.select("article_id", words.alias("words")), "article_id"
    )
    return tokenized_df.select(*examples.columns, explode(features).alias("feature"))


def _scoring_text() -> Column:
    return article_text(col("description"), col("content"))
