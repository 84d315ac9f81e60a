"""Topic clustering of the articles that match the reports' watch lists."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lit,
    log,
    sort_array,
    split,
    struct,
)

from daybrief.functions.text import extract_letter_tokens
from daybrief.operators.search import eligible_hits
from daybrief.operators.skew import top_k
from daybrief.operators.watch import SEARCHED_FIELDS
from daybrief.plans.news.selection import build_watch_index
from daybrief.sources.inputs import InputTables
from daybrief.storage.scratch import cached, materialize

TOPIC_NAME_WORDS = 8
TRAINING_PASSES = 10


def news_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = 12,
    num_features: int = 1 << 16
) -> DataFrame:
    """Assign a `topic` and its `topic_words` label to every article that is eligible for at least one report.

    Topics are k-means clusters of TF-IDF vectors built from the full text, with binary term frequencies.
    Words are hashed into `num_features` buckets, which bounds the model size regardless of vocabulary size.
    Each topic is labelled with the words that best distinguish it from the overall corpus.
    """
    inputs = InputTables(spark, data_dir)
    articles = inputs.read("articles")
    eligible_articles = articles.join(
        eligible_hits(articles, build_watch_index(inputs))
        .select("article_id")
        .distinct(),
        "article_id",
    )
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    words = array_except(
        extract_letter_tokens(concat_ws(" ", *SEARCHED_FIELDS)), stop_words
    )
    documents = materialize(
        eligible_articles.select("article_id", words.alias("words"))
    )
    if documents.isEmpty():
        return documents.select(
            "article_id", lit(0).alias("topic"), col("words").alias("topic_words")
        )

    stages = [
        HashingTF(
            numFeatures=num_features, binary=True, inputCol="words", outputCol="present"
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    vectors = Pipeline(stages=stages).fit(documents).transform(documents)
    with cached(vectors.select("features")) as features:
        model = KMeans(
            k=n_topics, maxIter=TRAINING_PASSES, predictionCol="topic", seed=0
        ).fit(features)
    assignments = materialize(
        model.transform(vectors).select("article_id", "topic", "words")
    )
    # Safe to broadcast: the lookup has at most one row per topic.
    labelled = assignments.join(
        broadcast(_topic_names(assignments, n_topics)), "topic", "left"
    )
    return labelled.select(
        "article_id", "topic", coalesce("topic_words", array()).alias("topic_words")
    )


def _topic_names(assignments: DataFrame, n_topics: int) -> DataFrame:
    """Return each topic's top words, scored by in-topic minus overall document frequency, weighted by IDF."""
    topic_sizes = dict(assignments.groupBy("topic").count().collect())
    topic_size = lit([topic_sizes.get(topic, 0) for topic in range(n_topics)])[
        col("topic")
    ]
    overall_freq = F.sum("count").over(Window.partitionBy("word")) / sum(
        topic_sizes.values()
    )
    scored = (
        assignments.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
        .withColumn(
            "score", (overall_freq - col("count") / topic_size) * log(overall_freq)
        )
    )
    top_words = top_k(scored, ["topic"], [desc("score"), asc("word")], TOPIC_NAME_WORDS)
    ranked_words = sort_array(collect_list(struct("rank", "word")))
    return top_words.groupBy("topic").agg(ranked_words["word"].alias("topic_words"))
