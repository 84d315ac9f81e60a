"""Duplicate detection in the article index: by URL, and across retitled updates and reprints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, substring, unhex

from daybrief.functions.text import normalize_text, null_if_empty
from daybrief.functions.urls import url_key
from daybrief.operators.graphs import connected_components
from daybrief.operators.search import feed_priority, latest_article_per_url
from daybrief.operators.skew import MergeableAggregate, with_group_aggregates
from daybrief.sources.inputs import InputTables
from daybrief.storage.scratch import materialize


def dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest article per URL, ignoring query strings, with its number of copies."""
    return latest_article_per_url(
        InputTables(spark, data_dir).read("articles"),
        ["article_id", "url", "title", "published_at"],
    )


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into stories: the connected components formed by matching URLs or titles.

    A story's ID is its minimum article_id, and its lead is its latest article. To avoid a self-join on
    articles, URLs and titles are the vertices, and each article is an edge between its URL and its title.
    """
    url_vertex = _vertex_id("address", null_if_empty(url_key(col("url"))))
    title_vertex = _vertex_id("title", null_if_empty(normalize_text(col("title"))))
    fallback_vertex = _vertex_id("article", col("article_id").cast("string"))
    articles = materialize(
        InputTables(spark, data_dir)
        .read("articles")
        .select(
            "article_id",
            "published_at",
            coalesce(url_vertex, fallback_vertex).alias("vertex"),
            title_vertex.alias("title"),
        )
    )
    components = connected_components(
        articles.select("vertex", "title").dropna().distinct().toDF("a", "b")
    )
    labelled = articles.join(components, "vertex", "left").withColumn(
        "story", coalesce("component", "vertex")
    )
    stories = with_group_aggregates(
        labelled,
        ["story"],
        ["article_id"],
        story_id=MergeableAggregate(F.min, col("article_id")),
        story_size=MergeableAggregate(F.sum, lit(1)),
        lead=MergeableAggregate(F.max, feed_priority()),
    )
    return stories.select(
        "article_id",
        "story_id",
        "story_size",
        (col("lead") == feed_priority()).alias("is_lead"),
    )


def _vertex_id(kind: str, text: Column) -> Column:
    """Return a compact, collision-resistant vertex ID: the SHA-256 of `kind` and `text`, truncated to 128 bits."""
    return substring(unhex(sha2(concat(lit(f"{kind}:"), text), 256)), 1, 16)
