"""Keyword and domain matching, each run against the full article index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, right

from daybrief.operators.search import keywords_per_article
from daybrief.operators.watch import (
    WatchIndex,
    join_allowed_domains,
    count_articles_per_host,
    normalize_list_entries,
)
from daybrief.sources.inputs import InputTables


def keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching keywords per keyword list and article, using case-insensitive whole-phrase matching."""
    inputs = InputTables(spark, data_dir)
    return keywords_per_article(
        WatchIndex(inputs.read("watch_keywords")).match_keywords(
            inputs.read("articles")
        )
    )


def domain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts matching each domain allowlist, with their article count and longest matching domain."""
    inputs = InputTables(spark, data_dir)
    host_counts = count_articles_per_host(inputs.read("articles"))
    allowed_hosts = join_allowed_domains(
        host_counts, normalize_list_entries(inputs.read("watch_domains"), "domain")
    )
    return allowed_hosts.groupBy("report_id", "host").agg(
        right("host", F.max(length("domain"))).alias("domain"),
        F.max("n_articles").alias("n_articles"),
    )
