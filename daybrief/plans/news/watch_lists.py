"""Keyword and domain match statistics for tuning each report's watch lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    size,
    try_divide,
)

from daybrief.days import REPORT_PERIODS
from daybrief.defaults import RUN_DATE
from daybrief.functions.times import utc_date
from daybrief.functions.urls import enclosing_domains, is_host_name, url_key
from daybrief.operators.comparison import TOP_LABELS, with_change
from daybrief.operators.cover import greedy_set_cover
from daybrief.operators.digests import REPORT_ARTICLE_KEY, get_latest_verdicts
from daybrief.operators.search import (
    eligible_hits,
    filter_published_on,
    keywords_per_article,
)
from daybrief.operators.skew import prepare_skew_join_lookup, top_k
from daybrief.operators.watch import count_articles_per_host
from daybrief.plans.news.selection import build_watch_index
from daybrief.sources.inputs import InputTables


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eligible articles, exclusive matches and relevance verdicts per report and keyword."""
    inputs = InputTables(spark, data_dir)
    index = build_watch_index(inputs)
    keyword_matches = (
        keywords_per_article(eligible_hits(inputs.read("articles"), index))
        .join(
            get_latest_verdicts(inputs.read("model_replies")),
            REPORT_ARTICLE_KEY,
            "left",
        )
        .select(
            "report_id",
            explode("keywords").alias("keyword"),
            size("keywords").alias("finders"),
            "relevant",
        )
    )
    return (
        keyword_matches.unionByName(index.keywords, allowMissingColumns=True)
        .groupBy("report_id", "keyword")
        .agg(
            count("finders").alias("n_articles"),
            count_if(col("finders") == 1).alias("n_sole"),
            count("relevant").alias("n_judged"),
            count_if("relevant").alias("n_relevant"),
        )
        .withColumn("relevant_share", try_divide("n_relevant", "n_judged"))
    )


def domain_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching articles per report and domain, flagging entries that are malformed or covered by another."""
    inputs = InputTables(spark, data_dir)
    articles = inputs.read("articles")
    index = build_watch_index(inputs)
    entry_keys = ["report_id", "domain"]

    domain_counts = prepare_skew_join_lookup(
        count_articles_per_host(articles)
        .withColumn("domain", explode(enclosing_domains(col("host"))))
        .groupBy("domain")
        .agg(F.sum("n_articles").alias("n_articles"))
    )
    eligible_stats = (
        eligible_hits(articles, index)
        .groupBy(*entry_keys)
        .agg(
            count_distinct("article_id").alias("n_eligible"),
            F.max("published_at").alias("last_published"),
        )
    )
    # An entry's enclosing domains include the entry itself, so a second match means another entry covers it.
    entries = (
        index.domains.withColumnRenamed("domain", "host")
        .withColumn("domain", explode(enclosing_domains(col("host"))))
        .join(index.domains, entry_keys, "left_semi")
        .groupBy("report_id", col("host").alias("domain"))
        .agg((count("*") > 1).alias("redundant"))
    )
    return (
        entries.join(eligible_stats, entry_keys, "left")
        .join(domain_counts, "domain", "left")
        .fillna(0, ["n_articles", "n_eligible"])
        .withColumn("well_formed", is_host_name(col("domain")))
        .select(
            *entry_keys,
            "well_formed",
            "redundant",
            "n_articles",
            "n_eligible",
            "last_published"
        )
    )


def keyword_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    k: int = TOP_LABELS
) -> DataFrame:
    """Return each report's top `k` keywords by distinct URL count, with the period-over-period change."""
    inputs = InputTables(spark, data_dir)
    articles = filter_published_on(
        inputs.read("articles"), REPORT_PERIODS.span(run_date)
    )
    period_conditions = REPORT_PERIODS.membership(
        utc_date(col("published_at")), run_date
    )
    url_counts = (
        eligible_hits(articles, build_watch_index(inputs))
        .groupBy("report_id", "keyword", url_key(col("url")))
        .agg(
            *(
                bool_or(in_period).alias(period)
                for period, in_period in period_conditions.items()
            )
        )
        .groupBy("report_id", "keyword")
        .agg(*(count_if(period).alias(period) for period in period_conditions))
    )
    ranked = top_k(
        with_change(url_counts), ["report_id"], [desc("value_now"), asc("keyword")], k
    )
    return ranked.select(
        "report_id", "rank", "keyword", "value_now", "value_prev", "change"
    )


def keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use greedy set cover to select a small subset of each report's keywords that matches all its eligible articles."""
    inputs = InputTables(spark, data_dir)
    return greedy_set_cover(
        keywords_per_article(
            eligible_hits(inputs.read("articles"), build_watch_index(inputs))
        )
    )
