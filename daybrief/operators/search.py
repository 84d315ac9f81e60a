"""Select each report's page of search results: take the newest matching articles, then deduplicate by URL."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    collect_set,
    date_add,
    dense_rank,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
)

from daybrief.days import DayRange, to_utc
from daybrief.functions.times import next_run_date, utc_date
from daybrief.functions.urls import url_key
from daybrief.operators.skew import prefilter_by_keys, top_k
from daybrief.operators.watch import WatchIndex

# Parameters shared by every search: language, maximum article age and page size.
LANGUAGE = "en"
LOOKBACK = timedelta(hours=24)
PAGE_SIZE = 40


def filter_language(articles: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Keep the articles whose language code equals `language` exactly."""
    return articles.filter(col("language") == language)


def filter_recent(
    articles: DataFrame, run_time: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep the articles published between `run_time - lookback` and `run_time`, inclusive."""
    run_time = to_utc(run_time)
    return articles.filter(col("published_at").between(run_time - lookback, run_time))


def filter_published_on(articles: DataFrame, days: DayRange) -> DataFrame:
    """Keep the articles whose UTC publication date is in `days`."""
    start = datetime.combine(days.first, time.min)
    end = datetime.combine(days.last, time.max)
    return filter_recent(articles, end, end - start)


def filter_run_windows(
    articles: DataFrame, days: DayRange, run_hour: time
) -> DataFrame:
    """Keep the articles within the lookback window of a run at `run_hour` on any of `days`."""
    return filter_recent(
        articles,
        datetime.combine(days.last, run_hour),
        days.last - days.first + LOOKBACK,
    )


def eligible_hits(articles: DataFrame, index: WatchIndex) -> DataFrame:
    """Return `WatchIndex.hits` for the articles in the report language."""
    return index.hits(filter_language(articles))


def page_candidate_hits(
    articles: DataFrame, index: WatchIndex, n: int = PAGE_SIZE
) -> DataFrame:
    """Return the `eligible_hits` that could be among a report's newest `n` articles.

    Such an article is also among the newest `n` of each (keyword, domain) pair it matches, so all
    other articles are pruned before the join to the reports that follow that pair.
    """
    return index.hits(
        filter_language(articles),
        lambda matches: limit_newest_articles(matches, ["keyword", "domain"], n),
    )


def keywords_per_article(hits: DataFrame) -> DataFrame:
    """Return one row per report and article, with the distinct matching `keywords` in code point order."""
    return hits.groupBy("report_id", "article_id").agg(
        sort_array(collect_set("keyword")).alias("keywords")
    )


def feed_order() -> list[Column]:
    """Return the sort order of search results: newest first, null timestamps last, ties broken by lowest id."""
    return [desc_nulls_last("published_at"), asc("article_id")]


def feed_priority() -> Column:
    """Return a sort key that is greatest for the first article in `feed_order`."""
    return struct("published_at", bitwise_not("article_id").alias("id_reversed"))


def limit_newest_articles(
    hits: DataFrame, keys: Sequence[str], n: int = PAGE_SIZE
) -> DataFrame:
    """Keep the rows of each group's first `n` articles in feed order. An article may have several rows."""
    rank = dense_rank().over(Window.partitionBy(*keys).orderBy(*feed_order()))
    return hits.withColumn("_place", rank).filter(col("_place") <= n).drop("_place")


def deduplicate_by_url(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add `url_key` and keep the first row in `order` for each URL key within each group."""
    return top_k(
        df.withColumn("url_key", url_key(col("url"))), [*keys, "url_key"], order, 1
    ).drop("rank")


def select_articles(
    hits: DataFrame, keys: Sequence[str] = ("report_id",), n: int = PAGE_SIZE
) -> DataFrame:
    """Take each group's newest `n` articles, deduplicate by URL without refilling the page, and add `position`.

    All three steps share one shuffle, and each task limits every group to `n` articles before it.
    """
    page = limit_newest_articles(
        hits.select(*keys, "article_id", "url", "published_at"), keys, n
    )
    position = row_number().over(Window.partitionBy(*keys).orderBy(*feed_order()))
    return deduplicate_by_url(page, keys, feed_order()).withColumn("position", position)


def eligible_run_dates(run_hour: time) -> Column:
    """Return the run dates whose lookback covers an article: two if published exactly at `run_hour`, else one."""
    published_at = col("published_at")
    return sequence(
        next_run_date(published_at, run_hour),
        date_add(utc_date(published_at, run_hour), 1),
    )


def hits_per_run(
    articles: DataFrame,
    index: WatchIndex,
    days: DayRange,
    run_hour: time,
    due: DataFrame | None = None,
) -> DataFrame:
    """Return the `page_candidate_hits` for each `report_date` in `days`, using a single matching pass.

    If `due` is given, the hits are prefiltered on its report_id and report_date before the shuffle.
    """

    def limit_newest_per_run(matches: DataFrame) -> DataFrame:
        dated_df = matches.withColumn(
            "report_date", explode(eligible_run_dates(run_hour))
        ).filter(days.holds(col("report_date")))
        return limit_newest_articles(dated_df, ["keyword", "domain", "report_date"])

    prefilter_due = (
        None
        if due is None
        else lambda pairs: prefilter_by_keys(pairs, due, ["report_id", "report_date"])
    )
    return index.hits(
        filter_language(filter_run_windows(articles, days, run_hour)),
        limit_newest_per_run,
        sift=prefilter_due,
    )


def aggregate_latest_article(
    articles: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Group by `keys` and return the `columns` of the first article in feed order, with the sum of `n_copies`.

    Uses an aggregate rather than a window, so duplicates of a URL are combined map-side before the shuffle.
    """
    return (
        articles.groupBy(*keys)
        .agg(
            max_by(struct(*columns), feed_priority()).alias("first"),
            F.sum("n_copies").alias("n_copies"),
        )
        .select(*keys, "first.*", "n_copies")
    )


def latest_article_per_url(
    articles: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Apply `aggregate_latest_article` per `keys` and url_key. Articles with a null URL are dropped."""
    keyed_df = articles.dropna(subset="url").withColumns(
        {"url_key": url_key(col("url")), "n_copies": lit(1)}
    )
    return aggregate_latest_article(keyed_df, [*keys, "url_key"], columns)
