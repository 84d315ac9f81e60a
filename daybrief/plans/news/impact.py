"""Measure the impact of news coverage on each report's site traffic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from daybrief.days import DayRange
from daybrief.defaults import LAST_FOUR_WEEKS
from daybrief.functions.events import SESSION_START
from daybrief.functions.numbers import co_moment, to_exact_decimal, zero_fill
from daybrief.functions.times import delay_micros, to_micros, utc_date
from daybrief.functions.urls import outlet_name, url_key
from daybrief.operators.metrics import (
    daily_event_counts,
    filter_days,
    filter_event_name,
)
from daybrief.operators.search import eligible_hits, filter_published_on
from daybrief.operators.skew import (
    MergeableAggregate,
    OrderedGroups,
    prepare_skew_join_lookup,
    prefilter_by_keys,
)
from daybrief.plans.news.selection import build_watch_index
from daybrief.sources.inputs import InputTables
from daybrief.storage.scratch import materialize

ATTRIBUTION_WINDOW_HOURS = 72


def article_referrals(
    spark: SparkSession,
    data_dir: str,
    *,
    attribution_hours: int = ATTRIBUTION_WINDOW_HOURS
) -> DataFrame:
    """Attribute each session referred by a news outlet to that outlet's latest preceding eligible article.

    This is an as-of join: sessions and articles are unioned into one timeline per report and outlet, and
    the latest article is forward-filled. A session matches at most one article, which avoids join fan-out.
    """
    inputs = InputTables(spark, data_dir)
    attribution_micros = to_micros(timedelta(hours=attribution_hours))
    articles = materialize(
        eligible_hits(
            inputs.read("articles").dropna(subset="published_at"),
            build_watch_index(inputs),
        )
        .groupBy(
            "report_id",
            outlet_name(col("host")).alias("outlet"),
            col("published_at").alias("moment"),
        )
        .agg(F.min("article_id").alias("article_id"))
    )
    sessions = _referred_sessions(inputs, articles, attribution_micros)

    # On timestamp ties, the article sorts first because its `sessions` value is null.
    timeline = OrderedGroups(
        ["report_id", "outlet"], [asc("moment"), asc("sessions"), asc("user_pseudo_id")]
    )
    latest_article = MergeableAggregate(
        F.max, when(isnotnull("article_id"), struct("moment", "article_id"))
    )
    combined = timeline.slice(articles.unionByName(sessions, allowMissingColumns=True))
    is_within_window = (
        delay_micros(col("latest.moment"), col("moment")) <= attribution_micros
    )
    return (
        timeline.with_running(combined, "latest", latest_article)
        .filter(isnotnull("sessions") & is_within_window)
        .groupBy("report_id", "latest.article_id", "outlet")
        .agg(
            F.sum("sessions").alias("sessions"),
            count_distinct("user_pseudo_id").alias("users"),
        )
    )


def _referred_sessions(
    inputs: InputTables, articles: DataFrame, attribution_micros: int
) -> DataFrame:
    """Count session starts per report, outlet, timestamp and user, on days overlapping an article's attribution window."""
    join_keys = ["site_id", "outlet", "day"]
    published_at = col("moment")
    window_end = timestamp_micros(unix_micros(published_at) + attribution_micros)
    window_dates = sequence(utc_date(published_at), utc_date(window_end))
    attribution_days = materialize(
        articles.select("report_id", "outlet", explode(window_dates).alias("day"))
        .distinct()
        .join(inputs.read("subscriptions").select("report_id", "site_id"), "report_id")
    )
    session_starts = filter_event_name(
        inputs.read("web_events"), SESSION_START
    ).withColumns(
        {
            "outlet": outlet_name(col("traffic_source.source")),
            "day": utc_date(col("event_ts")),
        }
    )
    return (
        prefilter_by_keys(session_starts, attribution_days, join_keys)
        .groupBy(*join_keys, col("event_ts").alias("moment"), "user_pseudo_id")
        .agg(count("*").alias("sessions"))
        .join(attribution_days, join_keys)
        .drop("site_id", "day")
    )


def coverage_traffic_correlation(
    spark: SparkSession, data_dir: str, *, days: DayRange = LAST_FOUR_WEEKS
) -> DataFrame:
    """Compute the Pearson correlation between each report's daily news coverage and its site's daily sessions.

    Coverage is the number of distinct URL keys among eligible articles. Missing days count as 0, and
    the correlation is null if either series is constant.
    """
    inputs = InputTables(spark, data_dir)
    coverage = (
        eligible_hits(
            filter_published_on(inputs.read("articles"), days),
            build_watch_index(inputs),
        )
        .groupBy("report_id", utc_date(col("published_at")).alias("day"))
        .agg(count_distinct(url_key(col("url"))).alias("n"))
    )
    sessions = daily_event_counts(
        filter_days(inputs.read("web_events"), days), SESSION_START
    )
    paired_series = (
        inputs.read("subscriptions")
        .join(
            prepare_skew_join_lookup(
                sessions.groupBy("site_id").agg(
                    _collect_daily_counts("event_date").alias("y")
                )
            ),
            "site_id",
            "left",
        )
        .join(
            coverage.groupBy("report_id").agg(_collect_daily_counts("day").alias("x")),
            "report_id",
            "left",
        )
    )

    def series_co_moment(a: Column, b: Column) -> Column:
        products = map_values(
            map_zip_with(
                a["by_day"],
                b["by_day"],
                lambda _, m, n: zero_fill(to_exact_decimal(m) * n),
            )
        )
        sum_of_products = aggregate(
            products, to_exact_decimal(lit(0)), lambda acc, product: acc + product
        )
        return co_moment(len(days), sum_of_products, a["total"], b["total"]).cast(
            "double"
        )

    x, y = col("x"), col("y")
    return paired_series.select(
        "report_id",
        zero_fill(x["total"]).alias("total_coverage"),
        zero_fill(y["total"]).alias("total_sessions"),
        try_divide(
            series_co_moment(x, y),
            sqrt(series_co_moment(x, x) * series_co_moment(y, y)),
        ).alias("correlation"),
    )


def _collect_daily_counts(date_col: str) -> Column:
    """Aggregate the daily counts `n` into a date-keyed map and a total. The date range bounds the map's size."""
    return struct(
        map_from_entries(collect_list(struct(date_col, "n"))).alias("by_day"),
        F.sum("n").alias("total"),
    )
