"""Build the traffic section of a report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, when

from daybrief.days import DayRange
from daybrief.functions.markup import NO_TRAFFIC_MESSAGE, render_traffic_section
from daybrief.functions.narration import (
    format_comparison_tables,
    build_offline_narrative,
)
from daybrief.functions.prompts import NARRATIVE_MAX_TOKENS, build_trend_prompt
from daybrief.operators.answers import AnswerCache
from daybrief.operators.comparison import (
    top_chart_bars,
    sum_by_label,
    nest_charts,
    nest_comparison,
    top_compared,
)
from daybrief.operators.metrics import SOURCE_MEDIUM_COLUMNS, rolling_period_metrics
from daybrief.operators.skew import prepare_skew_join_lookup, prefilter_by_keys
from daybrief.storage.scratch import materialize

_SITE_DAY_KEYS = ["site_id", "report_date"]


def with_trend_narrative(
    sites: DataFrame, answer_cache: AnswerCache | None = None
) -> DataFrame:
    """Add a `narrative` for each nested `comparison`, or the `error` if the model call failed.

    Without `answer_cache` the narrative is rule-based. A model is called once per site_id, report_date and comparison.
    """
    comparison = col("comparison")
    if answer_cache is None:
        return sites.withColumns(
            {
                "narrative": build_offline_narrative(comparison),
                "error": lit(None).cast("string"),
            }
        )
    prompt = build_trend_prompt(format_comparison_tables(comparison))
    result_df = answer_cache.ask(
        "trend_narratives", sites, ["site_id"], prompt, NARRATIVE_MAX_TOKENS
    )
    return result_df.withColumnRenamed("answer", "narrative")


def with_traffic_section(
    reports: DataFrame,
    events: DataFrame,
    days: DayRange,
    answer_cache: AnswerCache | None = None,
) -> DataFrame:
    """Add has_traffic, comparison, charts, narrative and error for each report's site_id and report_date.

    `days` must span the report dates. Events are scanned once and prefiltered to the sites that have
    a report. Each site is computed once per day, however many reports share it.
    """
    metrics = rolling_period_metrics(
        prefilter_by_keys(events, reports, ["site_id"]),
        days,
        keys=["site_id", *SOURCE_MEDIUM_COLUMNS],
    )
    metrics = materialize(prefilter_by_keys(metrics, reports, _SITE_DAY_KEYS))
    # Only source/medium pairs can share a label. Pages and countries are ranked without further aggregation.
    is_source = col("metric") == "sources"
    label_totals = sum_by_label(metrics.filter(is_source), _SITE_DAY_KEYS).unionByName(
        metrics.filter(~is_source).drop(*SOURCE_MEDIUM_COLUMNS)
    )
    comparisons = nest_comparison(
        top_compared(label_totals, _SITE_DAY_KEYS), _SITE_DAY_KEYS
    )
    charts = nest_charts(
        top_chart_bars(metrics.withColumnRenamed("recent", "value"), _SITE_DAY_KEYS),
        _SITE_DAY_KEYS,
    )

    # Nesting already partitioned the rows by site and day, so this exact join does not shuffle them again.
    required_comparisons = comparisons.join(reports, _SITE_DAY_KEYS, "left_semi")
    narratives = with_trend_narrative(
        required_comparisons.join(charts, _SITE_DAY_KEYS, "left"), answer_cache
    )
    sections = prepare_skew_join_lookup(
        narratives.select(*_SITE_DAY_KEYS, "comparison", "charts", "narrative", "error")
    )
    return reports.join(sections, _SITE_DAY_KEYS, "left").withColumns(
        {
            "has_traffic": isnotnull("comparison"),
            "comparison": coalesce("comparison", array()),
            "charts": coalesce("charts", array()),
        }
    )


def section_html() -> Column:
    """Render a row of `with_traffic_section` as HTML, or return a notice if it has no traffic.

    The HTML duplicates the comparison data, so add it after the last shuffle where possible.
    """
    html = render_traffic_section(
        format_comparison_tables(col("comparison")), col("narrative"), col("error")
    )
    return when(col("has_traffic"), html).otherwise(NO_TRAFFIC_MESSAGE)
