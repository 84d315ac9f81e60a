"""Render the traffic comparison as text tables, narratives and a complete report section."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from daybrief.days import DayRange
from daybrief.defaults import RUN_DATE
from daybrief.functions.narration import format_comparison_tables, extract_highlights
from daybrief.functions.prompts import build_trend_prompt
from daybrief.operators.answers import AnswerCache, get_answer_cache
from daybrief.operators.comparison import nest_comparison
from daybrief.operators.models import ModelConfig
from daybrief.operators.sections import (
    with_trend_narrative,
    section_html,
    with_traffic_section,
)
from daybrief.plans.traffic.comparisons import traffic_comparison
from daybrief.sources.inputs import InputTables
from daybrief.storage.scratch import output_folder


def comparison_text(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Format each site's comparison as three text tables with headings, and build the model prompt from them."""
    tables = _site_comparisons(spark, data_dir, run_date).select(
        "site_id",
        size("comparison").cast("long").alias("n_rows"),
        format_comparison_tables(col("comparison")).alias("text"),
    )
    return tables.withColumn("prompt", build_trend_prompt(col("text")))


def trend_narrative(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a short rule-based narrative per site from the largest change among each metric's top labels."""
    narratives = with_trend_narrative(_site_comparisons(spark, data_dir, run_date))
    return narratives.select(
        "site_id",
        extract_highlights(col("comparison")).alias("highlights"),
        "narrative",
    )


def model_trend_narrative(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelConfig,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize each site's spikes, trends and drops with a language model.

    Results are cached in `trend_narratives` by model and day, so a rerun retries only failed calls.
    A failed call sets `error` instead of `narrative` and does not affect other sites.
    """
    comparisons = _site_comparisons(spark, data_dir, run_date).withColumn(
        "report_date", lit(run_date)
    )
    narratives = with_trend_narrative(
        comparisons, AnswerCache(model, output_folder(spark, out_dir), [run_date])
    )
    return narratives.select("site_id", "report_date", "narrative", "error")


def traffic_section(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    model: ModelConfig | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build each report's traffic section: tables, narrative and chart data, or a notice if there is no traffic.

    If `model` is given, it generates the narrative, which is cached in `trend_narratives`. If the
    model call fails, the section reports the failure.
    """
    inputs = InputTables(spark, data_dir)
    report_days = DayRange(run_date, run_date)
    reports = inputs.read("subscriptions").withColumn("report_date", lit(run_date))
    answer_cache = get_answer_cache(model, output_folder(spark, out_dir), report_days)
    sections = with_traffic_section(
        reports, inputs.read("web_events"), report_days, answer_cache
    )
    sections = sections.withColumn("section_html", section_html())
    return sections.select(
        "report_id", "site_id", "has_traffic", "comparison", "charts", "section_html"
    )


def _site_comparisons(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    return nest_comparison(
        traffic_comparison(spark, data_dir, run_date=run_date), ["site_id"]
    )
