"""Dry runs of the two jobs that require a language model, using an offline stub and a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.operators.dry_run import DRY_RUN_MODEL
from daybrief.plans.news.briefs import model_article_summaries
from daybrief.plans.traffic.narratives import model_trend_narrative


def dry_run_article_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `model_article_summaries` with the stub model, without network calls or API costs."""
    return model_article_summaries(spark, data_dir, model=DRY_RUN_MODEL)


def dry_run_trend_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `model_trend_narrative` with the stub model, without network calls or API costs."""
    return model_trend_narrative(spark, data_dir, model=DRY_RUN_MODEL)
