"""Scheduled and backfill jobs that write reports to the outbox for a mailer to send."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, posexplode

from daybrief.days import REPORT_PERIODS, DayRange, to_utc
from daybrief.defaults import LAST_TWO_WEEKS, REPORT_HOUR, RUN_DATE, RUN_TIME
from daybrief.functions.addresses import is_deliverable
from daybrief.functions.markup import render_report
from daybrief.functions.text import comma_list
from daybrief.operators.answers import AnswerCache, get_answer_cache
from daybrief.operators.comparison import CHARTS_TYPE, COMPARISON_TYPE
from daybrief.operators.digests import build_news_digest, summarize_with_cache
from daybrief.operators.models import ModelConfig
from daybrief.operators.schedule import due_reports, report_calendar
from daybrief.operators.search import LOOKBACK
from daybrief.operators.sections import section_html, with_traffic_section
from daybrief.plans.feeds.briefs import summarize_fetched_news
from daybrief.plans.mail.cadence import apply_unread_mail
from daybrief.plans.news.selection import (
    selected_articles_with_themes,
    historical_articles_with_themes,
)
from daybrief.session import run_concurrently
from daybrief.sources.inputs import InputTables
from daybrief.sources.settings import current_settings
from daybrief.sources.shards import scan_event_range
from daybrief.storage.daily import DailyTable, overwrite_days
from daybrief.storage.files import Location
from daybrief.storage.scratch import materialize, output_folder

OUTBOX_SCHEMA = f"""
    report_id bigint, report_date date, cadence string, subject string, recipients array<string>,
    news_html string, has_traffic boolean, comparison {COMPARISON_TYPE}, charts {CHARTS_TYPE}, body string
"""

RUN_INPUT_TABLES = (
    "raw_messages",
    "processed_messages",
    "allowed_senders",
    "cadence_settings",
    "subscriptions",
    "watch_keywords",
    "watch_domains",
    "articles",
)

_REPORT_DAY_KEYS = ["report_id", "report_date"]
_DIGEST_ITEM_COLUMNS = [*_REPORT_DAY_KEYS, "position", "title", "summary", "url"]


def report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    model: ModelConfig | None = None,
    shards_dir: str | None = None,
    use_feeds: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the scheduled pipeline: apply email commands, then write the due reports to the `outbox`.

    A command takes effect in the run that reads it. Every step is idempotent, so an interrupted run
    can be resumed with the same call. Summaries and narratives come from `model` if one is given, and
    its answers are cached. Failed calls are noted in the reports and leave the day marked incomplete.

    With `shards_dir`, events are read from the week's daily shards in that directory instead of the input
    table. With `use_feeds`, each report uses its latest valid search response from the past 24 hours,
    and only reports without one fall back to searching the article index.
    """
    inputs = InputTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    run_date = to_utc(run_time).date()
    day_range = DayRange(run_date, run_date)
    inputs.check(*RUN_INPUT_TABLES, *(["feed_responses"] if use_feeds else []))
    events = _read_events(inputs, shards_dir, day_range)
    answer_cache = get_answer_cache(model, out, day_range)

    apply_unread_mail(inputs, out)
    reports = materialize(
        due_reports(
            inputs.read("subscriptions"), current_settings(inputs, out.path), run_date
        )
    )

    def summarize_from_index(target_reports: DataFrame) -> DataFrame:
        selected = selected_articles_with_themes(
            inputs, run_time, target_reports
        ).withColumn("report_date", lit(run_date))
        return summarize_with_cache(selected, answer_cache).select(
            *_DIGEST_ITEM_COLUMNS
        )

    def summarize_from_feeds(target_reports: DataFrame) -> DataFrame:
        is_fresh = col("fetched_at").between(
            to_utc(run_time) - LOOKBACK, to_utc(run_time)
        )
        feed_summaries, selected_responses = summarize_fetched_news(
            inputs,
            inputs.read("feed_responses").filter(is_fresh),
            target_reports,
            answer_cache,
            out,
        )
        return summarize_from_index(
            target_reports.join(selected_responses, "report_id", "left_anti")
        ).union(feed_summaries.select(*_DIGEST_ITEM_COLUMNS))

    assembled = assemble_reports(
        reports,
        summarize_from_feeds if use_feeds else summarize_from_index,
        events,
        day_range,
        answer_cache,
    )
    write_report_outbox(
        assembled, out, [run_date], answer_cache.unanswered_days if answer_cache else ()
    )
    return outbox_table(out).read(day_range)


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = LAST_TWO_WEEKS,
    run_hour: time = REPORT_HOUR,
    days_per_step: int = 14,
    redo: bool = False,
    model: ModelConfig | None = None,
    shards_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the `outbox` with the reports due on `days`, using the stored settings.

    Days completed by a run or an earlier backfill are skipped unless `redo` is set. The rest are built in
    batches of `days_per_step`, each from one scan of the inputs, so an interruption loses at most one batch.
    See `report_run` for `model` and `shards_dir`; its cached answers are reused.
    """
    inputs = InputTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    completed_days = set() if redo else _completed_days(out)
    pending_days = [day for day in days if day not in completed_days]
    for start in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[start : start + days_per_step]
        batch_range = DayRange(batch_days[0], batch_days[-1])
        answer_cache = get_answer_cache(model, out, batch_days)
        calendar = report_calendar(
            inputs.read("subscriptions"), current_settings(inputs, out_dir), batch_range
        )
        reports = materialize(
            calendar.filter(col("due") & col("report_date").isin(*batch_days))
        )
        get_summaries = partial(
            _historical_summaries, inputs, batch_range, run_hour, answer_cache
        )
        assembled = assemble_reports(
            reports,
            get_summaries,
            _read_events(inputs, shards_dir, batch_range),
            batch_range,
            answer_cache,
        )
        write_report_outbox(
            assembled,
            out,
            batch_days,
            answer_cache.unanswered_days if answer_cache else (),
        )
    return (
        outbox_table(out)
        .read(days)
        .select(*_REPORT_DAY_KEYS, "cadence", "news_html", "comparison")
    )


def outbox_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the daily delivery list: one row per due report and distinct recipient, flagging malformed addresses.

    Writes to `deliveries`, partitioned by report_date; a rerun overwrites only its own partition.
    """
    inputs = InputTables(spark, data_dir)
    reports = due_reports(
        inputs.read("subscriptions"), current_settings(inputs, out_dir), run_date
    )
    deliveries = (
        reports.select(
            *_REPORT_DAY_KEYS,
            "subject",
            posexplode(comma_list(col("recipients"))).alias("index", "entry"),
        )
        .groupBy(*_REPORT_DAY_KEYS, "subject", lower("entry").alias("address"))
        .agg((F.min("index") + 1).alias("position"))
        .withColumn("valid", is_deliverable(col("address")))
        .select("report_id", "address", "report_date", "position", "valid", "subject")
    )
    return overwrite_days(
        deliveries,
        output_folder(spark, out_dir) / "deliveries",
        "report_date",
        [run_date],
    )


def assemble_reports(
    reports: DataFrame,
    get_summaries: Callable[[DataFrame], DataFrame],
    events: DataFrame,
    days: DayRange,
    answers: AnswerCache | None = None,
) -> DataFrame:
    """Add the news digest, traffic section and body to the due `reports`, which must be dated within `days`.

    `get_summaries` maps the reports to their article summaries. It runs concurrently with the traffic sections.
    """
    summaries, sections = run_concurrently(
        reports.sparkSession,
        lambda: get_summaries(reports),
        lambda: with_traffic_section(reports, events, days, answers),
    )
    # With the date as the first join key, the output is already in outbox order, so no task has to sort report bodies.
    join_keys = ["report_date", "report_id"]
    digests = build_news_digest(summaries, reports.select(*join_keys)).select(
        *join_keys, col("digest").alias("news_html")
    )
    joined = (
        sections.join(digests, join_keys)
        .withColumn("section_html", section_html())
        .drop("narrative", "error")
    )
    return joined.withColumns(
        {
            "recipients": comma_list(col("recipients")),
            "body": render_report(col("news_html"), col("section_html"), col("charts")),
        }
    )


def write_report_outbox(
    reports: DataFrame,
    out: Location,
    days: Sequence[date],
    incomplete_days: Collection[date] = (),
) -> None:
    """Overwrite the outbox partitions for `days`, then write completion markers for those not in `incomplete_days`.

    A completed partition is never overwritten with incomplete results.
    """
    protected_days = _completed_days(out).intersection(incomplete_days)
    days = [day for day in days if day not in protected_days]
    reports_to_write = (
        reports.filter(~col("report_date").isin(*protected_days))
        if protected_days
        else reports
    )
    # Assembled reports are the widest rows in a run, so write without rebalancing to avoid shuffling them.
    outbox_table(out).write(reports_to_write, days, rebalance=False)
    for day in days:
        if day not in incomplete_days:
            (_completion_markers(out) / day.isoformat()).touch()


def outbox_table(out: Location) -> DailyTable:
    """Return the table of assembled reports, partitioned by report_date."""
    return DailyTable(out / "outbox", OUTBOX_SCHEMA, "report_date")


def _completion_markers(out: Location) -> Location:
    return out / "outbox" / "_finished"


def _completed_days(out: Location) -> set[date]:
    return set(map(date.fromisoformat, _completion_markers(out).names()))


def _read_events(
    inputs: InputTables, shards_dir: str | None, report_days: DayRange
) -> DataFrame:
    if shards_dir is None:
        return inputs.read("web_events")
    event_days = REPORT_PERIODS.span(report_days.first, report_days.last)
    return scan_event_range(Location(inputs.spark, shards_dir), event_days)


def _historical_summaries(
    inputs: InputTables,
    days: DayRange,
    run_hour: time,
    answers: AnswerCache | None,
    reports: DataFrame,
) -> DataFrame:
    return summarize_with_cache(
        historical_articles_with_themes(inputs, reports, days, run_hour), answers
    )
