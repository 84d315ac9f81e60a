"""Build the daily outbox from stored search responses and event shards."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from daybrief.days import REPORT_PERIODS, DayRange, to_utc
from daybrief.defaults import RUN_DATE
from daybrief.operators.answers import get_answer_cache
from daybrief.operators.models import ModelConfig
from daybrief.operators.schedule import due_reports
from daybrief.plans.feeds.briefs import summarize_fetched_news
from daybrief.plans.reports.outbox import (
    assemble_reports,
    outbox_table,
    write_report_outbox,
)
from daybrief.sources.feeds import read_response_files
from daybrief.sources.inputs import InputTables
from daybrief.sources.settings import current_settings
from daybrief.sources.shards import scan_event_range, write_event_shards
from daybrief.storage.daily import overwrite_days
from daybrief.storage.files import Location
from daybrief.storage.scratch import materialize, output_folder


def report_assembly(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    model: ModelConfig | None = None,
    shards_dir: str | None = None,
    json_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build due reports from the run date's search responses and the event shards, skipping those with no valid response.

    A report with a valid response is 'ready' and is written to the `outbox`. The rest are recorded in
    `report_status` as 'fetch_failed' or 'not_fetched' until a rerun finds a valid response. Mail is not processed.
    Without `shards_dir`, events are first loaded into `event_shards`. See `feed_ingest` for `json_dir`.
    """
    inputs = InputTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    day_range = DayRange(run_date, run_date)
    responses = (
        read_response_files(spark, json_dir)
        if json_dir
        else inputs.read("feed_responses")
    )
    shards = Location(spark, shards_dir) if shards_dir else out / "event_shards"
    if not shards_dir:
        write_event_shards(inputs.read("web_events"), shards)
    events = scan_event_range(shards, REPORT_PERIODS.span(run_date))
    answer_cache = get_answer_cache(model, out, day_range)

    reports = materialize(
        due_reports(
            inputs.read("subscriptions"), current_settings(inputs, out_dir), run_date
        )
    )
    fetched_on_run_date = col("fetched_at").between(
        *(to_utc(datetime.combine(run_date, bound)) for bound in (time.min, time.max))
    )
    summaries, selected_responses = summarize_fetched_news(
        inputs, responses.filter(fetched_on_run_date), reports, answer_cache, out
    )
    ready_reports = reports.join(selected_responses, "report_id", "left_semi")
    assembled = assemble_reports(
        ready_reports, lambda _: summaries, events, day_range, answer_cache
    )
    write_report_outbox(
        assembled, out, [run_date], answer_cache.unanswered_days if answer_cache else ()
    )

    fetch_attempts = (
        responses.filter(fetched_on_run_date)
        .select("report_id", lit("fetch_failed").alias("failure"))
        .distinct()
    )
    status = when(isnotnull("response_id"), "ready").otherwise(
        coalesce("failure", lit("not_fetched"))
    )
    statuses = (
        reports.join(selected_responses, ["report_id", "report_date"], "left")
        .join(fetch_attempts, "report_id", "left")
        .select("report_id", "report_date", status.alias("status"), "response_id")
    )
    written_statuses = overwrite_days(
        statuses, out / "report_status", "report_date", day_range
    )
    return written_statuses.join(
        outbox_table(out).read(day_range), "report_id", "left"
    ).select(
        "report_id",
        "status",
        "response_id",
        "subject",
        "recipients",
        "news_html",
        "comparison",
        "charts",
        "body",
    )
