"""Tests for the scheduled report run and its backfill, including reruns and crash recovery."""

import json
from collections import defaultdict
from datetime import date
from html import escape
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from daybrief import plans, streaming
from daybrief.days import DayRange
from daybrief.functions.markup import NO_NEWS_MESSAGE, NO_TRAFFIC_MESSAGE
from daybrief.sources.schemas import SchemaMismatchError
from daybrief.storage.daily import DailyTable
from tests.mailbox import read_mailbox, expected_settings
from tests.support import (
    RecordingModel,
    SimulatedCrash,
    make_article,
    assert_same_rows,
    list_data_files,
    make_event,
    group_rows,
    january_utc,
    single_report_tables,
    make_reply,
    collect_rows,
    crash_before,
    read_stored_rows,
    collect_tuples,
    write_file,
    write_inputs,
)


def test_report_run_combines_cadence_news_and_traffic(spark, dataset):
    unread = [message for message in read_mailbox(dataset) if not message.is_read]
    cadences = {
        row["report_id"]: row["cadence"].strip().upper()
        for row in expected_settings(dataset, unread)
    }
    digests = {row["report_id"]: row["digest"] for row in dataset.rows("news_brief")}
    sections = {
        row["report_id"]: row
        for row in collect_rows(plans.traffic_section(spark, dataset.folder))
    }

    expected = []
    for report_id, (report,) in group_rows(
        dataset.rows("subscriptions"), "report_id"
    ).items():
        cadence = cadences.get(report_id, "DAILY")
        if cadence in ("DAILY", "WEEKLY", "FORTNIGHTLY"):
            expected.append(
                {
                    "report_id": report_id,
                    "report_date": date(2024, 1, 29),
                    "cadence": cadence,
                    "subject": report["subject"],
                    "recipients": [
                        entry.strip()
                        for entry in (report["recipients"] or "").split(",")
                        if entry.strip()
                    ],
                    "news_html": digests[report_id],
                    **{
                        name: sections[report_id][name]
                        for name in ("has_traffic", "comparison", "charts")
                    },
                }
            )

    reports = collect_rows(plans.report_run(spark, dataset.folder))
    for report in reports:
        body = report.pop("body")
        section = sections[report["report_id"]]["section_html"]
        assert (
            body.index(report["news_html"])
            < body.index(section)
            < body.index("Daily, Weekly, Fortnightly")
        )
    assert_same_rows(reports, expected)


def test_report_is_generated_without_mailbox_settings_news_or_traffic(spark, tmp_path):
    for table, rows in {
        **single_report_tables(),
        "articles": [],
        "web_events": [],
    }.items():
        write_file(tmp_path / f"{table}.parquet", table, rows)
    (report,) = collect_rows(plans.report_run(spark, tmp_path))
    assert (report["cadence"], report["news_html"], report["charts"]) == (
        "DAILY",
        NO_NEWS_MESSAGE,
        [],
    )
    assert NO_TRAFFIC_MESSAGE in report["body"]


def test_schema_mismatch_fails_before_any_write(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        raw_messages=[make_reply(1, "weekly")],
        **single_report_tables(),
    )
    write_file(tmp_path / "in/web_events.parquet", "articles", [])
    with pytest.raises(SchemaMismatchError):
        plans.report_run(spark, data_dir, out_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_command_applies_in_same_run_and_rerun_overwrites_partition(spark, tmp_path):
    recorder = RecordingModel(tmp_path / "calls")

    def run_day(day, messages, **options):
        tables = {
            "articles": [make_article(1, published_at=january_utc(30, 7))],
            "web_events": [make_event()],
            **single_report_tables(),
        }
        data_dir = write_inputs(
            tmp_path / f"in-{day}-{len(messages)}", raw_messages=messages, **tables
        )
        return plans.report_run(
            spark, data_dir, run_time=january_utc(day, 8), out_dir=tmp_path, **options
        ).count()

    assert run_day(29, []) == run_day(30, []) == 1
    assert (
        run_day(30, [make_reply(1, "weekly")], model=recorder.model("Never asked."))
        == 0
    )
    assert len(read_stored_rows(tmp_path / "outbox")) == 1
    assert not recorder.prompts()


def test_restart_preserves_command_and_summaries(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        raw_messages=[make_reply(1, "weekly")],
        articles=[make_article(1)],
        **single_report_tables(),
    )
    recorder = RecordingModel(tmp_path / "calls")
    with crash_before(DailyTable, "write", "outbox"), pytest.raises(SimulatedCrash):
        plans.report_run(
            spark, data_dir, model=recorder.model("Asked once."), out_dir=tmp_path
        )
    for _ in range(2):
        plans.report_run(
            spark, data_dir, model=recorder.model("Asked again."), out_dir=tmp_path
        )
    (report,) = read_stored_rows(tmp_path / "outbox")
    assert report["cadence"] == "WEEKLY"
    assert "Asked once." in report["news_html"]


def test_rerun_and_redo_reuse_cached_model_responses(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        articles=[make_article(1)],
        web_events=[make_event()],
        **single_report_tables(),
    )
    recorder = RecordingModel(tmp_path / "calls")
    single_day = DayRange(date(2024, 1, 29), date(2024, 1, 29))
    plans.report_run(
        spark, data_dir, model=recorder.model("First wording."), out_dir=tmp_path
    )
    initial_rows = read_stored_rows(tmp_path / "outbox")
    assert initial_rows[0]["body"].count("First wording.") == 2
    plans.report_run(
        spark, data_dir, model=recorder.model("Other wording."), out_dir=tmp_path
    )
    assert read_stored_rows(tmp_path / "outbox") == initial_rows
    plans.report_backfill(
        spark,
        data_dir,
        days=single_day,
        redo=True,
        model=recorder.model("Third wording."),
        out_dir=tmp_path,
    )
    assert read_stored_rows(tmp_path / "outbox") == initial_rows
    assert len(recorder.prompts()) == 2


def test_model_outage_is_reported_and_leaves_partition_unfinished(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", articles=[make_article(1)], **single_report_tables()
    )
    recorder = RecordingModel(tmp_path / "calls")

    def run_report(model):
        report = plans.report_run(
            spark, data_dir, model=model, out_dir=tmp_path
        ).first()
        return report["news_html"], (tmp_path / "outbox/_finished/2024-01-29").exists()

    assert run_report(recorder.model(None)) == (
        "The news is incomplete: 1 of 1 articles could not be summarised.",
        False,
    )
    news_html, is_finished = run_report(recorder.model("Back again."))
    assert "Back again." in news_html and is_finished
    assert run_report(recorder.model(None, name="another")) == (news_html, True)


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (plans.event_shard_load, "event_shards"),
        (streaming.stream_event_shards, "landed_events"),
    ],
)
def test_report_run_prunes_partitions_outside_its_week(spark, tmp_path, load, table):
    load(
        spark,
        write_inputs(
            tmp_path / "events", web_events=[make_event(day) for day in range(20, 32)]
        ),
        out_dir=tmp_path,
    )
    for day in (20, 21, 22, 30, 31):
        (data_file,) = list_data_files(tmp_path / table / f"event_date=2024-01-{day}")
        # Deliberately corrupt the file so that any read of this partition fails.
        data_file.write_text("not Parquet")
    report_df = plans.report_run(
        spark,
        write_inputs(tmp_path / "in", **single_report_tables()),
        shards_dir=str(tmp_path / table),
    )
    assert collect_tuples(
        report_df, "comparison.value_now", "comparison.value_prev"
    ) == [([4], [4])]


def test_report_run_with_feeds_uses_latest_successful_response(spark, tmp_path):
    def make_response(response_id, report_id, hour, status="ok"):
        body = json.dumps(
            {
                "status": status,
                "articles": [{"url": f"/fetched/{response_id}", "title": "Harbour"}],
            }
        )
        return {
            "response_id": response_id,
            "report_id": report_id,
            "fetched_at": january_utc(29, hour),
            "body": body,
        }

    responses = [
        make_response(1, 1, 5),
        make_response(2, 1, 6),
        make_response(3, 1, 7, "error"),
        make_response(4, 1, 9),
    ]
    responses += [make_response(5, 2, 7, "error"), make_response(6, 2, -17)]
    two_report_tables = {
        table: [*rows, {**rows[0], "report_id": 2}]
        for table, rows in single_report_tables().items()
    }
    data_dir = write_inputs(
        tmp_path,
        feed_responses=responses,
        articles=[make_article(1)],
        **two_report_tables,
    )
    news_by_report = dict(
        collect_tuples(
            plans.report_run(spark, data_dir, use_feeds=True), "report_id", "news_html"
        )
    )
    assert (
        news_by_report[1]
        == "<b>Harbour</b><br><br><a href='/fetched/2'>/fetched/2</a><br><br>"
    )
    assert "news.example/1" in news_by_report[2] and "fetched" not in news_by_report[2]


def test_backfilled_partition_matches_scheduled_run(spark, awkward, tmp_path):
    table_names = (
        "subscriptions",
        "cadence_settings",
        "watch_keywords",
        "watch_domains",
        "articles",
        "web_events",
    )
    data_dir = write_inputs(
        tmp_path / "in", **{name: awkward.rows(name) for name in table_names}
    )
    plans.report_backfill(spark, data_dir, out_dir=tmp_path / "backfill")
    plans.report_run(
        spark, data_dir, run_time=january_utc(28, 8), out_dir=tmp_path / "run"
    )
    backfill_rows, run_rows = (
        read_stored_rows(tmp_path / job / "outbox/report_date=2024-01-28")
        for job in ("backfill", "run")
    )
    assert run_rows
    assert_same_rows(backfill_rows, run_rows)


def test_resumed_backfill_writes_only_missing_partitions(spark, awkward, tmp_path):
    out_of_range_day = DayRange(date(2024, 1, 2), date(2024, 1, 2))
    plans.report_backfill(
        spark, awkward.folder, days=out_of_range_day, out_dir=tmp_path
    )
    with crash_before(DailyTable, "write", "outbox", after_calls=1), pytest.raises(
        SimulatedCrash
    ):
        plans.report_backfill(spark, awkward.folder, days_per_step=5, out_dir=tmp_path)
    files_before_resume = list_data_files(tmp_path / "outbox")
    assert len(files_before_resume) == 6

    assert_same_rows(
        plans.report_backfill(spark, awkward.folder, out_dir=tmp_path),
        awkward.rows("report_backfill"),
    )
    assert files_before_resume < list_data_files(tmp_path / "outbox")


def test_backfill_redo_reprocesses_finished_partitions(spark, tmp_path):
    single_day = DayRange(date(2024, 1, 29), date(2024, 1, 29))
    plans.report_backfill(
        spark, write_inputs(tmp_path / "before"), days=single_day, out_dir=tmp_path
    )
    corrected_dir = write_inputs(tmp_path / "after", **single_report_tables())
    assert (
        plans.report_backfill(
            spark, corrected_dir, days=single_day, out_dir=tmp_path
        ).count()
        == 0
    )
    assert (
        plans.report_backfill(
            spark, corrected_dir, days=single_day, redo=True, out_dir=tmp_path
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "apply_mail",
    [plans.cadence_update, streaming.stream_cadence, streaming.stream_delivery_queue],
)
def test_downstream_jobs_use_updated_cadence(spark, tmp_path, apply_mail):
    data_dir = write_inputs(
        tmp_path / "in",
        raw_messages=[make_reply(1, "weekly")],
        **single_report_tables(),
    )
    apply_mail(spark, data_dir, out_dir=tmp_path)
    tuesday = date(2024, 1, 30)
    assert plans.outbox_deliveries(spark, data_dir, run_date=tuesday).count() == 1
    assert (
        plans.outbox_deliveries(
            spark, data_dir, run_date=tuesday, out_dir=tmp_path
        ).count()
        == 0
    )
    assert (
        plans.due_calendar(spark, data_dir, out_dir=tmp_path).filter("due").count() == 2
    )
    assert plans.search_requests(spark, data_dir, out_dir=tmp_path).count() == 2


def test_latest_command_wins_across_batch_and_streaming_and_new_report_keeps_setting(
    spark, tmp_path
):
    def write_command_inputs(message_id, command):
        return write_inputs(
            tmp_path / str(message_id),
            raw_messages=[make_reply(message_id, command)],
            **single_report_tables(),
        )

    for _ in range(2):
        plans.cadence_update(spark, write_command_inputs(5, "weekly"), out_dir=tmp_path)
    streaming.stream_cadence(spark, write_command_inputs(4, "daily"), out_dir=tmp_path)
    settings = [
        {"report_id": report_id, "cadence": "fortnightly"} for report_id in (1, 2)
    ]
    updated_dir = write_inputs(
        tmp_path / "later", subscriptions=settings, cadence_settings=settings
    )
    cadences_df = (
        plans.due_calendar(spark, updated_dir, out_dir=tmp_path)
        .select("report_id", "cadence")
        .distinct()
    )
    assert collect_tuples(cadences_df, "*") == [(1, "WEEKLY"), (2, "FORTNIGHTLY")]


def test_deliveries_are_written_idempotently_per_day(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **single_report_tables())
    for day in (28, 29, 29):
        plans.outbox_deliveries(
            spark, data_dir, run_date=date(2024, 1, day), out_dir=tmp_path
        )
    assert len(read_stored_rows(tmp_path / "deliveries")) == 2


def test_assembly_uses_latest_successful_response_per_report_on_run_date(
    spark, dataset
):
    digests = {
        row["response_id"]: row["digest"] for row in dataset.rows("feed_news_brief")
    }
    run_date_query = "FROM feed_responses WHERE fetched_at::DATE = '2024-01-29'"
    responses = dataset.query(f"{run_date_query} ORDER BY fetched_at, response_id")
    sections = group_rows(
        collect_rows(plans.traffic_section(spark, dataset.folder)), "report_id"
    )
    reports = collect_rows(plans.report_assembly(spark, dataset.folder))
    assert sorted(group_rows(reports, "report_id")) == sorted(
        row["report_id"] for row in dataset.rows("due_on_run_date")
    )
    for report in reports:
        fetched_ids = [
            row["response_id"]
            for row in responses
            if row["report_id"] == report["report_id"]
        ]
        if successful_ids := [
            response_id for response_id in fetched_ids if response_id in digests
        ]:
            (section,) = sections[report["report_id"]]
            assert (report["status"], report["response_id"]) == (
                "ready",
                successful_ids[-1],
            )
            assert report["news_html"] == digests[successful_ids[-1]]
            assert (report["comparison"], report["charts"]) == (
                section["comparison"],
                section["charts"],
            )
            assert (
                report["news_html"] in report["body"]
                and section["section_html"] in report["body"]
            )
        else:
            assert list(report.values())[1:] == [
                "fetch_failed" if fetched_ids else "not_fetched",
                *[None] * 7,
            ]


def test_report_reaches_outbox_only_after_successful_fetch(spark, tmp_path):
    responses = []
    for body, status, expected_outbox_count in [
        ("<html>", "fetch_failed", 0),
        ('{"status": "ok"}', "ready", 1),
    ]:
        responses.append(
            {
                "response_id": len(responses),
                "report_id": 1,
                "fetched_at": january_utc(29),
                "body": body,
            }
        )
        data_dir = write_inputs(
            tmp_path / status, feed_responses=responses, **single_report_tables()
        )
        assert collect_tuples(
            plans.report_assembly(spark, data_dir, out_dir=tmp_path), "status"
        ) == [(status,)]
        assert len(read_stored_rows(tmp_path / "outbox")) == expected_outbox_count
    assert len(read_stored_rows(tmp_path / "feed_quarantine")) == 1


def test_archive_prefers_logged_model_replies(spark, dataset):
    logged_summaries = {
        (row["report_id"], row["article_id"]): row["summary"]
        for row in dataset.rows("relevance_verdicts")
    }
    pages, expected = defaultdict(list), []
    for row in dataset.query(
        "FROM daily_summaries ORDER BY position", uses="daily_summaries"
    ):
        pages[row["report_id"], row["report_date"]].append(row)
    for report in dataset.rows("report_backfill"):
        page, items = pages[report["report_id"], report["report_date"]], []
        for row in page:
            summary = logged_summaries.get(
                (row["report_id"], row["article_id"]), row["summary"]
            )
            url = escape(row["url"])
            if summary.lower().removesuffix(".") != "not relevant":
                items.append(
                    f"<b>{escape(row['title'] or '')}</b><br>{escape(summary)}<br><a href='{url}'>{url}</a>"
                )
        n_logged = sum(
            (row["report_id"], row["article_id"]) in logged_summaries for row in page
        )
        news_html = "".join(f"{item}<br><br>" for item in items) or NO_NEWS_MESSAGE
        counts = len(page), n_logged, len(items)
        expected.append(
            (
                report["report_id"],
                report["report_date"],
                *counts,
                news_html,
                bool(report["comparison"]),
            )
        )
    archive_rows = collect_tuples(
        plans.model_report_archive(spark, dataset.folder), "*"
    )
    assert [(*row[:-1], row[-1] is not None) for row in archive_rows] == sorted(
        expected
    )


def test_archived_reports_are_complete_and_immutable(spark, tmp_path):
    # The article is published exactly at the run time, so it appears in both days' reports.
    tables = {
        "articles": [make_article(1, published_at=january_utc(28, 8))],
        "web_events": [make_event(29)],
        **single_report_tables(),
    }
    data_dir = write_inputs(tmp_path / "in", **tables)
    recorder = RecordingModel(tmp_path / "calls")

    def run_archive(model):
        days = DayRange(date(2024, 1, 28), date(2024, 1, 29))
        rows = collect_tuples(
            plans.model_report_archive(
                spark, data_dir, days=days, model=model, out_dir=tmp_path
            ),
            "*",
        )
        return [("First." in news_html, narrative) for *_, news_html, narrative in rows]

    assert len(run_archive(None)) == 2
    assert run_archive(recorder.model("First.", fail_on="spikes")) == [(True, None)]
    assert run_archive(recorder.model("Second.", name="another")) == [
        (True, None),
        (True, "Second."),
    ]
    assert run_archive(None) == [(True, None), (True, "Second.")]
    write_file(
        tmp_path / "in/web_events.parquet",
        "web_events",
        [make_event(29), make_event(27, received_at=january_utc(30))],
    )
    assert run_archive(recorder.model("After a late event.")) == [
        (True, None),
        (True, "Second."),
    ]
    assert len(recorder.prompts()) == 3


def test_archive_writes_news_once_without_intermediate_copies(spark, tmp_path):
    # The logged model reply is synthetic.
    logged_replies = [
        {
            "reply_id": 1,
            "report_id": 1,
            "article_id": 1,
            "replied_at": january_utc(29),
            "reply": "Logged.",
        }
    ]
    articles = [make_article(1, published_at=january_utc(28, 8)), make_article(2)]
    data_dir = write_inputs(
        tmp_path / "in",
        articles=articles,
        model_replies=logged_replies,
        **single_report_tables(),
    )
    days = DayRange(date(2024, 1, 28), date(2024, 1, 29))
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        archive_df = plans.model_report_archive(
            spark, data_dir, days=days, out_dir=tmp_path
        )
    assert collect_tuples(archive_df, "n_articles", "n_logged", "n_items") == [
        (1, 1, 1),
        (2, 1, 2),
    ]
    written_paths = [Path(call.args[1]) for call in parquet_spy.call_args_list]
    assert [
        path.name
        for path in written_paths
        if "Harbour news" in str(read_stored_rows(path))
    ] == ["report_archive_preview"]
