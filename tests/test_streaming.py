"""Tests that streaming jobs match their batch results regardless of file order and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from random import Random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from daybrief import plans, streaming
from daybrief.sources.schemas import INPUT_SCHEMAS
from daybrief.storage.loads import DailyLoadTable
from daybrief.streaming import runner
from daybrief.streaming.runner import TriggerConfig
from tests.mailbox import read_mailbox, expected_settings
from tests.support import (
    make_article,
    assert_close_estimates,
    assert_same_rows,
    list_data_files,
    make_event,
    january_utc,
    single_report_tables,
    make_reply,
    collect_rows,
    crash_before,
    read_stored_rows,
    collect_tuples,
    write_file,
)

STREAMED_TABLES = (
    "web_events",
    "articles",
    "model_replies",
    "feed_responses",
    "raw_messages",
)
ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


def make_model_reply(article_id, replied_at):
    return {
        "reply_id": article_id,
        "report_id": 1,
        "article_id": article_id,
        "replied_at": replied_at,
        "reply": "Yes.",
    }


@pytest.fixture
def feed(tmp_path):
    """Return a function that appends one file to each given table and returns the input directory."""

    def append_files(**tables):
        for table, rows in tables.items():
            table_dir = tmp_path / "in" / f"{table}.parquet"
            write_file(
                table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet",
                table,
                rows,
            )
        return tmp_path / "in"

    return append_files


@pytest.fixture
def replay(spark, awkward, feed, tmp_path):
    """Run a job over shuffled rows split into three files, with a restart that replays a micro-batch."""

    def run(job):
        tables = {table: awkward.rows(table) for table in INPUT_SCHEMAS}
        for rows in tables.values():
            Random(0).shuffle(rows)
        data_dir = feed(
            **{
                table: rows
                for table, rows in tables.items()
                if table not in STREAMED_TABLES
            }
        )
        for part in (0, 1):
            feed(**{table: tables[table][part::3] for table in STREAMED_TABLES})
        job(spark, data_dir, pace=ONE_FILE_PER_TRIGGER, out_dir=tmp_path)

        # Delete the last commit so its micro-batch is replayed, simulating a crash between write and commit.
        for commits_dir in tmp_path.glob("checkpoints/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()
        feed(**{table: tables[table][2::3] for table in STREAMED_TABLES})
        return job(spark, data_dir, pace=ONE_FILE_PER_TRIGGER, out_dir=tmp_path)

    return run


@pytest.mark.parametrize(
    "name", ["stream_event_shards", "stream_traffic_comparison", "stream_digest_items"]
)
def test_stream_matches_reference_sql(awkward, replay, name):
    assert_same_rows(replay(getattr(streaming, name)), awkward.rows(name))


def test_window_metrics_and_late_events(awkward, replay, tmp_path):
    assert_same_rows(replay(streaming.stream_metrics), awkward.rows("stream_metrics"))
    late_events = awkward.query(
        "SELECT * FROM web_events WHERE received_at > event_ts + INTERVAL 24 HOURS"
    )
    assert_same_rows(read_stored_rows(tmp_path / "late_events"), late_events)


def test_every_article_is_counted_or_quarantined(awkward, replay, tmp_path):
    expected = awkward.rows("stream_article_dedup")
    assert_same_rows(replay(streaming.stream_article_dedup), expected)
    quarantined = read_stored_rows(tmp_path / "set_aside_articles")
    assert {row["reason"] for row in quarantined} == {
        "no_url",
        "no_publish_time",
        "late",
    }
    assert len(quarantined) + sum(row["n_copies"] for row in expected) == len(
        awkward.rows("articles")
    )


def test_feed_ingest_extracts_urls_and_quarantines_invalid_responses(
    awkward, replay, tmp_path
):
    assert_same_rows(
        replay(streaming.stream_feed_ingest), awkward.rows("stream_feed_ingest")
    )
    quarantined_ids = [
        row["response_id"]
        for row in read_stored_rows(tmp_path / "streamed_feed_quarantine")
        if row["position"] == 0
    ]
    assert sorted(quarantined_ids) == sorted(
        row["response_id"]
        for row in awkward.rows("parsed_responses")
        if not row["is_good"]
    )


def test_cadence_stream_updates_settings_and_quarantines_unparseable_messages(
    awkward, replay, tmp_path
):
    mailbox = read_mailbox(awkward)
    assert_same_rows(
        replay(streaming.stream_cadence), expected_settings(awkward, mailbox)
    )
    quarantined_ids = {
        row["message_id"]
        for row in read_stored_rows(tmp_path / "streamed_mail_quarantine")
    }
    assert quarantined_ids == {
        mail.message_id for mail in mailbox if mail.is_allowed and mail.body is None
    }


def test_delivery_queue_reflects_latest_settings(awkward, replay, tmp_path):
    unread = [mail for mail in read_mailbox(awkward) if not mail.is_read]
    settings = {row["report_id"]: row for row in expected_settings(awkward, unread)}
    due_days = {"DAILY": range(29, 43), "WEEKLY": [29, 36], "FORTNIGHTLY": [29]}
    expected = set()
    for report in awkward.rows("subscriptions"):
        setting = settings.get(
            report["report_id"], {"cadence": "DAILY", "message_id": None}
        )
        cadence = setting["cadence"].strip().upper()
        for address in filter(
            None, map(str.strip, (report["recipients"] or "").lower().split(","))
        ):
            delivery = (
                address,
                bool(re.fullmatch(r"[^@\s]+@[^@\s]+", address)),
                cadence,
                setting["message_id"],
            )
            expected |= {
                (report["report_id"], january_utc(day).date(), *delivery)
                for day in due_days.get(cadence, [])
            }
    assert collect_tuples(replay(streaming.stream_delivery_queue), "*") == sorted(
        expected
    )
    assert_same_rows(
        read_stored_rows(tmp_path / "processed_messages"),
        [mail.fields("message_id") for mail in unread],
    )


def test_queue_restart_reloads_subscriptions_and_preserves_commands(
    spark, feed, tmp_path
):
    def run_and_count_deliveries(*report_ids):
        reports = [
            {"report_id": report_id, "recipients": "a@mail.example"}
            for report_id in report_ids
        ]
        write_file(data_dir / "subscriptions.parquet", "subscriptions", reports)
        queue = streaming.stream_delivery_queue(spark, data_dir, out_dir=tmp_path)
        return collect_tuples(queue.groupBy("report_id").count(), "*")

    data_dir = feed(
        allowed_senders=single_report_tables()["allowed_senders"],
        raw_messages=[make_reply(1, "weekly")],
    )
    assert run_and_count_deliveries(1, 2) == [(1, 2), (2, 14)]
    feed(
        cadence_settings=[
            {"report_id": report_id, "cadence": "fortnightly"} for report_id in (1, 3)
        ]
    )
    assert run_and_count_deliveries(1, 3) == [(1, 2), (3, 1)]
    shared_settings = streaming.stream_cadence(spark, data_dir, out_dir=tmp_path)
    assert collect_tuples(shared_settings, "*") == [
        (1, "WEEKLY", 1),
        (3, "fortnightly", None),
    ]


def test_approx_visitors_are_within_tolerance(awkward, replay):
    exact = awkward.query(
        "SELECT site_id, window_start, label AS country, value AS users FROM stream_metrics WHERE metric = 'countries'",
        uses="stream_metrics",
    )
    assert_close_estimates(replay(streaming.stream_approx_visitors), exact)


def test_alerts_are_deduplicated_by_report_and_url(awkward, replay):
    columns = "report_id", "url_key", "article_id", "url"
    eligible = {
        tuple(row[name] for name in columns)
        for row in awkward.rows("eligible_articles")
    }
    alerts = collect_tuples(replay(streaming.stream_news_alerts), *columns)
    assert set(alerts) <= eligible
    assert [alert[:2] for alert in alerts] == sorted({row[:2] for row in eligible})


def test_alert_keeps_first_eligible_duplicate(spark, feed, tmp_path):
    feed(**single_report_tables())
    for article_id, language, expected in [
        (7, "fr", []),
        (8, "en", [(8,)]),
        (1, "en", [(8,)]),
    ]:
        data_dir = feed(
            articles=[
                make_article(
                    article_id, url="https://news.example/a", language=language
                )
            ]
        )
        assert (
            collect_tuples(
                streaming.stream_news_alerts(spark, data_dir, out_dir=tmp_path),
                "article_id",
            )
            == expected
        )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoints/news_alerts/offsets/0").read_text()
    )


def test_comparison_window_advances_independently_per_site(spark, feed, tmp_path):
    def process_events(*events):
        comparison = streaming.stream_traffic_comparison(
            spark, feed(web_events=events), out_dir=tmp_path
        )
        return sorted(
            (row["site_id"], row["report_date"].day, row["label"])
            for row in collect_rows(comparison)
        )

    assert process_events(make_event(2), make_event(3, site_id=2)) == [
        (1, 2, "Home"),
        (2, 3, "Home"),
    ]
    assert process_events(make_event(20, "scroll")) == [(2, 3, "Home")]
    assert process_events(
        make_event(14, title="Late"), make_event(13, title="Too old")
    ) == [(1, 20, "Late"), (2, 3, "Home")]


def test_crash_between_micro_batch_writes_creates_no_duplicates(spark, feed, tmp_path):
    data_dir = feed(articles=[make_article(1), make_article(2, url=None)])
    with crash_before(DailyLoadTable, "add", "daily_articles"), pytest.raises(
        StreamingQueryException
    ):
        streaming.stream_article_dedup(spark, data_dir, out_dir=tmp_path)
    assert collect_tuples(
        streaming.stream_article_dedup(spark, data_dir, out_dir=tmp_path), "n_copies"
    ) == [(1,)]
    assert len(read_stored_rows(tmp_path / "set_aside_articles")) == 1


def test_interval_trigger_starts_on_empty_dir_and_runs_until_stopped(
    spark, feed, tmp_path
):
    data_dir = feed(**single_report_tables())
    (data_dir / "articles.parquet").mkdir()
    write_file(tmp_path / "incoming.parquet", "articles", [make_article(1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_news_alerts,
            spark,
            data_dir,
            pace=TriggerConfig(interval="1 second"),
            out_dir=tmp_path,
        )
        try:
            while len(spark.streams.active) < 2 and not future.done():
                time.sleep(0.1)
            (tmp_path / "incoming.parquet").rename(
                data_dir / "articles.parquet/part-0.parquet"
            )
            for query in spark.streams.active * 2:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        assert collect_tuples(future.result(), "article_id") == [(1,)]
    assert not spark.streams.active


def test_extreme_timestamps_are_not_dropped(spark, feed):
    timestamps = [
        january_utc(1).replace(year=1970),
        january_utc(10).replace(year=1),
        january_utc(10).replace(year=9999),
    ]
    data_dir = feed(
        web_events=[
            make_event(name="session_start", event_ts=ts, received_at=ts)
            for ts in timestamps
        ],
        articles=[
            make_article(article_id, indexed_at=ts)
            for article_id, ts in enumerate(timestamps)
        ],
        model_replies=[
            make_model_reply(article_id, ts) for article_id, ts in enumerate(timestamps)
        ],
    )
    assert streaming.stream_metrics(spark, data_dir).count() == 3 * 4 * 2
    assert streaming.stream_approx_visitors(spark, data_dir).count() == 3 * 4
    assert streaming.stream_digest_items(spark, data_dir).count() == 3


@pytest.mark.parametrize("days", [(1, 401), (401, 1)])
def test_files_with_large_event_time_gap_match_single_batch_result(
    spark, feed, tmp_path, days
):
    jobs = streaming.stream_approx_visitors, streaming.stream_digest_items
    # Each reply arrives in a different run from its article, so one is read before its article and one after.
    for day, other_day in (days, days[::-1]):
        data_dir = feed(
            web_events=[make_event(day, "session_start")],
            articles=[make_article(day, indexed_at=january_utc(day, 23))],
            model_replies=[make_model_reply(other_day, january_utc(other_day + 1, 23))],
        )
        incremental_results = [job(spark, data_dir, out_dir=tmp_path) for job in jobs]
    assert [result.count() for result in incremental_results] == [8, 2]
    for job, result in zip(jobs, incremental_results):
        assert_same_rows(result, collect_rows(job(spark, data_dir)))


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (plans.event_shard_load, "event_shards"),
        (streaming.stream_event_shards, "landed_events"),
    ],
)
def test_late_events_across_many_files_write_one_file_per_shard(
    spark, feed, tmp_path, load, table
):
    for _ in range(6):
        data_dir = feed(web_events=[make_event(day) for day in (26, 27, 28)])
    load(spark, data_dir, out_dir=tmp_path)
    assert len(list_data_files(tmp_path / table)) == 3


def test_future_timestamp_does_not_cause_other_rows_to_be_dropped(
    spark, feed, tmp_path
):
    def process_and_count(event):
        return streaming.stream_approx_visitors(
            spark, feed(web_events=[event]), out_dir=tmp_path
        ).count()

    assert (
        process_and_count(
            make_event(
                28,
                "session_start",
                event_ts=january_utc(9000),
                received_at=january_utc(9000),
            )
        )
        == 4
    )
    assert process_and_count(make_event(1, "session_start")) == 8
    assert process_and_count(make_event(-90, "session_start")) == 12


@pytest.mark.parametrize(
    ("job", "rows_written"),
    [
        # One visit row, four source windows, and the one country window in which the visitor is new.
        (streaming.stream_metrics, 1 + 4 + 1),
        (streaming.stream_traffic_comparison, 1 + 4 + 1 + 1),
        (streaming.stream_article_dedup, 1),
    ],
)
def test_new_row_writes_only_affected_keys(spark, feed, tmp_path, job, rows_written):
    sessions = [
        make_event(27, "session_start", site_id=n % 20, user_pseudo_id=str(n))
        for n in range(200)
    ]
    job(
        spark,
        feed(web_events=sessions, articles=[make_article(n) for n in range(200)]),
        out_dir=tmp_path / "out",
    )
    files_before = list_data_files(tmp_path / "out")
    returning_session = make_event(28, "session_start", user_pseudo_id="1")
    job(
        spark,
        feed(web_events=[returning_session], articles=[make_article(200)]),
        out_dir=tmp_path / "out",
    )
    assert files_before < list_data_files(tmp_path / "out")
    assert (
        sum(
            len(read_stored_rows(file))
            for file in list_data_files(tmp_path / "out") - files_before
        )
        == rows_written
    )


def test_metrics_and_late_events_share_single_scan(spark, feed, tmp_path):
    null_fields = {
        "user_pseudo_id": None,
        "geo": None,
        "traffic_source": None,
        "event_params": None,
    }
    late_events = [
        make_event(name=name, received_at=january_utc(30), **null_fields)
        for name in ("scroll", "scroll", "session_start", None)
    ]
    ignored_events = [make_event(name="scroll"), make_event(received_at=None)]
    events = [
        make_event(),
        make_event(),
        make_event(name="session_start", **null_fields),
        *ignored_events,
        *late_events,
    ]
    with mock.patch.object(
        runner, "_await_any", side_effect=runner._await_any
    ) as await_spy:
        metrics = streaming.stream_metrics(
            spark, feed(web_events=events), out_dir=tmp_path
        )
    (query,) = await_spy.call_args.args[0]
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        events
    )
    expected_per_window = [
        ("countries", None, 0),
        ("pageviews", "Home", 2),
        ("sources", None, 1),
    ]
    assert collect_tuples(metrics, "metric", "label", "value") == [
        row for row in expected_per_window for _ in range(4)
    ]
    assert_same_rows(read_stored_rows(tmp_path / "late_events"), late_events)
