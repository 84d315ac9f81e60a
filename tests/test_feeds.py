"""Tests for search response ingestion, including quarantine and reruns. The malformed JSON is synthetic."""

import json

from daybrief import plans, streaming
from tests.support import (
    RecordingModel,
    make_article,
    assert_same_rows,
    january_utc,
    single_report_tables,
    collect_rows,
    read_stored_rows,
    collect_tuples,
    write_inputs,
)


def make_response(response_id, body):
    return {
        "response_id": response_id,
        "report_id": 1,
        "fetched_at": january_utc(29),
        "body": body,
    }


def make_ok_body(*entries):
    return json.dumps({"status": "ok", "articles": entries})


def test_invalid_records_are_quarantined_once_with_reason(spark, tmp_path):
    bodies = [
        make_ok_body(None, {"url": 7}, {"url": "/a"}),
        '{"status": "error"}',
        '{"status": "ok"',
        None,
        make_ok_body(),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        feed_responses=[
            make_response(*id_and_body) for id_and_body in enumerate(bodies)
        ],
    )
    for _ in range(2):
        assert collect_tuples(
            plans.feed_ingest(spark, data_dir, out_dir=tmp_path), "position", "url"
        ) == [(3, "/a")]
    quarantined_rows = read_stored_rows(tmp_path / "feed_quarantine")
    assert sorted(
        (row["response_id"], row["position"], row["reason"], row["rejected"])
        for row in quarantined_rows
    ) == [
        (0, 1, "not_an_object", None),
        (0, 2, "no_url", '{"url":7}'),
        (1, 0, "service_error", bodies[1]),
        (2, 0, "unreadable", bodies[2]),
        (3, 0, "unreadable", None),
    ]


def test_published_at_requires_time_zone(spark, tmp_path):
    expected = {
        "2024-01-29T08:00:00Z": january_utc(29, 8),
        "2024-01-29T08:00Z": january_utc(29, 8),
        "20240129T093000+0130": january_utc(29, 8),
        "2024-01-29T07:00:00,25-01": january_utc(29, 8, 250_000),
        "2024-01-29T08:00:00": None,
        "2024-01-29": None,
        "2024-13-01T08:00:00Z": None,
        "now": None,
    }
    body = make_ok_body(
        *({"url": raw_ts, "publishedAt": raw_ts} for raw_ts in expected)
    )
    articles_df = plans.feed_ingest(
        spark, write_inputs(tmp_path, feed_responses=[make_response(1, body)])
    )
    assert dict(collect_tuples(articles_df, "url", "published_at")) == expected


def test_duplicate_json_keys_are_parsed_without_library_session_config(spark, tmp_path):
    unconfigured_spark = spark.newSession()
    unconfigured_spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    data_dir = write_inputs(
        tmp_path,
        feed_responses=[
            make_response(1, '{"status":"ok","x":1,"x":2,"articles":[{"url":"u"}]}')
        ],
    )
    assert collect_tuples(
        plans.feed_health(unconfigured_spark.newSession(), data_dir), "n_good"
    ) == [(1,)]
    assert collect_tuples(
        streaming.stream_feed_ingest(unconfigured_spark.newSession(), data_dir),
        "url_key",
    ) == [("u",)]
    assert collect_tuples(plans.feed_ingest(unconfigured_spark, data_dir), "url") == [
        ("u",)
    ]


def test_ingests_responses_from_json_files(spark, awkward, tmp_path):
    for row in awkward.rows("feed_responses"):
        file = tmp_path / f"report_id={row['report_id']}" / f"{row['response_id']}.json"
        file.parent.mkdir(exist_ok=True)
        file.write_text(row["body"] or "", encoding="utf-8")
    assert_same_rows(
        plans.feed_ingest(spark, "unused", json_dir=str(tmp_path)),
        awkward.rows("feed_ingest"),
    )


def test_article_merge_is_idempotent(spark, awkward, tmp_path):
    first_df, second_df = (
        plans.feed_article_merge(spark, awkward.folder, out_dir=tmp_path)
        for _ in range(2)
    )
    assert_same_rows(second_df.drop("action"), collect_rows(first_df.drop("action")))
    assert collect_tuples(second_df.select("action").distinct(), "action") == [
        ("kept",),
        ("updated",),
    ]


def test_incremental_merge_upserts_into_existing_table(spark, tmp_path):
    def run_merge(run_name, *entries):
        responses = [make_response(1, make_ok_body(*entries))]
        data_dir = write_inputs(
            tmp_path / run_name,
            articles=[make_article(1, url="/a")],
            feed_responses=responses,
        )
        return collect_tuples(
            plans.feed_article_merge(spark, data_dir, out_dir=tmp_path / "out"),
            "url",
            "article_id",
            "action",
        )

    assert run_merge("monday", {"url": "/a?undated"}, {"url": "/b"}) == [
        ("/a", 1, "kept"),
        ("/b", None, "inserted"),
    ]
    same_timestamp_entry = {"url": "/a?v2", "publishedAt": "2024-01-29T07:00:00Z"}
    assert run_merge("tuesday", same_timestamp_entry) == [
        ("/a?v2", 1, "updated"),
        ("/b", None, "kept"),
    ]


def test_model_summarises_each_url_once_per_response(spark, tmp_path):
    responses = [
        make_response(1, make_ok_body({"url": "/a", "title": "A"}, {"url": "/a?copy"})),
        make_response(2, "<html>"),
    ]
    data_dir = write_inputs(
        tmp_path / "in", feed_responses=responses, **single_report_tables()
    )
    recorder = RecordingModel(tmp_path / "calls")
    briefs_df = plans.feed_news_brief(
        spark, data_dir, model=recorder.model("Yes."), out_dir=tmp_path
    )
    assert collect_tuples(briefs_df, "response_id", "digest") == [
        (1, "<b>A</b><br>Yes.<br><a href='/a'>/a</a><br><br>")
    ]
    assert (
        briefs_df.count()
        == len(recorder.prompts())
        == len(read_stored_rows(tmp_path / "feed_quarantine"))
        == 1
    )


def test_failed_model_calls_mark_digest_incomplete_and_are_retried(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        feed_responses=[make_response(1, make_ok_body({"url": "/a"}))],
        **single_report_tables(),
    )
    recorder = RecordingModel(tmp_path / "calls")
    digests = [
        plans.feed_news_brief(spark, data_dir, model=model, out_dir=tmp_path).first()[
            "digest"
        ]
        for model in (
            recorder.model(None),
            recorder.model("Yes."),
            recorder.model("Never asked."),
        )
    ]
    assert (
        digests[0] == "The news is incomplete: 1 of 1 articles could not be summarised."
    )
    assert digests[1] == digests[2] == "<b></b><br>Yes.<br><a href='/a'>/a</a><br><br>"
