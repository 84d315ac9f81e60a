"""Test that each stateful job's next-day incremental run matches a run from scratch. All mail is synthetic."""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from daybrief.catalog import JOBS
from daybrief.days import DayRange
from daybrief.operators.dry_run import DRY_RUN_MODEL
from daybrief.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    make_article,
    assert_same_rows,
    make_event,
    january_utc,
    single_report_tables,
    make_reply,
    collect_rows,
    write_file,
)

# These jobs either only read cadences from `out_dir` or have dedicated tests for their incremental behavior.
EXCLUDED_JOBS = {
    *(
        "cadence_catch_up_news",
        "cadence_traffic_comparison",
        "due_calendar",
        "search_requests",
        "subscription_audit",
    ),
    *("model_call_resume", "model_report_archive", "relevance_classifier"),
}
STATEFUL_JOBS = [
    name for name, job in JOBS.items() if "out_dir" in inspect.signature(job).parameters
]

# Columns that describe what the current run changed, so they are excluded from the comparison.
PER_RUN_COLUMNS = {
    "cadence_update": ["message_id", "action"],
    "feed_article_merge": ["article_id", "action"],
}


def make_daily_inputs(day):
    """Build the input rows for one daily run, including a late-arriving event and one received after the run."""
    timestamps = dict.fromkeys(["published_at", "indexed_at"], january_utc(day, 7))
    article = make_article(day, url=f"https://news.example/story?{day}", **timestamps)
    feed_entry = {key: article[key] for key in ("url", "title", "description")} | {
        "publishedAt": january_utc(day, 7).isoformat()
    }
    return {
        "web_events": [
            make_event(day),
            make_event(day, "session_start"),
            make_event(day - 3, received_at=january_utc(day, 9)),
        ],
        "articles": [article],
        "model_replies": [
            {
                "reply_id": day,
                "report_id": 1,
                "article_id": day,
                "replied_at": january_utc(day, 8),
                "reply": "Yes.",
            }
        ],
        "feed_responses": [
            {
                "response_id": day,
                "report_id": 1,
                "fetched_at": january_utc(day, 8),
                "body": json.dumps({"status": "ok", "articles": [feed_entry]}),
            }
        ],
        "raw_messages": [
            make_reply(
                day, "weekly" if day == 28 else "thanks", received_at=january_utc(day)
            )
        ],
    }


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    def run_incremental_and_fresh(name, base_dir):
        job, data_dir = JOBS[name], base_dir / "in"

        def run_day(day, out_dir):
            run_time = january_utc(day, 8)
            options = {
                "run_time": run_time,
                "run_date": run_time.date(),
                "days": DayRange.ending(run_time.date(), 3),
            }
            options |= {
                "model": DRY_RUN_MODEL,
                "redo": True,
                "out_dir": str(base_dir / out_dir),
            }
            job_params = inspect.signature(job).parameters
            result_df = job(
                spark,
                str(data_dir),
                **{
                    option: value
                    for option, value in options.items()
                    if option in job_params
                },
            )
            return collect_rows(result_df.drop(*PER_RUN_COLUMNS.get(name, [])))

        for table in INPUT_SCHEMAS:
            write_file(
                data_dir / f"{table}.parquet/28.parquet",
                table,
                (single_report_tables() | make_daily_inputs(28)).get(table, []),
            )
        run_day(28, "kept")
        for table, rows in make_daily_inputs(29).items():
            write_file(data_dir / f"{table}.parquet/29.parquet", table, rows)
        return run_day(29, "kept"), run_day(29, "fresh")

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                run_incremental_and_fresh, name, tmp_path_factory.mktemp(name)
            )
            for name in set(STATEFUL_JOBS) - EXCLUDED_JOBS
        }


@pytest.mark.parametrize("job", sorted(set(STATEFUL_JOBS) - EXCLUDED_JOBS))
def test_incremental_run_matches_fresh_run(outcomes, job):
    incremental_rows, fresh_rows = outcomes[job].result()
    assert fresh_rows
    assert_same_rows(incremental_rows, fresh_rows)
