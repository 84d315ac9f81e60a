"""Tests that every job with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from daybrief.catalog import JOBS
from daybrief.sql import has_sql, job_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("job", list(filter(has_sql, JOBS)))
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql(request, job_results, job, tables):
    expected = request.getfixturevalue(tables).rows(job)
    assert expected
    assert_same_rows(job_results[job, tables].result(), expected)


def test_job_sql_is_self_contained(awkward):
    assert_same_rows(
        awkward.query(job_sql("traffic_comparison")), awkward.rows("traffic_comparison")
    )


@pytest.mark.parametrize(
    "name",
    [
        "article_search_backfill",
        "model_call_audit",
        "search_requests",
        "stream_article_dedup",
    ],
)
def test_results_are_independent_of_session_time_zone(spark, awkward, configure, name):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_same_rows(JOBS[name](spark, awkward.folder), awkward.rows(name))
