"""Tests that jobs return empty results instead of failing when all input tables are empty."""

import pytest

from daybrief.catalog import JOBS
from tests.support import Dataset, write_inputs


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return Dataset(write_inputs(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_empty_result(job_results, job, tables):
    assert job_results[job, tables].result() == []
