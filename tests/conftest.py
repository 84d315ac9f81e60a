"""Shared pytest fixtures for the Spark session and the two test datasets."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybrief.catalog import JOBS
from daybrief.operators.dry_run import DRY_RUN_MODEL
from daybrief.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import Dataset, Rows, collect_rows, write_inputs


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """Return the sample dataset of typical data."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """Generate the edge-case dataset."""
    return Dataset(
        write_inputs(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())
    )


@pytest.fixture(params=["sample", "awkward"])
def dataset(request: pytest.FixtureRequest) -> Dataset:
    """Parametrize a test over both datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def job_results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[tuple[str, str], Future]:
    """Return a future of the result rows for each (`job`, `tables`) pair used by the module's selected tests.

    Small jobs spend most of their time in query planning, so they are run concurrently.
    """

    def run_job(job: str, data_dir: str) -> Rows:
        model_param = inspect.signature(JOBS[job]).parameters.get("model")
        options = (
            {"model": DRY_RUN_MODEL}
            if model_param and model_param.default is model_param.empty
            else {}
        )
        return collect_rows(JOBS[job](spark, data_dir, **options))

    tests = [
        test
        for test in request.session.items
        if test.path == request.path and "job_results" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (job, tables): pool.submit(
                run_job, job, request.getfixturevalue(tables).folder
            )
            for job, tables in cases
        }


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def at_scale(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate plans for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
