"""Tests that the CLI forwards its options to the jobs."""

import pytest

from daybrief.catalog import JOBS
from daybrief.cli import main
from tests.support import make_event, read_stored_rows, write_inputs


@pytest.fixture
def data(tmp_path):
    return write_inputs(
        tmp_path / "in", web_events=[make_event(3), make_event(4), make_event(4)]
    )


def test_forwards_options_and_saves_result(data, tmp_path):
    main(
        [
            "traffic_comparison",
            data,
            "--run-date=2024-01-05",
            "--periods=1,1,2,2",
            f"--save={tmp_path}/result",
        ]
    )
    assert [
        (row["value_now"], row["value_prev"])
        for row in read_stored_rows(tmp_path / "result")
    ] == [(2, 1)]


def test_loads_model_from_import_path(data, capsys):
    model_path = "daybrief.operators.dry_run:DRY_RUN_MODEL"
    main(
        [
            "model_trend_narrative",
            data,
            "--run-date",
            "2024-01-05",
            "--model",
            model_path,
        ]
    )
    assert "Home went from 0 to 3." in capsys.readouterr().out


def test_model_job_requires_model_option(data, capsys):
    with pytest.raises(SystemExit):
        main(["model_trend_narrative", data, "--run-date", "2024-01-05"])
    assert "--model" in capsys.readouterr().err.splitlines()[-1]


def test_streaming_job_accepts_max_files_and_out_dir(data, tmp_path):
    main(["stream_event_shards", data, "--max-files", "1", "--out-dir", str(tmp_path)])
    assert len(read_stored_rows(tmp_path / "landed_events")) == 3


@pytest.mark.parametrize("options", [["--days", "2024-01-09..2024-01-01"], []])
def test_invalid_or_missing_date_range_is_usage_error(data, capsys, options):
    with pytest.raises(SystemExit):
        main(["report_backfill", data, *options])
    assert "--days" in capsys.readouterr().err.splitlines()[-1]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
