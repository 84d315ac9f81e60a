"""Test the command-line interface for the corpus jobs."""

from daybrief.llm.cli import main
from tests.llm.corpus import sample_folder, read_sample_rows
from tests.support import read_stored_rows


def test_job_writes_one_row_per_document(tmp_path):
    main(arguments=["sentence_dedup", sample_folder(), str(tmp_path / "result")])
    assert len(read_stored_rows(tmp_path / "result")) == len(read_sample_rows())
