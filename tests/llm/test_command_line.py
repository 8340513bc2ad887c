"""Tests for running a corpus query from the command line."""

from canvass.llm import __main__ as command_line
from canvass.llm import definitions
from tests.llm.support import query_duckdb
from tests.support.tables import assert_same_rows, read_stored_rows


def test_writes_query_result_to_output_folder(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["url_verdicts", "--input", sample, "--output", str(tmp_path / "verdicts")]
    )
    assert_same_rows(
        read_stored_rows(tmp_path / "verdicts"),
        query_duckdb(sample, "pages", definitions.URL_VERDICTS),
    )
