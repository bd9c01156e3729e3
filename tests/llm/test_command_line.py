"""Test the command-line interface for the corpus queries."""

from shufflescope.llm import __main__ as command_line
from tests.llm.corpora import write_corpus


def test_writes_query_result_as_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    data_dir = write_corpus(
        tmp_path / "corpus",
        documents=[(1, "Released under the MIT License.", "en", "made-up", 31)],
    )
    command_line.main(["license_findings", data_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).select(
        "doc_id", "labels"
    ).collect() == [(1, "mit")]
