from unittest.mock import create_autospec

import pytest

from kinrec.llm import cli
from kinrec.llm.token_store import TokenStore
from tests.llm.brute_force import token_ids
from tests.llm.support import collect_by_id, make_documents_df

OPERATORS = {
    "languages": "LanguageModel",
    "near-duplicates": "near_duplicate_groups",
    "cut-passages": "remove_repeated_passages",
    "cut-bytes": "remove_repeated_bytes",
    "cut-lines": "remove_common_lines",
    "phrases": "collocations",
    "align-tokens": "align_tokens",
    "count-links": "link_counts",
    "leaks": "find_leaks",
    "count-tokens": "count_tokens",
    "pack": "pack_sequences",
    "format-chats": "format_chats",
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    make_documents_df(spark, {1: "Some text", 2: "some text"}).write.parquet(path)
    return path


@pytest.fixture
def run(spark, source, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args: str) -> str:
        cli.main([*args, "--input", source, "--output", str(tmp_path / "output")])
        return str(tmp_path / "output")

    return run_command


@pytest.mark.parametrize("name", OPERATORS)
def test_command_calls_operator_with_matching_signature(run, source, monkeypatch, name):
    mock_operator = create_autospec(getattr(cli, OPERATORS[name]))
    monkeypatch.setattr(cli, OPERATORS[name], mock_operator)
    run(name, *(["--benchmark", source] if name == "leaks" else []))
    assert mock_operator.mock_calls


def test_passes_options_to_operator_and_writes_result(spark, run):
    result_df = spark.read.parquet(
        run("exact-copies", "--keep", "largest", "--ignore-case")
    )
    assert {
        doc_id: row["keep_id"] for doc_id, row in collect_by_id(result_df).items()
    } == {1: 2, 2: 2}


def test_writes_token_store_to_output_path(run):
    assert TokenStore.open(run("store-tokens", "--end-id", "7")).get(2).tolist() == [
        *token_ids("some text"),
        7,
    ]
