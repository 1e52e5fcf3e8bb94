"""Tests for the corpus operators' command-line interface."""

import pytest

from firmpanel.llm import cli
from firmpanel.llm.queries import TOKEN_RANKS_FILE, TOKENIZER_FILE
from firmpanel.llm.token_files import read_token_files
from firmpanel.llm.tokenizing import resolve_vocabulary_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, generate_text, table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command on a `tmp_path` subdirectory and returns the output path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows = [(1, generate_text(1, 60), "a"), (2, generate_text(2, 60), "b")]
    documents(spark, rows, "source string").write.parquet(str(tmp_path / "docs"))

    def run_command(command, input_dir, *options):
        cli.main(
            [
                command,
                str(tmp_path / input_dir),
                str(tmp_path / command),
                *map(str, options),
            ]
        )
        return str(tmp_path / command)

    return run_command


def test_mix_and_tokenize(spark, tmp_path, run):
    table(spark, [("b", 1.0)], "source string, weight double").write.parquet(
        str(tmp_path / "w")
    )
    run("mix", "docs", "--weights", tmp_path / "w", "--total-share", 1.5)
    tokens_path = run(
        "tokenize",
        "mix",
        "--tokenizer",
        resolve_vocabulary_path(TOKENIZER_FILE),
        "--end-id",
        50256,
    )
    assert_rows_equal(read_token_files(spark, tokens_path).select("doc_id"), [(2,)] * 3)


def test_writes_report_and_does_not_overwrite_existing_output(spark, run):
    report_path = run(
        "secrets", "docs", "--ranks", resolve_vocabulary_path(TOKEN_RANKS_FILE)
    )
    assert_rows_equal(spark.read.parquet(report_path), [(1, []), (2, [])])
    with pytest.raises(Exception, match="already exists"):
        run("secrets", "docs", "--ranks", resolve_vocabulary_path(TOKEN_RANKS_FILE))


def test_classify_spelling_and_negatives_commands(spark, tmp_path, run):
    table(spark, [(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "l")
    )
    scores_df = spark.read.parquet(run("classify", "docs", "--labels", tmp_path / "l"))
    assert_rows_equal(
        scores_df.select("doc_id", scores_df.score > 0.5), [(1, True), (2, False)]
    )

    words_df = spark.read.parquet(
        run("spelling", "docs", "--min-count", 1, "--min-length", 2)
    )
    assert words_df.count() == len(
        {*generate_text(1, 60).split(), *generate_text(2, 60).split()}
    )

    vectors = [(1, [1.0], "a"), (2, [1.0], "a"), (3, [0.75], "b")]
    schema = "vec_id long, embedding array<float>, label string"
    table(spark, vectors, schema).write.parquet(str(tmp_path / "vectors"))
    triplets_path = run("negatives", "vectors", "--anchors", "vec_id = 1", "--scale", 4)
    assert_rows_equal(spark.read.parquet(triplets_path), [(1, 2, 1, 3, 16, 12)])
