"""End-to-end tests that each corpus pipeline stage is reflected in the output."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from firmpanel.llm.language import fit_language_model
from firmpanel.llm.token_files import read_token_files
from firmpanel.sources.scratch import get_scratch_root
from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
    table,
)


def run_pipeline(spark, folder, rows, benchmark_rows, **options):
    docs_df = documents(spark, rows, "lang string, source string")
    docs_df.write.parquet(str(folder / "documents.parquet"))
    benchmark_df = table(spark, benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return collect_rows(
        corpus_pipeline.run(spark, str(folder), **options).orderBy("start")
    )


def test_drops_bad_documents_and_mixes_clean_ones(spark, tmp_path):
    # With weights of 1:2 and sizes of 2:1, source a is downsampled by half and source b is upsampled 2x.
    clean_rows = [(n, generate_text(n, 100), "xx", "ab"[n % 3 // 2]) for n in range(90)]
    bad_rows = [
        (100, "λόγος και πράξη " * 30),
        (101, None),
        (102, generate_text(2, 100)),
        (103, replace_words(generate_text(5, 100), [40])),
        (104, f"{generate_text(104, 70)} {replace_words(generate_text(500, 30), [9])}"),
    ]
    rows = clean_rows + [clean_rows[2]] + [(*row, None, "b") for row in bad_rows]
    index_rows = run_pipeline(spark, tmp_path, rows, [(1, generate_text(500, 30))])

    copies = Counter(row[0] for row in index_rows)
    assert max(copies) < 90
    assert all(
        copies[n] == 2 if source == "b" else copies[n] < 2
        for n, _, _, source in clean_rows
    )
    assert 80 <= len(index_rows) <= 100
    assert [row[0] for row in index_rows] == sorted(copies.elements())
    assert all(
        row[1] + row[2] == next_row[1]
        for row, next_row in zip(index_rows, index_rows[1:])
    )


def test_edge_case_rows(spark, tmp_path):
    index_rows = run_pipeline(
        spark,
        tmp_path,
        [(*row, "xx", None) for row in make_edge_case_rows()],
        [(None, None)],
    )
    copies = Counter(row[0] for row in index_rows)
    assert [copies[doc_id] for doc_id in (901, 902, 903, None, 905, 907, 908)] == [
        0,
        0,
        0,
        1,
        2,
        1,
        1,
    ]


def test_uses_provided_model_and_output_dir_and_cleans_up_scratch_files(
    spark, tmp_path
):
    samples = [(n, generate_text(n, 100), "xx") for n in range(100, 140)]
    model = fit_language_model(documents(spark, samples, "lang string"))
    output_dir = tmp_path / "corpus"
    rows = [
        (1, generate_text(1, 100), None, "a"),
        (2, "λόγος και πράξη " * 30, None, "a"),
    ]
    scratch_paths_before = set(Path(get_scratch_root(spark)).rglob("*"))
    index_rows = run_pipeline(
        spark, tmp_path, rows, [], output_dir=output_dir, language_model=model
    )
    assert set(Path(get_scratch_root(spark)).rglob("*")) <= scratch_paths_before
    assert [row[0] for row in index_rows] == [1] and not model.centroids.isEmpty()
    assert collect_rows(spark.read.parquet(str(output_dir / "index"))) == index_rows
    assert collect_rows(read_token_files(spark, output_dir / "tokens").drop("ids")) == [
        index_rows[0][:3]
    ]
    with pytest.raises(ValueError, match="is not empty"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)


def test_language_filter_without_model_or_labels_warns_and_keeps_texts_with_letters(
    spark, caplog
):
    docs_df = documents(
        spark, [(1, "words", None), (2, "12", None), (3, None, "xx")], "lang string"
    )
    assert collect_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, "").select("doc_id")
    ) == [(1,)]
    assert "languages are not checked" in caplog.text


def test_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []
