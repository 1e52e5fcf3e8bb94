"""Tests for the corpus queries on the sample tables, against SQL and pure-Python references."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from firmpanel.llm import queries, sql
from firmpanel.llm.tokenizing import resolve_vocabulary_path
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.quality_verdicts, sql.QUALITY_VERDICTS),
    ],
    ids=["passages", "quality"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    assert_matches_sql(query(spark, sample_tables), sample_tables, statement)


@pytest.fixture(scope="module")
def texts(spark, sample_tables):
    return sorted(
        collect_rows(
            queries.read_documents(spark, sample_tables).select("doc_id", "text")
        )
    )


def test_stored_tokens_match_full_text_tokenization(spark, sample_tables, texts):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.TOKENIZER_FILE))
    offset = 0
    expected = []
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(queries.stored_tokens(spark, sample_tables), expected)


def test_detects_all_verbatim_benchmark_contamination(spark, sample_tables, texts):
    benchmark_rows = queries.read_benchmark(spark, sample_tables).collect()
    benchmark_texts = [" ".join(item.text.split()) for item in benchmark_rows]
    normalized_texts = {doc_id: " ".join(text.split()) for doc_id, text in texts}
    leaked_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in benchmark_texts)
    }
    flagged_rows = (
        queries.benchmark_leaks(spark, sample_tables).filter("contaminated").collect()
    )
    assert leaked_ids and leaked_ids <= {row.doc_id for row in flagged_rows}
    assert len(flagged_rows) < 2 * len(leaked_ids)
