"""Tests for token files: lossless round trips and token IDs that match full-text tokenization."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmpanel.llm import tokenizing
from firmpanel.llm.dac import DirectCodes
from firmpanel.llm.token_files import (
    Segment,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from firmpanel.llm.tokenizing import BatchEncoder, resolve_vocabulary_path
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table

EDGE_CASE_FRAGMENTS = [*"as.,'1é😀 \n\t\r\x1c\x85\xa0  　", "  ", "ll", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_vocabulary_path(request.param)).read_text("utf-8")
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1))
def test_batch_encoder_matches_full_text_tokenization(encoders, texts):
    assert_same_ids(encoders, texts)


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2000)
    for seed in range(6):
        assert_same_ids(
            encoders, [generate_text(seed, 40), generate_text(seed + 1, 40)]
        )


@pytest.mark.parametrize(
    ("n_ids", "n_distinct"),
    [(0, 1), (1, 1), (512, 256), (5001, 300), (300_000, 90_000)],
)
def test_direct_codes_support_random_access(n_ids, n_distinct):
    rng = np.random.default_rng(n_ids)
    token_ids = (7 * rng.integers(n_distinct, size=n_ids)).astype(np.uint32)
    sections = [
        section.view(np.uint8) for section in DirectCodes.encode(token_ids).sections()
    ]
    codes = DirectCodes.from_sections(sections)
    positions = rng.permutation(n_ids)
    assert np.array_equal(codes.decode(), token_ids)
    assert np.array_equal(codes[positions], token_ids[positions])
    with pytest.raises(IndexError):
        codes[[n_ids]]


def test_frequent_tokens_use_fewer_bits():
    token_ids = (50_000 - np.random.default_rng(0).zipf(1.3, 200_000) % 50_000).astype(
        np.uint32
    )
    assert sum(
        section.nbytes for section in DirectCodes.encode(token_ids).sections()
    ) < 1.7 * len(token_ids)


def test_round_trip_with_edge_case_rows(spark, tmp_path, tokenizer_file):
    rows = [
        (n, generate_text(n, 30)) for n in random.Random(0).sample(range(200), 200)
    ] + make_edge_case_rows()
    manifest_df = write_token_files(
        documents(spark, rows), tmp_path, tokenizer_file, 2, 1500
    )
    assert manifest_df.count() > len(list(tmp_path.glob("*.dac"))) > 1
    stored_rows = collect_rows(read_token_files(spark, tmp_path).orderBy("start"))
    tokens_per_doc = [np.frombuffer(row[3], "<u4").tolist() for row in stored_rows]

    encode = Tokenizer.from_file(tokenizer_file).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    doc_ids = [row[0] for row in stored_rows]
    assert sorted(zip(doc_ids, tokens_per_doc), key=repr) == sorted(expected, key=repr)
    assert doc_ids == sorted(doc_id for doc_id, _ in rows if doc_id is not None) + [
        None,
        None,
    ]
    assert [row[1] + row[2] for row in stored_rows] == np.cumsum(
        [len(doc_tokens) for doc_tokens in tokens_per_doc]
    ).tolist()

    all_tokens = [token for doc_tokens in tokens_per_doc for token in doc_tokens]
    valid_positions = [0, 0, len(all_tokens) - 1, *range(1, len(all_tokens), 97)]
    positions_df = table(
        spark,
        [(pos,) for pos in [*valid_positions, -1, len(all_tokens), None]],
        "position long",
    )
    assert_rows_equal(
        lookup_tokens(positions_df, tmp_path),
        [(pos, all_tokens[pos]) for pos in valid_positions],
    )


def test_empty_table_round_trips_and_overwrite_is_rejected(
    spark, tmp_path, tokenizer_file
):
    assert (
        write_token_files(documents(spark, []), tmp_path, tokenizer_file, 2).count()
        == 0
    )
    assert read_token_files(spark, tmp_path).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), tmp_path, tokenizer_file, 2)


def test_truncated_file_from_failed_task_is_never_read(spark, tmp_path, tokenizer_file):
    manifest_df = write_token_files(
        documents(spark, [(1, "a b")]), tmp_path, tokenizer_file, 2
    )
    entry = manifest_df.first().asDict()
    (tmp_path / "00000000-lost.dac").write_bytes(
        (tmp_path / entry["file"]).read_bytes()[:-8]
    )
    assert read_token_files(spark, tmp_path).count() == 1
    with pytest.raises(ValueError, match="no whole segment"):
        Segment.open(tmp_path.as_uri(), entry | {"file": "00000000-lost.dac"})
