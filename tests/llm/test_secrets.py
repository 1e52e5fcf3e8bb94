"""Tests for secret scanning. All keys and passwords in this file are fake."""

import base64
import hashlib
import random
import re
import string

import pytest
from tokenizers import Tokenizer

from firmpanel.llm.queries import TOKEN_RANKS_FILE, TOKENIZER_FILE, secret_spans
from firmpanel.llm.secret_scan import scan_secrets
from firmpanel.llm.tokenizing import resolve_vocabulary_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture
def findings(spark):
    def scan_texts(texts):
        findings_df = scan_secrets(
            documents(spark, enumerate(texts)),
            resolve_vocabulary_path(TOKEN_RANKS_FILE),
        )
        return [
            [
                (finding.kind, texts[doc_id][finding.start : finding.end])
                for finding in doc_findings
            ]
            for doc_id, doc_findings in sorted(findings_df.collect())
        ]

    return scan_texts


def reference_secret_scan(doc_id, text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        (*match.span(), kind)
        for kind, matches in matches_by_kind.items()
        for match in matches
    )
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
    return (
        doc_id,
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_known_patterns_match_reference(spark, tmp_path):
    fragments = [
        "Token=",
        "API_KEY",
        "paſſwd=",
        '": "',
        "=",
        " ",
        "\n",
        "😀",
        "AKIA",
        "X7X7X7X7",
    ]
    fragments += ["0123456789ab", "abc", "secret:"]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(400)
    ] + make_edge_case_rows()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [reference_secret_scan(doc_id, text or "") for doc_id, text in rows]
    assert all(sum(row[col_index] for row in expected) > 3 for col_index in (1, 2, 3))
    assert_rows_equal(secret_spans(spark, str(tmp_path)).drop("spans"), expected)


def test_detects_random_strings_without_a_keyword(findings):
    rng = random.Random(0)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(18 + n % 30)).decode()
        for n in range(300)
    ]
    results = findings([f"😀 use {key}." for key in keys])
    assert (
        sum(
            doc_findings == [("random", key)]
            for doc_findings, key in zip(results, keys)
        )
        >= 294
    )


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_single_case_keys_are_not_misclassified_as_words(findings, letters):
    rng = random.Random(0)
    keys = ["".join(rng.choices(letters, k=32)) for _ in range(300)]
    assert (
        sum(
            doc_findings == [("random", key)]
            for doc_findings, key in zip(findings(keys), keys)
        )
        >= 285
    )


def test_long_string_is_tokenized_in_full(spark):
    key = "".join(random.Random(0).choices(string.ascii_letters, k=200_000))
    n_tokens = len(
        Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE)).encode(key).ids
    )
    result = scan_secrets(
        documents(spark, [(1, key)]), resolve_vocabulary_path(TOKEN_RANKS_FILE)
    ).first()
    assert result.findings == [("random", 0, len(key), len(key) / n_tokens)]


def test_digests_identifiers_and_words_are_not_flagged(findings):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        hashlib.sha256(b"a").hexdigest().upper(),
        "sha256-" + base64.b64encode(hashlib.sha256(b"a").digest()).decode(),
        "AbstractSingletonProxyFactoryBean getElementsByTagNameNS MAX_OPEN_FILES_PER_TASK",
        "/usr/lib/x86_64-linux-gnu/libz 2024-01-10_12-30-59_0001 Donaudampfschifffahrtskapitaen",
        "aB" + "-a1" * 5000 + "_",
    ]
    assert findings(non_secrets) == [[]] * len(non_secrets)


def test_pattern_match_is_not_also_reported_as_random(findings):
    text = "api_key = 'q8ZrT2xVb7LmW4nYc9KdF3hJ"
    assert findings([text]) == [[("assign", text)]]


def test_empty_table(findings):
    assert findings([]) == []
