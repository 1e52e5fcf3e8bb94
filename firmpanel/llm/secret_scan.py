"""Detect secrets with regex patterns and a token compression ratio heuristic.

A BPE vocabulary encodes words and identifiers as tokens of three or more characters. A random
string has no common substrings, so it averages fewer than two characters per token.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from firmpanel.llm.arrays import split_batches
from firmpanel.llm.tables import doc_id, cache_per_worker, text_or_empty

# Known secret formats as (kind, regex, minimum length of the last capture group).
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
RANDOM_KIND = "random"
SECRET_KINDS = (*(kind for kind, _, _ in _SECRET_PATTERNS), RANDOM_KIND)

# Digests and identifiers that look random or tokenize poorly but are not secrets. Identifiers must
# consist of word-sized segments; longer runs of letters still go through the randomness check.
_ALLOWLIST_PATTERN = r"""
    (?i: (?:0x)? (?:[0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{64} | [0-9a-f]{128}) )  # hex digest
  | (?:sha1|sha256|sha384|sha512) - [A-Za-z0-9+/]+ =*                 # integrity digest
  | (?i: [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )              # UUID
  | [0-7][0-9A-HJKMNP-TV-Z]{25}                                       # ULID
  | Qm[1-9A-HJ-NP-Za-km-z]{44}                                        # content address
  | [a-z]{0,15} (?:[A-Z][a-z]{2,15})+ [0-9]*                          # camel case
  | [_/+-]* (?: (?: (?:[A-Z]?[a-z]{1,15} | [A-Z]{1,15}) [0-9]* | [0-9]+ )
                (?:[_/+-]+ | $) )*                                    # words and numbers
"""

# Pre-tokenization regex that GPT-2 style tokenizers apply before BPE merges.
GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, chars_per_token: double>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "chars_per_token": pa.float64(),
    }
)
# Repetitive strings also tokenize poorly, but have fewer distinct characters than random ones.
_MIN_DISTINCT_CHARS = 8


def scan_secrets(
    docs: DataFrame,
    ranks_file: str,
    max_chars_per_token: float = 1.9,
    min_length: int = 20,
    split_pattern: str = GPT2_SPLIT_PATTERN,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start, then ``SECRET_KINDS`` order.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and its
    ``chars_per_token`` under the tiktoken vocabulary in ``ranks_file``. Known formats are always
    reported as full, leftmost matches that do not overlap within a kind. Any other run of at least
    ``min_length`` base64 characters is ``random`` if its ratio is below ``max_chars_per_token``
    and it is not an allowlisted digest or identifier. Secret values are not returned.

    Null or empty text has no findings. Rows are scanned independently, so duplicate rows and
    duplicate or null ids are allowed. Nothing is truncated for scanning or tokenization. Other
    columns are ignored, and empty input returns no rows.
    """
    get_scanner = cache_per_worker(
        docs.sparkSession,
        Path(ranks_file).read_bytes(),
        lambda ranks: _SecretScanner(
            ranks, split_pattern, max_chars_per_token, min_length
        ),
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            findings = pa.array(
                get_scanner().scan(batch["text"]), pa.list_(_FINDING_ARROW_TYPE)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "findings": findings})

    texts = docs.select(doc_id(), text_or_empty())
    return texts.mapInArrow(scan_batches, f"doc_id long, findings {_FINDINGS_SCHEMA}")


class _SecretScanner:
    def __init__(
        self,
        ranks: bytes,
        split_pattern: str,
        max_chars_per_token: float,
        min_length: int,
    ) -> None:
        entries = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding(
            "secrets",
            pat_str=split_pattern,
            mergeable_ranks={
                base64.b64decode(token): int(rank) for token, rank in entries
            },
            special_tokens={},
        )
        self._limit = max_chars_per_token
        self._known = re.compile(_ALLOWLIST_PATTERN, re.VERBOSE)
        patterns = (
            *_SECRET_PATTERNS,
            (RANDOM_KIND, rf"([\w+/-]{{{min_length},}}={{0,2}})", min_length),
        )
        self._shapes = [
            (kind, re.compile(pattern, re.ASCII), min_chars)
            for kind, pattern, min_chars in patterns
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the findings for each text, prefiltering with Arrow's linear-time regex engine."""
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for kind, regex, min_chars in self._shapes:
            has_match = pc.match_substring_regex(texts, regex.pattern)
            for row in pc.indices_nonzero(has_match).to_pylist():
                text = texts[row].as_py()
                matches = [
                    m for m in regex.finditer(text) if len(m[regex.groups]) >= min_chars
                ]
                if kind == RANDOM_KIND:
                    matches = self._random_strings(matches, findings[row], len(text))
                findings[row] += [
                    (kind, *m.span(), self._chars_per_token(m[0])) for m in matches
                ]
        return [
            sorted(row_findings, key=lambda finding: finding[1])
            for row_findings in findings
        ]

    def _random_strings(
        self, matches: list[re.Match], existing_findings: list[tuple], n_chars: int
    ) -> list[re.Match]:
        covered = bytearray(n_chars)
        for _, start, end, _ in existing_findings:
            covered[start:end] = b"\1" * (end - start)
        return [
            match
            for match in matches
            if 0 in covered[match.start() : match.end()]
            and len(set(match[0])) >= _MIN_DISTINCT_CHARS
            and not self._known.fullmatch(match[0])
            and self._chars_per_token(match[0]) < self._limit
        ]

    def _chars_per_token(self, string: str) -> float:
        return len(string) / len(self._encoding.encode_ordinary(string))
