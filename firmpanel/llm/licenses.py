"""Detect licence notices with an exact set-similarity join, using only native Spark expressions.

A *block* of text matches a template if it contains a given fraction of the template's distinct
words, in any order. A template's *stride* is its length rounded up to a power of two. It is
compared with sliding blocks that are two strides long and one stride apart, so every notice is
fully contained in some block.

Words are sorted by ascending corpus frequency. As in PPJoin (Xiao et al., 2008), prefix, length
and positional filters then prune pairs that cannot reach the required overlap, with no false
negatives.

Some notices contain others: the Lesser GPL notice has every word of the GPL notice. Such templates
form a *family*, and when several of them match at the same location, only the best match is
reported. Short licence names are matched as exact word sequences rather than as templates, since
their words can co-occur by chance.

Texts are tokenized only once. All later steps read a compact table in which words outside the
vocabulary of the templates, phrases and names are replaced with null.
"""

import math
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmpanel.llm.license_templates import NAMES, PHRASES, TEMPLATES
from firmpanel.llm.tables import doc_id, evaluate_once, row_key, stored, text_or_empty
from firmpanel.operators.joins import broadcast_if_small
from firmpanel.sources.tables import create_local_df

LabelledTexts = Sequence[tuple[str, str]]

_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
_MIN_STRIDE = 8
_MENTIONS_SCHEMA = "array<struct<start: long, label: string>>"
_BLOCK_SCHEMA = "struct<stride: int, start: long, tokens: array<int>>"
_POSTINGS_SCHEMA = (
    "token int, stride int, template int, template_at int, label string, needed int, "
    "wanted array<int>"
)


class _Posting(NamedTuple):
    """An inverted index entry for one token of a template's prefix.

    Tokens are 1-based word ranks by ascending corpus frequency.
    """

    token: int
    stride: int
    template: int
    template_at: int
    label: str
    needed: int
    wanted: list[int]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
    names: LabelledTexts = NAMES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``mentions`` and ``notices`` of each row.

    Text is lower-cased and split into words on non-alphanumeric ASCII characters. ``mentions``
    lists the ``start`` and ``label`` of every exact phrase match. ``notices`` lists, for each
    ``label`` with a matching block, the highest ``containment`` and the ``start`` of the first
    block that reaches it. The longest match from ``names`` at each position is also reported as a
    notice, with containment 1. Word offsets are 0-based.

    Null and empty texts yield zero words and empty arrays. Rows are evaluated on their own text, so
    duplicate rows and null or duplicate ids are allowed. Competing templates that tie are all
    reported. Other columns are ignored, and empty input returns no rows.
    """
    tokenized_docs = _extract_known_words(
        docs, _build_vocabulary([*templates, *phrases, *names])
    )
    matches = _resolve_competing_matches(
        _containment_join(tokenized_docs, templates, threshold), templates, threshold
    )
    best_match = F.min(F.struct(-F.col("containment"), "containment", "start"))
    notice = F.struct("label", "best.containment", "best.start")
    notices = (
        matches.unionByName(_find_longest_names(tokenized_docs, names))
        .groupBy("row_key", "label")
        .agg(best_match.alias("best"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
    mentions = F.flatten(
        F.array(F.array(), *(_find_mentions(*phrase) for phrase in phrases))
    )
    return (
        tokenized_docs.select(
            "row_key",
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.sort_array(mentions.cast(_MENTIONS_SCHEMA)).alias("mentions"),
        )
        .join(notices, "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            "mentions",
            F.coalesce("notices", F.array()).alias("notices"),
        )
    )


def find_matching_blocks(
    docs: DataFrame, templates: LabelledTexts, threshold: float
) -> DataFrame:
    """Return every block-template pair whose ``containment`` is at least ``threshold``.

    Each row also has the document's ``row_key`` and ``doc_id``, the block's ``start``, the
    ``template`` index and its ``label``.
    """
    return _containment_join(
        _extract_known_words(docs, _build_vocabulary(templates)), templates, threshold
    )


def _containment_join(
    tokenized_docs: DataFrame, templates: LabelledTexts, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vocabulary = _sort_vocabulary_by_frequency(
        tokenized_docs, _build_vocabulary(templates)
    )
    postings = _build_postings(templates, vocabulary, threshold)
    inverted_index = create_local_df(
        tokenized_docs.sparkSession, postings, StructType.fromDDL(_POSTINGS_SCHEMA)
    )

    n_tokens = F.size("tokens")
    min_overlap = F.col("needed")
    length_filter = n_tokens >= min_overlap
    prefix_filter = F.col("block_at") <= n_tokens - min_overlap
    max_remaining = (
        F.least(n_tokens - F.col("block_at"), F.size("wanted") - F.col("template_at"))
        - 1
    )
    overlap = F.size(F.array_intersect("tokens", "wanted"))
    return (
        _build_candidate_blocks(tokenized_docs, vocabulary, postings)
        .select("*", F.posexplode("tokens").alias("block_at", "token"))
        .join(broadcast_if_small(inverted_index), ["token", "stride"])
        .filter(length_filter & prefix_filter)
        .groupBy(
            "row_key",
            "doc_id",
            "start",
            "template",
            "label",
            "needed",
            "tokens",
            "wanted",
        )
        .agg(
            F.count("*").alias("seen"),
            F.max("block_at").alias("block_at"),
            F.max("template_at").alias("template_at"),
        )
        .filter(F.col("seen") + max_remaining >= min_overlap)
        .filter(overlap >= min_overlap)
        .withColumn("containment", overlap / F.size("wanted"))
        .select("row_key", "doc_id", "start", "template", "label", "containment")
    )


def _resolve_competing_matches(
    matches: DataFrame, templates: LabelledTexts, threshold: float
) -> DataFrame:
    """Keep the highest-scoring matches among nearby matches from the same template family.

    The score is the number of template words found minus the number missing.
    """
    word_sets = [set(_split_words(text)) for _, text in templates]
    families = list(range(len(templates)))
    for a, b in combinations(families, 2):
        if len(word_sets[a] & word_sets[b]) >= threshold * min(
            len(word_sets[a]), len(word_sets[b])
        ):
            families = [
                families[a] if family == families[b] else family for family in families
            ]
    max_strides = dict(
        sorted(
            (family, _compute_stride(text))
            for family, (_, text) in zip(families, templates)
        )
    )

    def lookup_by_template(values: list[int]) -> Column:
        return F.get(F.lit(values).cast("array<int>"), "template")

    score = F.round(
        (2 * F.col("containment") - 1) * lookup_by_template(list(map(len, word_sets)))
    )
    # Bucket by the family's largest stride, so a block with only part of a notice is at most one
    # bucket away from a block that contains all of it.
    bucket = F.floor(
        F.col("start")
        / lookup_by_template([max_strides[family] for family in families])
    )
    family_window = Window.partitionBy("row_key", lookup_by_template(families))
    neighbour_window = family_window.orderBy(bucket).rangeBetween(-1, 1)
    best_matches = matches.withColumn(
        "is_best", score == F.max(score).over(neighbour_window)
    ).filter("is_best")
    return best_matches.select("row_key", "label", "containment", "start")


def _find_longest_names(tokenized_docs: DataFrame, names: LabelledTexts) -> DataFrame:
    """Return the ``label`` of the longest licence name matching at each ``start`` position."""
    words, start = F.col("words"), F.col("start")
    labels_by_name = {" ".join(_split_words(name)): label for label, name in names}
    first_words = sorted({name.partition(" ")[0] for name in labels_by_name})
    lengths = sorted(
        {name.count(" ") + 1 for name in labels_by_name} | {1}, reverse=True
    )
    label_map = F.map_from_arrays(
        _string_array_literal(labels_by_name),
        _string_array_literal(labels_by_name.values()),
    )

    def match_name(word: Column, start: Column) -> Column:
        ngrams = (F.array_join(F.slice(words, start + 1, n), " ", "?") for n in lengths)
        label = F.coalesce(*(F.try_element_at(label_map, ngram) for ngram in ngrams))
        return F.when(
            word.isin(first_words), F.struct(label.alias("label"), start.alias("start"))
        )

    return (
        tokenized_docs.select(
            "row_key", F.inline(F.array_compact(F.transform(words, match_name)))
        )
        .dropna(subset=["label"])
        .select("row_key", "label", F.lit(1.0).alias("containment"), start.cast("long"))
    )


def _string_array_literal(values: Iterable[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _compute_stride(template: str) -> int:
    return max(1 << (len(_split_words(template)) - 1).bit_length(), _MIN_STRIDE)


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _build_vocabulary(texts: LabelledTexts) -> set[str]:
    return {word for _, text in texts for word in _split_words(text)}


def _extract_known_words(docs: DataFrame, vocabulary: set[str]) -> DataFrame:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    known_words = F.transform(words, lambda word: F.when(word.isin(vocabulary), word))
    return stored(docs.select(row_key(), doc_id(), known_words.alias("words")))


def _find_mentions(label: str, phrase: str) -> Column:
    phrase_words = _split_words(phrase)
    words = F.col("words")
    has_all_words = reduce(
        and_, (F.array_contains(words, word) for word in phrase_words)
    )

    def match_phrase(word: Column, start: Column) -> Column:
        is_match = (word == phrase_words[0]) & (
            F.slice(words, start + 1, len(phrase_words)) == F.lit(phrase_words)
        )
        return F.when(
            is_match, F.struct(start.alias("start"), F.lit(label).alias("label"))
        )

    return F.when(
        has_all_words, F.array_compact(F.transform(words, match_phrase))
    ).otherwise(F.array())


def _sort_vocabulary_by_frequency(
    tokenized_docs: DataFrame, vocabulary: set[str]
) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency.

    Other words are not counted because they cannot contribute to an overlap.
    """
    words = tokenized_docs.select(F.explode("words").alias("word"))
    counts = dict(
        words.filter(F.col("word").isin(vocabulary)).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_postings(
    templates: LabelledTexts, vocabulary: list[str], threshold: float
) -> list[_Posting]:
    word_to_token = {word: token for token, word in enumerate(vocabulary, 1)}
    postings = []
    for template_index, (label, text) in enumerate(templates):
        words = _split_words(text)
        tokens = sorted({word_to_token[word] for word in words})
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        stride = _compute_stride(text)
        postings += [
            _Posting(
                token, stride, template_index, position, label, min_overlap, tokens
            )
            for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1])
        ]
    return postings


def _build_candidate_blocks(
    tokenized_docs: DataFrame, vocabulary: list[str], postings: list[_Posting]
) -> DataFrame:
    """Return the blocks containing a template prefix word, with their sorted distinct ``tokens``."""
    words = F.col("words")
    vocabulary_array = _string_array_literal(vocabulary)

    def get_prefix_words(stride: int | None = None) -> list[str]:
        return sorted(
            {vocabulary[p.token - 1] for p in postings if stride in (None, p.stride)}
        )

    def match_prefix_word(word: Column, position: Column) -> Column:
        return F.when(word.isin(get_prefix_words()), position)

    def build_block(stride: int, start: Column) -> Column:
        known_words = F.filter(
            F.slice(words, start + 1, 2 * stride), lambda word: word.isin(vocabulary)
        )
        tokens = F.transform(
            F.array_distinct(known_words),
            lambda word: F.array_position(vocabulary_array, word),
        )
        return F.struct(F.lit(stride), start, F.sort_array(tokens)).cast(_BLOCK_SCHEMA)

    def build_blocks_for_stride(stride: int) -> Column:
        hits = F.filter(
            "hits", lambda pos: F.get(words, pos).isin(get_prefix_words(stride))
        )
        block_starts = F.transform(hits, lambda pos: pos - pos % stride)
        previous_starts = F.transform(
            block_starts, lambda start: F.greatest(start - stride, F.lit(0))
        )
        return F.transform(
            F.array_union(block_starts, previous_starts),
            lambda start: build_block(stride, start),
        )

    strides = sorted({posting.stride for posting in postings} or {_MIN_STRIDE})
    return (
        tokenized_docs.withColumn(
            "hits",
            evaluate_once(F.array_compact(F.transform(words, match_prefix_word))),
        )
        .filter(F.size("hits") > 0)
        .select(
            "row_key",
            "doc_id",
            F.inline(F.concat(*map(build_blocks_for_stride, strides))),
        )
    )
