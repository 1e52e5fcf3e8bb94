"""Heuristic quality rules, declared as thresholds and compiled into row-level Spark expressions."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.llm.tables import WORD_PATTERN, doc_id, evaluate_once, text_or_empty
from firmpanel.schemas import has_column

StopWords = Mapping[str, Sequence[str]]


class QualityRule(NamedTuple):
    """Inclusive bounds on the ``count`` column, or on its ratio to the ``per`` column.

    If ``only_if`` is set, the rule applies only to rows where that column is true.
    """

    name: str
    count: str
    per: str | None = None
    minimum: float = 0
    maximum: float = float("inf")
    only_if: str | None = None


# Most thresholds are those published for the Gopher corpus (Rae et al., 2021).
STANDARD_RULES = (
    QualityRule("too_short", "n_words", minimum=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", maximum=0.5),
    QualityRule("word_length", "word_chars", per="n_words", minimum=3, maximum=10),
    QualityRule("symbols", "n_symbols", per="n_words", maximum=0.1),
    QualityRule("few_letters", "n_letter_words", per="n_words", minimum=0.8),
    QualityRule(
        "few_stop_words",
        "n_stop_words",
        per="n_words",
        minimum=0.02,
        only_if="has_stop_list",
    ),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", maximum=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = {
    "en": "the be to of and that have with in is it for".split(),
    "de": "der die das und den von zu mit ist nicht ein".split(),
    "fr": "de la le les et des un une que est pour".split(),
    "es": "de la que el en y los las del por con una".split(),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    stop_words: StopWords = STOP_WORDS,
) -> DataFrame:
    """Return the :func:`compute_text_counts` columns, ``failed_rules`` and a ``kept`` flag per row.

    Requires no shuffle or UDF. A ratio with zero words or lines as its denominator is 0.
    """
    rule_failures = [F.when(~_passes_rule(rule), F.lit(rule.name)) for rule in rules]
    failed_rules = F.array_compact(F.array(*rule_failures).cast("array<string>"))
    return compute_text_counts(docs, stop_words).select(
        "*",
        failed_rules.alias("failed_rules"),
        (F.size(failed_rules) == 0).alias("kept"),
    )


def compute_text_counts(
    docs: DataFrame, stop_words: StopWords = STOP_WORDS
) -> DataFrame:
    """Return each input row's ``doc_id`` and the count columns that rules can reference.

    Words are split on ASCII whitespace, and lines without a word are ignored. ``n_dup_lines``
    counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once in the text. All counts are 0 for null or empty text. Rows
    are processed independently, so duplicate rows and ids are allowed, and empty input yields empty
    output. Even very long texts are loaded fully into memory, with arrays of their words and lines.

    ``has_stop_list`` is false when ``stop_words`` does not apply to a text: either its ``lang`` has
    no stop word list, or ``lang`` is missing or null and the text is not mostly ASCII.
    Other columns are ignored.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    no_letter_pattern = F.lit(r"\s[^\p{L}\s]++(?!\S)")

    def filter_by_regex(values: Column, pattern: str) -> Column:
        return F.filter(values, lambda value: value.rlike(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("triples")),
        "n_letter_words": F.size(words)
        - F.regexp_count(F.concat(F.lit(" "), text), no_letter_pattern),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(expand_case_variants(stop_words)))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(filter_by_regex(lines, r"\A\s*[-*•‣◦]\s")),
        "n_ellipsis_lines": F.size(filter_by_regex(lines, r"(\.\.\.|…)\s*\z")),
    }
    lang = (F.col("lang") if has_column(docs, "lang") else F.lit(None)).cast("string")
    is_mostly_ascii = F.octet_length(text_or_empty()) <= 1.5 * F.length(text_or_empty())
    has_stop_list = F.coalesce(lang.isin(list(stop_words)), is_mostly_ascii).alias(
        "has_stop_list"
    )
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return (
        docs.select(doc_id(), text_or_empty(), has_stop_list)
        .withColumn(
            "lines", evaluate_once(filter_by_regex(F.split(text, "\n"), WORD_PATTERN))
        )
        .withColumn(
            "words", evaluate_once(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        )
        .withColumn("hashes", evaluate_once(_sorted_trigram_hashes(words)))
        .withColumn(
            "triples", evaluate_once(_colliding_trigrams(words, F.col("hashes")))
        )
        .select("doc_id", *count_cols, "has_stop_list")
    )


def expand_case_variants(stop_words: StopWords) -> list[str]:
    """Return all stop words in both their original and capitalized forms."""
    words = {word for lang_words in stop_words.values() for word in lang_words}
    return sorted(words | {word.capitalize() for word in words})


def _passes_rule(rule: QualityRule) -> Column:
    value = F.col(rule.count)
    if rule.per:
        value = coalesce_zero(F.try_divide(value, F.col(rule.per)))
    in_range = value.between(rule.minimum, rule.maximum)
    return in_range | ~F.col(rule.only_if) if rule.only_if else in_range


def _sorted_trigram_hashes(words: Column) -> Column:
    """Return trigrams as sorted longs, with the hash in the high bits and start index in the low bits."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def pack_trigram(word: Column, start: Column) -> Column:
        trigram_hash = F.hash(word, F.get(words, start + 1), F.get(words, start + 2))
        return F.shiftleft(trigram_hash.cast("long"), 32) + start

    return F.sort_array(F.transform(first_words, pack_trigram))


def _colliding_trigrams(words: Column, hashes: Column) -> Column:
    """Return the text and start index of trigrams that share a hash, sorted for exact comparison."""

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram_text = F.concat_ws(" ", F.slice(words, start + 1, 3))
        return F.struct(trigram_text.alias("words"), start.alias("start"))

    colliding = _filter_adjacent_duplicates(
        hashes, lambda packed: F.shiftright(packed, 32)
    )
    return F.sort_array(F.transform(colliding, unpack_trigram))


def _count_words_in_repeats(trigrams: Column) -> Column:
    starts = _filter_adjacent_duplicates(trigrams, lambda trigram: trigram["words"])[
        "start"
    ]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _filter_adjacent_duplicates(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(value: Column, index: Column) -> Column:
        prev_key, next_key = (key(F.get(values, index + offset)) for offset in (-1, 1))
        return (key(value) == prev_key) | (key(value) == next_key)

    return F.filter(values, has_adjacent_duplicate)
