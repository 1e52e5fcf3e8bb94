"""Tests for quality rules: text counts against a pure-Python reference, and one case per rule."""

import random
import re
from collections import Counter

from firmpanel.llm.quality import QualityRule, evaluate_quality, compute_text_counts
from firmpanel.llm.tables import WORD_PATTERN
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_quality_metrics(doc_id, text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_text_counts_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a\n",
        "😀 ",
        "# ",
        "\n",
        "\r\n",
        "\xa0",
        "\t",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(300)
    ] + make_edge_case_rows()
    counts_df = compute_text_counts(documents(spark, rows))
    assert_rows_equal(
        counts_df.select(counts_df.columns[:6]),
        [reference_quality_metrics(doc_id, text or "") for doc_id, text in rows],
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # This many distinct n-grams produce about 30 collisions among their 32-bit hashes.
    counts_df = compute_text_counts(
        documents(spark, [(1, " ".join(map(str, range(500_000))))])
    )
    assert_rows_equal(counts_df.select("n_words", "n_repeat_words"), [(500_000, 0)])


def test_each_rule_flags_its_violation(spark):
    lines = [f"The {generate_text(n, 9)}" for n in range(8)]
    clean_text = "\n".join(lines)
    cases = {
        "": clean_text,
        "too_short": "\n".join(lines[:4]),
        "repeated_phrases": " ".join(lines[:4] * 2),
        "word_length": f"{clean_text} {'x' * 600}",
        "symbols": f"{clean_text} a{'#' * 9}",
        "few_letters": f"{clean_text} {' '.join(map(str, range(1000, 1030)))}",
        "few_stop_words": "\n".join(f"Zebra{n} crossing{n}" for n in range(30)),
        "repeated_lines": "\nMenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    result_df = evaluate_quality(documents(spark, enumerate(cases.values())))
    expected = [(n, rule.split(), not rule) for n, rule in enumerate(cases)]
    assert_rows_equal(result_df.select("doc_id", "failed_rules", "kept"), expected)


def test_stop_word_rule_applies_only_to_languages_with_a_stop_word_list(spark):
    latin, cyrillic = (
        " ".join(f"{word}{n}" for n in range(60)) for word in ("słowo", "слово")
    )
    rows = [
        (1, cyrillic, None),
        (2, cyrillic, "ru"),
        (3, latin, "pl"),
        (4, latin, "en"),
    ]
    result_df = evaluate_quality(documents(spark, rows, "lang string")).select(
        "doc_id", "failed_rules"
    )
    assert_rows_equal(result_df, [(1, []), (2, []), (3, []), (4, ["few_stop_words"])])


def test_bounds_are_inclusive_and_zero_denominator_gives_zero_ratio(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", minimum=0.25, maximum=0.5)
    ]
    rows = [(1, "# a b c"), (2, "# a"), (3, "# # a"), (4, None)]
    result_df = evaluate_quality(documents(spark, rows), rules)
    assert_rows_equal(
        result_df.select("doc_id", "kept"),
        [(1, True), (2, True), (3, False), (4, False)],
    )


def test_empty_table_and_empty_rules(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
    assert evaluate_quality(documents(spark, [(1, None)]), rules=[]).first().kept


def test_plan_has_no_shuffle_or_python_udf_and_splits_each_text_once(
    spark, sample_tables
):
    filtered_df = evaluate_quality(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    ).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("Generate explode(array(regexp_extract_all(") == 1
