"""Tests for benchmark decontamination against a brute-force Python check of every alignment."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from firmpanel.llm import spaced_seeds
from firmpanel.llm.benchmark_index import benchmark_coverage
from firmpanel.llm.decontamination import (
    find_benchmark_overlaps,
    detect_contamination,
    drop_contaminated,
)
from firmpanel.llm.spaced_seeds import OverlapRule, match_upper_bound, with_seeds
from firmpanel.llm.tables import join_salted
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
)
from tests.settings import sql_settings


def items(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def overlaps(text, item):
    doc_words = dict(enumerate(text.split()))
    item_words = item.split()
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            doc_words.get(pos) == word for pos, word in enumerate(item_words, offset)
        ]
        if any(sum(matches[start : start + 16]) >= 13 for start in range(len(matches))):
            return True
    return False


@pytest.mark.parametrize("filter_cells", [1 << 23, 2])
def test_matches_brute_force_at_any_filter_size(
    spark, monkeypatch, tight_broadcasts, filter_cells
):
    monkeypatch.setattr(spaced_seeds, "_MAX_CELLS", filter_cells)
    rng = random.Random(0)
    benchmark_rows = [(n, generate_text(n, 14 + 5 * n)) for n in range(4)]
    rows = []
    for n in range(150):
        item = benchmark_rows[n % 4][1]
        n_words = len(item.split())
        perturbed_item = replace_words(
            item, rng.sample(range(n_words), rng.randint(0, n_words // 2))
        )
        rows.append(
            (
                n,
                f"{generate_text(100 + n, n % 7)} {perturbed_item} {generate_text(300 + n, n % 5)}",
            )
        )
    expected = [(n, overlaps(text, benchmark_rows[n % 4][1])) for n, text in rows]
    assert 40 < sum(is_contaminated for _, is_contaminated in expected) < 110
    result_df = detect_contamination(
        documents(spark, rows), items(spark, benchmark_rows)
    )
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)


def test_tolerates_three_substitutions_per_window_but_not_four(spark):
    item = generate_text(1, 16)
    substitutions = [*combinations(range(16), 3), *combinations(range(16), 4)]
    docs_df = documents(
        spark,
        [
            (n, replace_words(item, positions))
            for n, positions in enumerate(substitutions)
        ],
    )
    result_df = detect_contamination(docs_df, items(spark, [(1, item)])).select(
        "doc_id", "contaminated"
    )
    assert_rows_equal(
        result_df,
        [(n, len(positions) == 3) for n, positions in enumerate(substitutions)],
    )


def test_upper_bound_prunes_almost_all_pairs_from_a_common_phrase(spark):
    def make_seeds_df(doc_ids, context_col):
        rows = [
            (
                n,
                f"{generate_text(n, 20)} {generate_text(0, 7)} {generate_text(n + 5000, 20)}",
            )
            for n in doc_ids
        ]
        seeded_df = with_seeds(documents(spark, rows).select("text"), OverlapRule())
        return seeded_df.select(F.inline("seeds")).select(
            "seed", F.col("around").alias(context_col)
        )

    hits_df = make_seeds_df(range(1, 201), "ours").join(
        make_seeds_df(range(201, 401), "theirs"), "seed"
    )
    assert hits_df.count() >= 40_000
    assert (
        hits_df.filter(match_upper_bound(F.col("ours"), F.col("theirs")) >= 13).count()
        < 100
    )


def test_locates_overlap_despite_case_punctuation_and_substitutions(spark):
    item = generate_text(1, 30)
    perturbed_item = replace_words(item, range(5, 30, 6)).upper().replace(" ", "”,\n")
    docs_df = documents(
        spark, [(1, f"{generate_text(2, 10)} {perturbed_item} {generate_text(3, 10)}")]
    )
    result_df = find_benchmark_overlaps(docs_df, items(spark, [(7, item)]))
    assert_rows_equal(result_df.drop("row_key"), [(1, "7", 30, 25, 10, 39, None)])


def test_short_items_and_edge_case_rows(spark):
    short_item = generate_text(1, 9)
    shorter_item = generate_text(2, 6)
    leaked_item = generate_text(907, 20)
    benchmark_rows = [
        (1, short_item),
        (2, shorter_item),
        (3, None),
        (4, ""),
        (5, leaked_item),
        (5, leaked_item),
    ]
    benchmark_rows += [(6, leaked_item), (None, generate_text(906, 15))]
    rows = [
        (1, f"see {short_item}"),
        (2, replace_words(short_item, [8])),
        (3, shorter_item),
        *make_edge_case_rows(),
    ]
    result_df = detect_contamination(
        documents(spark, rows), items(spark, benchmark_rows)
    )
    clean_ids = [2, 901, 902, 903, None, None, 905, 908, 909, -910]
    assert_rows_equal(
        result_df,
        [(1, True, 1, "1", 9), (905, True, 1, None, 15), *[(907, True, 2, "5", 20)] * 2]
        + [(3, True, 1, "2", 6)]
        + [(doc_id, False, 0, None, 0) for doc_id in clean_ids],
    )


def test_very_short_items_and_scripts_without_spaces(spark):
    question = (
        "下列哪一项不属于光合作用过程中产生的物质，请说明理由并举出两个相关例子？"
    )
    benchmark_df = items(
        spark, enumerate(["Not at all", "Who wrote this poem?", question, "?"], 1)
    )
    cases = {
        "NOT at all!": "1",
        "It is not at all clear.": None,
        "Guess who wrote this poem, and when.": "2",
        "Who wrote that poem?": None,
        question: "3",
        f"练习三{question.replace('哪', '那').replace('两', '三')}答案见后": "3",
        "光合作用过程中产生氧气。": None,
    }
    result_df = detect_contamination(documents(spark, enumerate(cases)), benchmark_df)
    assert_rows_equal(result_df.select("doc_id", "item_id"), enumerate(cases.values()))
    match_modes = {
        3: "as a whole document",
        4: "word for word",
        34: "with substitutions",
        0: "never",
    }
    assert_rows_equal(
        benchmark_coverage(benchmark_df).drop("item_id"), match_modes.items()
    )


def test_shared_instruction_yields_one_row_per_document_not_per_pair(spark):
    instruction = generate_text(0, 16)
    benchmark_df = items(
        spark,
        [(n, f"{instruction} q{n} {generate_text(n, 20)}") for n in range(100, 400)],
    )
    prefixes = [
        replace_words(f"{instruction} d{n}", range(3, 3 + n % 4)) for n in range(300)
    ]
    docs_df = documents(
        spark,
        [
            (n, f"{prefix} {generate_text(1000 + n, 30)}")
            for n, prefix in enumerate(prefixes)
        ],
    )
    result_df = find_benchmark_overlaps(docs_df, benchmark_df).select(
        "doc_id", "item_id", "matched_words"
    )
    assert_rows_equal(result_df, [(n, "100", 16 - n % 4) for n in range(300)])


def test_item_counts_are_exact_when_items_share_passages(spark, tight_broadcasts):
    rng = random.Random(2)
    prefixes = [
        generate_text(1, 18),
        generate_text(1, 14),
        generate_text(1, 11),
        generate_text(2, 13),
        "so",
    ]
    suffixes = [generate_text(3, 15), generate_text(4, 5), "end"]

    def random_text():
        body = " ".join(rng.choices(["what", "who", "is", "the"], k=4))
        return f"{rng.choice(prefixes)} {body} {rng.choice(suffixes)}"

    def perturb(text):
        positions = range(len(text.split()))
        return replace_words(text, rng.sample(positions, rng.randint(0, 4)))

    benchmark_rows = [(n % 55, random_text()) for n in range(60)]
    rows = [(n, perturb(random_text())) for n in range(70)]
    matched_item_ids = [
        {item_id for item_id, item in benchmark_rows if overlaps(text, item)}
        for _, text in rows
    ]
    expected = list(enumerate(map(len, matched_item_ids)))
    assert len({n_items for _, n_items in expected}) > 15
    result_df = detect_contamination(
        documents(spark, rows), items(spark, benchmark_rows)
    )
    assert_rows_equal(result_df.select("doc_id", "n_items"), expected)


def test_salted_join_spreads_skewed_seed_across_partitions(spark, tight_broadcasts):
    hits_df = spark.range(24_000).withColumn(
        "seed", F.when(F.col("id") % 2 == 0, F.col("id") % 500)
    )
    seeds_df = spark.range(1000).select((F.col("id") % 500).alias("seed"))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with sql_settings(spark, no_aqe_conf):
        joined_df = join_salted(hits_df.fillna(1), seeds_df, ["seed"], "id")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 48_000 and max(partition_sizes) < 8_000


def test_drop_contaminated_filters_by_text_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 40)), (1, generate_text(2, 40)), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, items(spark, [(1, generate_text(1, 20))]))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(1, generate_text(2, 40)), (None, None)]
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert drop_contaminated(documents(spark, rows), items(spark, [])).count() == 1
    assert detect_contamination(documents(spark, []), items(spark, rows)).count() == 0


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=["#######"])
