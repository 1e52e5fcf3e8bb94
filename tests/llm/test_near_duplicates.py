"""Tests for near-duplicate clustering against a brute-force Python comparison of all pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from firmpanel.llm import comparisons, near_duplicates
from firmpanel.llm.components import connected_components
from firmpanel.llm.crowds import build_prefix_groups
from firmpanel.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from firmpanel.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
    table,
)


def shingles(text, width=5):
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def reference_similarity(a, b):
    weight_pair_counts = Counter((a[shingle], b[shingle]) for shingle in a | b)
    return sum(
        count
        / sum(
            n * max(x / weight_a, y / weight_b)
            for (x, y), n in weight_pair_counts.items()
        )
        for (weight_a, weight_b), count in weight_pair_counts.items()
        if weight_a and weight_b
    )


def brute_force_clusters(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if reference_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8 - 1e-12:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def make_near_duplicate_rows():
    """Return shuffled rows: variants of one text, cumulative edits, shared boilerplate and unrelated texts."""
    rng = random.Random(0)
    variants = [
        replace_words(
            generate_text(1, 150),
            rng.sample(range(150), rng.randint(0, 6)),
            f"v{n % 25}-",
        )
        for n in range(60)
    ]
    edits = [
        replace_words(generate_text(2, 120), range(5, 5 + 12 * n, 6)) for n in range(9)
    ]
    boilerplate = [
        f"{generate_text(3, 100)} {generate_text(100 + n, 4 + 2 * n)}"
        for n in range(25)
    ]
    texts = (
        variants + edits + boilerplate + [generate_text(200 + n, 80) for n in range(10)]
    )
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize("seed", range(5))
def test_signatures_estimate_probability_jaccard(seed):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("abcdefghijkl", range(1, 13), k=n)) for n in (25, 60)]
    shingle_sets = build_weighted_shingles(pa.array(texts), 1)
    expected = reference_similarity(*(shingles(text, 1) for text in texts))
    signature_a, signature_b = compute_signatures(shingle_sets, 4096)
    assert probability_jaccard(shingle_sets[0], shingle_sets[1]) == pytest.approx(
        expected
    )
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_batch():
    texts = [generate_text(1, 3000), "", "one", generate_text(2, 40)]
    batch_signatures = compute_signatures(
        build_weighted_shingles(pa.array(texts), 5), 64
    )
    for text, expected in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_weighted_shingles(pa.array([text]), 5), 64)
            == expected
        ).all()


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    expected = brute_force_clusters(rows)
    assert 20 < len({row[1] for row in expected}) < 80
    assert_rows_equal(cluster_near_duplicates(documents(spark, rows)), expected)


def test_clusters_match_brute_force_with_large_mixed_buckets(
    spark, tight_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_FEW_TEXTS", 30)
    monkeypatch.setattr(comparisons, "_SIDE_TEXTS", 4)
    rows = make_near_duplicate_rows()
    large_bucket_config = Similarity(n_bands=12, band_size=1)
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows), large_bucket_config),
        brute_force_clusters(rows),
    )


def get_regrouping_assignments(spark, texts, threshold, label_fn=lambda node: node):
    """Return the prefix groups each text in an oversized bucket joins as a probe and as a member."""
    labels_df = table(
        spark, [(n, label_fn(n)) for n in range(len(texts))], "node long, label long"
    )
    nodes_df = table(spark, enumerate(texts), "node long, text string").repartition(3)
    probe_groups = defaultdict(set)
    member_groups = defaultdict(set)
    for row in build_prefix_groups(labels_df, nodes_df, 5, threshold).collect():
        probe_groups[row.node] |= {row.group} if row.is_probe else set()
        member_groups[row.node] |= {row.group} if row.is_member else set()
    return probe_groups, member_groups


def make_template_pages(n_pages):
    """Return pages made of a shared template and two snippets from a pool that grows with `n_pages`."""
    rng = random.Random(0)
    snippets = [generate_text(1 + n, 30) for n in range(n_pages // 4)]
    return [
        (n, " ".join([generate_text(0, 200), *rng.sample(snippets, 2)]))
        for n in range(n_pages)
    ]


def test_comparison_cost_scales_linearly_on_template_pages(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = comparisons._tiles

    def spy_tiles(groups_df):
        tile_row_counts[-1] += original_tiles(groups_df).count()
        return original_tiles(groups_df)

    monkeypatch.setattr(comparisons, "_tiles", spy_tiles)
    for n_pages in (1000, 4000):
        tile_row_counts.append(0)
        assert (
            cluster_near_duplicates(
                documents(spark, make_template_pages(n_pages))
            ).count()
            == n_pages
        )
    assert (
        tile_row_counts[1] < 4.6 * tile_row_counts[0] and tile_row_counts[1] < 20 * 4000
    )


def test_template_page_clusters_match_brute_force(spark):
    rows = make_template_pages(160)
    expected = brute_force_clusters(rows)
    assert 5 < sum(not row[-1] for row in expected) < 80
    assert_rows_equal(cluster_near_duplicates(documents(spark, rows)), expected)


def test_pages_sharing_only_a_template_need_no_comparisons(spark):
    pages = [f"{generate_text(0, 100)} {generate_text(n, 15)}" for n in range(1, 2000)]
    assert get_regrouping_assignments(spark, pages, 0.8) == ({}, {})


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_prefix_groups_cover_every_similar_pair_of_weighted_texts(spark, threshold):
    rng = random.Random(1)
    phrases = [generate_text(n, 12) for n in range(3)]
    texts = [
        " ".join(
            [
                *rng.choices(phrases, k=rng.randint(1, 6)),
                generate_text(10 + n, rng.randint(0, 60)),
            ]
        )
        for n in range(120)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if a * b % 2 == 0
        and reference_similarity(shingles(texts[a]), shingles(texts[b])) >= threshold
    ]
    # All odd-numbered texts are already assigned to the same cluster.
    probe_groups, member_groups = get_regrouping_assignments(
        spark, texts, threshold - 1e-9, lambda node: node % 2 or node
    )
    assert sum(bool(groups) for groups in probe_groups.values()) < 55
    assert all(
        probe_groups[a] & member_groups[b] or probe_groups[b] & member_groups[a]
        for a, b in edges
    )
    assert edges or threshold > 0.5


def test_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    boundary_rows = [
        (1, "a b c d e f g h"),
        (2, "A b c d e f g h i"),
        (3, "a b"),
        (4, "a  B"),
    ]
    assert_rows_equal(
        cluster_near_duplicates(
            documents(spark, boundary_rows + make_edge_case_rows())
        ),
        [
            *[(1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, True), (4, 3, 2, False)],
            *[(901, 901, 3, True), (902, 901, 3, False), (None, 901, 3, False)],
            *[(907, 907, 2, True), (907, 907, 2, False)],
            *[
                (doc_id, doc_id, 1, True)
                for doc_id in (903, None, 905, 905, 908, 909, -910)
            ],
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (6, replace_words(text, [50])),
        (6, other_text),
        (None, other_text),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "kept"),
        [(5, text, "extra"), (6, other_text, "extra")],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-1500, 0), 1500)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (-7, -7),
    ]
    labels = dict(
        collect_rows(connected_components(table(spark, edges, "a long, b long")))
    )
    assert Counter(labels.values()) == {labels[-1]: 1500, labels[500]: 301}
