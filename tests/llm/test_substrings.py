"""Tests for substring deduplication against a pure-Python count of every sliding window."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from firmpanel.llm.substrings import (
    build_count_min_sketch,
    is_probable_duplicate,
    remove_repeated_passages,
)
from firmpanel.llm.tables import WORD_PATTERN
from firmpanel.llm.tallies import KEY_BITS, Routes, sum_counters, merge_messages
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def brute_force_substring_dedup(rows, window_size):
    words_per_doc = [re.findall(WORD_PATTERN, text or "") for _, text in rows]
    windows_per_doc = [
        list(zip(*(words[shift:] for shift in range(window_size))))
        for words in words_per_doc
    ]
    counts = Counter(window for windows in windows_per_doc for window in windows)
    for (doc_id, _), words, windows in zip(rows, words_per_doc, windows_per_doc):
        removed_positions = {
            i + n
            for i, window in enumerate(windows)
            if counts[window] > 1
            for n in range(window_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        ranges = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), ranges, cleaned_text


@pytest.mark.parametrize("counters_per_window", [4.0, 0.01])
def test_injected_duplicates_and_edge_cases_match_brute_force_at_any_sketch_width(
    spark, counters_per_window
):
    passage = generate_text(1, 60)
    below_threshold = generate_text(2, 34)
    at_threshold = generate_text(3, 35)
    rows = [
        (
            1,
            f"{generate_text(10, 20)} {passage} {generate_text(11, 20)} {below_threshold}",
        ),
        (
            2,
            passage.replace(" ", " \n") + f"\t{generate_text(12, 5)} {below_threshold}",
        ),
        (3, f"{at_threshold} {generate_text(13, 3)} {at_threshold}"),
        (4, passage.upper()),
        (5, "again " * 35),
        (6, "more " * 36),
        *make_edge_case_rows(),
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), 35, counters_per_window
    )
    expected = list(brute_force_substring_dedup(rows, 35))
    assert [row[2] for row in expected[:6]] == [60, 60, 70, 0, 0, 36]
    assert_rows_equal(cleaned_df, expected)


@pytest.mark.parametrize("max_fan_out", [8, 3, 2], ids=["one level", "two", "three"])
def test_random_small_vocabulary_texts_match_brute_force(spark, max_fan_out):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(150)]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), 9, max_fan_out=max_fan_out
    )
    assert_rows_equal(cleaned_df, brute_force_substring_dedup(rows, 9))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows)),
        brute_force_substring_dedup(rows, 35),
    )


def count_keys(keys):
    return sum_counters(
        keys, np.empty((len(keys), 0), np.uint64), np.zeros(len(keys), bool)
    )[0]


def random_keys(n_keys):
    return np.random.default_rng(0).integers(1 << KEY_BITS, size=n_keys)


def test_merged_sketches_never_underestimate_and_filter_most_unique_keys():
    keys = np.resize(random_keys(20_000), 20_500)
    width = 8 * len(keys)
    blocks = [count_keys(chunk) for chunk in np.array_split(keys, 7)]
    sketches = [build_count_min_sketch(block, width)[0] for block in blocks]
    routes = Routes(2 * width, 5, 1)
    merged_sketch, merged_indices = merge_messages(
        pa.concat_tables(map(routes.messages, sketches, range(7)))
    )
    assert all(
        map(
            np.array_equal,
            merged_sketch,
            build_count_min_sketch(count_keys(keys), width)[0],
        )
    )

    is_candidate = is_probable_duplicate(
        blocks[0], width, merged_sketch.twice[merged_indices[: len(sketches[0].keys)]]
    )
    is_duplicate = np.isin(blocks[0].keys, keys[:500])
    assert is_duplicate.sum() == 500 and is_candidate[is_duplicate].all()
    assert is_candidate[~is_duplicate].mean() < 0.02


@pytest.mark.parametrize("n_shards", [100, 100_000, 12_000_000])
def test_routing_bounds_fan_out_and_colocates_keys_for_any_shard_count(n_shards):
    routes = Routes.to(n_shards, 1 << KEY_BITS, 1000)
    key_counts = count_keys(random_keys(400_000))
    assert len(routes.messages(key_counts, sender=0)) <= 1000

    def get_destination_shard(sender):
        for level in range(1, routes.n_levels + 1):
            message = routes.messages(count_keys(key_counts.keys[-1:]), sender, level)
            (sender,) = message["receiver"].to_pylist()
        return sender

    (shard,) = set(map(get_destination_shard, range(0, 3 * n_shards, n_shards // 7)))
    assert shard >= 0.99 * (n_shards - 1)


def test_texts_are_shuffled_once_and_no_stage_is_recomputed(spark, tmp_path):
    documents(spark, [(n, generate_text(n % 3, 50)) for n in range(9)]).write.parquet(
        str(tmp_path / "d")
    )
    cleaned_df = remove_repeated_passages(spark.read.parquet(str(tmp_path / "d")))
    cleaned_df.collect()
    plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("GroupsInArrow") == 5
    assert "ENSURE_REQUIREMENTS" not in plan
