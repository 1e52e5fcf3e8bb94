"""Tests that duplicate detection avoids a full shuffle when the keys are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from firmpanel.operators.duplicates import find_duplicate_rows
from firmpanel.operators.joins import BROADCAST_SETTING, join_lookup
from firmpanel.operators.queries import duplicate_rows_any_year
from firmpanel.plans.duplicates import audit_duplicates
from firmpanel.quality.register import find_duplicate_conflicts
from firmpanel.sources.sinks import YEAR_PARTITION_COLS, append_rows
from tests.builders import month, register
from tests.comparing import assert_rows_equal, collect_rows
from tests.settings import sql_settings
from tests.test_scaling import get_query_plan

UNIQUE_ROWS = [(f"once{n}", 2026, 1 + n % 6) for n in range(10_000)]
DUPLICATE_ROWS = 2 * [(f"twice{n}" if n else None, 2026, 1 + n % 6) for n in range(300)]


@pytest.fixture(autouse=True)
def small_budget(spark):
    """Set the broadcast limit to fit a Bloom filter of a few hundred keys, but not the keys themselves."""
    broadcast_conf = {
        BROADCAST_SETTING: "3000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(spark, broadcast_conf):
        yield


def max_shuffle_rows(df, capsys) -> float:
    df.collect()
    df.explain("formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    return max(map(float, row_counts))


@pytest.mark.parametrize("n_placeholders", [0, 2000])
def test_audit_shuffles_few_non_duplicate_rows(spark, tmp_path, capsys, n_placeholders):
    duplicates = DUPLICATE_ROWS + [("0000000000", 2026, 1)] * n_placeholders
    append_rows(
        register(spark, *(month(*key) for key in UNIQUE_ROWS + duplicates)),
        tmp_path,
        YEAR_PARTITION_COLS,
    )
    audit = audit_duplicates(spark, tmp_path, [2026])
    assert_rows_equal(audit.rows.select("inn", "year", "month"), duplicates)
    assert collect_rows(audit.summary) == [
        (2026, len(duplicates), len(set(duplicates)))
    ]
    assert max_shuffle_rows(audit.rows, capsys) < len(DUPLICATE_ROWS) + 0.02 * len(
        UNIQUE_ROWS
    )


def test_conflict_report_shuffles_few_non_duplicate_rows(spark, capsys):
    duplicates = [key for key in DUPLICATE_ROWS if None not in key]
    conflicts_df = find_duplicate_conflicts(
        register(spark, *(month(*key) for key in UNIQUE_ROWS + duplicates))
    )
    assert_rows_equal(
        conflicts_df.select("inn", "year", "month"), list(set(duplicates))
    )
    assert max_shuffle_rows(conflicts_df, capsys) < len(duplicates) + 0.02 * len(
        UNIQUE_ROWS
    )


@pytest.mark.parametrize("budget", ["0", "100", "400"])
def test_finds_all_duplicates_when_bloom_filter_is_saturated_or_too_large(
    spark, budget
):
    df = spark.range(1000).withColumn("key", F.col("id") % 700)
    with sql_settings(spark, {BROADCAST_SETTING: budget}):
        duplicates_df = find_duplicate_rows(df, ["key"])
    assert_rows_equal(
        duplicates_df, [(n, n % 700) for n in range(1000) if n % 700 < 300]
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("cast(id AS int)", "id"),
        ("concat('a', id) COLLATE UTF8_LCASE", "concat('A', id) COLLATE UTF8_LCASE"),
        ("id * 0.0D", "id * -0.0D"),
    ],
)
def test_selective_join_matches_equal_keys_with_different_representations(
    spark, left, right
):
    df = spark.range(1000).withColumn("key", F.expr(left))
    lookup_df = spark.range(300).withColumn("key", F.expr(right))
    joined_df = join_lookup(df, lookup_df, ["id", "key"], selective=True)
    assert_rows_equal(joined_df.select("id"), [(n,) for n in range(300)])


def test_selective_left_join_keeps_unmatched_rows(spark):
    lookup_df = spark.range(300).withColumn("found", F.lit(True))
    joined_df = join_lookup(
        spark.range(1000), lookup_df, ["id"], "left", selective=True
    )
    assert_rows_equal(joined_df, [(n, True if n < 300 else None) for n in range(1000)])


def test_duplicate_rows_any_year_avoids_shuffle_when_most_rows_are_duplicates(run_on):
    duplicates = [
        (str(n), year, 1 + n % 12) for n in range(2_000) for year in (2024, 2025)
    ]
    duplicates += [("0000000000", 2026, 1)] * 1_000
    rows = [month(*key) for key in UNIQUE_ROWS[:200] + duplicates]
    duplicates_df = run_on(duplicate_rows_any_year, firm_months=rows)
    assert ") Exchange" not in get_query_plan(duplicates_df)
    assert get_query_plan(duplicates_df).count("ReadSchema") == 1
    assert_rows_equal(duplicates_df.select("inn", "year", "month"), duplicates)


def test_common_duplicates_above_broadcast_limit_shuffle_only_candidate_unique_rows(
    spark, capsys
):
    df = spark.range(60_400).withColumn("key", F.col("id") % 30_400)
    duplicates_df = find_duplicate_rows(df, ["key"], common=True)
    assert max_shuffle_rows(duplicates_df, capsys) < 0.05 * 60_400
    assert_rows_equal(
        duplicates_df, [(n, n % 30_400) for n in range(60_400) if n % 30_400 < 30_000]
    )


@pytest.mark.parametrize("budget", ["0", "100", "3000"])
def test_common_duplicates_preserve_null_keys_and_identical_rows(spark, budget):
    keys = [
        (None, 1),
        ("A", None),
        (None, None),
        ("", 1),
        *((str(n), 1) for n in range(300)),
    ]
    duplicates = (
        2 * [month(inn, 2024, month_num) for inn, month_num in keys]
        + [month("0", None, 1)] * 500
    )
    unique_rows = [
        month(*key) for key in [(None, 2024, 2), ("B", 2024, None), *UNIQUE_ROWS[:80]]
    ]
    with sql_settings(spark, {BROADCAST_SETTING: budget}):
        duplicates_df = find_duplicate_rows(
            register(spark, *duplicates, *unique_rows), ["month", "inn"], common=True
        )
    assert duplicates_df.schema == register(spark).schema
    assert_rows_equal(duplicates_df, collect_rows(register(spark, *duplicates)))


@pytest.mark.parametrize(
    ("n_rows", "n_keys", "n_found"), [(0, 1, 0), (9, 9, 0), (9, 3, 9)]
)
def test_common_duplicates_handle_empty_all_unique_and_all_duplicate_input(
    spark, n_rows, n_keys, n_found
):
    df = spark.range(n_rows).withColumn("key", F.col("id") % n_keys)
    assert find_duplicate_rows(df, ["key"], common=True).count() == n_found
