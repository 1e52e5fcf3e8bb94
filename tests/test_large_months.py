"""Tests that compacting or extending a register never shuffles a large month partition into one task."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmpanel.operators.parts import rebalance_with_salt, split_groups
from firmpanel.plans import maintenance
from firmpanel.plans.extension import read_plain_register, replace_sources
from firmpanel.schemas import LOADED_FIRM_MONTH
from firmpanel.sources.sinks import MONTH_PARTITION_COLS, append_rows
from tests.builders import month, register
from tests.comparing import assert_rows_equal, collect_rows
from tests.settings import sql_settings

LARGE_MONTH_SIZE = 100


@pytest.fixture(autouse=True)
def small_limits(spark, monkeypatch):
    """Lower size thresholds so small test partitions exercise the code paths meant for millions of rows."""
    monkeypatch.setattr(
        "firmpanel.operators.parts._GATHERED_ROWS", LARGE_MONTH_SIZE, raising=False
    )
    monkeypatch.setattr(
        maintenance, "_SMALL_MONTH_ROWS", LARGE_MONTH_SIZE, raising=False
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with sql_settings(spark, conf_overrides):
        yield


@pytest.mark.parametrize("n_small", [0, 5])
def test_compacts_large_months_without_shuffle(spark, tmp_path, monkeypatch, n_small):
    rows = [
        month(str(n), 2024, month_num)
        for n in range(LARGE_MONTH_SIZE)
        for month_num in (1, 2, 3)
    ]
    rows += [month(None, 2025, 1)] * n_small
    for _ in range(2):
        append_rows(register(spark, *rows), tmp_path / "in", MONTH_PARTITION_COLS)
    shuffled_row_counts = []

    def spy_split_groups(df, *args):
        shuffled_row_counts.append(df.count())
        return split_groups(df, *args)

    monkeypatch.setattr(maintenance, "split_groups", spy_split_groups)
    compacted_df = maintenance.compact_register(
        spark, tmp_path / "in", tmp_path / "out", LOADED_FIRM_MONTH
    )
    assert shuffled_row_counts == [2 * n_small]
    assert_rows_equal(compacted_df, collect_rows(register(spark, *rows, *rows)))
    task_ids = [
        file.name.split("-")[1] for file in (tmp_path / "out").rglob("*.parquet")
    ]
    assert len(set(task_ids)) == len(task_ids) == 3 + bool(n_small)


def test_replace_sources_rewrites_retained_rows_across_multiple_tasks(spark, tmp_path):
    retained_rows = [
        month(str(n), 2024, 1, source_tag="snapshot")
        for n in range(10 * LARGE_MONTH_SIZE)
    ]
    old_row, new_row = (month(inn, 2024, 1, source_tag="supplement") for inn in "AB")
    append_rows(
        register(spark, *retained_rows, old_row).coalesce(1),
        tmp_path,
        MONTH_PARTITION_COLS,
        gather=False,
    )
    replace_sources(register(spark, new_row), str(tmp_path))
    assert_rows_equal(
        read_plain_register(spark, str(tmp_path)),
        collect_rows(register(spark, *retained_rows, new_row)),
    )
    files = (tmp_path / "year=2024").rglob("*.parquet")
    assert (
        max(pq.read_metadata(file).num_rows for file in files) <= 4 * LARGE_MONTH_SIZE
    )


def test_rebalance_preserves_null_keys_duplicates_and_edge_case_columns(spark):
    rows = [month(str(n % 200), 2024, None) for n in range(3 * LARGE_MONTH_SIZE)] + [
        month("A", 2024, 1)
    ]
    edge_case_columns = {
        "notes": F.create_map(F.lit("firm"), "inn"),
        "line.1": F.lit(1),
    }
    input_df = register(spark, *rows).withColumns(edge_case_columns)
    rebalanced_df = rebalance_with_salt(input_df, MONTH_PARTITION_COLS)
    assert rebalanced_df.dtypes == input_df.dtypes
    assert sorted(map(repr, rebalanced_df.collect())) == sorted(
        map(repr, input_df.collect())
    )
