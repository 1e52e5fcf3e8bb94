"""Tests that task count grows with table size while rows per task stay bounded."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from firmpanel.operators.duplicates import deduplicate
from firmpanel.operators.queries import dedupe_firm_months
from firmpanel.plans.duplicates import deduplicate_year
from firmpanel.plans.maintenance import read_current_firm_months, upsert_firm_months
from firmpanel.schemas import LOADED_FIRM_MONTH
from firmpanel.sources.sinks import YEAR_PARTITION_COLS, replace_partitions
from firmpanel.streaming.batches import process_available_and_stop, read_parquet_stream
from firmpanel.streaming.dedupe import read_deduped, start_dedupe
from tests.builders import month, register, utc_datetime
from tests.comparing import assert_rows_equal, collect_rows
from tests.test_scaling import get_query_plan

TASK_ROWS = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the per-task row limit so a few thousand rows exercise the large-table code paths."""
    for module in ("operators", "plans"):
        monkeypatch.setattr(
            f"firmpanel.{module}.duplicates.TASK_ROWS", TASK_ROWS, raising=False
        )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def max_rows_per_file(folder: Path) -> int:
    return max(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_large_batch_is_shuffled_once_without_map_side_sort(
    spark, tmp_path, written_plans
):
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "output"
    for firm_ids, region in ((range(1_500), "5"), (range(1_000, 1_900), "1")):
        rows = [
            month(str(n), 2024, month_num, region=region)
            for n in firm_ids
            for month_num in (1, 1, 2)
        ]
        register(spark, *rows).write.mode("append").parquet(input_dir)
        process_available_and_stop(
            start_dedupe(
                read_parquet_stream(spark, input_dir, LOADED_FIRM_MONTH),
                str(output_dir),
            )
        )
        assert written_plans[-1].count(") Exchange") == 1
        assert ", Partial" not in written_plans[-1]
    assert_rows_equal(
        read_deduped(spark, str(output_dir)).select("inn", "month", "region"),
        [
            (str(n), month_num, "5" if n < 1_500 else "1")
            for n in range(1_900)
            for month_num in (1, 2)
        ],
    )
    assert max_rows_per_file(output_dir) <= TASK_ROWS


def test_large_month_is_deduplicated_across_multiple_tasks(
    spark, tmp_path, written_plans
):
    keys = [(str(n), 2024, 1) for n in range(1_500)] + [("A", 2024, 2)]
    rows = [
        month(*key, headcount=headcount) for key in keys for headcount in (1.0, 2.0)
    ]
    replace_partitions(
        register(spark, *rows), tmp_path / "register", YEAR_PARTITION_COLS
    )
    deduped_df = deduplicate_year(
        spark, tmp_path / "register", 2024, prefer=[F.desc("headcount")]
    )
    assert written_plans[-1].count(", Partial") == 1
    assert max_rows_per_file(tmp_path / "register_cleaned") <= TASK_ROWS
    assert_rows_equal(
        deduped_df.select("inn", "year", "month", "headcount"),
        [(*key, 2.0) for key in keys],
    )


def test_large_register_is_sorted_only_after_the_shuffle(run_on):
    rows = [
        month(str(n), 2024, 1, region=region) for n in range(3_000) for region in "21"
    ]
    deduped_df = run_on(dedupe_firm_months, firm_months=rows)
    assert get_query_plan(deduped_df).count(") Exchange") == 1
    assert ", Partial" not in get_query_plan(deduped_df)
    assert (
        max(Counter(deduped_df.select(F.spark_partition_id()).collect()).values())
        <= TASK_ROWS
    )
    assert_rows_equal(
        deduped_df.select("inn", "region"), [(str(n), "1") for n in range(3_000)]
    )


@pytest.mark.parametrize("together", [(), ("year", "month")])
def test_deduplicates_skewed_null_and_unsampled_keys(spark, monkeypatch, together):
    monkeypatch.setattr("firmpanel.operators.duplicates.TASK_ROWS", 4 * TASK_ROWS)
    rows = [
        month(inn, 2024, 1, headcount=float(n))
        for inn in ("0", None)
        for n in range(1_000)
    ]
    rows += [month(str(n % 700), 2024, None, headcount=float(n)) for n in range(1_000)]
    rows += [month("rare", 2023, month_num) for month_num in range(1, 13)]
    firm_months_df = register(spark, *rows)
    order_by = [F.desc("headcount")]
    deduped_df = deduplicate(
        firm_months_df, prefer=order_by, large=True, together=together
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(
        deduped_df
    ) and ", Partial" in get_query_plan(deduped_df)
    assert deduped_df.dtypes == firm_months_df.dtypes
    assert_rows_equal(
        deduped_df, collect_rows(deduplicate(firm_months_df, prefer=order_by))
    )


def test_large_load_is_upserted_without_map_side_sort(spark, tmp_path, written_plans):
    for year in (2025, 2024):
        rows = [
            month(str(n), 2024, 1, loaded_at=utc_datetime(year, 2, 1))
            for n in range(1_000)
        ]
        upsert_firm_months(register(spark, *rows), tmp_path)
        assert ", Partial" not in written_plans[-1]
    current_df = read_current_firm_months(spark, tmp_path).select("inn", "loaded_at")
    assert_rows_equal(
        current_df, [(str(n), utc_datetime(2025, 2, 1)) for n in range(1_000)]
    )
