"""Tests for batch and history scan counts in the streaming jobs, and for edge-case rows."""

from datetime import date

import pytest

from firmpanel.operators.duplicates import deduplicate
from firmpanel.schemas import GRANT, LOADED_FIRM_MONTH
from firmpanel.streaming.batches import (
    BatchPartitionedTable,
    process_available_and_stop,
    read_parquet_stream,
)
from firmpanel.streaming.confirmations import read_confirmations, start_confirmations
from firmpanel.streaming.dedupe import read_deduped, start_dedupe
from firmpanel.streaming.history import BatchHistory
from tests.builders import make_grant, grants, month, register, utc_datetime
from tests.comparing import assert_rows_equal, collect_rows
from tests.test_scaling import get_query_plan

# Enough firms to exceed the number of keys that a lookup pushes down to the scan.
INNS = [str(n) for n in range(1_500)]

DAY = date(2023, 5, 20)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def dedupe(spark, tmp_path, output):
    """Return a function that deduplicates a new batch of register rows and returns the number of rows read."""

    def run_batch(*rows) -> int:
        register(spark, *rows).write.mode("append").parquet(str(tmp_path / "inbox"))
        query = start_dedupe(
            read_parquet_stream(spark, tmp_path / "inbox", LOADED_FIRM_MONTH), output
        )
        process_available_and_stop(query)
        return sum(progress.numInputRows for progress in query.recentProgress)

    return run_batch


@pytest.fixture
def confirm(spark, tmp_path, output):
    """Return a function that runs the confirmations job on a new batch of grants and register rows."""

    def run_batch(grant_rows, register_rows) -> None:
        grants(spark, *grant_rows).write.mode("append").parquet(
            str(tmp_path / "grants")
        )
        register(spark, *register_rows).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        grant_stream = read_parquet_stream(spark, tmp_path / "grants", GRANT)
        register_stream = read_parquet_stream(
            spark, tmp_path / "inbox", LOADED_FIRM_MONTH
        )
        process_available_and_stop(
            start_confirmations(grant_stream, register_stream, output)
        )

    return run_batch


def test_history_lookup_adds_at_most_one_batch_scan(spark, dedupe, output):
    january, february = (
        [month(inn, 2024, month_num) for inn in INNS] for month_num in (1, 2)
    )
    # Every batch is scanned twice: once to size the tasks and once to write the rows.
    assert dedupe(*january) == 2 * len(january)
    assert dedupe(*january, *february) == 3 * len(january + february)
    assert read_deduped(spark, output).count() == len(january + february)


def test_stored_keys_are_looked_up_once_and_only_for_late_firms(dedupe, monkeypatch):
    captured_dfs = []

    def spy_deduplicate(df, **options):
        captured_dfs.append(df)
        return deduplicate(df, **options)

    monkeypatch.setattr("firmpanel.streaming.dedupe.deduplicate", spy_deduplicate)
    dedupe(month("A", 2024, 1), month("B", 2024, 1))
    dedupe(month("A", 2024, 1), month("A", 2024, 2), month("B", 2024, 2))
    stored_df = captured_dfs[-1].filter("batch IS NOT NULL")
    assert_rows_equal(stored_df.select("inn", "year", "month"), [("A", 2024, 1)])
    assert not stored_df.inputFiles()


def test_keys_with_nulls_are_deduplicated_only_within_their_batch(
    spark, dedupe, output
):
    null_keys = [(None, 2024, 1), ("A", None, 1), ("A", 2024, None), (None, None, None)]
    non_null_keys = [("A", 2024, 1), ("", 2024, 1), ("A", -1, 0), ("A", 2023, 13)]
    dedupe()
    for region in "21":
        dedupe(*(month(*key, region=region) for key in 2 * (null_keys + non_null_keys)))
    dedupe()
    assert_rows_equal(
        read_deduped(spark, output).select("inn", "year", "month", "region"),
        [(*key, "2") for key in null_keys + non_null_keys]
        + [(*key, "1") for key in null_keys],
    )


def test_batch_is_scanned_once_for_grants_and_once_for_register_rows(
    spark, confirm, monkeypatch
):
    df_class = type(spark.range(0))
    plans = []
    original_checkpoint = df_class.checkpoint
    original_write = BatchPartitionedTable.write

    def spy_checkpoint(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    def spy_write(table, df, batch_id):
        plans.append(get_query_plan(df))
        original_write(table, df, batch_id)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(BatchPartitionedTable, "write", spy_write)
    confirm([make_grant(1, "A", DAY)], [month("A", 2023, 5)])
    assert sum(plan.count("ReadSchema") for plan in plans) == 2


def test_confirmations_query_history_only_for_months_in_earlier_batches(
    confirm, monkeypatch
):
    requested_inns = []
    original_lookup = BatchHistory.of_firms_in

    def spy_lookup(history, df, before):
        requested_inns.append(collect_rows(df.select("inn")))
        return original_lookup(history, df, before)

    monkeypatch.setattr(BatchHistory, "of_firms_in", spy_lookup)
    confirm([], [month("A", 2023, 5), month("B", 2023, 5)])
    confirm([make_grant(1, "A", DAY)], [month("B", 2023, 6)])
    assert requested_inns == [[], [("A",)]]


def test_confirmations_handle_nulls_duplicates_and_empty_batches(
    spark, confirm, output
):
    early, recorded, late = (utc_datetime(year, 1, 1) for year in (2023, 2024, 2025))
    grant_rows = [
        make_grant(1, "A", DAY),
        make_grant(2, "B", DAY),
        make_grant(3, "C", DAY, recorded_at=None),
    ]
    grant_rows += [
        make_grant(None, "A", DAY),
        make_grant(4, None, DAY),
        make_grant(5, "A", None),
    ]
    load_times = {"A": late, "B": None, "C": early, None: early}
    register_rows = [
        month(inn, 2023, 5, loaded_at=loaded_at)
        for inn, loaded_at in load_times.items()
    ]
    confirm([], [])
    confirm(2 * grant_rows, [month("A", None, 5, loaded_at=early)])
    confirm(grant_rows[1:], 2 * register_rows)
    confirm([], [])
    assert_rows_equal(
        read_confirmations(spark, output),
        [
            (1, "A", DAY, late, True),
            (2, "B", DAY, recorded, None),
            (3, "C", DAY, early, None),
        ],
    )
