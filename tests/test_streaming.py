"""Tests for the streaming jobs with restarts, replayed batches and late-arriving rows."""

import os
from datetime import date
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmpanel.operators.rollup import firm_year_rollup
from firmpanel.schemas import GRANT, LOADED_FIRM_MONTH
from firmpanel.streaming import (
    category_changes,
    confirmations,
    dedupe,
    ingest,
    monitor,
    rollup,
)
from firmpanel.streaming.batches import (
    BatchPartitionedTable,
    process_available_and_stop,
    start,
    read_parquet_stream,
)
from firmpanel.streaming.history import BATCHES_PER_MERGE, BatchHistory
from tests.builders import (
    archive,
    make_grant,
    grants,
    month,
    write_files,
    record,
    register,
    snapshot,
    utc_datetime,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.small_tables import write_tables


@pytest.fixture
def run_twice(monkeypatch):
    """Return a function that fails a job between writing a batch and committing it, then restarts the job."""

    def start_with_failure(stream, handle_batch, *args):
        def handle_batch_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise InterruptedError("stopped before the commit")

        return start(stream, handle_batch_and_fail, *args)

    def run(module, start_job):
        with monkeypatch.context() as patch:
            patch.setattr(module, "start", start_with_failure)
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                process_available_and_stop(start_job())
        process_available_and_stop(start_job())

    return run


@pytest.fixture
def feed(spark, tmp_path, run_twice):
    """Return a function that runs a job on two batches of register rows, replaying the second."""

    def run_batches(module, start_job, first_batch, second_batch) -> str:
        input_path = str(tmp_path / "inbox")
        output_path = str(tmp_path / "output")
        register(spark, *first_batch).write.parquet(input_path)
        stream = read_parquet_stream(spark, input_path, LOADED_FIRM_MONTH)
        process_available_and_stop(start_job(stream, output_path))
        register(spark, *second_batch).write.mode("append").parquet(input_path)
        run_twice(module, lambda: start_job(stream, output_path))
        return output_path

    return run_batches


def test_each_archive_is_ingested_once(spark, tmp_path, run_twice):
    download_dir = tmp_path / "downloads"
    output_path = str(tmp_path / "output")
    write_files(
        download_dir, {"data-1-a.zip": snapshot(record("A")), "data-2-a.zip.tmp": b""}
    )
    process_available_and_stop(ingest.start_ingest(spark, download_dir, output_path))
    new_files = {
        "data-1-b.zip": snapshot(record("B")),
        "_data-3-a.zip": snapshot(record("C")),
        # Synthetic archive with a non-XML member.
        "data-4-a.zip": archive(("readme.txt", b"text")),
        "older/data-5-a.zip": snapshot(record("D")),
    }
    write_files(download_dir, new_files)
    run_twice(ingest, lambda: ingest.start_ingest(spark, download_dir, output_path))
    assert_rows_equal(
        ingest.read_ingested(spark, output_path).select("source_tag", "inn"),
        [("data-1", "A"), ("data-1", "B"), ("_data-3", "C")],
    )
    errors_df = ingest.read_ingest_errors(spark, output_path)
    assert_rows_equal(
        errors_df.select("archive", "reason"), [("data-4-a.zip", "not_xml")]
    )


def test_archive_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    files = {f"data-{n}.zip": snapshot(record(str(n))) for n in range(5)}
    download_dir = write_files(tmp_path / "downloads", files)
    output_path = tmp_path / "output"
    two_archive_bytes = 2 * max(map(len, files.values()))
    process_available_and_stop(
        ingest.start_ingest(
            spark, download_dir, str(output_path), batch_bytes=two_archive_bytes
        )
    )
    stored_df = spark.read.parquet(str(output_path / "firm_months"))
    assert_rows_equal(
        stored_df.select("inn", "batch"), [(str(n), n // 2) for n in range(5)]
    )


def test_late_duplicates_are_dropped_and_late_keys_kept(spark, feed):
    first_batch = [month("A", 2019, 1, region="5")] * 2 + [
        month("A", 2026, 1, region="5")
    ]
    second_batch = [month("A", 2019, 1, region="1"), month("B", 2019, 1, region="1")]
    stored_df = dedupe.read_deduped(
        spark, feed(dedupe, dedupe.start_dedupe, first_batch, second_batch)
    )
    expected = [("A", 2019, "5"), ("A", 2026, "5"), ("B", 2019, "1")]
    assert_rows_equal(stored_df.select("inn", "year", "region"), expected)


def test_incremental_rollup_matches_batch_rollup(spark, feed):
    first_batch = [
        month("A", 2024, 5, category="2", headcount=9.0),
        month("B", 2024, 1),
    ]
    second_batch = [month("A", 2024, 2, category="1", headcount=3.0)] * 2 + [
        month("A", 2025, 1)
    ]
    stored_df = rollup.read_rollup(
        spark, feed(rollup, rollup.start_rollup, first_batch, second_batch)
    )
    assert_rows_equal(
        stored_df,
        collect_rows(firm_year_rollup(register(spark, *first_batch, *second_batch))),
    )


def test_hourly_load_metrics_accumulate_across_batches(spark, feed):
    first_batch = [
        month(
            "A",
            2024,
            1,
            headcount=float("nan"),
            loaded_at=utc_datetime(2024, 1, 31, 23, 0),
        )
    ]
    second_batch = [
        month(
            "B",
            2023,
            10,
            headcount=1.0,
            loaded_at=utc_datetime(2024, 1, 31, 23, 59, 59),
        ),
        month("C", 2024, 3, loaded_at=utc_datetime(2024, 2, 1, 0, 0)),
    ]
    output_path = feed(monitor, monitor.start_load_monitor, first_batch, second_batch)
    assert_rows_equal(
        monitor.read_load_monitor(spark, output_path),
        [
            (utc_datetime(2024, 1, 31, 23), "data-1", 2, 1, 3, 1),
            (utc_datetime(2024, 2, 1), "data-1", 1, 0, -1, 1),
        ],
    )


def test_late_rows_add_update_and_retract_category_changes(spark, feed):
    def make_category_rows(*rows):
        return [
            month(inn, 2024, month_num, category=category)
            for inn, month_num, category in rows
        ]

    first_batch = make_category_rows(
        ("A", 1, "1"), ("A", 5, "2"), ("B", 1, "1"), ("B", 5, "3"), ("B", 6, "9")
    )
    second_batch = make_category_rows(("A", 3, "2"), ("B", 4, "1"))
    output_path = feed(
        category_changes,
        category_changes.start_category_changes,
        first_batch,
        second_batch,
    )
    changelog_df = category_changes.read_change_notices(spark, output_path).filter(
        "batch = 1"
    )
    assert_rows_equal(
        changelog_df.select("inn", "month", "action"),
        [("A", 3, "add"), ("A", 5, "withdraw"), ("B", 5, "alter")],
    )
    assert_rows_equal(
        category_changes.read_category_changes(spark, output_path),
        [
            ("A", 2024, 3, "2", date(2024, 1, 1), "1"),
            ("B", 2024, 5, "3", date(2024, 4, 1), "1"),
        ],
    )


def test_grants_are_confirmed_regardless_of_arrival_order(spark, tmp_path, run_twice):
    grants_path, register_path, output_path = (str(tmp_path / name) for name in "abc")
    day = date(2023, 5, 20)

    def append_batch(new_grants, inn_load_years):
        rows = [
            month(inn, 2023, 5, loaded_at=utc_datetime(year, 1, 1))
            for inn, year in inn_load_years
        ]
        grants(spark, *new_grants).write.mode("append").parquet(grants_path)
        register(spark, *rows).write.mode("append").parquet(register_path)

    def start_job():
        return confirmations.start_confirmations(
            read_parquet_stream(spark, grants_path, GRANT),
            read_parquet_stream(spark, register_path, LOADED_FIRM_MONTH),
            output_path,
        )

    unmatched = [
        make_grant(7, None, day),
        make_grant(8, "B", None),
        make_grant(9, "B", date(2023, 6, 1)),
    ]
    append_batch(
        [make_grant(1, "A", day), make_grant(3, "C", day), *unmatched],
        [("B", 2023), ("C", 2026)],
    )
    process_available_and_stop(start_job())
    append_batch(
        [make_grant(1, "A", day), make_grant(2, "B", day)],
        [("A", 2026), ("A", 2025), ("C", 2025)],
    )
    run_twice(confirmations, start_job)
    assert_rows_equal(
        confirmations.read_confirmations(spark, output_path),
        [
            (1, "A", day, utc_datetime(2025, 1, 1), True),
            (2, "B", day, utc_datetime(2024, 1, 1), False),
            (3, "C", day, utc_datetime(2025, 1, 1), True),
        ],
    )


def test_confirmations_do_not_checkpoint_all_register_rows(
    spark, tmp_path, monkeypatch
):
    grants_path, register_path, output_path = (str(tmp_path / name) for name in "abc")
    grants_df = grants(spark, make_grant(1, "7", date(2023, 5, 20)))
    grants_df.write.parquet(grants_path)
    register(spark, *(month(str(n), 2023, 5) for n in range(300))).write.parquet(
        register_path
    )
    checkpoint_row_counts = []
    original_checkpoint = type(grants_df).checkpoint

    def spy_checkpoint(df):
        checkpoint_row_counts.append(df.count())
        return original_checkpoint(df)

    monkeypatch.setattr(type(grants_df), "checkpoint", spy_checkpoint)
    register_stream = read_parquet_stream(spark, register_path, LOADED_FIRM_MONTH)
    grant_stream = read_parquet_stream(spark, grants_path, GRANT)
    process_available_and_stop(
        confirmations.start_confirmations(grant_stream, register_stream, output_path)
    )
    assert max(checkpoint_row_counts) == 1
    assert_rows_equal(
        confirmations.read_confirmations(spark, output_path).select("inn"), [("7",)]
    )


def test_read_batch_returns_only_the_requested_batch(spark, tmp_path):
    table = BatchPartitionedTable(
        str(tmp_path / "table"), LOADED_FIRM_MONTH, ["year", "month"]
    )
    assert table.read_batch(spark, 0).isEmpty()
    batches = [
        [month("A", 2024, 1), month("A", 2024, 2)],
        [month(None, 2024, 2)] * 2,
        [],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(register(spark, *rows), batch_id)
    for batch_id, rows in enumerate(batches):
        assert_rows_equal(
            table.read_batch(spark, batch_id), collect_rows(register(spark, *rows))
        )


def make_microbatch_stream(spark, input_dir, batches):
    """Return a stream that emits each list of register rows as a separate micro-batch."""
    for batch_id, rows in enumerate(batches):
        batch_dir = input_dir / str(batch_id)
        batch_dir.mkdir(parents=True)
        write_tables(batch_dir, firm_months=rows)
        os.utime(batch_dir / "firm_months.parquet", (batch_id + 1, batch_id + 1))
    return read_parquet_stream(spark, input_dir, LOADED_FIRM_MONTH, files_per_batch=1)


def test_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    file_counts = []
    original_lookup = BatchHistory.of_firms_in

    def spy_lookup(history, df, before):
        history_df = original_lookup(history, df, before)
        file_counts.append(len(history_df.inputFiles()))
        return history_df

    monkeypatch.setattr(BatchHistory, "of_firms_in", spy_lookup)
    batches = [[month(str(n), 2024, 6, category="2") for n in range(500)]]
    batches += [
        [month(str(n % 3), 2024, 1 + n % 12, headcount=float(n))] for n in range(21)
    ]
    output_path = tmp_path / "output"
    process_available_and_stop(
        rollup.start_rollup(
            make_microbatch_stream(spark, tmp_path / "inbox", batches), str(output_path)
        )
    )

    assert len(file_counts) == 22 and 0 < max(file_counts) <= BATCHES_PER_MERGE + 2
    version_counts_df = (
        spark.read.parquet(str(output_path / "firm_year_versions"))
        .groupBy("batch")
        .count()
    )
    assert_rows_equal(version_counts_df, [(0, 500), *((n, 1) for n in range(1, 22))])
    assert len(list((output_path / "profiles/_runs/year=2024").iterdir())) <= 3
    expected_df = firm_year_rollup(
        register(spark, *(row for rows in batches for row in rows))
    )
    assert_rows_equal(
        rollup.read_rollup(spark, str(output_path)), collect_rows(expected_df)
    )
    assert count_scanned_versions(spark, output_path) <= 510


def count_scanned_versions(spark, output_path):
    files = rollup.read_rollup(spark, str(output_path)).inputFiles()
    return sum(
        pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in files
    )


def test_read_rollup_scans_one_version_when_every_batch_updates_all_firms(
    spark, tmp_path
):
    batches = [
        [month(str(n), 2024, month_num) for n in range(200)]
        for month_num in range(1, 7)
    ]
    process_available_and_stop(
        rollup.start_rollup(
            make_microbatch_stream(spark, tmp_path / "inbox", batches),
            str(tmp_path / "out"),
        )
    )
    assert count_scanned_versions(spark, tmp_path / "out") == 200
    month_ranges_df = rollup.read_rollup(spark, str(tmp_path / "out")).select(
        "first_month", "last_month"
    )
    assert_rows_equal(month_ranges_df, [(1, 6)] * 200)


def test_category_changes_are_corrected_after_changelog_compaction(spark, tmp_path):
    month_categories = [
        (1, "1"),
        (9, "2"),
        (8, "2"),
        (7, "2"),
        (11, "3"),
        (12, "3"),
        (11, "2"),
        (2, "1"),
    ]
    batches = [
        [month("A", 2024, month_num, category=category)]
        for month_num, category in month_categories
    ]
    stream = make_microbatch_stream(spark, tmp_path / "inbox", batches)
    output_path = str(tmp_path / "output")
    process_available_and_stop(
        category_changes.start_category_changes(stream, output_path)
    )
    assert_rows_equal(
        category_changes.read_category_changes(spark, output_path),
        [
            ("A", 2024, 7, "2", date(2024, 2, 1), "1"),
            ("A", 2024, 12, "3", date(2024, 11, 1), "2"),
        ],
    )


def test_history_prunes_partitions_and_survives_restarts(spark, tmp_path):
    def make_register_df(*months):
        return register(
            spark, *(month(inn, 2024, n) for n in months for inn in ("A", "B", None))
        )

    table = BatchPartitionedTable(str(tmp_path), LOADED_FIRM_MONTH, ["year", "month"])
    lookup_df = register(spark, month("A", 2024, 1), month(None, 2024, 1))
    for batch_id in range(10):
        table.write(make_register_df(1, 2), batch_id)
        history_df = BatchHistory(table, ["inn", "year", "month"]).of_firms_in(
            lookup_df, before=batch_id
        )
        assert all("month=1" in path for path in history_df.inputFiles())
        assert_rows_equal(
            history_df,
            [(inn, 2024, 1, n) for n in range(batch_id) for inn in ("A", None)],
        )
    assert table.read(spark).count() == 60
