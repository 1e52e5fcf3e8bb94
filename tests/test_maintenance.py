"""Tests for register upserts, migration, compaction and reads with an explicit schema."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmpanel.plans.ingest import ingest_archives, read_register
from firmpanel.plans.maintenance import (
    migrate_register,
    compact_register,
    read_current_firm_months,
    upsert_firm_months,
)
from firmpanel.schemas import WIDE_FIRM_MONTH
from firmpanel.session import get_core_count
from firmpanel.sources import rewrites
from firmpanel.sources.paths import move
from firmpanel.sources.sinks import (
    MONTH_PARTITION_COLS,
    SOURCE_PARTITION_COLS,
    replace_partitions,
    overwrite_year_partition,
    write_new_table,
)
from firmpanel.sources.tables import read_table
from tests.builders import (
    get_parquet_mtimes,
    month,
    write_files,
    record,
    register,
    snapshot,
    utc_datetime,
)
from tests.comparing import assert_rows_equal, collect_rows

INITIAL_ROWS = [
    month("A", 2024, 1, headcount=1.0),
    month("B", 2024, 1, headcount=2.0),
    month("A", 2024, 2, headcount=3.0),
]
UPDATE_ROWS = [
    month("A", 2024, 1, loaded_at=utc_datetime(2025, 1, 1)),
    month("C", 2024, 1, headcount=None, loaded_at=utc_datetime(2025, 1, 1)),
    month("C", 2024, 1, headcount=5.0, loaded_at=utc_datetime(2025, 1, 1)),
]
EXPECTED_MERGED_ROWS = [("A", 1, None), ("B", 1, 2.0), ("C", 1, 5.0), ("A", 2, 3.0)]


def assert_merged(spark, folder):
    assert_rows_equal(
        read_current_firm_months(spark, folder).select("inn", "month", "headcount"),
        EXPECTED_MERGED_ROWS,
    )


def count_files_per_month(folder) -> Counter:
    return Counter(name.split("/")[1] for name in get_parquet_mtimes(folder))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    upsert_firm_months(register(spark, *INITIAL_ROWS), tmp_path)
    february_mtimes = get_parquet_mtimes(tmp_path / "year=2024/month=2")
    upsert_firm_months(register(spark, *UPDATE_ROWS), tmp_path)
    assert_merged(spark, tmp_path)
    assert get_parquet_mtimes(tmp_path / "year=2024/month=2") == february_mtimes
    assert not get_parquet_mtimes(tmp_path / "_pending")


def test_upsert_handles_repeated_empty_and_out_of_order_batches(spark, tmp_path):
    for batch in (UPDATE_ROWS, INITIAL_ROWS, [], INITIAL_ROWS):
        upsert_firm_months(register(spark, *batch), tmp_path)
    assert_merged(spark, tmp_path)


def test_upsert_recovers_from_interrupted_partition_swap(spark, tmp_path, monkeypatch):
    def move_then_interrupt(*args):
        move(*args)
        raise InterruptedError

    upsert_firm_months(register(spark, *INITIAL_ROWS), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rewrites, "move", move_then_interrupt)
        upsert_firm_months(register(spark, *UPDATE_ROWS), tmp_path)
    assert not (tmp_path / "year=2024/month=1").exists()
    staged_mtimes = get_parquet_mtimes(next((tmp_path / "_pending").iterdir()) / "rows")
    upsert_firm_months(register(spark), tmp_path)
    assert (
        staged_mtimes and staged_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )
    assert_merged(spark, tmp_path)


def test_migration_preserves_source_tags(spark, tmp_path):
    partition_dir = tmp_path / "plain/year=2024/month=1"
    partition_dir.mkdir(parents=True)
    for inn, name in {
        "A": "part-0_from_data-1",
        "B": "part-0_from_data-2",
        "C": "other",
    }.items():
        pq.write_table(pa.table({"inn": [inn]}), partition_dir / f"{name}.parquet")
    migrate_register(spark, tmp_path / "plain", tmp_path / "register")
    downloads_dir = write_files(
        tmp_path / "downloads", {"data-2-a.zip": snapshot(record("X"))}
    )
    ingest_archives(spark, downloads_dir, tmp_path / "register")
    stored_df = read_register(spark, tmp_path / "register").select("source_tag", "inn")
    assert_rows_equal(stored_df, [("data-1", "A"), ("data-2", "X"), ("adopted", "C")])


def test_reingest_after_compaction_and_migration_is_idempotent(spark, tmp_path):
    files = {
        "data-1-a.zip": snapshot(record("A")),
        "data-2-a.zip": snapshot(record("B")),
    }
    downloads_dir = write_files(tmp_path / "downloads", files)
    ingest_archives(spark, downloads_dir, tmp_path / "register")
    compact_register(spark, tmp_path / "register", tmp_path / "compact")
    migrate_register(spark, tmp_path / "compact", tmp_path / "adopted")
    ingest_archives(spark, downloads_dir, tmp_path / "adopted", resume=True)
    original_rows = collect_rows(read_register(spark, tmp_path / "register"))
    assert sorted(row[-1] for row in original_rows) == ["data-1", "data-2"]
    assert_rows_equal(read_register(spark, tmp_path / "adopted"), original_rows)


def test_failed_overwrite_preserves_partition_and_session_config(spark, tmp_path):
    df = spark.range(0, 8, 1, 4).withColumn("month", (F.col("id") % 2 + 1).cast("int"))
    overwrite_year_partition(df, tmp_path, 2024, ["month"])
    mtimes_before = get_parquet_mtimes(tmp_path)
    conf_before = spark.conf.getAll
    failing_df = df.withColumn(
        "id", F.when(F.col("id") < 7, 0).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        overwrite_year_partition(failing_df, tmp_path, 2024, ["month"], gather=False)
    assert (
        mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
        and spark.conf.getAll == conf_before
    )
    assert_rows_equal(
        read_table(spark, tmp_path).select("id", "month"), collect_rows(df)
    )


def test_compaction_merges_source_partitions_and_preserves_rows(spark, tmp_path):
    rows = [
        month("A", 2024, month_num, source_tag=tag, other_okved=["b", None, "a"])
        for month_num in (1, 2)
        for tag in ("01", "02", "02", "03")
    ]
    firm_months = register(spark, *rows)
    replace_partitions(firm_months, tmp_path / "scattered", SOURCE_PARTITION_COLS)
    mtimes_before = get_parquet_mtimes(tmp_path / "scattered")
    for _ in range(2):
        compacted_df = compact_register(
            spark, tmp_path / "scattered", tmp_path / "compact"
        )
    assert_rows_equal(
        compacted_df.select(*firm_months.columns), collect_rows(firm_months)
    )
    assert count_files_per_month(tmp_path / "compact") == {"month=1": 1, "month=2": 1}
    assert get_parquet_mtimes(tmp_path / "scattered") == mtimes_before


def test_compaction_splits_large_partition_without_increasing_file_count(
    spark, tmp_path
):
    partition_exprs = {
        "year": F.lit(2024),
        "month": F.lit(1),
        "source_tag": F.col("id") % 6,
    }
    df = spark.range(200_000).withColumns(partition_exprs)
    replace_partitions(df, tmp_path / "scattered", SOURCE_PARTITION_COLS)
    compact_register(
        spark, tmp_path / "scattered", tmp_path / "compact", file_bytes=50_000
    )
    assert 1 < count_files_per_month(tmp_path / "compact")["month=1"] <= 6


def test_compaction_uses_one_task_per_output_file(spark, tmp_path):
    n_months = 2 * get_core_count(spark)
    df = register(
        spark, *(month("A", 2000 + n // 12, 1 + n % 12) for n in range(n_months))
    )
    replace_partitions(df, tmp_path / "scattered", SOURCE_PARTITION_COLS)
    compact_register(spark, tmp_path / "scattered", tmp_path / "compact")
    task_ids = [name.split("-")[1] for name in get_parquet_mtimes(tmp_path / "compact")]
    assert len(set(task_ids)) == len(task_ids) == n_months


def test_compaction_raises_on_output_partition_missing_from_input(spark, tmp_path):
    replace_partitions(
        register(spark, month("A", 2024, 1)),
        tmp_path / "scattered",
        SOURCE_PARTITION_COLS,
    )
    replace_partitions(
        register(spark, month("A", 2023, 7)), tmp_path / "compact", MONTH_PARTITION_COLS
    )
    with pytest.raises(RuntimeError, match="2023-07"):
        compact_register(spark, tmp_path / "scattered", tmp_path / "compact")


def test_read_with_explicit_schema_handles_schema_drift(spark, tmp_path):
    columns_by_month = {
        1: {
            "inn": ["007"],
            "main_OKVED": ["47"],
            "other_OKVED": [["b", None]],
            "note": ["extra"],
        },
        2: {"inn": pa.array(["008"], pa.large_string())},
    }
    for month_num, columns in columns_by_month.items():
        partition_dir = tmp_path / f"year=2025/month={month_num}"
        partition_dir.mkdir(parents=True)
        pq.write_table(pa.table(columns), partition_dir / "part-0.parquet")
    stored_df = read_table(spark, tmp_path, WIDE_FIRM_MONTH)
    assert stored_df.schema == WIDE_FIRM_MONTH
    assert_rows_equal(
        stored_df.select("inn", "year", "month", "main_okved", "other_okved"),
        [("007", 2025, 1, "47", ["b", None]), ("008", 2025, 2, None, None)],
    )


def test_write_new_table_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_new_table(spark.range(1), tmp_path)
