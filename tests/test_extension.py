"""Tests for ingesting into a month-partitioned register. The corrupt archive member is synthetic."""

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmpanel.operators.rollup import firm_year_rollup
from firmpanel.plans.duplicates import audit_duplicates, deduplicate_year
from firmpanel.plans.extension import (
    extend_register,
    read_plain_register,
    replace_sources,
)
from firmpanel.plans.ingest_log import read_error_log
from firmpanel.plans.maintenance import (
    compact_register,
    read_current_firm_months,
    upsert_firm_months,
)
from firmpanel.session import get_core_count
from firmpanel.sources import rewrites
from firmpanel.sources.paths import move
from firmpanel.sources.sinks import (
    MONTH_PARTITION_COLS,
    SOURCE_PARTITION_COLS,
    append_rows,
)
from firmpanel.sources.tables import read_table
from tests.builders import (
    archive,
    get_parquet_mtimes,
    make_xml_document,
    month,
    write_files,
    record,
    register,
    snapshot,
    utc_datetime,
)
from tests.comparing import assert_rows_equal, collect_rows

BEFORE = utc_datetime(2024, 1, 1)
NOW = utc_datetime(2026, 7, 1)

EXISTING_ROWS = [
    month("gone", 2024, 1, region="07"),
    *[month("A", 2024, 1, source_tag="Data-1", region="08", other_okved=["b", None])]
    * 2,
    month("untagged", 2024, 1, source_tag=None),
    month("B", 2024, 2, region="09"),
]
DOWNLOADS = {
    "data-1-a.zip": snapshot(record("A"), record("A"), record("C", "10.03.2024")),
    "data-2-a.zip": archive(
        ("good.xml", make_xml_document(record("D", "10.02.2024"))), ("cut.xml", b"<a>")
    ),
}
EXPECTED_EXTENDED_ROWS = [
    *[("A", 1, "Data-1", BEFORE, "08", ["b", None])] * 2,
    ("untagged", 1, None, BEFORE, None, None),
    ("B", 2, "data-1", BEFORE, "09", None),
    *[("A", 1, "data-1", NOW, None, None)] * 2,
    ("C", 3, "data-1", NOW, None, None),
    ("D", 2, "data-2", NOW, None, None),
]


@pytest.fixture
def downloads(tmp_path) -> str:
    return write_files(tmp_path / "downloads", DOWNLOADS)


@pytest.fixture
def plain(spark, tmp_path):
    existing_df = register(spark, *EXISTING_ROWS).withColumn("note", F.lit("own"))
    append_rows(existing_df, tmp_path / "a b", MONTH_PARTITION_COLS)
    return tmp_path / "a b"


def assert_extended(spark, folder):
    columns = ["inn", "month", "source_tag", "loaded_at", "region", "other_okved"]
    assert_rows_equal(
        read_plain_register(spark, folder).select(*columns), EXPECTED_EXTENDED_ROWS
    )


def test_replaces_only_incoming_sources_and_months(spark, downloads, plain):
    mtimes_before = get_parquet_mtimes(plain)
    assert extend_register(spark, downloads, plain, NOW) == ["data-1", "data-2"]
    assert_extended(spark, plain)
    assert read_table(spark, plain).filter("note = 'own'").count() == 4
    assert_rows_equal(read_error_log(spark, plain).select("member"), [("cut.xml",)])
    rewritten_files = mtimes_before.items() - get_parquet_mtimes(plain).items()
    assert [name.split("/")[1] for name, _ in rewritten_files] == ["month=1"]
    assert not get_parquet_mtimes(plain / "_pending")


def test_compaction_and_reingestion_leave_rows_unchanged(
    spark, tmp_path, downloads, plain
):
    extend_register(spark, downloads, plain, NOW, wave_bytes=1)
    compact_register(spark, plain, tmp_path / "compact")
    assert (
        extend_register(spark, downloads, tmp_path / "compact", NOW, resume=True) == []
    )
    assert_extended(spark, tmp_path / "compact")
    extend_register(spark, downloads, tmp_path / "compact", NOW)
    assert_extended(spark, tmp_path / "compact")
    assert read_error_log(spark, tmp_path / "compact").count() == 1


@pytest.mark.parametrize("n_renames", [0, 1, 3])
def test_recovers_from_interrupted_swap_without_data_loss(
    spark, downloads, plain, monkeypatch, n_renames
):
    call_counter = count()

    def move_or_raise(*args):
        if next(call_counter) == n_renames:
            raise InterruptedError
        move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rewrites, "move", move_or_raise)
        extend_register(spark, downloads, plain, NOW)
    with pytest.raises(ValueError, match="was interrupted"):
        compact_register(spark, plain, plain.with_name("compact"))
    extend_register(spark, write_files(plain.with_name("nothing"), {}), plain, NOW)
    assert_extended(spark, plain)
    rewrites.require_no_pending_rewrites(spark, plain)


def test_extension_compaction_and_deduplication_preserve_filename_tags(spark, tmp_path):
    register_path = tmp_path / "plain"
    (register_path / "year=2024/month=01").mkdir(parents=True)
    for inn, tag in {"A": "data-1", "B": "снимок 1+1%", "C": "007"}.items():
        arrow_table = pa.table({"inn": [inn], "main_OKVED": ["47"]})
        pq.write_table(
            arrow_table, register_path / f"year=2024/month=01/part-0_from_{tag}.parquet"
        )
    download_dir = write_files(
        tmp_path / "first", {"снимок 1+1%.zip": snapshot(record("X"))}
    )
    extend_register(spark, download_dir, register_path, NOW)
    compact_register(spark, register_path, tmp_path / "compact")
    deduplicate_year(spark, register_path, 2024, tmp_path / "clean")
    for name in ("plain", "compact", "clean"):
        replace_sources(register(spark, month("Y", 2024, 1)), tmp_path / name)
        assert_rows_equal(
            read_plain_register(spark, tmp_path / name).select(
                "inn", "source_tag", "main_okved"
            ),
            [("Y", "data-1", None), ("X", "снимок 1+1%", None), ("C", "007", "47")],
        )


def test_extended_register_supports_audit_deduplication_upsert_and_rollup(
    spark, tmp_path, downloads, plain
):
    extend_register(spark, downloads, plain, NOW)
    assert collect_rows(audit_duplicates(spark, plain, [2024]).summary) == [
        (2024, 4, 1)
    ]
    assert deduplicate_year(spark, plain, 2024).count() == 5
    upsert_firm_months(read_table(spark, plain), tmp_path / "current")
    current_df = read_current_firm_months(spark, tmp_path / "current").filter(
        "inn = 'A'"
    )
    assert_rows_equal(current_df.select("loaded_at", "headcount"), [(NOW, 7.0)])
    assert firm_year_rollup(read_table(spark, plain)).count() == 5


def test_rejects_incompatible_partitioning_or_schema_without_writing(
    spark, tmp_path, downloads
):
    df = register(spark, month("A", 2024, 1))
    append_rows(df, tmp_path / "by source", SOURCE_PARTITION_COLS)
    append_rows(
        df.withColumn("category", F.lit(1)), tmp_path / "export", MONTH_PARTITION_COLS
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(ValueError, match="is not stored by year, month$"):
        extend_register(spark, downloads, tmp_path / "by source", NOW)
    with pytest.raises(ValueError, match="other types for category"):
        extend_register(spark, downloads, tmp_path / "export", NOW)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_partitions_are_unchanged_when_all_records_are_filtered_out(
    spark, tmp_path, plain
):
    mtimes_before = get_parquet_mtimes(plain / "year=2024")
    downloads = write_files(
        tmp_path / "downloads", {"data-1-a.zip": snapshot(record(kind="2"))}
    )
    extend_register(spark, downloads, plain, NOW)
    assert get_parquet_mtimes(plain / "year=2024") == mtimes_before
    assert read_plain_register(spark, tmp_path / "unwritten").count() == 0


def test_compacts_long_history_with_one_task_per_month(spark, tmp_path, downloads):
    n_months = 2 * get_core_count(spark)
    register_path = tmp_path / "plain"
    compacted_path = tmp_path / "compact"
    historical_rows = [month("A", 2023 - n // 12, 1 + n % 12) for n in range(n_months)]
    append_rows(register(spark, *historical_rows), register_path, MONTH_PARTITION_COLS)
    extend_register(spark, downloads, register_path, NOW)
    compact_register(spark, register_path, compacted_path)
    assert (
        len(
            {
                name.split("-")[1]
                for name in get_parquet_mtimes(compacted_path)
                if name[0] != "_"
            }
        )
        == n_months + 3
    )
    extend_register(spark, downloads, compacted_path, NOW)
    assert_rows_equal(
        read_plain_register(spark, compacted_path),
        collect_rows(read_plain_register(spark, register_path)),
    )
