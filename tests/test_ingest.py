"""Tests for archive ingestion, including reruns and resuming. The corrupt archive members are synthetic."""

import pytest

from firmpanel.plans import ingest
from firmpanel.plans.duplicates import audit_duplicates
from firmpanel.plans.firm_years import build_firm_years_from_archives
from firmpanel.plans.ingest import ingest_archives, read_register
from firmpanel.plans.ingest_log import read_error_log
from firmpanel.sources.sinks import MONTH_PARTITION_COLS, replace_partitions
from tests.builders import (
    archive,
    get_parquet_mtimes,
    make_xml_document,
    month,
    write_files,
    record,
    register,
    snapshot,
)
from tests.comparing import assert_rows_equal

JANUARY, FEBRUARY = "10.01.2024", "10.02.2024"

DOWNLOADS = {
    "data-1-a.zip": snapshot(record("A", JANUARY), record("B", FEBRUARY)),
    "data-1-b.zip": archive(
        ("good.xml", make_xml_document(record("C", JANUARY))), ("cut.xml", b"<a>")
    ),
    "data-2-a.zip": archive(
        ("good.xml", make_xml_document(record("A", JANUARY))), ("empty.xml", b"")
    ),
    "data-3-a.zip": snapshot(record("D", FEBRUARY)),
    "data-4-a.zip.tmp": b"",
    "older/data-5-a.zip": snapshot(record("E", JANUARY)),
}
EXPECTED_ROWS = [
    ("data-1", 1, "A"),
    ("data-1", 2, "B"),
    ("data-1", 1, "C"),
    ("data-2", 1, "A"),
    ("data-3", 2, "D"),
]
EXPECTED_ERRORS = [("data-1-b.zip", "cut.xml"), ("data-2-a.zip", "empty.xml")]


@pytest.fixture
def downloads(tmp_path) -> str:
    return write_files(tmp_path / "downloads", DOWNLOADS)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "register")


def assert_stored(spark, target, expected_rows, expected_errors):
    assert_rows_equal(
        read_register(spark, target).select("source_tag", "month", "inn"), expected_rows
    )
    assert_rows_equal(
        read_error_log(spark, target).select("archive", "member"), expected_errors
    )


def test_ingest_is_idempotent(spark, downloads, target):
    for _ in range(2):
        assert ingest_archives(spark, downloads, target) == [
            "data-1",
            "data-2",
            "data-3",
        ]
    assert_stored(spark, target, EXPECTED_ROWS, EXPECTED_ERRORS)
    assert spark.read.parquet(target).count() == len(EXPECTED_ROWS)


def test_reissued_archive_overwrites_only_matching_partitions(
    spark, tmp_path, downloads, target
):
    ingest_archives(spark, downloads, target)
    mtimes_before = get_parquet_mtimes(f"{target}/year=2024")
    reissued_files = {
        "data-1-a.zip": snapshot(record("X", JANUARY)),
        "data-3-a.zip": snapshot(record(kind="2")),
        "data-6-a.zip": snapshot(record("Y", JANUARY)),
    }
    ingest_archives(spark, write_files(tmp_path / "reissued", reissued_files), target)
    assert ingest_archives(spark, downloads, target, resume=True) == []
    unchanged_rows = [row for row in EXPECTED_ROWS if row[:2] != ("data-1", 1)]
    assert_stored(
        spark,
        target,
        [*unchanged_rows, ("data-1", 1, "X"), ("data-6", 1, "Y")],
        EXPECTED_ERRORS,
    )
    rewritten_files = (
        mtimes_before.items() - get_parquet_mtimes(f"{target}/year=2024").items()
    )
    assert {name.rpartition("/")[0] for name, _ in rewritten_files} == {
        "month=1/source_tag=data-1"
    }


def test_resume_ingests_only_unfinished_and_changed_sources(
    spark, tmp_path, downloads, target
):
    def interrupt(sources):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        ingest_archives(spark, downloads, target, wave_bytes=1, on_stored=interrupt)
    assert_stored(spark, target, EXPECTED_ROWS[:3], EXPECTED_ERRORS[:1])
    assert ingest_archives(spark, downloads, target, resume=True) == [
        "data-2",
        "data-3",
    ]
    assert ingest_archives(spark, downloads, target, resume=True) == []

    write_files(
        tmp_path / "downloads", {"data-2-b.zip": snapshot(record("Z", JANUARY))}
    )
    assert ingest_archives(spark, downloads, target, resume=True) == ["data-2"]
    assert_stored(spark, target, [*EXPECTED_ROWS, ("data-2", 1, "Z")], EXPECTED_ERRORS)

    write_files(
        tmp_path / "downloads", {"data-1-b.zip": snapshot(record("C", JANUARY))}
    )
    assert ingest_archives(spark, downloads, target, resume=True) == ["data-1"]
    assert_stored(
        spark, target, [*EXPECTED_ROWS, ("data-2", 1, "Z")], EXPECTED_ERRORS[1:]
    )


def test_resume_after_interruption_between_data_and_log_writes(
    spark, downloads, target, monkeypatch
):
    original_write = ingest.replace_partitions

    def write_then_raise(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "replace_partitions", write_then_raise)
        ingest_archives(spark, downloads, target)
    ingest_archives(spark, downloads, target, resume=True)
    assert_stored(spark, target, EXPECTED_ROWS, EXPECTED_ERRORS)


@pytest.mark.parametrize(
    "files", [{}, {"a.zip": archive(), "b.zip": snapshot(record(kind="2"))}]
)
def test_empty_or_fully_filtered_input_writes_no_partitions(
    spark, tmp_path, target, files
):
    ingest_archives(spark, write_files(tmp_path / "downloads", files), target)
    assert_stored(spark, target, [], [])
    assert not list(tmp_path.glob("register/year=*"))


def test_rejects_table_not_partitioned_by_source(spark, downloads, target):
    replace_partitions(
        register(spark, month("A", 2024, 1)), target, MONTH_PARTITION_COLS
    )
    mtimes_before = get_parquet_mtimes(target)
    with pytest.raises(ValueError, match="is not stored by year, month, source_tag"):
        ingest_archives(spark, downloads, target)
    assert get_parquet_mtimes(target) == mtimes_before


def test_edge_case_tags_and_dates_round_trip(spark, tmp_path, target):
    tags = ["007", "_late", "снимок 1.xml", "a=b%20c: [d]", ""]
    files = {
        f"{tag}.zip": snapshot(record("A", "1.3.0001", included="1.1.1000"))
        for tag in tags
    }
    ingest_archives(spark, write_files(tmp_path / "down loads", files), target)
    assert_stored(spark, target, [(tag, 3, "A") for tag in tags], [])


def test_numeric_source_tags_are_read_as_strings(spark, tmp_path, target):
    files = {"007.zip": snapshot(record()), "008.zip": snapshot(record())}
    ingest_archives(spark, write_files(tmp_path / "downloads", files), target)
    duplicates_df = audit_duplicates(spark, target, [2024]).rows
    assert_rows_equal(duplicates_df.select("source_tag"), [("007",), ("008",)])


def test_builds_firm_years_from_archives(spark, tmp_path):
    archive_bytes = snapshot(
        record("A", JANUARY, headcount="9"),
        record("A", JANUARY, headcount="2"),
        record("A", FEBRUARY, headcount="4"),
        record("A", "10.07.2025", headcount="5"),
    )
    downloads = write_files(
        tmp_path / "downloads", {"a.zip": archive_bytes, "again.zip": archive_bytes}
    )
    firm_years_df = build_firm_years_from_archives(
        spark, downloads, str(tmp_path / "panel")
    )
    assert_rows_equal(
        firm_years_df.select(
            "year", "last_month", "headcount_1h", "headcount_2h", "region"
        ),
        [(2024, 2, 3.0, None, None), (2025, 7, None, 5.0, None)],
    )
    summary_df = spark.read.parquet(str(tmp_path / "panel/duplicates/summary"))
    assert_rows_equal(
        summary_df.select("year", "n_rows", "n_firms"), [(2024, 6, 1), (2025, 2, 1)]
    )
