"""Tests for building and writing the statement cohort, standalone and as a preprocessing stage."""

import pytest
from pyspark.sql import functions as F

from firmpanel.operators.statements import build_statement_cohort
from firmpanel.plans.preprocessing import run_preprocessing
from firmpanel.plans.statements import prepare_statements, read_cohort
from firmpanel.sources.sinks import (
    MONTH_PARTITION_COLS,
    YEAR_PARTITION_COLS,
    replace_partitions,
)
from tests.builders import (
    get_parquet_mtimes,
    month,
    write_files,
    register,
    statement,
    statements,
)
from tests.comparing import assert_rows_equal

EXEMPTIONS = ("state", "None", "none ", None)
INCLUDED_ROWS = [
    statement("plain", 2024),
    statement("", 2024),
    statement("odd", 2024, outlier=1, filed=0),
]
EXCLUDED_ROWS = [
    statement("other year", 2023),
    statement(None, 2024),
    *(statement("eligible", 2024, eligible=flag) for flag in (0, None)),
    *(statement("financial", 2024, financial=flag) for flag in (1, None)),
    *(
        statement("exempt", 2024, exemption_criteria=exemption)
        for exemption in EXEMPTIONS
    ),
]


@pytest.mark.parametrize("flag_type", ["int", "double", "boolean"])
def test_cohort_accepts_numeric_and_boolean_flags(spark, flag_type):
    flag_casts = {
        name: F.col(name).cast(flag_type) for name in ("eligible", "financial")
    }
    cohort_df = build_statement_cohort(
        statements(spark, *INCLUDED_ROWS, *EXCLUDED_ROWS).withColumns(flag_casts),
        [2024],
    )
    assert len(cohort_df.columns) == 60
    assert_rows_equal(cohort_df.select("inn"), [(row["inn"],) for row in INCLUDED_ROWS])


@pytest.mark.parametrize("column", ["line_1370", "eligible"])
def test_cohort_raises_on_missing_column(spark, column):
    with pytest.raises(ValueError, match=column):
        build_statement_cohort(statements(spark).drop(column), [2024])


def append_year_partition(df, root, year):
    df.drop("year").write.mode("append").parquet(str(root / f"year={year}"))


@pytest.mark.parametrize("column", ["line_1600", "eligible"])
@pytest.mark.parametrize("complete_year", [2023, 2024])
def test_raises_when_only_some_files_lack_required_column(
    spark, tmp_path, column, complete_year
):
    append_year_partition(
        statements(spark, *INCLUDED_ROWS), tmp_path / "statements", complete_year
    )
    append_year_partition(
        statements(spark, *INCLUDED_ROWS).drop(column), tmp_path / "statements", 2024
    )
    with pytest.raises(ValueError, match=f"missing required columns: {column}"):
        prepare_statements(
            spark, tmp_path / "statements", tmp_path / "cohort", [2023, 2024]
        )


def test_read_cohort_handles_mixed_flag_types_and_skips_unrequested_partitions(
    spark, tmp_path
):
    df = statements(spark, statement("A", 0), statement("B", 0, eligible=0))
    flag_casts = {
        name: F.col(name).cast("boolean") for name in ("eligible", "financial", "filed")
    }
    append_year_partition(df, tmp_path, 2023)
    append_year_partition(df.withColumns(flag_casts), tmp_path, 2024)
    # Synthetic corrupt file in a partition that should not be read.
    write_files(tmp_path / "year=2022", {"part-0.parquet": b"not Parquet"})
    cohort_df = read_cohort(spark, tmp_path, [2023, 2024, 2025])
    assert_rows_equal(
        cohort_df.select("year", "inn", "filed"), [(2023, "A", 1), (2024, "A", 1)]
    )
    missing_year_df = read_cohort(spark, tmp_path, [2025])
    assert missing_year_df.isEmpty() and missing_year_df.dtypes == cohort_df.dtypes


def test_new_release_overwrites_only_partitions_with_eligible_rows(spark, tmp_path):
    first_release_df = statements(
        spark, *(statement("old", year) for year in (2021, 2022, 2023, 2024))
    )
    second_release_df = statements(
        spark, statement("new", 2024), statement("new", 2023, eligible=0)
    )
    replace_partitions(first_release_df, tmp_path / "first", YEAR_PARTITION_COLS)
    replace_partitions(second_release_df, tmp_path / "second", YEAR_PARTITION_COLS)

    prepare_statements(
        spark, tmp_path / "first", tmp_path / "cohort", range(2022, 2025)
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "cohort/year=2023")
    stored_df = prepare_statements(
        spark, tmp_path / "second", tmp_path / "cohort", range(2022, 2025)
    )
    assert_rows_equal(
        stored_df.select("year", "inn"), [(2022, "old"), (2023, "old"), (2024, "new")]
    )
    assert get_parquet_mtimes(tmp_path / "cohort/year=2023") == mtimes_before


def test_preprocessing_can_be_rerun_after_partial_run(spark, tmp_path):
    paths = [tmp_path / name for name in ("statements", "register", "output")]
    firm_months = register(
        spark, month("A", 2026, 1), month("A", 2026, 1), month("B", 2026, 1)
    )
    replace_partitions(
        statements(spark, *INCLUDED_ROWS, *INCLUDED_ROWS, *EXCLUDED_ROWS),
        paths[0],
        YEAR_PARTITION_COLS,
    )
    replace_partitions(firm_months, paths[1], MONTH_PARTITION_COLS)
    expected = [
        ("statements", 2022, 0, 0),
        ("statements", 2024, 6, 3),
        ("duplicates", 2026, 2, 1),
        ("cleaned", 2026, 2, 2),
    ]

    partial_report_df = run_preprocessing(
        spark, *paths, [2022, 2024], [2026], stages=["statements"]
    )
    assert_rows_equal(partial_report_df.drop("elapsed_seconds"), expected[:2])
    full_report_df = run_preprocessing(spark, *paths, [2022, 2024], [2026])
    assert_rows_equal(
        full_report_df.filter("elapsed_seconds > 0").drop("elapsed_seconds"), expected
    )
    with pytest.raises(ValueError, match="stages must be"):
        run_preprocessing(spark, *paths, [2024], [2026], stages=["tidy"])
