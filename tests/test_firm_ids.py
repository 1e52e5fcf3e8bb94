"""Tests for repairing taxpayer IDs (INNs). The malformed IDs are synthetic."""

import pytest
from pyspark.sql import functions as F

from firmpanel.operators.firm_ids import irregular_ids, with_repaired_ids
from firmpanel.plans.repair import repair_register
from tests.builders import get_parquet_mtimes, month, register, statement, statements
from tests.comparing import assert_rows_equal, collect_rows
from tests.settings import sql_settings
from tests.small_tables import write_tables

FIRM = "0012345678"
FILER = "0000000077"
PLACEHOLDER = "0000000000"
EXPECTED_INN_BY_RAW_ID = {
    "12345678": FIRM,
    f"  {FIRM} ": FIRM,
    f"0{FIRM}": FIRM,
    " 077": FILER,
    f"{FIRM}0": None,
    f"1{FIRM}": None,
    f"\t{FIRM}": None,
    f"{FIRM}\n": None,
    f"{FIRM}\xa0": None,
    "0 12345678": None,
    "٧٧": None,
    "99": None,
    "000": None,
    f"{PLACEHOLDER} ": None,
    " ": None,
}


def test_repair_writes_both_tables_and_is_idempotent(spark, tmp_path):
    indexed_inns = enumerate(
        [FIRM, PLACEHOLDER, None, *EXPECTED_INN_BY_RAW_ID, "12345678"]
    )
    rows = [
        month(inn, 2023 + n % 2, 1, headcount=n / 2, other_okved=[None])
        for n, inn in indexed_inns
    ]
    statement_rows = [
        statement(inn, 2016, eligible=0) for inn in (FILER, PLACEHOLDER, "99", None)
    ]
    write_tables(tmp_path, firm_months=rows, annual_statements=statement_rows)
    mtimes_before = get_parquet_mtimes(tmp_path)
    statements_path = tmp_path / "annual_statements.parquet"

    first_run = repair_register(
        spark, tmp_path / "firm_months.parquet", statements_path, tmp_path / "first"
    )
    assert_rows_equal(
        first_run.irregular_ids.select("inn", "firm_inn"),
        EXPECTED_INN_BY_RAW_ID.items(),
    )
    expected_rows = [
        row | {"inn": EXPECTED_INN_BY_RAW_ID.get(row["inn"]) or row["inn"]}
        for row in rows
    ]
    assert_rows_equal(first_run.register, collect_rows(register(spark, *expected_rows)))
    assert get_parquet_mtimes(tmp_path / "first/register/year=2023/month=1")
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()

    second_run = repair_register(
        spark, tmp_path / "first/register", statements_path, tmp_path / "second"
    )
    assert_rows_equal(
        second_run.register.select(*first_run.register.columns),
        collect_rows(first_run.register),
    )
    assert_rows_equal(
        second_run.irregular_ids,
        collect_rows(first_run.irregular_ids.filter("firm_inn IS NULL")),
    )
    with pytest.raises(ValueError, match="is not empty"):
        repair_register(
            spark, tmp_path / "first/register", statements_path, tmp_path / "second"
        )


def test_counts_months_as_gained_only_when_missing_for_canonical_id(spark):
    rows = [month(FIRM, 2024, month_num) for month_num in (1, 2)]
    rows += [
        month("12345678", *period)
        for period in [(2024, 2), (2024, 3), (2024, 3), (2025, 1)]
    ]
    rows += [month(f" {FIRM}", 2024, 3), month("x", 2024, 3)]
    assert_rows_equal(
        irregular_ids(register(spark, *rows), statements(spark)),
        [
            ("12345678", FIRM, 4, 3, 2),
            (f" {FIRM}", FIRM, 1, 1, 1),
            ("x", None, 1, 1, 0),
        ],
    )


def test_placeholder_and_frequent_malformed_id_do_not_skew_partitions(
    spark, tight_broadcasts
):
    unpadded_id = F.col("id").cast("string")
    inn = (
        F.when(F.col("id") % 3 == 0, PLACEHOLDER)
        .when(F.col("id") % 3 == 1, "8")
        .otherwise(unpadded_id)
    )
    skewed_df = spark.range(0, 24_000, 1, 8).select(inn.alias("inn"))
    skewed_df = skewed_df.withColumns({"year": F.lit(2024), "month": F.lit(1)})
    known_ids_df = spark.range(0, 24_000, 2).select(
        F.lpad(unpadded_id, 10, "0").alias("inn")
    )
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        repaired_df = with_repaired_ids(
            skewed_df, irregular_ids(skewed_df, known_ids_df)
        )
        partition_sizes = repaired_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 2_500
    assert dict(repaired_df.groupBy(F.length("inn") == 10).count().collect()) == {
        1: 20_000,
        0: 4_000,
    }


def test_empty_register(spark, tmp_path):
    write_tables(tmp_path, firm_months=[], annual_statements=[])
    input_paths = (
        tmp_path / f"{name}.parquet" for name in ("firm_months", "annual_statements")
    )
    assert [
        df.count() for df in repair_register(spark, *input_paths, tmp_path / "out")
    ] == [0, 0]
