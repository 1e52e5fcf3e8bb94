"""End-to-end CLI tests, from downloaded archives to the firm-year table."""

import pytest

from firmpanel import cli
from firmpanel.plans.firm_years import read_firm_years
from firmpanel.plans.maintenance import read_current_firm_months
from tests.builders import write_files, record, snapshot, utc_datetime
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_ingest_audit_clean_and_rollup(spark, tmp_path, run):
    files = {
        "a.zip": snapshot(record("007")),
        "b.zip": snapshot(record("007"), record("008")),
    }
    downloads_dir = write_files(tmp_path / "downloads", files)
    register_path = tmp_path / "register"
    assert "|a.zip|true|a|" in run("downloads", downloads_dir)
    run("ingest", downloads_dir, register_path)
    assert "|2024|2|1|" in run("audit", register_path, "--years", "2024")
    run("clean", register_path, "--years", "2024")
    assert (
        run("lookup", f"{register_path}_cleaned", "007", "--year", "2024").count(
            "|007|"
        )
        == 1
    )
    run("rollup", f"{register_path}_cleaned", tmp_path / "firm_years")
    firm_years_df = read_firm_years(spark, tmp_path / "firm_years")
    assert_rows_equal(
        firm_years_df.select("inn", "headcount_1h"), [("007", 7.0), ("008", 7.0)]
    )


def test_ingested_register_can_be_upserted_with_a_load_timestamp(spark, tmp_path, run):
    downloads_dir = write_files(
        tmp_path / "downloads", {"a.zip": snapshot(record("007"))}
    )
    run("ingest", downloads_dir, tmp_path / "register")
    with pytest.raises(SystemExit, match="its time must be given"):
        run("upsert", tmp_path / "register", tmp_path / "current")
    run(
        "upsert",
        tmp_path / "register",
        tmp_path / "current",
        "--loaded-at",
        "2024-01-11",
    )
    current_df = read_current_firm_months(spark, tmp_path / "current")
    assert_rows_equal(
        current_df.select("inn", "loaded_at"), [("007", utc_datetime(2024, 1, 11))]
    )


def test_compacted_register_can_be_extended(tmp_path, run):
    initial_dir = write_files(tmp_path / "first", {"a.zip": snapshot(record("007"))})
    incremental_dir = write_files(
        tmp_path / "later", {"a.zip": snapshot(record("008"), record("009"))}
    )
    run("extend", initial_dir, tmp_path / "register")
    run("compact", tmp_path / "register", tmp_path / "compact")
    run("extend", incremental_dir, tmp_path / "compact", "--loaded-at", "2024-02-11")
    assert "|a|2024|1|2|2|" in run("sources", tmp_path / "compact")


def test_study_runs_on_a_repaired_register(sample_tables, tmp_path, run):
    table_names = ("firm_months", "annual_statements", "support_grants")
    register_path, statements_path, grants_path = (
        f"{sample_tables}/{name}.parquet" for name in table_names
    )
    assert "|firm_inn|" in run(
        "repair", register_path, statements_path, tmp_path / "repair"
    )
    stdout = run(
        "study",
        tmp_path / "repair/register",
        statements_path,
        grants_path,
        tmp_path / "study",
    )
    assert "|current_ratio|0|" in stdout


def test_predefined_query_writes_parquet_output(spark, sample_tables, tmp_path, run):
    assert "n_cohort" in run(
        "query", "cohort_funnel", sample_tables, "--output", tmp_path / "out"
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_missing_year_exits_with_error_message(tmp_path, run):
    with pytest.raises(SystemExit, match="firmpanel audit: missing year folders"):
        run("audit", tmp_path, "--years", "2031")


def test_year_list_parsing():
    assert cli.year_list("2019,2021-2023") == [2019, 2021, 2022, 2023]
    with pytest.raises(ValueError):
        cli.year_list("2024-2017")
