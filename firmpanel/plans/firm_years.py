"""Build and incrementally refresh the stored firm-year table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.operators.duplicates import deduplicate
from firmpanel.operators.joins import broadcast_if_small, join_lookup
from firmpanel.operators.periods import filter_years, get_distinct_years
from firmpanel.operators.rollup import firm_year_rollup
from firmpanel.plans.duplicates import audit_duplicates
from firmpanel.plans.ingest import ingest_archives, read_register
from firmpanel.schemas import BOOLEAN, FIRM_YEAR, FIRM_YEAR_KEY, build_schema
from firmpanel.sources.paths import join_path
from firmpanel.sources.rewrites import recover_pending_rewrites, rewrite_partitions
from firmpanel.sources.scratch import materialize
from firmpanel.sources.sinks import (
    MONTH_PARTITION_COLS,
    YEAR_PARTITION_COLS,
    replace_partitions,
)
from firmpanel.sources.tables import read_or_empty

# ``refreshed`` marks the firm-years that were upserted after the table was built.
STORED_FIRM_YEAR = build_schema(FIRM_YEAR, refreshed=BOOLEAN)


def read_firm_years(spark: SparkSession, firm_years_dir: str) -> DataFrame:
    """Read the stored firm-year table."""
    return read_or_empty(spark, firm_years_dir, STORED_FIRM_YEAR)


def build_firm_years(firm_months: DataFrame, firm_years_dir: str) -> None:
    """Roll up ``firm_months`` and write the result, overwriting the year partitions it covers."""
    recover_pending_rewrites(
        firm_months.sparkSession, firm_years_dir, YEAR_PARTITION_COLS
    )
    firm_years = firm_year_rollup(firm_months).withColumn("refreshed", F.lit(False))
    replace_partitions(firm_years, firm_years_dir, YEAR_PARTITION_COLS)


def refresh_firm_years(
    all_rows: DataFrame, new_rows: DataFrame, firm_years_dir: str
) -> None:
    """Recompute and upsert only the firm-years affected by ``new_rows``.

    ``all_rows`` is the full register, including the new rows. Years without new rows are neither
    read nor rewritten.
    """
    spark = all_rows.sparkSession
    join_keys = list(FIRM_YEAR_KEY)
    affected_keys = materialize(new_rows.select(*join_keys).distinct())
    years = get_distinct_years(affected_keys)
    affected_rows = join_lookup(
        filter_years(all_rows, years), affected_keys, join_keys, "left_semi"
    )
    updates = firm_year_rollup(affected_rows).withColumn("refreshed", F.lit(True))

    recover_pending_rewrites(spark, firm_years_dir, YEAR_PARTITION_COLS)
    existing = filter_years(read_firm_years(spark, firm_years_dir), years)
    merged = existing.join(
        broadcast_if_small(affected_keys), join_keys, "left_anti"
    ).unionByName(updates)
    rewrite_partitions(merged, firm_years_dir, YEAR_PARTITION_COLS)


def build_firm_years_from_archives(
    spark: SparkSession, archives_dir: str, output_dir: str
) -> DataFrame:
    """Ingest, audit, deduplicate and roll up the archives; return the stored firm-years.

    Writes ``register`` (with its error log), ``duplicates``, ``register_cleaned`` and
    ``firm_years`` under ``output_dir``. A rerun parses only new and changed sources.
    """
    register_dir, cleaned_dir, firm_years_dir = (
        join_path(output_dir, name)
        for name in ("register", "register_cleaned", "firm_years")
    )
    ingest_archives(spark, archives_dir, register_dir, resume=True)
    register = read_register(spark, register_dir)
    if years := get_distinct_years(register):
        audit_duplicates(
            spark, register_dir, years, join_path(output_dir, "duplicates")
        )
        replace_partitions(
            deduplicate(register, large=True), cleaned_dir, MONTH_PARTITION_COLS
        )
        build_firm_years(read_register(spark, cleaned_dir), firm_years_dir)
    return read_firm_years(spark, firm_years_dir).select(*FIRM_YEAR.names)
