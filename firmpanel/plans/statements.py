"""Job that extracts the statement cohort and writes it partitioned by year."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.operators.conform import union_by_name
from firmpanel.operators.periods import filter_years
from firmpanel.operators.statements import REQUIRED_COLUMNS, build_statement_cohort
from firmpanel.schemas import COHORT_STATEMENT
from firmpanel.session import has_low_parallelism
from firmpanel.sources.paths import (
    list_entry_names,
    exists,
    require_disjoint_paths,
    year_partition_path,
)
from firmpanel.sources.sinks import YEAR_PARTITION_COLS, replace_partitions
from firmpanel.sources.tables import create_empty_df, read_by_file_schema, read_or_empty

logger = logging.getLogger(__name__)


def read_cohort(
    spark: SparkSession, statements_dir: str, years: Iterable[int]
) -> DataFrame:
    """Read the cohort for the given years, with predicate pushdown and column pruning.

    If the statements are partitioned by year, only the requested partitions are read. Every file
    must contain all required columns. Flags may be numeric in some files and boolean in others;
    they are always returned as numbers.
    """
    if not exists(spark, statements_dir):
        raise FileNotFoundError(f"no statements at {statements_dir}")
    years, entry_names = sorted(set(years)), list_entry_names(spark, statements_dir)
    partition_dirs = [
        year_partition_path(statements_dir, year)
        for year in years
        if f"year={year}" in entry_names
    ]
    per_schema_dfs = []
    if partition_dirs or not any(name.startswith("year=") for name in entry_names):
        per_schema_dfs = read_by_file_schema(
            spark, statements_dir, REQUIRED_COLUMNS, partition_dirs
        )
    cohort_dfs = [
        _with_numeric_flags(build_statement_cohort(df, years)) for df in per_schema_dfs
    ]
    return union_by_name(cohort_dfs or [create_empty_df(spark, COHORT_STATEMENT)])


def _with_numeric_flags(cohort_df: DataFrame) -> DataFrame:
    boolean_cols = [name for name, dtype in cohort_df.dtypes if dtype == "boolean"]
    return cohort_df.withColumns(
        {name: F.col(name).cast("int") for name in boolean_cols}
    )


def prepare_statements(
    spark: SparkSession, statements_dir: str, cohort_dir: str, years: Iterable[int]
) -> DataFrame:
    """Write the cohort for ``years``, log the row count per year and return the stored table.

    Only year partitions that receive rows are overwritten, so a new release can be loaded over an
    old one without affecting years for which it has no usable rows. The write avoids a shuffle
    unless the input is too small to keep the cluster busy.
    """
    require_disjoint_paths(spark, statements_dir, cohort_dir)
    years = set(years)
    cohort_df = read_cohort(spark, statements_dir, years)
    replace_partitions(
        cohort_df,
        cohort_dir,
        YEAR_PARTITION_COLS,
        gather=has_low_parallelism(cohort_df),
    )
    stored_df = read_or_empty(spark, cohort_dir, cohort_df.schema)
    for year, n_rows in sorted(
        filter_years(stored_df, years).groupBy("year").count().collect()
    ):
        logger.info("%d: %d statements are stored", year, n_rows)
    return stored_df
