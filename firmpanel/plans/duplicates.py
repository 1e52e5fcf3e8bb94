"""Audit a stored register for duplicate firm-months and write a deduplicated copy."""

import logging
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmpanel.operators.duplicates import (
    TASK_ROWS,
    deduplicate,
    find_duplicate_keys,
    filter_by_duplicate_keys,
    summarize_key_counts,
)
from firmpanel.sources.paths import join_path, require_disjoint_paths
from firmpanel.sources.rewrites import require_no_pending_rewrites
from firmpanel.sources.scratch import materialize
from firmpanel.sources.sinks import (
    YEAR_PARTITION_COLS,
    replace_partitions,
    overwrite_year_partition,
)
from firmpanel.sources.tables import create_local_df, read_year_partitions
from firmpanel.sources.tags import with_source_tag_from_filename

logger = logging.getLogger(__name__)


class DuplicateAudit(NamedTuple):
    """All rows with a duplicate firm-month key, and their counts for each audited year."""

    rows: DataFrame
    summary: DataFrame


def audit_duplicates(
    spark: SparkSession,
    register_dir: str,
    years: Iterable[int],
    report_dir: str | None = None,
    schema: StructType | None = None,
) -> DuplicateAudit:
    """Find duplicate rows in the given year partitions and log the counts per year.

    If ``report_dir`` is set, the results are also written to its ``rows`` and ``summary``
    subdirectories, partitioned by year, overwriting earlier audits of the same years. Passing
    ``schema`` avoids reading every file footer for schema inference.

    The counts scan only the key columns. Full rows are read only when they are written or used.
    """
    if report_dir is not None:
        require_disjoint_paths(spark, register_dir, report_dir)
    years = sorted(set(years))
    firm_months = read_year_partitions(spark, register_dir, years, schema)
    duplicate_keys = materialize(find_duplicate_keys(firm_months))
    rows = filter_by_duplicate_keys(firm_months, duplicate_keys)
    yearly_counts = summarize_key_counts(duplicate_keys)
    counts_by_year = {row.year: row for row in yearly_counts.collect()}
    counts = [counts_by_year.get(year, (year, 0, 0)) for year in years]
    summary = create_local_df(spark, counts, yearly_counts.schema)
    for year, n_rows, n_firms in counts:
        logger.info("%d: %d duplicate rows of %d firms", year, n_rows, n_firms)
    if report_dir is not None:
        replace_partitions(rows, join_path(report_dir, "rows"), YEAR_PARTITION_COLS)
        for year in (year for year, n_rows, _ in counts if n_rows == 0):
            overwrite_year_partition(
                rows.limit(0), join_path(report_dir, "rows"), year, gather=False
            )
        replace_partitions(
            summary, join_path(report_dir, "summary"), YEAR_PARTITION_COLS, gather=False
        )
    return DuplicateAudit(rows, summary)


def deduplicate_year(
    spark: SparkSession,
    register_dir: str,
    year: int,
    output_dir: str | None = None,
    prefer: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate one year by firm and month, write it, and return the written data.

    The output goes to ``output_dir/year=Y/month=M``. ``output_dir`` defaults to the register path
    with a ``_cleaned`` suffix. ``prefer`` is the sort order that decides which duplicate is kept.
    """
    output_dir = output_dir or f"{join_path(register_dir)}_cleaned"
    require_disjoint_paths(spark, register_dir, output_dir)
    require_no_pending_rewrites(spark, register_dir)
    firm_months = with_source_tag_from_filename(
        read_year_partitions(spark, register_dir, [year])
    )
    deduplicated = _deduplicate_by_month(firm_months, prefer)
    overwrite_year_partition(deduplicated, output_dir, year, ["month"], gather=False)
    logger.info("%d: cleaned into %s", year, output_dir)
    return read_year_partitions(spark, output_dir, [year], firm_months.schema)


def _deduplicate_by_month(
    firm_months: DataFrame, prefer: Sequence[Column]
) -> DataFrame:
    """Deduplicate each month separately, so each task holds one month and writes one file.

    Each month has its own shuffle. Rows are still shuffled only once, and duplicates of a skewed
    key are still reduced map-side, which repartitioning the year by month would prevent.
    """
    month_counts = firm_months.groupBy("month").count().collect()
    month_groups = [
        (firm_months.filter(F.col("month").eqNullSafe(month)), n)
        for month, n in month_counts
    ]
    deduplicated_months = (
        deduplicate(month_rows, prefer=prefer, large=n_rows > TASK_ROWS)
        for month_rows, n_rows in month_groups or [(firm_months, 0)]
    )
    return reduce(DataFrame.union, deduplicated_months)
