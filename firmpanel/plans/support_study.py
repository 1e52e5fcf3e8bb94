"""End-to-end job that estimates support effects from the register, statements and grants."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.finance.panels import linked_firm_years
from firmpanel.functions.numbers import coalesce_zero
from firmpanel.operators.periods import get_distinct_years
from firmpanel.operators.rollup import firm_year_rollup
from firmpanel.plans.statements import read_cohort
from firmpanel.schemas import WIDE_FIRM_MONTH, require_columns
from firmpanel.sources.paths import (
    join_path,
    require_disjoint_paths,
    require_empty_folder,
)
from firmpanel.sources.rewrites import require_no_pending_rewrites
from firmpanel.sources.sinks import YEAR_PARTITION_COLS, write_new_table
from firmpanel.sources.tables import read_table
from firmpanel.support.matched_effects import matched_effects, matching_report
from firmpanel.support.treatment import with_support_year

logger = logging.getLogger(__name__)


class SupportStudyResult(NamedTuple):
    """Stored output tables: the linked firm-years, the matching report and the effect estimates."""

    firm_years: DataFrame
    matching: DataFrame
    effects: DataFrame


def run_support_study(
    spark: SparkSession,
    register_dir: str,
    statements_dir: str,
    grants_dir: str,
    output_dir: str,
) -> SupportStudyResult:
    """Link the inputs, match firms, estimate effects and write the results to a new ``output_dir``.

    The register is aggregated as is, so repair and deduplicate it first if needed. The large
    inputs are only used to build ``firm_years``; later steps read its stored copy.
    """
    for input_dir in (register_dir, statements_dir, grants_dir):
        require_disjoint_paths(spark, input_dir, output_dir)
    require_empty_folder(spark, output_dir)
    require_no_pending_rewrites(spark, register_dir)
    register_df = read_table(spark, register_dir, WIDE_FIRM_MONTH)
    cohort_df = read_cohort(spark, statements_dir, get_distinct_years(register_df))
    grants_df = read_table(spark, grants_dir)
    require_columns(grants_df, ["inn", "decided_on"])

    linked_df = with_support_year(
        linked_firm_years(firm_year_rollup(register_df), cohort_df), grants_df
    )
    firm_years_df = write_new_table(
        linked_df, join_path(output_dir, "firm_years"), YEAR_PARTITION_COLS
    )
    matching_df = write_new_table(
        matching_report(firm_years_df, grants_df), join_path(output_dir, "matching")
    )
    count_cols = ("n_supported", "n_without_base_row", "n_without_control")
    totals = matching_df.agg(
        *(coalesce_zero(F.sum(name)) for name in count_cols)
    ).first()
    logger.info("of %d supported firms, %d have no base row and %d no control", *totals)
    effects_df = write_new_table(
        matched_effects(firm_years_df), join_path(output_dir, "effects")
    )
    return SupportStudyResult(firm_years_df, matching_df, effects_df)
