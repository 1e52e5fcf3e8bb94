"""Entry point for the preprocessing stages between ingestion and analysis."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.operators.conform import union_by_name
from firmpanel.operators.duplicates import count_by_year
from firmpanel.plans.duplicates import audit_duplicates, deduplicate_year
from firmpanel.plans.statements import prepare_statements
from firmpanel.sources.paths import join_path

logger = logging.getLogger(__name__)

STAGES = ("statements", "duplicates", "cleaned")


def run_preprocessing(
    spark: SparkSession,
    statements_dir: str,
    register_dir: str,
    output_dir: str,
    statement_years: Sequence[int],
    register_years: Sequence[int],
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Prepare the statements, audit and deduplicate the register, and return a per-stage report.

    Each stage writes to ``output_dir/<stage>`` and overwrites only the years it processes, so an
    interrupted job can be rerun with all stages or just the remaining ones.
    The report has ``n_rows``, ``n_firms`` and the stage's ``elapsed_seconds`` for each year.
    """
    if not stages or set(stages) - set(STAGES):
        raise ValueError(f"stages must be some of {', '.join(STAGES)}")

    def run_statements_stage(stage_dir: str) -> DataFrame:
        cohort_df = prepare_statements(
            spark, statements_dir, stage_dir, statement_years
        )
        return count_by_year(cohort_df, statement_years)

    def run_audit_stage(stage_dir: str) -> DataFrame:
        return audit_duplicates(spark, register_dir, register_years, stage_dir).summary

    def run_deduplication_stage(stage_dir: str) -> DataFrame:
        yearly_dfs = [
            deduplicate_year(spark, register_dir, year, stage_dir)
            for year in set(register_years)
        ]
        return count_by_year(union_by_name(yearly_dfs), register_years)

    report_dfs = []
    for stage, run_stage in zip(
        STAGES, (run_statements_stage, run_audit_stage, run_deduplication_stage)
    ):
        if stage in stages:
            start_time = time.monotonic()
            counts_df = run_stage(join_path(output_dir, stage))
            elapsed = time.monotonic() - start_time
            logger.info("stage %s took %.1f s", stage, elapsed)
            report_df = counts_df.select(F.lit(stage).alias("stage"), "*")
            report_dfs.append(
                report_df.withColumn("elapsed_seconds", F.lit(round(elapsed, 2)))
            )
    return union_by_name(report_dfs)
