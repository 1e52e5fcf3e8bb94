"""Predefined approximate queries over the study tables."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.sketches import summaries
from firmpanel.sources.scratch import new_scratch_path
from firmpanel.sources.sinks import write_new_table
from firmpanel.study import StudyTables


def approx_distinct_firms(
    spark: SparkSession, tables_dir: str, sketches_dir: str | None = None
) -> DataFrame:
    """Write firm sketches per year and region, then estimate distinct firms at every grain."""
    sketches = summaries.firm_sketches(StudyTables(spark, tables_dir).firm_months)
    stored_df = write_new_table(
        sketches, sketches_dir or new_scratch_path(spark, "firm-sketches")
    )
    return summaries.estimate_distinct_firms(stored_df)


def approx_line_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate quantiles of assets, equity, revenue and profit per year and industry section."""
    return summaries.estimate_line_quantiles(StudyTables(spark, tables_dir).cohort)


def approx_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find frequent taxpayer numbers (placeholders) and dominant industry codes in the register."""
    columns = ["inn", "main_okved", "other_okved"]
    return summaries.find_frequent_values(
        StudyTables(spark, tables_dir).firm_months, columns
    )
