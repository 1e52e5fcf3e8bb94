"""Predefined queries for industry analysis."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.industries import clusters, tabulations, tree
from firmpanel.operators.rollup import firm_year_rollup
from firmpanel.study import StudyTables


def region_industry_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate firm-years by region, industry and size category, with all subtotals."""
    return tabulations.region_industry_cube(
        firm_year_rollup(StudyTables(spark, tables_dir).firm_months)
    )


def industry_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute revenue concentration per industry and year."""
    return tabulations.industry_concentration(StudyTables(spark, tables_dir).cohort)


def industry_tree_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count firms per year at every level of the industry hierarchy."""
    tables = StudyTables(spark, tables_dir)
    return tree.industry_tree_totals(tables.read("industry_codes"), tables.firm_months)


def industry_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster industries by how often firms list them together."""
    return clusters.industry_clusters(StudyTables(spark, tables_dir).firm_months)
