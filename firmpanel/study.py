"""Input tables and default study parameters shared by the predefined queries.

A query is a function that takes a SparkSession and a directory of ``NAME.parquet`` tables. Each
package defines its queries in ``queries.py`` and their SQL equivalents, if any, in ``sql.py``.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from firmpanel.operators.statements import build_statement_cohort, build_study_panel
from firmpanel.sources.archives import filter_snapshot_archives
from firmpanel.sources.files import to_file_table
from firmpanel.sources.paths import join_path

STATEMENT_YEARS = range(2017, 2025)
COHORT_YEAR = 2024
EXPORT_YEAR = 2024
INSPECTION_YEAR = 2025
AUDIT_YEAR = 2026
SEED = 42


@dataclass(frozen=True)
class StudyTables:
    """Accessor for the study's Parquet tables in a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` from Parquet."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def firm_months(self) -> DataFrame:
        """Monthly registry snapshots."""
        return self.read("firm_months")

    @cached_property
    def statements(self) -> DataFrame:
        """All annual financial statements."""
        return self.read("annual_statements")

    @cached_property
    def grants(self) -> DataFrame:
        """State support grant decisions."""
        return self.read("support_grants")

    @property
    def cohort(self) -> DataFrame:
        """Statements of non-financial, non-exempt firms that are required to file."""
        return build_statement_cohort(self.statements)

    @property
    def panel(self) -> DataFrame:
        """Cohort statements that report assets and equity, one per firm-year."""
        return build_study_panel(self.statements)

    @property
    def xml_files(self) -> DataFrame:
        """Standalone registry XML files, as a file table."""
        return to_file_table(self.read("registry_xml"), "file_name")

    @property
    def archives(self) -> DataFrame:
        """Snapshot archives selected for ingestion, as a file table."""
        return filter_snapshot_archives(
            to_file_table(self.read("registry_archives"), "archive")
        )
