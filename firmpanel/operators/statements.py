"""Filter annual statements to the study cohort."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.operators.periods import filter_years
from firmpanel.schemas import BOOLEAN, FIRM_YEAR_KEY, STATEMENT_COLUMNS, require_columns

# The value of exemption_criteria for an entity that is not financial, religious, state-owned or
# founded in the year's last quarter.
NO_EXEMPTION = "none"

_FILTER_COLUMNS = ("inn", "eligible", "financial", "exemption_criteria")
REQUIRED_COLUMNS = (*STATEMENT_COLUMNS, *_FILTER_COLUMNS)


def _flag_equals(statements: DataFrame, name: str, expected: bool) -> Column:
    """Compare a flag in its stored type (numeric or boolean) to allow predicate pushdown."""
    stored_as_boolean = statements.select(name).schema[0].dataType == BOOLEAN
    return F.col(name) == (expected if stored_as_boolean else int(expected))


def cohort_conditions(statements: DataFrame) -> dict[str, Column]:
    """Return the cohort predicates by name, in reporting order. Null values never match."""
    require_columns(statements, _FILTER_COLUMNS)
    return {
        "with_inn": F.col("inn").isNotNull(),
        "eligible": _flag_equals(statements, "eligible", True),
        "non_financial": _flag_equals(statements, "financial", False),
        "not_exempt": F.col("exemption_criteria") == NO_EXEMPTION,
    }


def in_cohort(statements: DataFrame) -> Column:
    """Return a predicate that is true when a statement meets all cohort conditions."""
    return reduce(and_, cohort_conditions(statements).values())


def filter_inn_not_null(statements: DataFrame) -> DataFrame:
    """Drop statements with a null taxpayer number. Empty strings are kept."""
    return statements.filter(cohort_conditions(statements)["with_inn"])


def filter_required_filers(statements: DataFrame) -> DataFrame:
    """Keep the firms that are required to file."""
    return statements.filter(cohort_conditions(statements)["eligible"])


def filter_non_financial(statements: DataFrame) -> DataFrame:
    """Drop banks, insurers and other financial firms."""
    return statements.filter(cohort_conditions(statements)["non_financial"])


def filter_not_exempt(statements: DataFrame) -> DataFrame:
    """Keep the firms that have no filing exemption."""
    return statements.filter(cohort_conditions(statements)["not_exempt"])


def select_statement_columns(statements: DataFrame) -> DataFrame:
    """Select the study's 17 descriptive columns and 43 line items. Raise if any is missing."""
    require_columns(statements, STATEMENT_COLUMNS)
    return statements.select(*STATEMENT_COLUMNS)


def build_statement_cohort(
    statements: DataFrame, years: Iterable[int] | None = None
) -> DataFrame:
    """Return statements of non-financial, non-exempt required filers, for ``years`` or all years.

    Duplicates are kept. ``filed``, ``imputed`` and ``outlier`` are selected but not filtered on.
    """
    cohort = select_statement_columns(statements.filter(in_cohort(statements)))
    return cohort if years is None else filter_years(cohort, years)


def drop_ambiguous_statements(statements: DataFrame) -> DataFrame:
    """Drop every firm-year with multiple statements, since the correct one cannot be determined.

    Uses an aggregation rather than a window count, so the rows of a skewed placeholder key are
    never shuffled to a single task.
    """
    value_columns = [name for name in statements.columns if name not in FIRM_YEAR_KEY]
    return (
        statements.groupBy(*FIRM_YEAR_KEY)
        .agg(
            F.count("*").alias("_copies"),
            *(F.max(name).alias(name) for name in value_columns)
        )
        .filter(F.col("_copies") == 1)
        .select(*statements.columns)
    )


def build_study_panel(statements: DataFrame) -> DataFrame:
    """Return one cohort statement per firm-year, with ``equity_ratio`` added.

    Statements must have positive assets and non-null equity. Firm-years with more than one such
    statement are dropped.
    """
    assets = F.col("line_1600")
    equity = F.col("line_1300")
    valid_statements = build_statement_cohort(statements).filter(
        (assets > 0) & equity.isNotNull()
    )
    return drop_ambiguous_statements(valid_statements).withColumn(
        "equity_ratio", equity / assets
    )
