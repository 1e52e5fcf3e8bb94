"""Firm-year datasets that join the register with financial statements."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.finance.ratios import stability_measures
from firmpanel.functions.months import month_bitmask
from firmpanel.operators.periods import filter_years
from firmpanel.operators.statements import drop_ambiguous_statements
from firmpanel.schemas import FIRM_YEAR_KEY

_KEY_METRIC_ALIASES = {
    "line_1600": "assets",
    "line_1300": "equity",
    "line_2110": "revenue",
    "line_2400": "net_profit",
}


def balanced_panel(
    firm_months: DataFrame, cohort: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Build a balanced panel of firms that qualify in every one of ``years``.

    A firm qualifies if it is in the register and has exactly one statement, marked as filed.
    """
    years = set(years)
    registered_firm_years = (
        filter_years(firm_months, years)
        .groupBy(*FIRM_YEAR_KEY)
        .agg(F.bit_count(month_bitmask()).alias("n_months"))
    )
    filed_statements = drop_ambiguous_statements(filter_years(cohort, years)).filter(
        F.col("filed").cast("int") == 1
    )
    return (
        registered_firm_years.join(
            filed_statements.withColumnsRenamed(_KEY_METRIC_ALIASES),
            list(FIRM_YEAR_KEY),
        )
        .withColumn("n_years", F.count("*").over(Window.partitionBy("inn")))
        .filter(F.col("n_years") == len(years))
        .select(*FIRM_YEAR_KEY, "n_months", *_KEY_METRIC_ALIASES.values())
    )


def linked_firm_years(firm_years: DataFrame, cohort: DataFrame) -> DataFrame:
    """Left-join firm-years to their statement's industry section, metrics and stability measures.

    Unless the firm-year has exactly one statement in the cohort, ``has_statement`` is false and
    the statement columns are null.
    """
    statement_metrics = drop_ambiguous_statements(cohort).select(
        *FIRM_YEAR_KEY,
        F.lit(True).alias("has_statement"),
        "okved_section",
        *(F.col(line).alias(name) for line, name in _KEY_METRIC_ALIASES.items()),
        *(
            F.when(F.col("line_1600") > 0, measure).alias(name)
            for name, measure in stability_measures().items()
        ),
    )
    return firm_years.join(statement_metrics, list(FIRM_YEAR_KEY), "left").fillna(
        {"has_statement": False}
    )
