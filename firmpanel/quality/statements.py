"""Annual statement audits: accounting identities, account line profiles and register coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import account, ratio, sum_where
from firmpanel.operators.conform import union_by_name
from firmpanel.operators.ranking import exact_percentile, with_ranks
from firmpanel.operators.statements import in_cohort
from firmpanel.schemas import ACCOUNT_LINES, FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize


def _identity_residuals() -> dict[str, Column]:
    """Return the absolute difference between each reported total and its computed value.

    Expenses may be reported with either sign, so their absolute values are used.
    """

    def sum_accounts(*codes: int) -> Column:
        return sum(map(account, codes[1:]), account(codes[0]))

    identities = {
        "assets": ("line_1600", sum_accounts(1100, 1200)),
        "funds": ("line_1700", sum_accounts(1300, 1400, 1500)),
        "balance": ("line_1600", sum_accounts(1700)),
        "current_assets": (
            "line_1200",
            sum_accounts(1210, 1220, 1230, 1240, 1250, 1260),
        ),
        "short_debt": ("line_1500", sum_accounts(1510, 1520, 1530, 1540, 1550)),
        "gross_profit": ("line_2100", account(2110) - F.abs(account(2120))),
        "sales_profit": (
            "line_2200",
            account(2100) - F.abs(account(2210)) - F.abs(account(2220)),
        ),
    }
    return {
        name: F.abs(F.col(reported) - computed)
        for name, (reported, computed) in identities.items()
    }


def check_accounting_identities(
    cohort_df: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Count the statements that report each total and those that fail its identity check, per year."""
    residual_cols = [
        residual.alias(name) for name, residual in _identity_residuals().items()
    ]
    return (
        cohort_df.select("year", *residual_cols)
        .unpivot("year", None, "check_name", "gap")
        .groupBy("year", "check_name")
        .agg(
            F.count("gap").alias("n_checked"),
            F.count_if(F.col("gap") >= tolerance).alias("n_failed"),
            F.max("gap").alias("max_gap"),
        )
    )


def profile_account_lines(cohort_df: DataFrame) -> DataFrame:
    """Compute null and sign counts, min, max, mean and exact median per account line and year."""
    group_cols = ["year", "line_name"]
    value, n_rows = F.col("value"), F.col("n_rows")
    value_counts_df = materialize(
        cohort_df.unpivot("year", list(ACCOUNT_LINES), "line_name", "value")
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("n_rows"))
    )
    profile_df = value_counts_df.groupBy(*group_cols).agg(
        sum_where(value.isNull(), n_rows).alias("n_null"),
        sum_where(value == 0, n_rows).alias("n_zero"),
        sum_where(value < 0, n_rows).alias("n_negative"),
        sum_where(value > 0, n_rows).alias("n_positive"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        ratio(F.sum(value * n_rows), sum_where(value.isNotNull(), n_rows)).alias(
            "mean_value"
        ),
    )
    medians_df = (
        with_ranks(
            value_counts_df.dropna(subset="value"), group_cols, "value", weight="n_rows"
        )
        .groupBy(*group_cols)
        .agg(exact_percentile("value", 0.5).alias("median_value"))
    )
    return profile_df.join(medians_df, group_cols, "left")


def statement_coverage(
    firm_months_df: DataFrame, statements_df: DataFrame
) -> DataFrame:
    """Count the register firms with a cohort statement, only excluded statements or none, per year.

    ``n_outside`` counts the cohort's firms that are not in the register that year.
    """
    combined_df = union_by_name(
        [
            firm_months_df.select(*FIRM_YEAR_KEY, F.lit("register").alias("seen_in")),
            statements_df.select(
                *FIRM_YEAR_KEY,
                F.when(in_cohort(statements_df), "cohort")
                .otherwise("excluded")
                .alias("seen_in"),
            ),
        ]
    )
    # Rows with a null inn do not count as firms, but their year still appears in the output.
    has_inn = F.col("inn").isNotNull()
    sources = ("register", "cohort", "excluded")
    in_register, has_cohort_row, has_excluded_row = map(F.col, sources)
    return (
        combined_df.groupBy(*FIRM_YEAR_KEY)
        .agg(
            *(
                F.bool_or(has_inn & (F.col("seen_in") == source)).alias(source)
                for source in sources
            )
        )
        .groupBy("year")
        .agg(
            F.count_if(in_register).alias("n_register"),
            F.count_if(in_register & has_cohort_row).alias("n_in_cohort"),
            F.count_if(in_register & ~has_cohort_row & has_excluded_row).alias(
                "n_excluded"
            ),
            F.count_if(in_register & ~has_cohort_row & ~has_excluded_row).alias(
                "n_no_statement"
            ),
            F.count_if(~in_register & has_cohort_row).alias("n_outside"),
        )
        .withColumn("coverage", ratio(F.col("n_in_cohort"), F.col("n_register")))
    )
