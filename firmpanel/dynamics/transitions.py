"""Year-over-year size transitions, job flows and projections based on January snapshots."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import sum_where, valid_headcount
from firmpanel.schemas import (
    DOUBLE,
    FIRM_YEAR_KEY,
    INT,
    SIZE_CATEGORIES,
    STRING,
    build_schema,
)
from firmpanel.sources.tables import create_local_df

# A registered firm without a valid category is "unknown"; a firm not in the register is "out".
UNKNOWN, OUT = "unknown", "out"
LISTED_STATES = (*SIZE_CATEGORIES, UNKNOWN)

_PROJECTION_SCHEMA = build_schema(years_ahead=INT, state=STRING, n_firms=DOUBLE)


def _filter_january_snapshots(firm_months: DataFrame) -> DataFrame:
    return firm_months.filter(F.col("month") == 1)


def _build_year_over_year_pairs(
    firm_months: DataFrame, **measures: Column
) -> DataFrame:
    """Pair each firm's January ``measures`` in ``year`` (``after``) and a year prior (``before``).

    Each struct is null if the firm was not in the register in that January.
    """
    measures_struct = F.struct(
        *(measure.alias(name) for name, measure in measures.items())
    )
    after = (
        _filter_january_snapshots(firm_months)
        .groupBy(*FIRM_YEAR_KEY)
        .agg(measures_struct.alias("after"))
    )
    before = after.select("inn", F.col("year") + 1, "after").toDF(
        "inn", "year", "before"
    )
    return before.join(after, list(FIRM_YEAR_KEY), "full")


def _has_both_january_snapshots(firm_months: DataFrame) -> Column:
    """Check that January snapshots exist for both ``year`` and the previous year.

    If either is missing, every firm would be counted as an entry or an exit.
    """
    years = _filter_january_snapshots(firm_months).agg(F.collect_set("year")).scalar()
    return F.array_contains(years, F.col("year")) & F.array_contains(
        years, F.col("year") - 1
    )


def _count_transitions(firm_months: DataFrame) -> DataFrame:
    """Count firms by ``year``, ``from_state`` and ``to_state``, even if one January is missing."""
    size_category = F.when(
        F.col("category").isin(*SIZE_CATEGORIES), F.col("category").try_cast("int")
    )
    state = F.coalesce(F.min(size_category).cast("string"), F.lit(UNKNOWN))
    return (
        _build_year_over_year_pairs(firm_months, state=state)
        .groupBy(
            "year",
            F.coalesce("before.state", F.lit(OUT)).alias("from_state"),
            F.coalesce("after.state", F.lit(OUT)).alias("to_state"),
        )
        .agg(F.count("*").alias("n_firms"))
    )


def category_transitions(firm_months: DataFrame) -> DataFrame:
    """Return counts and shares of yearly size category transitions, including entries and exits."""
    from_state_total = F.sum("n_firms").over(Window.partitionBy("year", "from_state"))
    return (
        _count_transitions(firm_months)
        .filter(_has_both_january_snapshots(firm_months))
        .withColumn("share", F.col("n_firms") / from_state_total)
    )


def employment_flows(firm_months: DataFrame) -> DataFrame:
    """Compute job flows from firm entry, exit, expansion and contraction by year and region.

    A firm is attributed to the later of its two regions. If its headcount is unknown in a January
    in which it is registered, it contributes only to ``n_firms``.
    """
    is_entry = F.col("before").isNull()
    is_exit = F.col("after").isNull()
    headcount_change = F.col("after.size") - F.col("before.size")
    return (
        _build_year_over_year_pairs(
            firm_months, size=F.max(valid_headcount()), region=F.min("region")
        )
        .filter(_has_both_january_snapshots(firm_months))
        .groupBy("year", F.coalesce("after", "before")["region"].alias("region"))
        .agg(
            F.count("*").alias("n_firms"),
            sum_where(is_entry, "after.size").alias("jobs_entered"),
            sum_where(is_exit, "before.size").alias("jobs_left"),
            sum_where(headcount_change > 0, headcount_change).alias("jobs_gained"),
            sum_where(headcount_change < 0, -headcount_change).alias("jobs_lost"),
        )
    )


def category_projection(firm_months: DataFrame, horizon: int = 10) -> DataFrame:
    """Project expected firm counts per size category for ``horizon`` years from the latest January.

    Uses a Markov chain with constant inflow, estimated from all observed yearly transitions. Spark
    counts the transitions; the driver iterates the chain, collecting at most 25 counts per year.
    """
    state_index = {state: index for index, state in enumerate((*LISTED_STATES, OUT))}
    counts_by_year: dict[int, np.ndarray] = {}
    for year, from_state, to_state, n_firms in _count_transitions(
        firm_months
    ).collect():
        counts = counts_by_year.setdefault(
            year, np.zeros((len(state_index), len(state_index)))
        )
        counts[state_index[from_state], state_index[to_state]] = n_firms

    snapshot_years = {
        year for year, counts in counts_by_year.items() if counts[:, :-1].any()
    }
    paired_counts = [
        counts_by_year[year] for year in snapshot_years if year - 1 in snapshot_years
    ]
    pooled_counts = sum(paired_counts, np.zeros((len(state_index), len(state_index))))
    mean_entries = pooled_counts[-1, :-1] / max(len(paired_counts), 1)
    row_totals = pooled_counts[:-1].sum(axis=1, keepdims=True)
    identity = np.eye(len(LISTED_STATES))
    transition_matrix = np.divide(
        pooled_counts[:-1, :-1], row_totals, out=identity, where=row_totals > 0
    )

    firm_counts = (
        counts_by_year[max(snapshot_years)][:, :-1].sum(axis=0)
        if snapshot_years
        else np.zeros(len(transition_matrix))
    )
    rows = []
    for years_ahead in range(horizon + 1):
        rows += [
            (years_ahead, state, n_firms)
            for state, n_firms in zip(LISTED_STATES, firm_counts)
        ]
        firm_counts = mean_entries + firm_counts @ transition_matrix
    return create_local_df(firm_months.sparkSession, rows, _PROJECTION_SCHEMA)
