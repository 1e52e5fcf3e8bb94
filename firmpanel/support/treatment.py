"""Derive firm and firm-year treatment variables from support grants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.months import date_period, period_start, row_period
from firmpanel.functions.numbers import coalesce_zero
from firmpanel.operators.joins import broadcast_if_small, join_lookup

_MONEY_TYPE = "decimal(38,2)"


def _with_decision_year(grants: DataFrame) -> DataFrame:
    return grants.dropna(subset=["inn", "decided_on"]).withColumn(
        "year", F.year("decided_on")
    )


def get_first_support_years(grants: DataFrame) -> DataFrame:
    """Return each treated firm with its ``support_year``, the year of its first grant."""
    return (
        _with_decision_year(grants)
        .groupBy("inn")
        .agg(F.min("year").alias("support_year"))
    )


def with_support_year(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``support_year`` to a DataFrame of firms or firm-years; it is null for control firms."""
    return df.join(get_first_support_years(grants), "inn", "left")


def collect_map_by_year(value: Column) -> Column:
    """Aggregate one firm's panel rows into a map from year to ``value``."""
    return F.map_from_entries(F.collect_list(F.struct("year", value)))


def with_cohorts(firms: DataFrame, grants: DataFrame) -> DataFrame:
    """Assign firms to the treatment cohorts whose base year is a key of their ``history`` map.

    A cohort's base year is the year before its ``support_year``. A ``treated`` firm can only
    belong to its own cohort; a control produces one row for each year in its history.
    """
    support_year = F.col("support_year")
    cohort_year = F.col("base_year") + 1
    return (
        with_support_year(firms, grants)
        .withColumn("base_year", F.explode(F.map_keys("history")))
        .filter(support_year.isNull() | (support_year == cohort_year))
        .withColumns({"treated": support_year.isNotNull(), "support_year": cohort_year})
    )


def support_by_firm_year(grants: DataFrame) -> DataFrame:
    """Aggregate grants by firm and decision year: count, amount, forms, first year, running total.

    Redelivered grants are deduplicated before aggregation.
    """
    firm_window = Window.partitionBy("inn").orderBy("year")
    return (
        _with_decision_year(grants)
        .select(
            "grant_id",
            "inn",
            "year",
            "amount",
            F.lower(F.trim("support_form")).alias("form"),
        )
        .distinct()
        .groupBy("inn", "year")
        .agg(
            F.count("*").alias("n_grants"),
            F.sum(coalesce_zero("amount")).cast(_MONEY_TYPE).alias("amount"),
            F.sort_array(F.collect_set("form")).alias("forms"),
        )
        .withColumn("first_support_year", F.min("year").over(firm_window))
        .withColumn("amount_to_date", F.sum("amount").over(firm_window))
    )


def support_status_asof(grants: DataFrame, firm_months: DataFrame) -> DataFrame:
    """Return each grant with its recipient's latest register month and category as of the decision.

    ``status`` is ``listed`` if that month is the decision month, ``lapsed`` if it is earlier,
    ``unlisted`` if there is none, and ``unknown`` if the grant has no recipient or no date.

    The as-of join forward-fills snapshots over the time-ordered union of each firm's register
    months and decision months. Both sides are deduplicated first, so the size of a window
    partition is bounded by the number of calendar months, even for skewed firms.
    """
    join_keys = ["inn", "period"]
    decisions = (
        grants.select("grant_id", "inn", "decided_on")
        .distinct()
        .withColumn("period", date_period(F.col("decided_on")))
    )
    decision_months = (
        decisions.select(*join_keys).distinct().withColumn("is_question", F.lit(True))
    )
    snapshots = (
        firm_months.groupBy("inn", row_period().alias("period"))
        .agg(F.min("category").alias("category"))
        .join(broadcast_if_small(grants.select("inn").distinct()), "inn", "left_semi")
        .select(*join_keys, F.struct("period", "category").alias("snapshot"))
    )
    # Nulls sort first, so an undated decision matches no snapshot, and a dated decision sorts
    # after the snapshot for the same month.
    firm_window = Window.partitionBy("inn").orderBy("period", "is_question")
    asof_snapshots = (
        snapshots.unionByName(decision_months, allowMissingColumns=True)
        .withColumn("snapshot", F.last("snapshot", ignorenulls=True).over(firm_window))
        .filter("is_question")
    )
    snapshot_period = F.col("snapshot.period")
    status = (
        F.when(F.col("inn").isNull() | F.col("decided_on").isNull(), "unknown")
        .when(snapshot_period == F.col("period"), "listed")
        .when(snapshot_period.isNotNull(), "lapsed")
        .otherwise("unlisted")
    )
    return join_lookup(decisions, asof_snapshots, join_keys).select(
        "grant_id",
        "inn",
        "decided_on",
        status.alias("status"),
        period_start(snapshot_period).alias("snapshot_month"),
        "snapshot.category",
    )
