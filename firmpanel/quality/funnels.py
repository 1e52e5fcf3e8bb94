"""Counts of the rows that each preprocessing step rejects or fails to cast."""

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmpanel.operators.conform import safe_cast, select_core_columns
from firmpanel.operators.records import BAD_DATE, KEPT, classify_records
from firmpanel.operators.statements import cohort_conditions
from firmpanel.schemas import CORE_FIRM_MONTH

_COHORT_STEPS = ("n_with_inn", "n_eligible", "n_non_financial", "n_cohort")


def record_funnel(decoded_archives_df: DataFrame) -> DataFrame:
    """Count the records per archive that were kept, rejected by each rule or dropped with their file.

    A bad date in one record drops the otherwise valid records of the same archive member.
    """
    outcome = F.col("outcome")
    member_window = Window.partitionBy("archive", "member_index")
    is_dropped_with_member = (outcome == KEPT) & F.bool_or(outcome == BAD_DATE).over(
        member_window
    )
    return (
        classify_records(decoded_archives_df.filter(F.col("error").isNull()))
        .groupBy("archive", "member_index", "outcome")
        .count()
        .withColumn(
            "outcome",
            F.when(is_dropped_with_member, "lost_with_member").otherwise(outcome),
        )
        .groupBy("archive", "outcome")
        .agg(F.sum("count").alias("n_records"))
    )


def cohort_funnel(statements_df: DataFrame) -> DataFrame:
    """Count the statements left after each successive cohort filter, and the final firms, per year."""
    cumulative_filters = list(
        accumulate(cohort_conditions(statements_df).values(), and_)
    )
    return statements_df.groupBy("year").agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in zip(_COHORT_STEPS, cumulative_filters)
        ),
        F.count_distinct(F.when(cumulative_filters[-1], F.col("inn"))).alias("n_firms"),
    )


def find_cast_failures(
    export_df: DataFrame, schema: StructType = CORE_FIRM_MONTH
) -> DataFrame:
    """Return the values that cannot be cast to ``schema``, with row and firm counts per year."""
    bad_value_cols = []
    for source_field, target_field in zip(
        select_core_columns(export_df, schema).schema, schema
    ):
        value = F.col(target_field.name)
        cast_failed = safe_cast(
            value, source_field.dataType, target_field.dataType
        ).isNull()
        bad_value_cols.append(
            F.when(cast_failed, value.cast("string")).alias(target_field.name)
        )
    return (
        export_df.select(
            F.col("year").cast("int"), F.col("inn").alias("firm"), *bad_value_cols
        )
        .unpivot(["year", "firm"], None, "column_name", "bad_value")
        .dropna(subset="bad_value")
        .groupBy("year", "column_name", "bad_value")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("firm").alias("n_firms"))
    )
