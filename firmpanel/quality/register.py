"""Register audits: conflicting duplicates, overlapping sources and incomplete snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.months import date_period, row_period, year_and_month
from firmpanel.functions.numbers import sum_where, valid_headcount
from firmpanel.operators.conform import union_by_name
from firmpanel.operators.duplicates import find_duplicate_rows
from firmpanel.operators.joins import join_lookup
from firmpanel.operators.periods import build_calendar, filter_matching_months
from firmpanel.schemas import (
    FIRM_MONTH,
    FIRM_MONTH_KEY,
    SIZE_CATEGORIES,
    WIDE_ATTRIBUTES,
    YES,
)
from firmpanel.session import get_shuffle_partitions
from firmpanel.sources.scratch import materialize

# Ten digits, but not the all-zero placeholder.
_VALID_INN_PATTERN = r"\A(?!0{10})[0-9]{10}\z"


def find_duplicate_conflicts(firm_months_df: DataFrame) -> DataFrame:
    """Return row, version and source counts and the conflicting columns per duplicate firm-month.

    A key with one version has only harmless exact duplicates; any other needs conflict resolution.
    """
    duplicate_keys_df = (
        firm_months_df.groupBy(*FIRM_MONTH_KEY)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    duplicates_df = join_lookup(
        firm_months_df,
        duplicate_keys_df,
        FIRM_MONTH_KEY,
        counted_in="n_rows",
        selective=True,
    )
    source_counts_df = duplicates_df.groupBy(*FIRM_MONTH_KEY, "n_rows").agg(
        F.count_distinct("source_tag").alias("n_sources")
    )
    # Wrap each column in a struct so that min and max compare nulls instead of ignoring them.
    conflicting_cols = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in WIDE_ATTRIBUTES
    ]
    versions_df = (
        duplicates_df.select(*FIRM_MONTH_KEY, *WIDE_ATTRIBUTES)
        .distinct()
        .groupBy(*FIRM_MONTH_KEY)
        .agg(
            F.count("*").alias("n_versions"),
            F.concat_ws(",", *conflicting_cols).alias("differing"),
        )
    )
    return versions_df.join(source_counts_df, list(FIRM_MONTH_KEY)).select(
        *FIRM_MONTH_KEY, "n_rows", "n_versions", "n_sources", "differing"
    )


def count_by_source(firm_months_df: DataFrame) -> DataFrame:
    """Count rows, firms, rows with a licence and rows with a headcount per source and month."""
    return firm_months_df.groupBy("source_tag", "year", "month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("inn").alias("n_firms"),
        F.count_if(F.col("license") == YES).alias("n_licensed"),
        F.count("headcount").alias("n_with_headcount"),
    )


def source_overlap(firm_months_df: DataFrame) -> DataFrame:
    """Count the firm-months shared by each pair of overlapping sources.

    Duplicate firm-months are first aggregated by the set of sources that contain them. Pairs are
    then generated from those few distinct sets rather than from individual rows or keys.
    """
    keys_df = firm_months_df.select(*FIRM_MONTH_KEY, F.col("source_tag").alias("tag_a"))
    duplicate_counts_df = materialize(
        find_duplicate_rows(keys_df).groupBy(*keys_df.columns).count()
    )
    source_sets_df = (
        duplicate_counts_df.groupBy(*FIRM_MONTH_KEY)
        .agg(F.sort_array(F.collect_list("tag_a")).alias("tags"))
        .groupBy("tags")
        .agg(F.count("*").alias("n_keys"))
        .withColumn("tag_a", F.explode("tags"))
    )
    # A source's distinct key count is its row count minus the extra duplicates within that source.
    key_counts_df = materialize(
        keys_df.select("tag_a", F.lit(1).alias("n_keys"))
        .union(duplicate_counts_df.select("tag_a", 1 - F.col("count")))
        .groupBy("tag_a")
        .agg(F.sum("n_keys").alias("n_keys_a"))
    )
    tags_after_a = F.filter("tags", lambda tag: tag > F.col("tag_a"))
    return (
        source_sets_df.repartition(
            get_shuffle_partitions(firm_months_df.sparkSession), "tag_a"
        )
        .select("tag_a", F.explode(tags_after_a).alias("tag_b"), "n_keys")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n_keys").alias("n_shared"))
        .join(key_counts_df, "tag_a")
        .join(key_counts_df.toDF("tag_b", "n_keys_b"), "tag_b")
        .select("tag_a", "tag_b", "n_shared", "n_keys_a", "n_keys_b")
        .withColumn("overlap", F.col("n_shared") / F.least("n_keys_a", "n_keys_b"))
    )


def snapshot_quality(
    firm_months_df: DataFrame, industry_codes_df: DataFrame
) -> DataFrame:
    """Count invalid values for every calendar month the register spans, including empty months.

    ``suspect`` flags a month whose firm count fell by more than 10% from the previous month, which
    suggests an incomplete load.
    """
    with_period_df = firm_months_df.withColumn("period", row_period())
    firm_counts_df = materialize(
        with_period_df.groupBy("period").agg(F.count_distinct("inn").alias("n_firms"))
    )
    previous_counts_df = firm_counts_df.select(F.col("period") + 1, "n_firms").toDF(
        "period", "n_firms_before"
    )
    invalid_counts_df = _count_invalid_by_month(with_period_df, industry_codes_df)
    return (
        build_calendar(firm_months_df)
        .join(firm_counts_df, "period", "left")
        .join(previous_counts_df, "period", "left")
        .join(invalid_counts_df, "period", "left")
        .fillna(0)
        .select(
            *year_and_month(F.col("period")),
            "n_rows",
            "n_firms",
            *invalid_counts_df.drop("period", "n_rows").columns,
            (10 * F.col("n_firms") < 9 * F.col("n_firms_before")).alias("suspect"),
        )
    )


def _count_invalid_by_month(
    with_period_df: DataFrame, industry_codes_df: DataFrame
) -> DataFrame:
    is_valid_category = F.coalesce(
        F.col("category").isin(*SIZE_CATEGORIES), F.lit(False)
    )
    flag_cols = (
        "bad_inn",
        "bad_category",
        "bad_headcount",
        "unknown_okved",
        "future_inclusion",
    )
    return (
        # Aggregate before joining the industry codes, so a dominant industry cannot skew the join.
        with_period_df.groupBy(
            "period",
            "main_okved",
            (~F.col("inn").rlike(_VALID_INN_PATTERN)).alias("bad_inn"),
            (~is_valid_category).alias("bad_category"),
            valid_headcount().isNull().alias("bad_headcount"),
            (date_period(F.col("inclusion_date")) > F.col("period")).alias(
                "future_inclusion"
            ),
        )
        .count()
        .join(
            industry_codes_df.select("code"),
            F.col("main_okved") == F.col("code"),
            "left",
        )
        .withColumn("unknown_okved", F.col("code").isNull())
        .groupBy("period")
        .agg(
            F.sum("count").alias("n_rows"),
            *(sum_where(F.col(flag), "count").alias(f"n_{flag}") for flag in flag_cols),
        )
    )


def reconcile_register(parsed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count the parsed-only, stored-only, matching and differing firms for each parsed month.

    A firm matches if any of its parsed rows equals any of its stored rows. Equal rows are found by
    grouping the union of both sides, which avoids pairwise comparisons for firms with many rows.
    """
    combined_df = union_by_name(
        df.select(*FIRM_MONTH.names, F.lit(is_parsed).alias("is_parsed"))
        for df, is_parsed in (
            (parsed_df, True),
            (filter_matching_months(stored_df, parsed_df), False),
        )
    )
    in_parsed = F.col("in_parsed")
    in_stored = F.col("in_stored")
    has_match = F.col("agrees")

    def build_bool_or_aggs(**conditions: Column) -> list[Column]:
        return [
            F.bool_or(condition).alias(name) for name, condition in conditions.items()
        ]

    return (
        combined_df.groupBy(*FIRM_MONTH.names)
        .agg(
            *build_bool_or_aggs(
                in_parsed=F.col("is_parsed"), in_stored=~F.col("is_parsed")
            )
        )
        .groupBy(*FIRM_MONTH_KEY)
        .agg(
            *build_bool_or_aggs(
                in_parsed=in_parsed, in_stored=in_stored, agrees=in_parsed & in_stored
            )
        )
        .groupBy("year", "month")
        .agg(
            F.count_if(~in_stored).alias("n_parsed_only"),
            F.count_if(~in_parsed).alias("n_stored_only"),
            F.count_if(has_match).alias("n_agreeing"),
            F.count_if(in_parsed & in_stored & ~has_match).alias("n_differing"),
        )
    )
