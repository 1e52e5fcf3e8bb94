"""Match taxpayer numbers (INNs) with extra padding or missing leading zeros to known firms.

An INN is *valid* if it is exactly ten ASCII digits; check digits are not verified. An invalid INN
matches a known firm's INN if the two are equal after trimming spaces and then stripping leading
zeros. No other normalization is applied, so an INN containing a tab or a letter is never repaired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.months import month_bitmask
from firmpanel.functions.numbers import coalesce_zero, sum_where
from firmpanel.operators.joins import join_lookup
from firmpanel.sources.scratch import materialize

INN_DIGITS = 10


def is_valid_inn(inn: Column) -> Column:
    """Check whether an INN is exactly ten ASCII digits."""
    return inn.rlike(rf"\A[0-9]{{{INN_DIGITS}}}\z")


def normalize_inn(inn: Column) -> Column:
    """Return the ten-digit form of ``inn``, or null if it has none or is the all-zero placeholder."""
    digits = F.ltrim(F.trim(inn), F.lit("0"))
    is_normalizable = digits.rlike(rf"\A[0-9]{{1,{INN_DIGITS}}}\z")
    return F.when(is_normalizable, F.lpad(digits, INN_DIGITS, "0"))


def irregular_ids(firm_months: DataFrame, statements: DataFrame) -> DataFrame:
    """Return each invalid ``inn`` in the register with its matching ``firm_inn``, if any.

    A firm is known if its valid INN appears in either table. ``n_rows`` and ``n_months`` count the
    invalid INN's rows and distinct months. ``n_months_gained`` counts how many of those months the
    firm is missing under its valid INN. Null INNs are excluded.

    The register is scanned once and aggregated to a month bitmask per INN and year, so the
    placeholder INN's rows are combined before any shuffle or join.
    """
    inn, month_mask = F.col("inn"), F.col("months")
    firm_years = materialize(
        firm_months.groupBy(inn, "year").agg(
            F.count("*").alias("n"), month_bitmask().alias("months")
        )
    )
    invalid_df = firm_years.filter(~is_valid_inn(inn)).withColumn(
        "candidate", normalize_inn(inn)
    )
    listed_months = firm_years.select(
        inn.alias("candidate"), "year", month_mask.alias("listed")
    )
    known_firms = (
        listed_months.select("candidate")
        .union(statements.select(inn))
        .filter(is_valid_inn(F.col("candidate")))
        .distinct()
        .withColumn("firm_inn", F.col("candidate"))
    )
    # The join key can be skewed: many INN variants, or very many unmatched INNs, can share a candidate.
    candidates = (
        invalid_df.select("candidate", "year")
        .distinct()
        .join(known_firms, "candidate", "left")
        .join(listed_months, ["candidate", "year"], "left")
    )
    n_months_gained = F.bit_count(
        month_mask.bitwiseAND(F.bitwise_not(coalesce_zero("listed")))
    )
    return (
        join_lookup(invalid_df, candidates, ["candidate", "year"])
        .groupBy(inn, "firm_inn")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.bit_count(month_mask)).alias("n_months"),
            sum_where(F.col("firm_inn").isNotNull(), n_months_gained).alias(
                "n_months_gained"
            ),
        )
    )


def with_repaired_ids(firm_months: DataFrame, inn_matches: DataFrame) -> DataFrame:
    """Replace ``inn`` with the ``firm_inn`` matched by :func:`irregular_ids`, keeping all rows.

    Repaired rows can duplicate a firm's existing rows, so run this before deduplication.
    """
    inn_mapping = inn_matches.dropna(subset=["firm_inn"]).select(
        "inn", F.col("firm_inn").alias("_firm_inn"), F.col("n_rows").alias("_n_rows")
    )
    is_repairable = F.coalesce(
        normalize_inn(F.col("inn")) != F.col("inn"), F.lit(False)
    )
    # All other rows, including those with the placeholder INN, bypass the join.
    repaired_df = join_lookup(
        firm_months.filter(is_repairable), inn_mapping, ["inn"], "left", "_n_rows"
    )
    repaired_df = repaired_df.withColumn("inn", F.coalesce("_firm_inn", "inn"))
    return firm_months.filter(~is_repairable).unionByName(
        repaired_df.drop("_firm_inn", "_n_rows")
    )
