"""Salt and repartition groups of rows so that each gets partitions in proportion to its size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.operators.joins import join_null_safe
from firmpanel.schemas import LONG, build_schema
from firmpanel.sources.tables import create_local_df

SALT_COLUMN = "_part"

# Approximate maximum number of rows per salt bucket when shuffling a group for a partitioned write.
_GATHERED_ROWS = 250_000


def split_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    partition_plan: Sequence[tuple],
    salt: Column,
) -> DataFrame:
    """Repartition ``df`` according to ``partition_plan``, adding the partition ID as ``SALT_COLUMN``.

    Each plan entry holds a group's ``group_cols`` values, such as a calendar month, followed by its
    partition count. Rows of a group with the same integer ``salt`` go to the same partition. A
    group that is missing from the plan is hashed, unsplit, to one of the existing partitions.
    """
    *offsets, n_partitions = accumulate(
        (group[-1] for group in partition_plan), initial=0
    )
    n_partitions = max(n_partitions, 1)
    salted_df = df.withColumn(SALT_COLUMN, salt)
    partition_id = F.col(SALT_COLUMN)
    if group_cols:
        schema = build_schema(df.select(*group_cols).schema, _n_parts=LONG, _start=LONG)
        plan_rows = [(*group, offset) for group, offset in zip(partition_plan, offsets)]
        plan_df = F.broadcast(create_local_df(df.sparkSession, plan_rows, schema))
        salted_df = join_null_safe(salted_df, plan_df, group_cols, "left")
        partition_id = F.coalesce(
            F.col("_start") + F.pmod(SALT_COLUMN, "_n_parts"), F.xxhash64(*group_cols)
        )
    assigned_df = salted_df.withColumn(
        SALT_COLUMN, F.pmod(partition_id, n_partitions).cast("int")
    ).drop("_n_parts", "_start")
    return assigned_df.repartitionById(n_partitions, SALT_COLUMN)


def rebalance_with_salt(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` for a write partitioned by ``partition_cols``, salting large groups.

    A plain rebalance cannot split a single shuffle block, which in a time-ordered table can hold a
    whole month. Finding the large groups costs an extra scan of ``partition_cols``.
    """
    bucket_counts = df.groupBy(*partition_cols).agg(
        F.ceil(F.count("*") / _GATHERED_ROWS).alias("_n_parts")
    )
    large_groups = bucket_counts.filter(F.col("_n_parts") > 1).collect()
    if not large_groups:
        return df.hint("rebalance", *partition_cols)
    plan_df = F.broadcast(
        create_local_df(df.sparkSession, large_groups, bucket_counts.schema)
    )
    salt = F.pmod(F.xxhash64(*_hashable_columns(df)), "_n_parts")
    salted_df = (
        join_null_safe(df, plan_df, partition_cols, "left")
        .withColumn(SALT_COLUMN, salt)
        .drop("_n_parts")
    )
    return salted_df.hint("rebalance", *partition_cols, SALT_COLUMN).drop(SALT_COLUMN)


def _hashable_columns(df: DataFrame) -> list[Column]:
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]
