"""Column expressions and DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.operators.joins import fits_broadcast
from firmpanel.session import get_shuffle_partitions
from firmpanel.sources.scratch import materialize, new_scratch_path
from firmpanel.sources.sinks import write_new_table

Payload = TypeVar("Payload")
Built = TypeVar("Built")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def word_count() -> Column:
    """Count the words in the document, splitting on ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def digest(value: Column) -> Column:
    """Return the SHA-256 hash of ``value``, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Return a surrogate key that hashes the document's id and text.

    Results are joined back on this key. It is never null, distinguishes texts that share an id,
    and distributes duplicates of one text across all tasks.
    """
    id_string = F.coalesce(doc_id().cast("string"), F.lit(""))
    return digest(F.concat(id_string, F.lit(":"), text_or_empty())).alias("row_key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any two rows share an id, reading only the id column."""
    return not docs.groupBy(doc_id()).count().filter(F.col("count") > 1).isEmpty()


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so the optimizer cannot inline it into downstream expressions or lambdas."""
    return F.explode(F.array(value))


def repartition_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Assign numbered groups to partitions round-robin; hashing so few keys would cause skew."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), F.col(group_id_col)
    )


def join_salted(
    df: DataFrame, other: DataFrame, keys: list[str], id_col: str
) -> DataFrame:
    """Inner join that allows duplicate keys on both sides and handles skewed keys in ``df``.

    ``other`` is broadcast if it fits. Otherwise, keys with more than one task's share of ``df``
    are salted by hashing ``id_col``, and their rows in ``other`` are replicated for every salt.
    """
    other = materialize(other)
    if fits_broadcast(other):
        return df.join(F.broadcast(other), keys)
    counts = materialize(df.groupBy(*keys).count())
    rows_per_task = (
        counts.agg(coalesce_zero(F.sum("count"))).first()[0]
        // get_shuffle_partitions(df.sparkSession)
        + 1
    )
    # There are fewer hot keys than tasks, so they are safe to broadcast.
    hot_keys = counts.filter(F.col("count") > rows_per_task)
    hot_keys = F.broadcast(
        hot_keys.select(*keys, F.ceil(F.col("count") / rows_per_task).alias("_pieces"))
    )
    n_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, keys, "left").select(
            *side.columns, salt.alias("_piece")
        )

    left = add_salt(df, F.pmod(F.xxhash64(id_col), n_salts))
    right = add_salt(other, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right, [*keys, "_piece"]).drop("_piece")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics. Size estimates multiply
    with each join, and in a loop they quickly grow too large for the optimizer to compute with.
    """
    return write_new_table(df, new_scratch_path(df.sparkSession, "step"))


def cache_per_worker(
    spark: SparkSession, payload: Payload, factory: Callable[[Payload], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that computes ``factory(payload)`` once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"payload": payload})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["payload"])
        return state["built"]

    return get_or_create


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, amount: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows, without a single-partition sort.

    Rows are range-partitioned on ``order_by`` and summed within each partition. Only the partition
    totals pass through a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    preceding_total = F.sum("_total").over(
        Window.orderBy("_range").rowsBetween(*preceding_rows)
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(amount).alias("_total"))
        .select("_range", coalesce_zero(preceding_total).alias("_offset"))
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    local_sum = F.sum(amount).over(partition_window.rowsBetween(*preceding_rows))
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + coalesce_zero(local_sum)).alias(output_col)
    )
