"""Streaming deduplication of firm-months, regardless of how late duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmpanel.operators.duplicates import deduplicate
from firmpanel.schemas import FIRM_MONTH_KEY, WIDE_FIRM_MONTH
from firmpanel.sources.paths import join_path
from firmpanel.sources.scratch import materialize
from firmpanel.sources.sinks import MONTH_PARTITION_COLS
from firmpanel.streaming.batches import BatchPartitionedTable, start
from firmpanel.streaming.history import BatchHistory


def start_dedupe(
    firm_months: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes one row per firm-month, from the first batch that contains it.

    The output table serves as the deduplication state: each batch is checked against the key
    columns of only its own firms and months. ``dropDuplicates`` would instead keep every key in
    the state store indefinitely and send all duplicates of a hot key to one task.
    """
    table = _table(output_dir)
    history = BatchHistory(table, FIRM_MONTH_KEY)

    def write_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        # Only rows in an existing month partition can duplicate a stored key. Materialize their
        # keys, because every pass over the batch itself rereads all of its columns.
        is_late = table.in_stored_partition(batch_df.sparkSession)
        late_keys_df = materialize(batch_df.filter(is_late).select(*FIRM_MONTH_KEY))
        history_df = history.of_firms_in(late_keys_df, before=batch_id)
        existing_keys_df = materialize(history_df.dropna(subset=list(FIRM_MONTH_KEY)))
        # Union in the existing keys and rank them above new rows, so one shuffle drops duplicates
        # both within and across batches and co-locates each month's rows for the write.
        combined_df = batch_df.unionByName(existing_keys_df, allowMissingColumns=True)
        is_new = F.isnull("batch")
        deduped_df = deduplicate(
            combined_df, prefer=[is_new], large=True, together=MONTH_PARTITION_COLS
        )
        table.write(deduped_df.filter(is_new), batch_id, gather=False)

    return start(
        firm_months.select(*WIDE_FIRM_MONTH.names), write_new_rows, output_dir, every
    )


def read_deduped(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated firm-months written by :func:`start_dedupe`."""
    return _table(output_dir).read(spark).drop("batch")


def _table(output_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(
        join_path(output_dir, "firm_months"), WIDE_FIRM_MONTH, MONTH_PARTITION_COLS
    )
