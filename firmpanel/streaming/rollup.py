"""Incremental rollup of streaming monthly rows into the firm-year table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmpanel.operators.duplicates import deduplicate
from firmpanel.operators.joins import join_lookup
from firmpanel.operators.rollup import build_profiles, rollup_profiles
from firmpanel.schemas import FIRM_YEAR, FIRM_YEAR_KEY
from firmpanel.sources.paths import join_path
from firmpanel.sources.scratch import materialize
from firmpanel.sources.sinks import YEAR_PARTITION_COLS
from firmpanel.streaming.batches import BatchPartitionedTable, start
from firmpanel.streaming.history import BatchHistory

_UNUSED_COLUMNS = ("other_okved", "source_tag", "loaded_at")


def start_rollup(
    firm_months: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes a new version of only the firm-years affected by each batch.

    Each batch stores its profiles (partial aggregates), and an affected firm-year is recomputed
    from all its profiles. Monthly rows are read only once, and replays are not double-counted.
    Compaction drops superseded versions, so readers scan little more than one row per firm-year.
    """
    schema = build_profiles(firm_months).schema
    profiles_table = BatchPartitionedTable(
        join_path(output_dir, "profiles"), schema, YEAR_PARTITION_COLS
    )
    profile_history = BatchHistory(profiles_table)
    version_history = _get_version_history(output_dir)

    def update_firm_years(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(build_profiles(batch_df))
        history_df = profile_history.of_firms_in(new_df, before=batch_id).drop("batch")
        affected_keys_df = new_df.select(*FIRM_YEAR_KEY).distinct()
        history_df = join_lookup(
            history_df, affected_keys_df, FIRM_YEAR_KEY, "left_semi"
        )
        profiles_table.write(new_df, batch_id)
        _get_versions_table(output_dir).write(
            rollup_profiles(history_df.unionByName(new_df)), batch_id
        )
        version_history.condense(new_df, through=batch_id)

    # Column pruning does not cross foreachBatch, so drop the unused columns before it.
    return start(
        firm_months.drop(*_UNUSED_COLUMNS), update_firm_years, output_dir, every
    )


def read_rollup(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the firm-year table maintained by :func:`start_rollup`."""
    return _get_latest_firm_years(_get_version_history(output_dir).read(spark)).drop(
        "batch"
    )


def _get_versions_table(output_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(
        join_path(output_dir, "firm_year_versions"), FIRM_YEAR, YEAR_PARTITION_COLS
    )


def _get_version_history(output_dir: str) -> BatchHistory:
    return BatchHistory(
        _get_versions_table(output_dir), condense=_get_latest_firm_years
    )


def _get_latest_firm_years(versions: DataFrame) -> DataFrame:
    return deduplicate(versions, FIRM_YEAR_KEY, prefer=[F.desc("batch")])
