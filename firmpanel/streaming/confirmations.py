"""Streaming confirmation of support decisions against the register, in either arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmpanel.functions.months import date_period, row_period
from firmpanel.operators.conform import union_by_name
from firmpanel.operators.joins import broadcast_if_small, join_lookup
from firmpanel.schemas import BOOLEAN, DATE, INT, LONG, STRING, TIMESTAMP, build_schema
from firmpanel.sources.paths import join_path
from firmpanel.sources.scratch import materialize
from firmpanel.streaming.batches import (
    BatchPartitionedTable,
    get_latest_versions,
    start,
)
from firmpanel.streaming.history import BatchHistory

_KEY = ["inn", "period"]
_LISTING = build_schema(inn=STRING, period=INT, loaded_at=TIMESTAMP)
_DECISION = build_schema(
    inn=STRING, period=INT, grant_id=LONG, decided_on=DATE, recorded_at=TIMESTAMP
)
_ARRIVAL = build_schema(_DECISION, loaded_at=TIMESTAMP)
_CONFIRMATION = build_schema(
    grant_id=LONG, inn=STRING, decided_on=DATE, confirmed_at=TIMESTAMP, waited=BOOLEAN
)


def start_confirmations(
    grants: DataFrame, firm_months: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Confirm each grant once the register lists its recipient in the month of the decision.

    A stream-stream join would keep every register row in state and match each grant to every
    duplicate of its firm-month. Instead, each batch is deduplicated to one row per grant and one
    per firm-month, and stored partitioned by month. A batch reads only its own firms and months.
    """
    events_table = BatchPartitionedTable(
        join_path(output_dir, "known"), _ARRIVAL, ["period"]
    )
    history = BatchHistory(events_table)
    grants_with_period_df = grants.withColumn(
        "period", date_period(F.col("decided_on"))
    )
    events_df = union_by_name(
        [
            grants_with_period_df.select(*_DECISION.names),
            firm_months.withColumn("period", row_period()).select(*_LISTING.names),
        ]
    ).dropna(subset=_KEY)

    def confirm_grants(batch_df: DataFrame, batch_id: int) -> None:
        # Only month partitions that exist before this batch is written have any history.
        has_history = events_table.in_stored_partition(batch_df.sparkSession)
        first_loaded_at = F.min("loaded_at").alias("loaded_at")
        events_table.write(
            batch_df.groupBy(*_DECISION.names).agg(first_loaded_at), batch_id
        )
        new_df = events_table.read_batch(batch_df.sparkSession, batch_id)
        history_df = history.of_firms_in(new_df.filter(has_history), before=batch_id)
        confirmations_df = _find_new_confirmations(union_by_name([history_df, new_df]))
        _get_confirmations_table(output_dir).write(confirmations_df, batch_id)

    return start(events_df, confirm_grants, output_dir, every)


def read_confirmations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read one row per confirmed grant: when both sides had arrived, and if the grant was first."""
    return get_latest_versions(
        _get_confirmations_table(output_dir).read(spark), ["grant_id"]
    )


def _get_confirmations_table(output_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(join_path(output_dir, "confirmations"), _CONFIRMATION)


def _find_new_confirmations(events_df: DataFrame) -> DataFrame:
    """Confirm grants that are new or have a new earliest listing. New rows have null ``batch``."""
    is_new = F.col("batch").isNull()
    is_grant = F.col("grant_id").isNotNull()
    # Materialize the grants: they are used twice and share files with far more register rows.
    grants_df = materialize(events_df.filter(is_grant).drop("loaded_at"))
    first_listings_df = (
        events_df.filter(~is_grant)
        .join(broadcast_if_small(grants_df.select(*_KEY).distinct()), _KEY, "left_semi")
        .groupBy(*_KEY)
        .agg(
            F.min("loaded_at").alias("listed_at"),
            F.min(F.when(~is_new, F.col("loaded_at"))).alias("listed_before"),
        )
    )
    return (
        join_lookup(grants_df, first_listings_df, _KEY)
        .filter(is_new | ~F.col("listed_at").eqNullSafe(F.col("listed_before")))
        .withColumn("confirmed_at", F.greatest("recorded_at", "listed_at"))
        .withColumn("waited", F.col("listed_at") > F.col("recorded_at"))
    )
