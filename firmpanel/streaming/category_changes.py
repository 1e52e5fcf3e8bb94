"""Streaming detection of size category changes, with corrections for late-arriving rows.

The state store holds each firm's distinct (month, category) observations in ``sightings``, each
encoded as one integer that sorts by month and then by category. The set is partially aggregated
before the shuffle and has at most three entries per calendar month, however many rows a firm has.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmpanel.functions.months import period_start, row_period, year_and_month
from firmpanel.operators.duplicates import deduplicate
from firmpanel.schemas import (
    DATE,
    FIRM_MONTH_KEY,
    INT,
    SIZE_CATEGORIES,
    STRING,
    build_schema,
)
from firmpanel.sources.paths import join_path
from firmpanel.sources.scratch import materialize
from firmpanel.streaming.batches import (
    BatchPartitionedTable,
    get_latest_versions,
    start,
)
from firmpanel.streaming.history import BatchHistory

_CHANGE = build_schema(category=STRING, previous_month=DATE, previous_category=STRING)
_NOTICE = build_schema(
    build_schema(inn=STRING, year=INT, month=INT), _CHANGE, action=STRING
)


def start_category_changes(
    firm_months: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that publishes ``add``, ``alter`` and ``withdraw`` notices after each batch.

    A change is a month whose category differs from that of the firm's previous observed month.
    Only categories 1 to 3 are considered, and a month with several uses the lowest.
    """
    notices_table = _get_notices_table(output_dir)
    notice_history = BatchHistory(
        notices_table, condense=lambda df: deduplicate(df, prefer=[F.desc("batch")])
    )
    observation = row_period() * 4 + F.col("category").try_cast("int")
    histories_df = (
        firm_months.filter(F.col("category").isin(*SIZE_CATEGORIES))
        .groupBy("inn")
        .agg(F.sort_array(F.collect_set(observation)).alias("sightings"))
    )

    def publish_notices(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(_detect_category_changes(batch_df))
        published_df = _get_active_changes(
            notice_history.of_firms_in(changes_df, before=batch_id)
        )
        notices_table.write(
            _build_correction_notices(changes_df, published_df), batch_id
        )

    return start(histories_df, publish_notices, output_dir, every, "update")


def read_change_notices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the full changelog of notices with ``batch``, for consumers that track corrections."""
    return _get_notices_table(output_dir).read(spark)


def read_category_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current category changes, with all corrections applied."""
    return _get_active_changes(read_change_notices(spark, output_dir))


def _get_notices_table(output_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(join_path(output_dir, "notices"), _NOTICE)


def _get_active_changes(notices_df: DataFrame) -> DataFrame:
    latest_df = get_latest_versions(notices_df, FIRM_MONTH_KEY)
    return latest_df.filter(F.col("action") != "withdraw").drop("action")


def _decode_period(observation: Column) -> Column:
    return F.shiftright(observation, 2)


def _decode_category(observation: Column) -> Column:
    return observation % 4


def _detect_category_changes(histories_df: DataFrame) -> DataFrame:
    """Return one row per firm, with a ``now`` column mapping periods to category changes."""

    def is_first_in_month(observation: Column, index: Column) -> Column:
        return ~_decode_period(observation).eqNullSafe(
            _decode_period(F.get("sightings", index - 1))
        )

    def build_change_entry(observation: Column, index: Column) -> Column:
        previous = F.get("months", index - 1)
        change = F.struct(
            _decode_category(observation),
            period_start(_decode_period(previous)),
            _decode_category(previous),
        )
        entry = F.struct(_decode_period(observation), change.cast(_CHANGE))
        return F.when(
            _decode_category(observation) != _decode_category(previous), entry
        )

    changes_by_period = F.map_from_entries(
        F.array_compact(F.transform("months", build_change_entry))
    )
    return histories_df.withColumn(
        "months", F.filter("sightings", is_first_in_month)
    ).select("inn", changes_by_period.alias("now"))


def _build_correction_notices(
    changes_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Diff each firm's current changes against its published ones, with a notice per difference."""
    previous, current = F.col("before"), F.col("now")
    entry = F.struct(row_period(), F.struct(*_CHANGE.names))
    previous_df = published_df.groupBy("inn").agg(
        F.map_from_entries(F.collect_list(entry)).alias("before")
    )
    versions_by_period = F.map_zip_with(
        F.coalesce(previous, F.create_map()),
        current,
        lambda _, old, new: F.struct(old.alias("before"), new.alias("now")),
    )
    action = (
        F.when(previous.isNull(), "add")
        .when(current.isNull(), "withdraw")
        .otherwise("alter")
    )
    return (
        changes_df.join(previous_df, "inn", "left")
        .select("inn", F.explode(versions_by_period).alias("period", "versions"))
        .select("inn", "period", "versions.*")
        .filter(~previous.eqNullSafe(current))
        .withColumn("change", F.coalesce(current, previous))
        .select(
            "inn", *year_and_month(F.col("period")), "change.*", action.alias("action")
        )
    )
