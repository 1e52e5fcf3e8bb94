"""Register load monitoring: volume, lateness and missing headcounts per hour and source tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmpanel.functions.months import row_period, utc_period
from firmpanel.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from firmpanel.sources.paths import join_path
from firmpanel.streaming.batches import (
    BatchPartitionedTable,
    get_latest_versions,
    start,
)

_LOAD_HOUR = build_schema(
    window_start=TIMESTAMP,
    source_tag=STRING,
    n_rows=LONG,
    n_late=LONG,
    max_delay=INT,
    n_no_headcount=LONG,
)


def aggregate_hourly_loads(firm_months: DataFrame) -> DataFrame:
    """Aggregate load metrics by UTC load hour and source tag, for streaming or batch input.

    A row's delay is the number of months from its reporting month to the month it was loaded in.
    """
    delay_months = utc_period(F.col("loaded_at")) - row_period()
    return (
        firm_months.groupBy(F.window("loaded_at", "1 hour"), "source_tag")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(delay_months > 0).alias("n_late"),
            F.max(delay_months).alias("max_delay"),
            F.count_if(F.isnull("headcount") | F.isnan("headcount")).alias(
                "n_no_headcount"
            ),
        )
        .withColumn("window_start", F.col("window.start"))
        .select(*_LOAD_HOUR.names)
    )


def start_load_monitor(
    firm_months: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes running metrics for every hourly window a batch updates.

    The state is one small row per hour and source tag. To evict old windows, pass a stream
    with a watermark on ``loaded_at``.
    """
    return start(
        aggregate_hourly_loads(firm_months),
        _table(output_dir).write,
        output_dir,
        every,
        "update",
    )


def read_load_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest metrics for each hour and source tag."""
    return get_latest_versions(
        _table(output_dir).read(spark), ["window_start", "source_tag"]
    )


def _table(output_dir: str) -> BatchPartitionedTable:
    return BatchPartitionedTable(join_path(output_dir, "load_hours"), _LOAD_HOUR)
