"""Job that copies a register and repairs its padded or shortened taxpayer IDs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.functions.numbers import sum_where
from firmpanel.operators.firm_ids import irregular_ids, with_repaired_ids
from firmpanel.schemas import STRING, build_schema
from firmpanel.sources.paths import (
    join_path,
    require_disjoint_paths,
    require_empty_folder,
)
from firmpanel.sources.rewrites import require_no_pending_rewrites
from firmpanel.sources.sinks import MONTH_PARTITION_COLS, write_new_table
from firmpanel.sources.tables import read_table
from firmpanel.sources.tags import with_source_tag_from_filename

logger = logging.getLogger(__name__)


class RepairResult(NamedTuple):
    """Stored output tables: the malformed IDs with their matched firms, and the repaired register."""

    irregular_ids: DataFrame
    register: DataFrame


def repair_register(
    spark: SparkSession, register_dir: str, statements_dir: str, output_dir: str
) -> RepairResult:
    """Repair taxpayer IDs and write both :class:`RepairResult` tables to a new ``output_dir``.

    The output register is partitioned by year and month. Every input row is kept and only ``inn``
    is changed. The repair is idempotent and does not modify the inputs.
    """
    for input_dir in (register_dir, statements_dir):
        require_disjoint_paths(spark, input_dir, output_dir)
    require_empty_folder(spark, output_dir)
    require_no_pending_rewrites(spark, register_dir)
    register_df = with_source_tag_from_filename(read_table(spark, register_dir))
    statements_df = read_table(spark, statements_dir, build_schema(inn=STRING))
    irregular_ids_df = write_new_table(
        irregular_ids(register_df, statements_df),
        join_path(output_dir, "irregular_ids"),
    )
    repaired_df = with_repaired_ids(register_df, irregular_ids_df)
    repaired_df = write_new_table(
        repaired_df, join_path(output_dir, "register"), MONTH_PARTITION_COLS
    )
    n_repaired_rows = sum_where(F.col("firm_inn").isNotNull(), "n_rows")
    counts = irregular_ids_df.agg(
        F.count("firm_inn"), F.count("*"), n_repaired_rows
    ).first()
    logger.info("repaired %d of %d irregular numbers, in %d rows", *counts)
    return RepairResult(irregular_ids_df, repaired_df)
