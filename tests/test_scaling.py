"""Tests for cluster scalability: scan pruning, data skew handling and broadcast size limits."""

import io
import subprocess
import sys
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from firmpanel.industries.clusters import find_link_components
from firmpanel.industries.queries import industry_concentration
from firmpanel.industries.tree import build_code_lineages
from firmpanel.operators import queries
from firmpanel.operators.duplicates import find_duplicate_rows
from firmpanel.operators.joins import broadcast_if_small, join_lookup
from firmpanel.operators.periods import filter_matching_months
from firmpanel.operators.ranking import exact_percentile, with_ranks
from firmpanel.plans.duplicates import deduplicate_year
from firmpanel.plans.statements import read_cohort
from firmpanel.schemas import STRING, build_schema
from firmpanel.session import get_core_count
from firmpanel.sources.documents import document_records
from firmpanel.sources.files import open_file
from firmpanel.sources.scratch import (
    cleaning_up,
    materialize,
    new_scratch_path,
    get_scratch_root,
)
from firmpanel.sources.sinks import (
    MONTH_PARTITION_COLS,
    YEAR_PARTITION_COLS,
    replace_partitions,
)
from firmpanel.sources.tables import create_local_df, read_table
from tests.builders import get_parquet_mtimes, month, register, statement, statements
from tests.comparing import assert_rows_equal, collect_rows
from tests.settings import sql_settings


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_plan_line(plan: str, prefix: str) -> str:
    return next(line for line in plan.splitlines() if line.startswith(prefix))


def largest_task_share(df) -> float:
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with sql_settings(df.sparkSession, no_coalesce_conf):
        partition_ids = (
            df.select("*", F.spark_partition_id().alias("task"))
            .toArrow()["task"]
            .to_numpy()
        )
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_cohort_read_pushes_down_filters_and_prunes_columns(spark, tmp_path):
    replace_partitions(
        statements(spark, statement("A", 2024)), tmp_path, YEAR_PARTITION_COLS
    )
    plan = get_query_plan(read_cohort(spark, tmp_path, [2024]))
    assert "2024" in find_plan_line(plan, "PartitionFilters")
    for predicate in ("eligible,1", "financial,0", "exemption_criteria,none"):
        assert f"EqualTo({predicate})" in find_plan_line(plan, "PushedFilters")
    assert "line_2410" not in plan
    assert "Exchange" not in plan


def test_month_filter_prunes_partitions(spark, tmp_path):
    firm_months = register(spark, month("A", 2024, 1), month("A", 2024, 2))
    replace_partitions(firm_months, tmp_path, MONTH_PARTITION_COLS)
    filtered_df = filter_matching_months(
        read_table(spark, tmp_path), register(spark, month("B", 2024, 2))
    )
    assert "month" in find_plan_line(get_query_plan(filtered_df), "PartitionFilters")


def test_lookup_scans_only_requested_year_partition(spark, tmp_path):
    firm_months = register(
        spark, month("A", 2024, 1), month("A", 2025, 1), month("B", 2025, 1)
    )
    replace_partitions(
        firm_months, tmp_path / "firm_months.parquet", MONTH_PARTITION_COLS
    )
    result_df = queries.lookup_firm_year(spark, tmp_path, "A", 2025)
    assert "2025" in find_plan_line(get_query_plan(result_df), "PartitionFilters")
    assert "EqualTo(inn,A)" in find_plan_line(
        get_query_plan(result_df), "PushedFilters"
    )
    assert_rows_equal(result_df.select("inn", "year"), [("A", 2025)])


def test_rollup_scans_once_and_avoids_expensive_operators(spark, sample_tables):
    plan = get_query_plan(queries.firm_year_rollup(spark, sample_tables))
    assert plan.count("ReadSchema") == 1
    assert "other_okved" not in plan
    for operator in ("Window", "collect_list", "Python", "Join"):
        assert operator not in plan


def test_category_trend_shuffles_once_and_reads_four_columns(spark, sample_tables):
    plan = get_query_plan(queries.category_trend(spark, sample_tables))
    assert plan.count(") Exchange") == 1
    assert find_plan_line(plan, "ReadSchema").endswith(
        "<inn:string,year:int,month:int,category:string>"
    )


def test_deduplication_shuffles_once(spark, tmp_path, monkeypatch):
    replace_partitions(
        register(spark, month("A", 2024, 1)),
        tmp_path / "register",
        MONTH_PARTITION_COLS,
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    deduplicate_year(spark, tmp_path / "register", 2024)
    assert [plan.count(") Exchange") for plan in plans] == [1]
    assert "WindowGroupLimit" in plans[0] and ", Partial" in plans[0]


@pytest.mark.parametrize("merging", ["true", "false"])
def test_deduplication_writes_one_file_per_task(spark, tmp_path, merging):
    keys = [
        (f"firm{n}", 2024, month_num) for n in range(40) for month_num in (1, 2, 12)
    ]
    firm_months = register(spark, *(month(*key) for key in 2 * keys))
    replace_partitions(firm_months, tmp_path / "register", MONTH_PARTITION_COLS)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merging}
    ):
        deduplicated_df = deduplicate_year(
            spark, tmp_path / "register", 2024, tmp_path / "cleaned"
        )
    assert_rows_equal(deduplicated_df.select("inn", "year", "month"), keys)
    task_ids = [
        Path(name).name.split("-")[1]
        for name in get_parquet_mtimes(tmp_path / "cleaned")
    ]
    assert len(set(task_ids)) == len(task_ids)


@pytest.mark.parametrize("query", [queries.dedupe_firm_months, industry_concentration])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_tables, query):
    plan = get_query_plan(query(spark, sample_tables))
    assert "WindowGroupLimit" in plan
    assert ", Partial" in plan


def test_broadcast_depends_on_byte_size_not_just_row_count(spark, tight_broadcasts):
    def is_broadcast(text_length: int) -> bool:
        lookup_df = spark.range(2).withColumn("text", F.lit("x" * text_length))
        return "BroadcastHashJoin" in get_query_plan(
            spark.range(9).join(broadcast_if_small(lookup_df), "id")
        )

    assert is_broadcast(10)
    assert not is_broadcast(1_000)


def test_find_duplicate_rows_avoids_skew_on_hot_key(spark, tight_broadcasts):
    id_col = F.col("id")
    df = spark.range(0, 60_000, 1, 8).select(
        F.when(id_col % 3 == 0, -1).otherwise(F.floor(id_col / 3)).alias("key")
    )
    duplicates_df = find_duplicate_rows(df, ["key"])
    assert duplicates_df.count() == 60_000
    assert largest_task_share(duplicates_df) < 0.15


@pytest.mark.parametrize("hot_key", [5, -1, None], ids=["matched", "unmatched", "null"])
def test_hot_key_is_excluded_from_shuffle_join(spark, tight_broadcasts, hot_key):
    id_col = F.col("id")
    join_key = (
        F.when(id_col % 3 == 0, F.lit(hot_key)).otherwise(id_col % 500).alias("key")
    )
    df = spark.range(3_000).select(id_col, join_key)
    lookup_df = spark.range(400).toDF("key")
    joined_df = join_lookup(df, lookup_df, ["key"])
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(joined_df)
    assert_rows_equal(joined_df, collect_rows(df.filter(F.col("key").between(0, 399))))


def test_ranking_handles_single_large_group_with_skewed_values(spark):
    id_col = F.col("id")
    df = spark.range(30_000).select(
        id_col,
        F.lit(None).cast("string").alias("group"),
        F.when(id_col % 3 == 0, 7.0)
        .otherwise(F.hash(id_col) % 1_000 / 10)
        .alias("value"),
    )
    ranked_df = with_ranks(df, ["group"], "value", identity="id")
    assert largest_task_share(ranked_df) < 0.3

    ranked_pdf = ranked_df.toPandas()
    values = np.sort(ranked_pdf.value)
    assert (
        ranked_pdf.n_below == np.searchsorted(values, ranked_pdf.value, side="left")
    ).all()
    assert (
        ranked_pdf.n_through == np.searchsorted(values, ranked_pdf.value, side="right")
    ).all()
    quantiles = (0.0, 0.0123, 0.5, 0.99, 1.0)
    percentiles_df = ranked_df.agg(
        *(exact_percentile("value", quantile) for quantile in quantiles)
    )
    assert_rows_equal(percentiles_df, [tuple(np.quantile(values, quantiles))])


def test_long_chain_and_cycle_each_form_one_connected_component(spark):
    chain = [(f"a{i:03d}", f"a{i + 1:03d}") for i in range(100)]
    cycle = [(f"b{i:03d}", f"b{(i + 1) % 37:03d}") for i in range(37)]
    edges_df = create_local_df(
        spark, chain + cycle, build_schema(code=STRING, partner=STRING)
    )
    assert_rows_equal(
        find_link_components(edges_df).groupBy("group").count(),
        [("a100", 101), ("b000", 37)],
    )


def test_build_code_lineages_raises_on_cyclic_hierarchy(spark):
    rows = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")]
    with pytest.raises(ValueError, match="cycle"):
        build_code_lineages(
            create_local_df(spark, rows, build_schema(code=STRING, parent_code=STRING))
        )


def test_materialize_checkpoints_once_under_scratch_root(spark):
    materialized_df = materialize(spark.range(3))
    assert materialize(materialized_df) is materialized_df
    assert get_scratch_root(spark) in spark.sparkContext.getCheckpointDir()


def test_cleanup_removes_only_scratch_files_created_in_its_context(spark):
    existing_df = materialize(spark.range(3))
    scratch_root = Path(get_scratch_root(spark))
    paths_before = set(scratch_root.rglob("*"))
    with cleaning_up(spark):
        materialize(materialize(existing_df).distinct()).write.parquet(
            new_scratch_path(spark, "step")
        )
        assert set(scratch_root.rglob("*")) - paths_before
    assert not set(scratch_root.rglob("*")) - paths_before and existing_df.count() == 3


def test_materialize_coalesces_small_result(spark):
    n_cores = get_core_count(spark)
    materialized_df = materialize(spark.range(0, 1_000, 1, 10 * n_cores))
    assert materialized_df.rdd.getNumPartitions() == 2 * n_cores
    assert_rows_equal(materialized_df, [(i,) for i in range(1_000)])


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['firmpanel'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([document_records, open_file])
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
