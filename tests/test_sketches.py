"""Tests that sketch estimates stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from firmpanel.operators.sql import COHORT
from firmpanel.sketches import queries
from firmpanel.sketches.summaries import (
    HEADLINE_LINES,
    PERCENTILES,
    find_frequent_values,
)
from tests.comparing import collect_rows, run_sql


@pytest.fixture(params=["large_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_count_is_within_five_percent(spark, tables):
    sql = """
    SELECT ['year_region', 'year', 'region', 'all'][grouping(year, region) + 1], year, region,
           count(*), count(DISTINCT inn)
    FROM firm_months GROUP BY CUBE (year, region)
    """
    exact = {row[:3]: row[3:] for row in collect_rows(run_sql(tables, sql))}
    for *group_key, n_rows, n_firms in collect_rows(
        queries.approx_distinct_firms(spark, tables)
    ):
        exact_n_rows, exact_n_firms = exact.pop(tuple(group_key))
        assert n_rows == exact_n_rows
        assert abs(n_firms - exact_n_firms) <= max(2, 0.05 * exact_n_firms)
    assert not exact


def test_approx_quantile_rank_error_is_within_half_a_percentage_point(spark, tables):
    sql = f"""
    SELECT year, okved_section, line_name, unnest({list(PERCENTILES)}), list(amount)
    FROM ({COHORT}) UNPIVOT (amount FOR line_name IN ({", ".join(HEADLINE_LINES)}))
    GROUP BY year, okved_section, line_name
    """
    exact = {row[:4]: np.array(row[4]) for row in collect_rows(run_sql(tables, sql))}
    for *group_key, n_values, estimate in collect_rows(
        queries.approx_line_quantiles(spark, tables)
    ):
        values = exact.pop(tuple(group_key))
        quantile = group_key[-1] / 100
        assert n_values == len(values)
        assert (values < estimate).mean() <= quantile + 0.005
        assert (values <= estimate).mean() >= quantile - 0.005
    assert not exact


def test_approx_frequent_values_includes_all_frequent_and_excludes_rare_values(
    spark, tables
):
    sql = """
    SELECT column_name, item, count(*), (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT
    FROM (SELECT 'inn' AS column_name, inn AS item FROM firm_months
          UNION ALL SELECT 'main_okved', main_okved FROM firm_months
          UNION ALL SELECT 'other_okved', unnest(other_okved) FROM firm_months)
    WHERE item IS NOT NULL GROUP BY column_name, item
    """
    exact = {row[:2]: row[2:] for row in collect_rows(run_sql(tables, sql))}
    for *item_key, n_items, estimate in collect_rows(
        queries.approx_frequent_values(spark, tables)
    ):
        count, total = exact.pop(tuple(item_key))
        assert n_items == total
        assert count >= 0.004 * total
        assert abs(estimate - count) <= 0.001 * total
    assert all(count < 0.005 * total for count, total in exact.values())


@pytest.mark.parametrize("share", [0.001, 0.00002])
def test_find_frequent_values_handles_low_support_thresholds(spark, share):
    n_occurrences = round(200_000 * share)
    df = spark.range(200_000).selectExpr(
        f"string(greatest(id, {n_occurrences - 1})) AS value"
    )
    frequent_df = find_frequent_values(df, ["value"], share)
    assert collect_rows(frequent_df.select("item", "n_items")) == [
        (str(n_occurrences - 1), 200_000)
    ]
