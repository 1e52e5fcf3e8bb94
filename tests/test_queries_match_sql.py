"""Tests that each catalog query matches its reference SQL, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from firmpanel.catalog import discover_queries
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()

# These queries parse XML, compute estimates or fit models, and are tested separately.
QUERIES_WITHOUT_SQL = set("""
    explode_archive_members quarantine_bad_members scan_xml_records record_headcounts
    record_inclusion_dates record_license_flags record_months filter_firm_id_present
    filter_legal_entities filter_status_date_present project_firm_month union_batches
    reconcile_archives record_funnel approx_distinct_firms approx_frequent_values
    approx_line_quantiles support_effect_bootstrap support_effect_by_firm support_fixed_effects
    support_synthetic_control exit_risk_model firm_segments impute_headcount statement_outlier_model
    support_propensity support_exit_hazard
    """.split())


def _get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}
EDGE_CASE_QUERIES = [
    name
    for name, sql in REFERENCE_SQL.items()
    if "legacy_months" not in sql and "registry_archives" not in sql
]


def test_only_exempt_queries_lack_reference_sql():
    assert QUERIES.keys() - REFERENCE_SQL.keys() == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_tables), sample_tables, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", EDGE_CASE_QUERIES)
def test_matches_sql_on_edge_case_tables_above_broadcast_threshold(
    spark, awkward_tables, tight_broadcasts, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), awkward_tables, REFERENCE_SQL[name]
    )
