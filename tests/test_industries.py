"""Tests for industry aggregates and clusters, using hand-computed expected values."""

from math import nan

from firmpanel.industries import queries
from tests.builders import month
from tests.comparing import assert_rows_equal
from tests.small_tables import make_cohort_statement


def test_cube_distinguishes_null_region_from_all_regions_total(run_on):
    rows = [
        month(
            "A", 2024, 1, region="07", main_okved="47.1", category="1", headcount=3.0
        ),
        month("A", 2024, 9, region="07", main_okved="47.1", category="2", license="1"),
        month("B", 2024, 1, main_okved="47", category="1", headcount=nan),
    ]
    region_totals = [
        (0, "07", 1, 1, 0, 1, 3.0),
        (0, None, 1, 0, 0, 0, 0.0),
        (4, None, 2, 1, 0, 1, 3.0),
    ]
    other_groupings = [(0, "47", "1"), (1, "47", None), (2, None, "1"), (3, None, None)]
    assert_rows_equal(
        run_on(queries.region_industry_cube, firm_months=rows),
        [
            (2024, region_bit + other_bits, region, industry, category, *measures)
            for region_bit, region, *measures in region_totals
            for other_bits, industry, category in other_groupings
        ],
    )


def test_concentration_deduplicates_firms_and_limits_top_four_despite_ties(run_on):
    revenues = [
        ("B", 30),
        ("A", 30),
        ("A", 5),
        ("C", 20),
        ("D", 10),
        ("E", 10),
        ("F", 0),
    ]
    rows = [
        make_cohort_statement(inn, 2024, {2110: revenue}, okved="47.11")
        for inn, revenue in revenues
    ]
    rows += [
        make_cohort_statement("A", 2024, {2110: 7}, okved=code) for code in ("4", None)
    ]
    assert_rows_equal(
        run_on(queries.industry_concentration, annual_statements=rows),
        [(2024, "47", 5, 100.0, 0.24, 0.9, "A"), (2024, "4", 1, 7.0, 1.0, 1.0, "A")],
    )


def test_tree_totals_roll_up_distinct_firms_by_parent_code(run_on):
    parent_by_code = {"G": None, "47": "G", "99.9": "47", "47.1": "47", "H": None}
    code_rows = [
        {"code": code, "parent_code": parent} for code, parent in parent_by_code.items()
    ]
    firm_codes = [("A", "99.9"), ("A", "47.1"), ("B", "47"), ("C", "47.2"), ("D", None)]
    rows = [month(inn, 2024, 1, main_okved=code) for inn, code in firm_codes]
    assert_rows_equal(
        run_on(
            queries.industry_tree_totals, firm_months=rows, industry_codes=code_rows
        ),
        [
            ("G", 2024, 0, "G", 0, 2),
            ("47", 2024, 1, "G", 1, 2),
            ("47.1", 2024, 2, "G", 1, 1),
            ("99.9", 2024, 2, "G", 1, 1),
            ("H", 2024, 0, "H", 0, 0),
        ],
    )


def test_clusters_use_strongest_edge_per_industry_by_distinct_firm_count(run_on):
    # Edge d-b has two firms; d-x has only one despite the repeated code. The tie for z resolves to x.
    firm_codes = [
        ("A", "d", ["b", "x", "x", "x", None]),
        ("B", "d", ["b", "d"]),
        ("C", "b", ["c"]),
    ]
    firm_codes += [("D", "z", ["y", "x"]), ("E", None, ["q"])]
    rows = [
        month(inn, 2024, 1, main_okved=main, other_okved=secondary)
        for inn, main, secondary in firm_codes
    ]
    assert_rows_equal(
        run_on(queries.industry_clusters, firm_months=rows),
        [("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("x", "x", 2), ("z", "x", 2)],
    )
