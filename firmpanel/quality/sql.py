"""What this package's queries return, stated in DuckDB's SQL. The tests compare the two."""

from firmpanel.operators.sql import COHORT, IN_COHORT
from firmpanel.schemas import ACCOUNT_LINES, WIDE_ATTRIBUTES

COHORT_FUNNEL = f"""
SELECT year, count(*) AS n_rows, count(inn) AS n_with_inn,
       count(inn) FILTER (eligible = 1) AS n_eligible,
       count(inn) FILTER (eligible = 1 AND financial = 0) AS n_non_financial,
       count(*) FILTER ({IN_COHORT}) AS n_cohort,
       count(DISTINCT inn) FILTER ({IN_COHORT}) AS n_firms
FROM annual_statements GROUP BY year
"""

CAST_FAILURES = r"""
SELECT year, column_name, bad_value, count(*) AS n_rows, count(DISTINCT inn) AS n_firms
FROM (SELECT year::INT AS year, inn, 'inclusion_date' AS column_name, inclusion_date AS bad_value
      FROM legacy_months
      WHERE NOT regexp_full_match(inclusion_date, '\d{4}-\d\d-\d\d') OR inclusion_date LIKE '0000%'
         OR (inclusion_date IS NOT NULL AND try_cast(inclusion_date AS DATE) IS NULL)
      UNION ALL
      SELECT year::INT, inn, 'headcount', headcount FROM legacy_months
      WHERE NOT regexp_full_match(headcount, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'))
GROUP BY ALL
"""

_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in WIDE_ATTRIBUTES
)
DUPLICATE_CONFLICTS = f"""
SELECT inn, year, month, count(*) AS n_rows,
       count(DISTINCT struct_pack({", ".join(WIDE_ATTRIBUTES)})) AS n_versions,
       count(DISTINCT source_tag) AS n_sources, concat_ws(',', {_DIFFERING}) AS differing
FROM firm_months GROUP BY inn, year, month HAVING count(*) > 1
"""

SOURCE_OVERLAP = """
WITH supplied AS (SELECT *, count(*) OVER (PARTITION BY source_tag) AS n_keys
                  FROM (SELECT DISTINCT source_tag, inn, year, month FROM firm_months))
SELECT a.source_tag AS tag_a, b.source_tag AS tag_b, count(*) AS n_shared,
       a.n_keys AS n_keys_a, b.n_keys AS n_keys_b, count(*) / least(a.n_keys, b.n_keys) AS overlap
FROM supplied a JOIN supplied b USING (inn, year, month)
WHERE a.source_tag < b.source_tag
GROUP BY a.source_tag, b.source_tag, a.n_keys, b.n_keys
"""

SNAPSHOT_QUALITY = """
WITH dated AS (SELECT *, year * 12 + month - 1 AS m FROM firm_months),
     calendar AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM dated)
SELECT (m // 12)::INT AS year, (m % 12 + 1)::INT AS month,
       count(inn) AS n_rows, count(DISTINCT inn) AS n_firms,
       count(inn) FILTER (NOT regexp_full_match(inn, '[0-9]{10}') OR inn = '0000000000')
         AS n_bad_inn,
       count(inn) FILTER (category IS NULL OR category NOT IN ('1', '2', '3')) AS n_bad_category,
       count(inn) FILTER (headcount IS NULL OR NOT isfinite(headcount) OR headcount < 0)
         AS n_bad_headcount,
       count(inn) FILTER (code IS NULL) AS n_unknown_okved,
       count(inn) FILTER (inclusion_date > last_day(make_date(dated.year, dated.month, 1)))
         AS n_future_inclusion,
       coalesce(10 * count(DISTINCT inn) < 9 * lag(count(DISTINCT inn)) OVER (ORDER BY m), false)
         AS suspect
FROM calendar LEFT JOIN dated USING (m) LEFT JOIN industry_codes ON code = main_okved
GROUP BY m
"""

_COALESCED_LINES = ", ".join(
    f"coalesce({line}, 0) AS z{line[-4:]}" for line in ACCOUNT_LINES
)
STATEMENT_IDENTITY_CHECKS = f"""
WITH gaps AS (
    SELECT year,
           line_1600 - (z1100 + z1200) AS assets,
           line_1700 - (z1300 + z1400 + z1500) AS funds,
           line_1600 - z1700 AS balance,
           line_1200 - (z1210 + z1220 + z1230 + z1240 + z1250 + z1260) AS current_assets,
           line_1500 - (z1510 + z1520 + z1530 + z1540 + z1550) AS short_debt,
           line_2100 - (z2110 - abs(z2120)) AS gross_profit,
           line_2200 - (z2100 - abs(z2210) - abs(z2220)) AS sales_profit
    FROM (SELECT *, {_COALESCED_LINES} FROM ({COHORT})))
SELECT year, check_name, count(gap) AS n_checked, count(*) FILTER (abs(gap) >= 1) AS n_failed,
       max(abs(gap)) AS max_gap
FROM gaps UNPIVOT INCLUDE NULLS (gap FOR check_name IN (
    assets, funds, balance, current_assets, short_debt, gross_profit, sales_profit))
GROUP BY year, check_name
"""

STATEMENT_LINE_PROFILE = f"""
SELECT year, line_name, count(*) - count(amount) AS n_null, count(*) FILTER (amount = 0) AS n_zero,
       count(*) FILTER (amount < 0) AS n_negative, count(*) FILTER (amount > 0) AS n_positive,
       min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value,
       median(amount) AS median_value
FROM ({COHORT}) UNPIVOT INCLUDE NULLS (amount FOR line_name IN ({", ".join(ACCOUNT_LINES)}))
GROUP BY year, line_name
"""

STATEMENT_COVERAGE = f"""
WITH listed AS (SELECT DISTINCT inn, year, true AS is_listed FROM firm_months),
     reported AS (SELECT inn, year, coalesce(bool_or({IN_COHORT}), false) AS in_cohort
                  FROM annual_statements GROUP BY inn, year)
SELECT year, count(*) FILTER (is_listed) AS n_register,
       count(*) FILTER (is_listed AND in_cohort) AS n_in_cohort,
       count(*) FILTER (is_listed AND NOT in_cohort) AS n_excluded,
       count(*) FILTER (is_listed AND in_cohort IS NULL) AS n_no_statement,
       count(*) FILTER (is_listed IS NULL AND in_cohort) AS n_outside,
       n_in_cohort / nullif(n_register, 0) AS coverage
FROM listed FULL JOIN reported USING (inn, year) GROUP BY year
"""
