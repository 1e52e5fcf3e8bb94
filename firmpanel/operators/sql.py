"""What this package's queries return, stated in DuckDB's SQL. The tests compare the two."""

from firmpanel.schemas import CORE_FIRM_MONTH, STATEMENT_COLUMNS, WIDE_FIRM_MONTH

WIDE_COLUMNS = ", ".join(WIDE_FIRM_MONTH.names)

SELECT_CORE_COLUMNS = f"SELECT {', '.join(CORE_FIRM_MONTH.names)} FROM legacy_months"

CAST_TO_SCHEMA = """
SELECT * REPLACE (month::INT AS month, inclusion_date::DATE AS inclusion_date,
                  category::VARCHAR AS category, sign_new::VARCHAR AS sign_new,
                  sign_social::VARCHAR AS sign_social, headcount::DOUBLE AS headcount,
                  license::VARCHAR AS license)
FROM legacy_months WHERE year = 2024
"""

FILTER_YEAR = "SELECT * FROM annual_statements WHERE year = 2024"
FILTER_INN_NOT_NULL = "SELECT * FROM annual_statements WHERE inn IS NOT NULL"
FILTER_REQUIRED_FILERS = "SELECT * FROM annual_statements WHERE eligible = 1"
FILTER_NON_FINANCIAL = "SELECT * FROM annual_statements WHERE financial = 0"
FILTER_NOT_EXEMPT = "SELECT * FROM annual_statements WHERE exemption_criteria = 'none'"
SELECT_STATEMENT_COLUMNS = (
    f"SELECT {', '.join(STATEMENT_COLUMNS)} FROM annual_statements"
)

IN_COHORT = (
    "inn IS NOT NULL AND eligible = 1 AND financial = 0 AND exemption_criteria = 'none'"
)
COHORT = f"{SELECT_STATEMENT_COLUMNS} WHERE {IN_COHORT}"

PANEL = f"""
SELECT *, line_1300 / line_1600 AS equity_ratio FROM ({COHORT})
WHERE line_1600 > 0 AND line_1300 IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY inn, year) = 1
"""

FIRM_YEAR_ROLLUP = """
SELECT inn, year, min(month) AS first_month, max(month) AS last_month,
       min(inclusion_date) AS previous_start_date,
       first(region ORDER BY n_region DESC, region NULLS FIRST) AS region,
       first(category ORDER BY n_category DESC, category NULLS FIRST) AS prefer_category,
       first(size ORDER BY month DESC, category NULLS FIRST)
         - first(size ORDER BY month, category NULLS FIRST) AS category_trend,
       first(sign_new ORDER BY n_new DESC, sign_new NULLS FIRST) AS sign_new,
       first(sign_social ORDER BY n_social DESC, sign_social NULLS FIRST) AS sign_social,
       avg(headcount) FILTER (month <= 6) AS headcount_1h,
       avg(headcount) FILTER (month >= 7) AS headcount_2h,
       first(main_okved ORDER BY n_okved DESC, main_okved NULLS FIRST) AS main_okved,
       coalesce(bool_or(license = '1'), false) AS has_license
FROM (SELECT *,
             CASE WHEN regexp_full_match(category, '[0-9]{1,9}') THEN category::INT END AS size,
             count(*) OVER (PARTITION BY inn, year, region) AS n_region,
             count(*) OVER (PARTITION BY inn, year, category) AS n_category,
             count(*) OVER (PARTITION BY inn, year, sign_new) AS n_new,
             count(*) OVER (PARTITION BY inn, year, sign_social) AS n_social,
             count(*) OVER (PARTITION BY inn, year, main_okved) AS n_okved
      FROM firm_months)
GROUP BY inn, year
"""

PRESENCE_SPAN = f"SELECT inn, year, first_month, last_month FROM ({FIRM_YEAR_ROLLUP})"
EARLIEST_INCLUSION = f"SELECT inn, year, previous_start_date FROM ({FIRM_YEAR_ROLLUP})"
CATEGORY_TREND = f"SELECT inn, year, category_trend FROM ({FIRM_YEAR_ROLLUP})"
HALF_YEAR_HEADCOUNT = (
    f"SELECT inn, year, headcount_1h, headcount_2h FROM ({FIRM_YEAR_ROLLUP})"
)
ANY_LICENSE = f"SELECT inn, year, has_license FROM ({FIRM_YEAR_ROLLUP})"
MODAL_ATTRIBUTES = f"""
SELECT inn, year, prefer_category, region, sign_new, sign_social, main_okved
FROM ({FIRM_YEAR_ROLLUP})
"""

DUPLICATE_ROWS = """
SELECT * FROM firm_months QUALIFY count(*) OVER (PARTITION BY inn, year, month) > 1
"""

DUPLICATE_ROWS_ANY_YEAR = f"""
SELECT {WIDE_COLUMNS} FROM firm_months QUALIFY count(*) OVER (PARTITION BY inn, month) > 1
"""

DUPLICATE_SUMMARY = """
SELECT year, count(*) FILTER (copies > 1) AS n_rows,
       count(DISTINCT inn) FILTER (copies > 1) AS n_firms
FROM (SELECT *, count(*) OVER (PARTITION BY inn, year, month) AS copies FROM firm_months)
GROUP BY year
"""

# Lists are ordered element by element, and a null element comes before any code.
DEDUPE_FIRM_MONTHS = """
SELECT * FROM firm_months
QUALIFY row_number() OVER (
    PARTITION BY inn, year, month
    ORDER BY inclusion_date, region, category, sign_new, sign_social, headcount, main_okved,
             [coalesce('+' || code, '') FOR code IN other_okved], license, source_tag, loaded_at
) = 1
"""

LOOKUP_FIRM_YEAR = f"""
SELECT {WIDE_COLUMNS} FROM firm_months WHERE year = 2025 AND inn = '0123456789'
"""

SAMPLE_FIRM = """
SELECT inn, year, count(*) OVER () AS population
FROM (SELECT DISTINCT inn, year FROM firm_months WHERE year = 2025)
ORDER BY md5('42|' || inn || '|' || year), inn LIMIT 1
"""

ROLLUP_SPOT_CHECK = f"""
SELECT inn, year, month, inclusion_date, category, headcount, license, first_month, last_month,
       previous_start_date, prefer_category, category_trend, headcount_1h, headcount_2h, has_license
FROM ({SAMPLE_FIRM})
JOIN firm_months USING (inn, year)
JOIN ({FIRM_YEAR_ROLLUP}) USING (inn, year)
"""
