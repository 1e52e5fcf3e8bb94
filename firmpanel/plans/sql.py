"""What this package's queries return, stated in DuckDB's SQL. The tests compare the two."""

from firmpanel.finance.ratios import STABILITY_RATIOS
from firmpanel.finance.sql import LINKED_FIRM_YEARS
from firmpanel.operators.sql import COHORT, FIRM_YEAR_ROLLUP, IN_COHORT
from firmpanel.schemas import STATEMENT_COLUMNS

PREPARE_STATEMENTS = f"{COHORT} AND year BETWEEN 2017 AND 2024"

REPLACE_YEAR_PARTITIONS = f"""
WITH updates AS (SELECT {", ".join(STATEMENT_COLUMNS)} FROM statement_updates
                 WHERE {IN_COHORT} AND year BETWEEN 2017 AND 2024)
SELECT * FROM updates
UNION ALL
{PREPARE_STATEMENTS} AND year NOT IN (SELECT year FROM updates)
"""

WRITE_MONTH_PARTITIONS = "SELECT * FROM firm_months WHERE year = 2026"

UPSERT_FIRM_MONTHS = """
SELECT inn, year, month, inclusion_date, category, sign_new, sign_social, headcount, license,
       loaded_at
FROM firm_months
QUALIFY row_number() OVER (
    PARTITION BY inn, year, month
    ORDER BY loaded_at DESC, inclusion_date, category, sign_new, sign_social, headcount, license
) = 1
"""

REFRESH_FIRM_YEARS = f"""
SELECT * FROM ({FIRM_YEAR_ROLLUP})
JOIN (SELECT inn, year, max(loaded_at) >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS refreshed
      FROM firm_months GROUP BY inn, year) USING (inn, year)
"""

STRATIFIED_FIRM_SAMPLE = """
WITH firms AS (SELECT inn, first(region ORDER BY year DESC, month DESC, region) AS region,
                      count(*) AS n_rows
               FROM firm_months GROUP BY inn),
     placed AS (SELECT *, count(*) OVER (PARTITION BY region) AS n_firms,
                       row_number() OVER (PARTITION BY region ORDER BY md5('42|' || inn), inn) AS n
                FROM firms)
SELECT inn, region, n_firms, n_firms / ceil(n_firms / 10) AS weight, n_rows
FROM placed WHERE n <= ceil(n_firms / 10)
"""

REPAIR_FIRM_IDS = """
WITH known AS (
    SELECT inn AS firm_inn
    FROM (SELECT inn FROM firm_months UNION SELECT inn FROM annual_statements)
    WHERE inn SIMILAR TO '[0-9]{10}' AND inn <> '0000000000'),
listed AS (SELECT DISTINCT inn AS firm_inn, year, month, true AS is_listed FROM firm_months)
SELECT inn, firm_inn, count(*) AS n_rows, count(DISTINCT (year, month)) AS n_months,
       count(DISTINCT (year, month)) FILTER (firm_inn IS NOT NULL AND is_listed IS NULL)
           AS n_months_gained
FROM (FROM firm_months WHERE inn NOT SIMILAR TO '[0-9]{10}')
LEFT JOIN known ON ltrim(trim(inn, ' '), '0') = ltrim(firm_inn, '0')
LEFT JOIN listed USING (firm_inn, year, month)
GROUP BY inn, firm_inn
"""

RUN_SUPPORT_STUDY = f"""
WITH ratios AS (
    UNPIVOT (FROM ({LINKED_FIRM_YEARS})
             LEFT JOIN (SELECT inn, year(min(decided_on)) AS support_year
                        FROM support_grants GROUP BY inn) USING (inn)
             WHERE equity_ratio IS NOT NULL)
    ON {", ".join(STABILITY_RATIOS)} INTO NAME measure VALUE ratio),
changes AS (
    SELECT inn, measure, base.year, base.okved_section, base.prefer_category, base.stability_type,
           base.support_year IS NOT NULL AS treated, other.year - base.year - 1 AS event_time,
           other.ratio - base.ratio AS change
    FROM ratios base JOIN ratios other USING (inn, measure)
    WHERE other.year <> base.year AND coalesce(base.support_year = base.year + 1, true)),
gaps AS (
    SELECT *, change - avg(change) FILTER (NOT treated) OVER stratum AS gap,
           count(*) FILTER (treated) OVER stratum AS own_treated,
           count(*) FILTER (NOT treated) OVER stratum AS own_controls
    FROM changes
    WINDOW stratum AS (PARTITION BY measure, event_time,
                                    year, okved_section, prefer_category, stability_type)
    QUALIFY own_treated > 0 AND own_controls > 0),
effects AS (
    SELECT measure, event_time, count(*) FILTER (treated) AS n_treated,
           count(*) FILTER (NOT treated) AS n_control, avg(gap) FILTER (treated) AS effect
    FROM gaps GROUP BY ALL),
firms AS (
    SELECT effects.*, inn, sum(if(treated, gap - effect, gap * own_treated / own_controls)) AS share
    FROM gaps JOIN effects USING (measure, event_time) GROUP BY ALL)
SELECT measure, event_time, n_treated, n_control, effect,
       sqrt(sum(share * share)) / nullif(n_treated, 1) AS std_error
FROM firms GROUP BY measure, event_time, n_treated, n_control, effect
"""
