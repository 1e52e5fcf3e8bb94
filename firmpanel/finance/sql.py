"""What this package's queries return, stated in DuckDB's SQL. The tests compare the two."""

from firmpanel.operators.sql import COHORT, FIRM_YEAR_ROLLUP, PANEL
from firmpanel.schemas import ACCOUNT_LINES

_UNIQUE_STATEMENTS = f"{COHORT} QUALIFY count(*) OVER (PARTITION BY inn, year) = 1"
_ZERO_FILLED_LINES = ", ".join(
    f"coalesce({line}, 0) AS {line}" for line in ACCOUNT_LINES
)
_KEY_METRIC_COLUMNS = "line_1600 AS assets, line_1300 AS equity, line_2110 AS revenue, line_2400 AS net_profit"

FINANCIAL_RATIOS = f"""
SELECT inn, year, line_1300 / line_1600 AS equity_ratio,
       (line_1400 + line_1500) / line_1600 AS debt_ratio,
       CASE WHEN line_1500 > 0 THEN line_1200 / line_1500 END AS current_ratio,
       CASE WHEN line_1200 > 0 THEN (line_1300 - line_1100) / line_1200 END AS own_funds_ratio,
       line_2400 / line_1600 AS return_on_assets,
       line_2200 / nullif(abs(line_2330), 0) AS interest_cover,
       CASE WHEN line_1300 - line_1100 >= line_1210 THEN 'absolute'
            WHEN line_1300 - line_1100 + line_1400 >= line_1210 THEN 'normal'
            WHEN line_1300 - line_1100 + line_1400 + line_1510 >= line_1210 THEN 'unstable'
            ELSE 'crisis' END AS stability_type
FROM (SELECT inn, year, {_ZERO_FILLED_LINES} FROM ({COHORT})) WHERE line_1600 > 0
"""

WINSORIZED_RATIOS = f"""
SELECT inn, year, okved_section, equity_ratio,
       least(greatest(equity_ratio, quantile_cont(equity_ratio, 0.01) OVER peers),
             quantile_cont(equity_ratio, 0.99) OVER peers) AS clipped_ratio,
       (rank() OVER (peers ORDER BY equity_ratio) - 1) / count(*) OVER peers AS peer_rank
FROM ({PANEL}) WINDOW peers AS (PARTITION BY year, okved_section)
"""

STATEMENT_GROWTH = f"""
WITH kept AS ({_UNIQUE_STATEMENTS}),
     losses AS (SELECT inn, year, row_number() OVER (PARTITION BY inn, run ORDER BY year) AS n
                FROM (SELECT *, year - row_number() OVER (PARTITION BY inn ORDER BY year) AS run
                      FROM kept WHERE line_2400 < 0))
SELECT b.inn, b.year,
       CASE WHEN a.line_2110 > 0 THEN (b.line_2110 - a.line_2110) / a.line_2110 END
         AS revenue_growth,
       CASE WHEN a.line_1600 > 0 THEN (b.line_1600 - a.line_1600) / a.line_1600 END AS asset_growth,
       coalesce(n, 0)::INT AS loss_years,
       coalesce(b.line_1300 < 0 AND a.line_1300 >= 0, false) AS equity_lost
FROM kept b
LEFT JOIN losses USING (inn, year)
LEFT JOIN kept a ON a.inn = b.inn AND a.year = b.year - 1
"""

BALANCED_PANEL = f"""
SELECT inn, year, n_months, {_KEY_METRIC_COLUMNS}
FROM ({_UNIQUE_STATEMENTS})
JOIN (SELECT inn, year, count(DISTINCT month)::INT AS n_months FROM firm_months GROUP BY inn, year)
  USING (inn, year)
WHERE filed = 1 AND year BETWEEN 2019 AND 2024
QUALIFY count(*) OVER (PARTITION BY inn) = 6
"""

LINKED_FIRM_YEARS = f"""
SELECT * REPLACE (coalesce(has_statement, false) AS has_statement)
FROM ({FIRM_YEAR_ROLLUP})
LEFT JOIN (SELECT * FROM (SELECT inn, year, true AS has_statement, okved_section, {_KEY_METRIC_COLUMNS}
                          FROM ({_UNIQUE_STATEMENTS}))
           LEFT JOIN ({FINANCIAL_RATIOS}) USING (inn, year)) USING (inn, year)
"""

FILER_RAKING_WEIGHTS = f"""
WITH RECURSIVE swept AS (
    SELECT year, region, okved_section, count(*) FILTER (filed = 1) AS n_filers,
           1::DOUBLE AS weight, count(*) AS n_rows, 0 AS step
    FROM ({COHORT}) GROUP BY year, region, okved_section
    UNION ALL
    SELECT year, region, okved_section, n_filers,
           weight * sum(n_rows) OVER margin / nullif(sum(n_filers * weight) OVER margin, 0),
           n_rows, step + 1
    FROM swept WHERE step < 40
    WINDOW margin AS (PARTITION BY year, CASE WHEN step % 2 = 0 THEN region ELSE okved_section END))
SELECT year, region, okved_section, n_filers, weight FROM swept WHERE step = 40 AND n_filers > 0
"""
