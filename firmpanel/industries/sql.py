"""What this package's queries return, stated in DuckDB's SQL. The tests compare the two."""

from firmpanel.operators.sql import COHORT, FIRM_YEAR_ROLLUP

REGION_INDUSTRY_CUBE = f"""
SELECT year, grouping(region, industry, prefer_category)::INT AS rolled_up,
       region, industry, prefer_category, count(*) AS n_firms,
       count(*) FILTER (category_trend > 0) AS n_grown,
       count(*) FILTER (category_trend < 0) AS n_shrunk,
       count(*) FILTER (has_license) AS n_licensed,
       coalesce(sum(headcount_1h) FILTER (isfinite(headcount_1h)), 0) AS employees
FROM (SELECT *, left(main_okved, 2) AS industry FROM ({FIRM_YEAR_ROLLUP}))
GROUP BY year, CUBE (region, industry, prefer_category)
"""

INDUSTRY_CONCENTRATION = f"""
WITH firms AS (SELECT year, left(okved, 2) AS industry, inn, max(line_2110) AS sales
               FROM ({COHORT}) WHERE line_2110 > 0 AND okved IS NOT NULL GROUP BY ALL),
     placed AS (SELECT *, sales / sum(sales) OVER market AS share,
                       row_number() OVER (market ORDER BY sales DESC, inn) AS place
                FROM firms WINDOW market AS (PARTITION BY year, industry))
SELECT year, industry, count(*) AS n_firms, sum(sales) AS revenue, sum(share * share) AS hhi,
       sum(share) FILTER (place <= 4) AS top4_share, min(inn) FILTER (place = 1) AS leader_inn
FROM placed GROUP BY year, industry
"""

INDUSTRY_TREE_TOTALS = """
WITH RECURSIVE ancestry AS (
    SELECT code, code AS ancestor, 0 AS steps FROM industry_codes
    UNION ALL
    SELECT ancestry.code, parent_code, steps + 1
    FROM ancestry JOIN industry_codes ON industry_codes.code = ancestor
    WHERE parent_code IS NOT NULL),
places AS (SELECT code, unnest((SELECT list(DISTINCT year) FROM firm_months)) AS year,
                  max(steps) AS depth, arg_max(ancestor, steps) AS root_code
           FROM ancestry GROUP BY code),
counts AS (SELECT ancestor AS code, year, count(DISTINCT inn) FILTER (steps = 0) AS n_direct,
                  count(DISTINCT inn) AS n_firms
           FROM firm_months JOIN ancestry ON ancestry.code = main_okved GROUP BY ancestor, year)
SELECT code, year, depth, root_code, coalesce(n_direct, 0) AS n_direct,
       coalesce(n_firms, 0) AS n_firms
FROM places LEFT JOIN counts USING (code, year)
"""

INDUSTRY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT a, b FROM (SELECT inn, main_okved AS a, unnest(other_okved) AS b FROM firm_months)
    WHERE a <> b GROUP BY a, b
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY count(DISTINCT inn) DESC, b) = 1),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reachable AS (
    SELECT DISTINCT a AS code, a AS other FROM edges
    UNION
    SELECT code, b FROM reachable JOIN edges ON a = other)
SELECT code, min(other) AS cluster_code, count(*) AS n_codes FROM reachable GROUP BY code
"""
