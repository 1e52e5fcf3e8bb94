"""What this package's queries return, stated in DuckDB's SQL. The tests compare the two."""

from firmpanel.operators.sql import FIRM_YEAR_ROLLUP, PANEL

PANEL_WITH_SUPPORT = f"""
SELECT * FROM ({PANEL})
LEFT JOIN (SELECT inn, year(min(decided_on))::INT AS support_year FROM support_grants GROUP BY inn)
  USING (inn)
"""

SUPPORT_BY_FIRM_YEAR = """
SELECT *, min(year) OVER (PARTITION BY inn) AS first_support_year,
       sum(amount) OVER (PARTITION BY inn ORDER BY year) AS amount_to_date
FROM (SELECT inn, year(decided_on)::INT AS year, count(*) AS n_grants,
             coalesce(sum(amount), 0) AS amount,
             list_sort(list_distinct(list(lower(trim(support_form, ' '))))) AS forms
      FROM (SELECT DISTINCT * FROM support_grants WHERE inn IS NOT NULL AND decided_on IS NOT NULL)
      GROUP BY ALL)
"""

SUPPORT_STATUS_ASOF = """
SELECT grant_id, grants.inn, decided_on,
       CASE WHEN grants.inn IS NULL OR decided_on IS NULL THEN 'unknown'
            WHEN snapshot_month IS NULL THEN 'unlisted'
            WHEN last_day(snapshot_month) >= decided_on THEN 'listed'
            ELSE 'lapsed' END AS status,
       snapshot_month, category
FROM (SELECT DISTINCT * FROM support_grants) grants
LEFT JOIN (SELECT inn, make_date(year, month, 1) AS snapshot_month, min(category) AS category
           FROM firm_months GROUP BY ALL) snapshots
  ON grants.inn = snapshots.inn AND decided_on >= snapshot_month
QUALIFY row_number() OVER (PARTITION BY grant_id ORDER BY snapshot_month DESC) = 1
"""

SUPPORT_STRATA_WEIGHTS = f"""
WITH cases AS (
    SELECT inn, year, okved_section,
           (line_1600 >= 1000)::INT + (line_1600 >= 10000)::INT + (line_1600 >= 100000)::INT
             AS size_band,
           line_1300 >= 0 AS solvent, support_year IS NOT NULL AS treated
    FROM ({PANEL_WITH_SUPPORT}) WHERE support_year IS NULL OR year = support_year - 1),
counted AS (
    SELECT *, count(*) FILTER (treated) OVER stratum AS n_treated,
           count(*) FILTER (NOT treated) OVER stratum AS n_control
    FROM cases WINDOW stratum AS (PARTITION BY year, okved_section, size_band, solvent))
SELECT * EXCLUDE (n_treated, n_control),
       CASE WHEN treated THEN 1 ELSE n_treated / n_control END AS weight
FROM counted WHERE n_treated > 0 AND n_control > 0
"""

SUPPORT_NEAREST_CONTROL = f"""
WITH panel AS ({PANEL_WITH_SUPPORT})
SELECT t.inn, t.support_year, t.equity_ratio, c.inn AS control_inn,
       abs(c.line_1600 - t.line_1600) AS asset_gap, c.equity_ratio AS control_equity_ratio
FROM (SELECT * FROM panel WHERE year = support_year - 1) t
LEFT JOIN (SELECT * FROM panel WHERE support_year IS NULL) c USING (year, okved_section)
QUALIFY row_number() OVER (PARTITION BY t.inn ORDER BY asset_gap, c.inn) = 1
"""

SUPPORT_EVENT_STUDY = f"""
WITH panel AS ({PANEL_WITH_SUPPORT}),
     changes AS (
         SELECT base.year + 1 AS support_year, other.year, base.support_year IS NOT NULL AS treated,
                count(*) AS n, avg(other.equity_ratio - base.equity_ratio) AS mean,
                var_samp(other.equity_ratio - base.equity_ratio) AS variance
         FROM panel base JOIN panel other USING (inn)
         WHERE other.year <> base.year AND coalesce(base.support_year = base.year + 1, true)
         GROUP BY 1, 2, 3)
SELECT support_year, year, year - support_year AS event_time, t.n AS n_treated, c.n AS n_control,
       t.mean - c.mean AS effect, sqrt(t.variance / t.n + c.variance / c.n) AS std_error
FROM changes t JOIN changes c USING (support_year, year) WHERE t.treated AND NOT c.treated
"""

SUPPORT_COVARIATE_BALANCE = f"""
WITH cases AS (
    SELECT inn, year, support_year IS NOT NULL AS treated, ln(line_1600) AS log_assets,
           equity_ratio, line_2110 AS revenue, line_2400 AS net_profit, age::DOUBLE AS age
    FROM ({PANEL_WITH_SUPPORT}) WHERE support_year IS NULL OR year = support_year - 1),
weights AS (
    SELECT 'unmatched' AS design, inn, year, 1::DOUBLE AS weight FROM cases
    UNION ALL SELECT 'strata', inn, year, weight FROM ({SUPPORT_STRATA_WEIGHTS})
    UNION ALL SELECT 'nearest', inn, year, count(*)
    FROM (SELECT unnest([inn, control_inn]) AS inn, support_year - 1 AS year
          FROM ({SUPPORT_NEAREST_CONTROL}) WHERE control_inn IS NOT NULL)
    GROUP BY ALL),
observed AS (
    UNPIVOT (FROM cases JOIN weights USING (inn, year))
    ON log_assets, equity_ratio, revenue, net_profit, age INTO NAME covariate VALUE x),
spreads AS (
    SELECT covariate, sqrt(avg(variance)) AS spread
    FROM (SELECT covariate, treated, var_pop(x) AS variance, min(x) < max(x) AS varies
          FROM observed WHERE design = 'unmatched' GROUP BY ALL)
    GROUP BY covariate HAVING bool_or(varies)),
shares AS (
    SELECT *, sum(weight * treated::INT) OVER so_far / sum(weight) FILTER (treated) OVER whole
              - sum(weight * (NOT treated)::INT) OVER so_far
                / sum(weight) FILTER (NOT treated) OVER whole AS gap
    FROM observed WINDOW whole AS (PARTITION BY design, covariate), so_far AS (whole ORDER BY x))
SELECT design, covariate, count(*) FILTER (treated) AS n_treated,
       count(*) FILTER (NOT treated) AS n_control,
       sum(weight * x) FILTER (treated) / sum(weight) FILTER (treated) AS treated_mean,
       sum(weight * x) FILTER (NOT treated) / sum(weight) FILTER (NOT treated) AS control_mean,
       (treated_mean - control_mean) / max(spread) AS std_difference, max(abs(gap)) AS max_share_gap
FROM shares LEFT JOIN spreads USING (covariate)
GROUP BY design, covariate HAVING n_treated > 0 AND n_control > 0
"""

SUPPORT_REACH = f"""
WITH received AS ({SUPPORT_BY_FIRM_YEAR}),
firms AS (
    SELECT year, unnest(['region', 'category', 'industry', 'all']) AS dimension,
           unnest([region, prefer_category, left(main_okved, 2), NULL]) AS group_value,
           first_support_year, coalesce(amount, 0) AS amount, greatest(amount, 0)::DOUBLE AS kept
    FROM ({FIRM_YEAR_ROLLUP}) LEFT JOIN received USING (inn, year)),
placed AS (
    SELECT *, 2 * row_number() OVER (whole ORDER BY kept) - count(*) OVER whole - 1 AS lead
    FROM firms WINDOW whole AS (PARTITION BY year, dimension, group_value))
SELECT year, dimension, group_value, count(*) AS n_firms, count(first_support_year) AS n_recipients,
       count(*) FILTER (first_support_year = year) AS n_first_time, sum(amount) AS amount,
       sum(amount)::DOUBLE / max(total) AS amount_share,
       sum(lead * kept) / nullif(count(*) * sum(kept), 0) AS gini
FROM placed
LEFT JOIN (SELECT year, sum(amount)::DOUBLE AS total FROM received GROUP BY year HAVING total > 0)
  USING (year)
GROUP BY year, dimension, group_value
"""
