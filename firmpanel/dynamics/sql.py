"""What this package's queries return, stated in DuckDB's SQL. The tests compare the two."""

# One row per firm and month in which it is present; ``day`` is the month's first day.
_PRESENCE_CTE = """
present AS (
    SELECT inn, year, month, make_date(year, month, 1) AS day, year * 12 + month - 1 AS m,
           min(region) AS region, min(category) AS category, min(main_okved) AS main_okved,
           coalesce(min(category) FILTER (category IN ('1', '2', '3')), 'unknown') AS state,
           max(headcount) FILTER (isfinite(headcount) AND headcount >= 0) AS size
    FROM firm_months GROUP BY inn, year, month)
"""

_JANUARY_PAIRS_CTE = f"""
{_PRESENCE_CTE},
later AS (SELECT * FROM present WHERE month = 1),
earlier AS (SELECT * REPLACE (year + 1 AS year) FROM later),
pairs AS (
    SELECT year, coalesce(a.state, 'out') AS from_state, coalesce(b.state, 'out') AS to_state,
           CASE WHEN b.state IS NULL THEN a.region ELSE b.region END AS region,
           a.size AS from_size, b.size AS to_size
    FROM earlier a FULL JOIN later b USING (inn, year)
    WHERE year IN (SELECT year FROM earlier INTERSECT SELECT year FROM later))
"""

REGISTRY_SPELLS = f"""
WITH {_PRESENCE_CTE}
SELECT inn, (row_number() OVER spells)::INT AS spell_no, min(day) AS start_month,
       max(day) AS end_month, count(*)::INT AS n_months,
       min(m) - lag(max(m)) OVER spells - 1 AS gap_before,
       max(m) = (SELECT max(m) FROM present) AS ongoing
FROM (SELECT *, m - row_number() OVER (PARTITION BY inn ORDER BY m) AS run FROM present)
GROUP BY inn, run
WINDOW spells AS (PARTITION BY inn ORDER BY run)
"""

MONTHLY_ENTRY_EXIT = f"""
WITH {_PRESENCE_CTE},
     calendar AS (SELECT unnest(range(min(m) + 1, max(m) + 1)) AS m FROM present),
     moves AS (SELECT *
               FROM (SELECT inn, m, m = min(m) OVER (PARTITION BY inn) AS is_debut FROM present)
               FULL JOIN (SELECT inn, m + 1 AS m, true AS was_there FROM present) USING (inn, m))
SELECT (m // 12)::INT AS year, (m % 12 + 1)::INT AS month, count(is_debut) AS n_firms,
       count(*) FILTER (is_debut) AS n_entered,
       count(*) FILTER (NOT is_debut AND was_there IS NULL) AS n_returned,
       count(*) FILTER (was_there AND is_debut IS NULL) AS n_left
FROM calendar LEFT JOIN moves USING (m) GROUP BY m
"""

ENTRY_COHORT_SURVIVAL = f"""
WITH {_PRESENCE_CTE},
     firms AS (SELECT min(year) AS entry_year, max(m) - min(m) + 1 AS duration,
                      max(m) = (SELECT max(m) FROM present) AS censored
               FROM present GROUP BY inn HAVING min(m) > (SELECT min(m) FROM present)),
     steps AS (SELECT entry_year, duration,
                      (sum(count(*)) OVER (PARTITION BY entry_year ORDER BY duration DESC))::BIGINT
                        AS n_at_risk,
                      count(*) FILTER (NOT censored) AS n_exited,
                      count(*) FILTER (censored) AS n_censored
               FROM firms GROUP BY entry_year, duration)
SELECT *, product((n_at_risk - n_exited) / n_at_risk)
            OVER (PARTITION BY entry_year ORDER BY duration) AS survival
FROM steps
"""

FIRM_ATTRIBUTE_HISTORY = f"""
WITH {_PRESENCE_CTE}
SELECT inn, min(day) AS valid_from,
       CASE WHEN max(m) < (SELECT max(m) FROM present)
            THEN (max(day) + INTERVAL 1 MONTH)::DATE END AS valid_to,
       region, category, main_okved
FROM (SELECT *, m - row_number() OVER (PARTITION BY inn, region, category, main_okved ORDER BY m)
                  AS run
      FROM present)
GROUP BY inn, region, category, main_okved, run
"""

FILL_MONTH_GAPS = f"""
WITH {_PRESENCE_CTE},
     grid AS (SELECT inn, unnest(range(min(m), max(m) + 1)) AS m FROM present GROUP BY inn)
SELECT grid.inn, (grid.m // 12)::INT AS year, (grid.m % 12 + 1)::INT AS month,
       present.m IS NOT NULL AS observed, known.size AS headcount,
       (grid.m - known.m)::INT AS months_carried
FROM grid
LEFT JOIN present ON present.inn = grid.inn AND present.m = grid.m
ASOF LEFT JOIN (SELECT * FROM present WHERE size IS NOT NULL) known
  ON known.inn = grid.inn AND grid.m >= known.m
"""

CATEGORY_TRANSITIONS = f"""
WITH {_JANUARY_PAIRS_CTE}
SELECT year, from_state, to_state, count(*) AS n_firms,
       count(*) / sum(count(*)) OVER (PARTITION BY year, from_state) AS share
FROM pairs GROUP BY year, from_state, to_state
"""

EMPLOYMENT_FLOWS = f"""
WITH {_JANUARY_PAIRS_CTE}
SELECT year, region, count(*) AS n_firms,
       coalesce(sum(to_size) FILTER (from_state = 'out'), 0) AS jobs_entered,
       coalesce(sum(from_size) FILTER (to_state = 'out'), 0) AS jobs_left,
       coalesce(sum(to_size - from_size) FILTER (to_size > from_size), 0) AS jobs_gained,
       coalesce(sum(from_size - to_size) FILTER (to_size < from_size), 0) AS jobs_lost
FROM pairs GROUP BY year, region
"""

CATEGORY_PROJECTION = f"""
WITH RECURSIVE {_JANUARY_PAIRS_CTE},
states AS (SELECT unnest(['1', '2', '3', 'unknown']) AS state),
steps AS (
    SELECT a.state AS origin, b.state AS destination,
           coalesce((SELECT avg((to_state = b.state)::INT) FROM pairs WHERE from_state = a.state),
                    (a.state = b.state)::INT) AS chance,
           (SELECT count(*) FROM pairs WHERE from_state = 'out' AND to_state = b.state)
             / (SELECT greatest(count(DISTINCT year), 1) FROM pairs) AS entries
    FROM states a, states b),
projected AS (
    SELECT 0 AS years_ahead, state,
           (SELECT count(*) FROM later
            WHERE later.state = states.state AND year = (SELECT max(year) FROM later))::DOUBLE
             AS n_firms
    FROM states
    UNION ALL
    SELECT years_ahead + 1, destination, entries + sum(n_firms * chance)
    FROM projected JOIN steps ON origin = state
    WHERE years_ahead < 10 GROUP BY years_ahead, destination, entries)
SELECT * FROM projected
"""
