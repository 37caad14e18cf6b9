"""DuckDB statements stating what the retail queries return, over the raw
tables registered as views under their names."""

from larder.plans.sql_text import (
    CPI_BRONZE_CTE,
    FOOD_PRICE_INDEX_CTE,
    RETAIL_BRONZE_CTE,
    RETAIL_TURNOVER_CTE,
    STATE_NAMES_SQL,
    mean_agg_sql,
    mean_sql,
    measure_sql,
    month_sql,
    pct_change_sql,
    valid_month_sql,
)

RETAIL_BRONZE_SQL = f"WITH {RETAIL_BRONZE_CTE} SELECT * FROM retail_bronze"

RETAIL_TURNOVER_SQL = f"WITH {RETAIL_BRONZE_CTE}, {RETAIL_TURNOVER_CTE} SELECT * FROM retail_turnover"

_ROWS = "(PARTITION BY state, industry ORDER BY month NULLS FIRST, turnover_millions NULLS FIRST ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"

RETAIL_SUMMARY_SQL = f"""
WITH {RETAIL_BRONZE_CTE}, {RETAIL_TURNOVER_CTE},
lagged AS (
  SELECT *,
    {mean_sql('turnover_millions', _ROWS.format(n=2))} AS turnover_3m_avg,
    {mean_sql('turnover_millions', _ROWS.format(n=11))} AS turnover_12m_avg,
    lag(turnover_millions, 12) OVER (PARTITION BY state, industry ORDER BY month NULLS FIRST, turnover_millions NULLS FIRST) AS prev
  FROM retail_turnover)
SELECT state, industry, month, turnover_millions, year, quarter, turnover_3m_avg, turnover_12m_avg,
       {pct_change_sql('turnover_millions', 'prev')} AS yoy_growth_pct
FROM lagged"""

RETAIL_SUMMARY_CALENDAR_SQL = f"""
WITH {RETAIL_BRONZE_CTE}, {RETAIL_TURNOVER_CTE},
numbered AS (SELECT *, year(month) * 12 + month(month) - 1 AS mn FROM retail_turnover),
windowed AS (
  SELECT n.*,
    (SELECT {mean_agg_sql('t.turnover_millions')} FROM numbered t
      WHERE t.state IS NOT DISTINCT FROM n.state AND t.industry IS NOT DISTINCT FROM n.industry
        AND t.mn BETWEEN n.mn - 2 AND n.mn) AS avg_3m,
    (SELECT {mean_agg_sql('t.turnover_millions')} FROM numbered t
      WHERE t.state IS NOT DISTINCT FROM n.state AND t.industry IS NOT DISTINCT FROM n.industry
        AND t.mn BETWEEN n.mn - 11 AND n.mn) AS avg_12m,
    (SELECT CASE WHEN count(*) = 1 THEN max(t.turnover_millions) END FROM numbered t
      WHERE t.state IS NOT DISTINCT FROM n.state AND t.industry IS NOT DISTINCT FROM n.industry
        AND t.mn = n.mn - 12) AS prev
  FROM numbered n)
SELECT state, industry, month, turnover_millions, year, quarter,
       CASE WHEN month IS NOT NULL THEN avg_3m END AS avg_3m,
       CASE WHEN month IS NOT NULL THEN avg_12m END AS avg_12m,
       CASE WHEN month IS NOT NULL THEN {pct_change_sql('turnover_millions', 'prev')} END AS yoy_pct
FROM windowed"""

RETAIL_QUARTERLY_TURNOVER_SQL = f"""
WITH {RETAIL_BRONZE_CTE}, {RETAIL_TURNOVER_CTE}
SELECT state, industry, year, quarter,
       CAST(SUM(CAST(turnover_millions AS DECIMAL(24,6))) AS DOUBLE) AS total_millions,
       COUNT(DISTINCT CASE WHEN turnover_millions IS NOT NULL THEN month END) AS months,
       COUNT(DISTINCT CASE WHEN turnover_millions IS NOT NULL THEN month END) = 3 AS complete
FROM retail_turnover WHERE state IS NOT NULL AND industry IS NOT NULL AND month IS NOT NULL
GROUP BY ALL"""

RETAIL_ANNUAL_TURNOVER_SQL = f"""
WITH {RETAIL_BRONZE_CTE}, {RETAIL_TURNOVER_CTE},
years AS (
  SELECT state, industry, year,
         SUM(CAST(turnover_millions AS DECIMAL(24,6))) AS total,
         COUNT(DISTINCT CASE WHEN turnover_millions IS NOT NULL THEN month END) AS months
  FROM retail_turnover WHERE state IS NOT NULL AND industry IS NOT NULL AND month IS NOT NULL
  GROUP BY ALL)
SELECT a.state, a.industry, a.year, CAST(a.total AS DOUBLE) AS total_millions, a.months,
       CASE WHEN a.months = 12 AND b.months = 12 AND b.total <> 0 THEN
         {pct_change_sql('CAST(a.total AS DOUBLE)', 'CAST(b.total AS DOUBLE)')} END AS change_pct
FROM years a LEFT JOIN years b ON a.state = b.state AND a.industry = b.industry AND b.year = a.year - 1"""

RETAIL_STATE_SHARE_SQL = f"""
WITH {RETAIL_BRONZE_CTE}, {RETAIL_TURNOVER_CTE},
per_state AS (
  SELECT industry, month, state, SUM(CAST(turnover_millions AS DECIMAL(24,6))) AS t
  FROM retail_turnover
  WHERE state IN ({STATE_NAMES_SQL}) AND month IS NOT NULL AND turnover_millions IS NOT NULL
  GROUP BY ALL)
SELECT industry, month, state, CAST(t AS DOUBLE) AS state_total,
       CAST(SUM(t) OVER w AS DOUBLE) AS all_states,
       CASE WHEN SUM(t) OVER w <> 0 THEN CAST(t AS DOUBLE) * 100 / CAST(SUM(t) OVER w AS DOUBLE) END AS share_pct,
       COUNT(*) OVER w AS states
FROM per_state WINDOW w AS (PARTITION BY industry, month)"""

RETAIL_INDUSTRY_MIX_SQL = f"""
WITH {RETAIL_BRONZE_CTE}, {RETAIL_TURNOVER_CTE},
per_industry AS (
  SELECT state, month, industry, SUM(CAST(turnover_millions AS DECIMAL(24,6))) AS t
  FROM retail_turnover
  WHERE state IS NOT NULL AND industry IS NOT NULL AND month IS NOT NULL AND turnover_millions IS NOT NULL
  GROUP BY ALL)
SELECT state, month, industry, CAST(t AS DOUBLE) AS industry_total,
       CAST(SUM(t) OVER w AS DOUBLE) AS state_total,
       CASE WHEN SUM(t) OVER w <> 0 THEN CAST(t AS DOUBLE) * 100 / CAST(SUM(t) OVER w AS DOUBLE) END AS share_pct,
       COUNT(*) OVER w AS industries
FROM per_industry WINDOW w AS (PARTITION BY state, month)"""

RETAIL_GROWTH_LEADERS_SQL = f"""
WITH summary AS ({RETAIL_SUMMARY_SQL}),
best AS (
  SELECT industry, month, state, MAX(yoy_growth_pct) AS yoy_growth_pct FROM summary
  WHERE month IS NOT NULL AND state IS NOT NULL AND industry IS NOT NULL AND yoy_growth_pct IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY industry, month ORDER BY yoy_growth_pct DESC, state ASC) AS INTEGER) AS rank
  FROM best)
SELECT industry, month, rank, state, yoy_growth_pct FROM ranked WHERE rank <= 3"""

RETAIL_SERIES_COVERAGE_SQL = f"""
SELECT MEASURE, INDUSTRY, TSEST, REGION,
       MIN({month_sql('TIME_PERIOD')}) AS first_month,
       MAX({month_sql('TIME_PERIOD')}) AS last_month,
       COUNT(DISTINCT {month_sql('TIME_PERIOD')}) AS months,
       (year(MAX({month_sql('TIME_PERIOD')})) * 12 + month(MAX({month_sql('TIME_PERIOD')})))
         - (year(MIN({month_sql('TIME_PERIOD')})) * 12 + month(MIN({month_sql('TIME_PERIOD')}))) + 1
         - COUNT(DISTINCT {month_sql('TIME_PERIOD')}) AS gaps,
       COUNT(*) FILTER (WHERE NOT {valid_month_sql('TIME_PERIOD')} OR {measure_sql('OBS_VALUE')} IS NULL) AS bad_lines
FROM retail_obs GROUP BY ALL"""

RETAIL_LATE_LINES_SQL = f"""
WITH late AS (
  SELECT source_file, TIME_PERIOD,
         (year(landed_at AT TIME ZONE 'UTC') * 12 + month(landed_at AT TIME ZONE 'UTC'))
           - (CAST(substr(TIME_PERIOD, 1, 4) AS INTEGER) * 12 + CAST(substr(TIME_PERIOD, 6, 2) AS INTEGER)) AS late_by
  FROM retail_obs WHERE {valid_month_sql('TIME_PERIOD')})
SELECT source_file, COUNT(*) AS late_lines, MIN(TIME_PERIOD) AS oldest_period, MAX(late_by) AS max_months_late
FROM late WHERE late_by >= 4 GROUP BY source_file"""

RETAIL_AS_OF_SQL = """
SELECT MEASURE, INDUSTRY, TSEST, REGION, TIME_PERIOD,
       (arg_max({'v': OBS_VALUE}, (landed_at, COALESCE(OBS_VALUE, ''), OBS_VALUE IS NOT NULL))).v AS OBS_VALUE,
       MAX(landed_at) AS landed_at
FROM retail_obs
WHERE REGION IS NOT NULL AND TIME_PERIOD IS NOT NULL AND landed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
GROUP BY ALL"""

OBSERVATION_REVISIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY MEASURE, INDUSTRY, TSEST, REGION, TIME_PERIOD
                               ORDER BY landed_at ASC, OBS_VALUE DESC NULLS LAST) AS rf,
            row_number() OVER (PARTITION BY MEASURE, INDUSTRY, TSEST, REGION, TIME_PERIOD
                               ORDER BY landed_at DESC, OBS_VALUE DESC NULLS LAST) AS rl
  FROM retail_obs WHERE REGION IS NOT NULL AND TIME_PERIOD IS NOT NULL),
agg AS (
  SELECT MEASURE, INDUSTRY, TSEST, REGION, TIME_PERIOD,
         MAX(OBS_VALUE) FILTER (WHERE rf = 1) AS first_value, MAX(landed_at) FILTER (WHERE rf = 1) AS first_landed,
         MAX(OBS_VALUE) FILTER (WHERE rl = 1) AS last_value, MAX(landed_at) FILTER (WHERE rl = 1) AS last_landed,
         COUNT(DISTINCT COALESCE(OBS_VALUE, chr(0) || 'null')) AS versions
  FROM ranked GROUP BY ALL)
SELECT *, CAST(CAST({measure_sql('last_value')} AS DECIMAL(24,6)) - CAST({measure_sql('first_value')} AS DECIMAL(24,6)) AS DOUBLE) AS change
FROM agg WHERE versions >= 2"""

RETAIL_OBS_QUARANTINE_SQL = f"""
WITH checked AS (
  SELECT REGION, INDUSTRY, TSEST, MEASURE, TIME_PERIOD, OBS_VALUE, source_file, landed_at,
         list_filter([CASE WHEN REGION IS NULL THEN 'null_region' END,
                      CASE WHEN NOT {valid_month_sql('TIME_PERIOD')} THEN 'bad_period' END,
                      CASE WHEN {measure_sql('OBS_VALUE')} IS NULL THEN 'bad_value' END,
                      CASE WHEN {measure_sql('OBS_VALUE')} < 0 THEN 'negative_value' END], lambda x: x IS NOT NULL) AS reasons
  FROM retail_obs)
SELECT * FROM checked WHERE len(reasons) > 0"""

_MERGED = """
SELECT MEASURE, INDUSTRY, TSEST, REGION, FREQ, TIME_PERIOD,
       (arg_max({'v': OBS_VALUE}, (landed_at, COALESCE(OBS_VALUE, ''), OBS_VALUE IS NOT NULL, COALESCE(OBS_STATUS, ''), OBS_STATUS IS NOT NULL))).v AS OBS_VALUE,
       (arg_max({'v': OBS_STATUS}, (landed_at, COALESCE(OBS_VALUE, ''), OBS_VALUE IS NOT NULL, COALESCE(OBS_STATUS, ''), OBS_STATUS IS NOT NULL))).v AS OBS_STATUS,
       MAX(landed_at) AS landed_at,
       COUNT(DISTINCT COALESCE(OBS_VALUE, chr(0) || 'null')) - 1 AS revisions
FROM retail_obs WHERE REGION IS NOT NULL AND TIME_PERIOD IS NOT NULL
GROUP BY ALL"""

RETAIL_OBS_MERGE_SQL = _MERGED

SEASONAL_FACTORS_SQL = f"""
WITH merged AS ({_MERGED}),
usable AS (
  SELECT INDUSTRY, REGION, TIME_PERIOD, TSEST, {measure_sql('OBS_VALUE')} AS v FROM merged
  WHERE MEASURE = 'M1' AND {valid_month_sql('TIME_PERIOD')} AND {measure_sql('OBS_VALUE')} IS NOT NULL AND TSEST IN ('10', '20')),
pair AS (
  SELECT INDUSTRY, REGION, TIME_PERIOD, MAX(v) FILTER (WHERE TSEST = '10') AS original,
         MAX(v) FILTER (WHERE TSEST = '20') AS adjusted
  FROM usable GROUP BY ALL)
SELECT *, CASE WHEN adjusted <> 0 THEN original / adjusted END AS factor FROM pair
WHERE original IS NOT NULL AND adjusted IS NOT NULL"""

REAL_FOOD_RETAIL_GROWTH_SQL = f"""
WITH {RETAIL_BRONZE_CTE}, {RETAIL_TURNOVER_CTE}, {CPI_BRONZE_CTE}, {FOOD_PRICE_INDEX_CTE},
quarterly AS (
  SELECT state, year, quarter, CAST(SUM(CAST(turnover_millions AS DECIMAL(24,6))) AS DOUBLE) AS total_millions,
         COUNT(DISTINCT CASE WHEN turnover_millions IS NOT NULL THEN month END) AS months
  FROM retail_turnover
  WHERE state IS NOT NULL AND industry = 'Food retailing' AND month IS NOT NULL GROUP BY ALL),
cpi AS (
  SELECT state, quarter, COUNT(*) AS n, MAX(cpi_index) AS cpi_index FROM food_price_index
  WHERE index_category = 'Food and non-alcoholic beverages' GROUP BY ALL),
joined AS (
  SELECT q.state, printf('%04d-Q%d', q.year, q.quarter) AS quarter, q.total_millions, c.cpi_index,
         q.total_millions / c.cpi_index * 100 AS real_total, q.year * 4 + q.quarter - 1 AS qn
  FROM quarterly q JOIN cpi c ON c.state = q.state AND c.quarter = printf('%04d-Q%d', q.year, q.quarter)
  WHERE q.months = 3 AND c.n = 1 AND c.cpi_index > 0)
SELECT a.state, a.quarter, a.total_millions, a.cpi_index, a.real_total,
       {pct_change_sql('a.real_total', 'b.real_total')} AS real_yoy_pct
FROM joined a LEFT JOIN joined b ON a.state = b.state AND b.qn = a.qn - 4"""

TURNOVER_SEASONAL_ADJUSTMENT_SQL = f"""
WITH merged AS ({RETAIL_OBS_MERGE_SQL}),
v AS (
  SELECT INDUSTRY, REGION, strptime(TIME_PERIOD, '%Y-%m')::date AS month, try_cast(trim(OBS_VALUE) AS double) AS x
  FROM merged WHERE MEASURE = 'M1' AND TSEST = '10' AND FREQ = 'M' AND regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-(0[1-9]|1[0-2])')
), p AS (SELECT * FROM v WHERE x > 0 AND isfinite(x)),
t AS (
  SELECT a.INDUSTRY, a.REGION, a.month, a.x,
         sum(b.x * CASE WHEN abs(datediff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend, count(*) AS n
  FROM p a JOIN p b ON a.INDUSTRY = b.INDUSTRY AND a.REGION = b.REGION AND abs(datediff('month', a.month, b.month)) <= 6
  GROUP BY ALL
), r AS (SELECT INDUSTRY, REGION, month(month) AS m, avg(x / trend) AS raw FROM t WHERE n = 13 GROUP BY ALL),
f AS (SELECT *, raw / avg(raw) OVER w AS factor, count(*) OVER w AS months FROM r WINDOW w AS (PARTITION BY INDUSTRY, REGION))
SELECT p.INDUSTRY, p.REGION, p.month, p.x AS turnover_millions, factor AS seasonal_factor, p.x / factor AS adjusted_millions
FROM p JOIN f ON p.INDUSTRY = f.INDUSTRY AND p.REGION = f.REGION AND month(p.month) = f.m WHERE months = 12
"""
