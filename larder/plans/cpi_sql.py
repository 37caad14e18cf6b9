"""DuckDB statements stating what the CPI queries return."""

from larder.plans.sql_text import (
    CPI_BRONZE_CTE,
    FOOD_INFLATION_CTE,
    FOOD_PRICE_INDEX_CTE,
    STATE_NAMES_SQL,
    measure_sql,
    pct_change_sql,
    round2_diff_sql,
    valid_quarter_sql,
)

CPI_BRONZE_SQL = f"WITH {CPI_BRONZE_CTE} SELECT * FROM cpi_bronze"

FOOD_PRICE_INDEX_SQL = f"WITH {CPI_BRONZE_CTE}, {FOOD_PRICE_INDEX_CTE} SELECT * FROM food_price_index"

FOOD_INFLATION_YOY_SQL = f"""
WITH {CPI_BRONZE_CTE}, {FOOD_PRICE_INDEX_CTE}, {FOOD_INFLATION_CTE}
SELECT state, index_category, quarter, cpi_index, yoy_change_pct FROM food_inflation_yoy"""

def _calendar(back: int, name: str, only_valid: bool) -> str:
    where = f"WHERE {valid_quarter_sql('quarter')}" if only_valid else ""
    return f"""
WITH {CPI_BRONZE_CTE}, {FOOD_PRICE_INDEX_CTE},
numbered AS (
  SELECT *, CASE WHEN {valid_quarter_sql('quarter')} THEN CAST(substr(quarter, 1, 4) AS INTEGER) * 4
                 + CAST(substr(quarter, 7, 1) AS INTEGER) - 1 END AS qn
  FROM food_price_index),
prevs AS (
  SELECT n.*, (SELECT CASE WHEN count(*) = 1 THEN max(t.cpi_index) END FROM numbered t
               WHERE t.state IS NOT DISTINCT FROM n.state AND t.index_category IS NOT DISTINCT FROM n.index_category
                 AND t.qn = n.qn - {back}) AS prev
  FROM numbered n)
SELECT state, index_category, quarter, cpi_index,
       CASE WHEN {valid_quarter_sql('quarter')} THEN {pct_change_sql('cpi_index', 'prev')} END AS {name}
FROM prevs {where}"""

FOOD_INFLATION_CALENDAR_SQL = _calendar(4, "yoy_pct", False)
CPI_QUARTER_CHANGE_SQL = _calendar(1, "qoq_pct", True)

INFLATION_STATE_SPREAD_SQL = f"""
WITH {CPI_BRONZE_CTE}, {FOOD_PRICE_INDEX_CTE}, {FOOD_INFLATION_CTE},
rows_ AS (SELECT * FROM food_inflation_yoy WHERE state IN ({STATE_NAMES_SQL}) AND yoy_change_pct IS NOT NULL),
agg AS (
  SELECT index_category, quarter, COUNT(DISTINCT state) AS states, MAX(yoy_change_pct) AS max_pct, MIN(yoy_change_pct) AS min_pct
  FROM rows_ GROUP BY ALL)
SELECT a.*, {round2_diff_sql('a.max_pct', 'a.min_pct')} AS spread_pct,
  (SELECT MIN(state) FROM rows_ r WHERE r.index_category IS NOT DISTINCT FROM a.index_category AND r.quarter IS NOT DISTINCT FROM a.quarter AND r.yoy_change_pct = a.max_pct) AS top_state,
  (SELECT MIN(state) FROM rows_ r WHERE r.index_category IS NOT DISTINCT FROM a.index_category AND r.quarter IS NOT DISTINCT FROM a.quarter AND r.yoy_change_pct = a.min_pct) AS bottom_state
FROM agg a"""

FOOD_VS_HEADLINE_INFLATION_SQL = f"""
WITH {CPI_BRONZE_CTE}, {FOOD_PRICE_INDEX_CTE}, {FOOD_INFLATION_CTE},
agg AS (
  SELECT state, quarter,
         COUNT(*) FILTER (WHERE index_category = 'Food and non-alcoholic beverages') AS n_food,
         COUNT(*) FILTER (WHERE index_category = 'All groups CPI') AS n_all,
         MAX(yoy_change_pct) FILTER (WHERE index_category = 'Food and non-alcoholic beverages') AS food_yoy,
         MAX(yoy_change_pct) FILTER (WHERE index_category = 'All groups CPI') AS all_yoy
  FROM food_inflation_yoy
  WHERE index_category IN ('Food and non-alcoholic beverages', 'All groups CPI') AND yoy_change_pct IS NOT NULL
  GROUP BY ALL)
SELECT state, quarter, food_yoy, all_yoy, {round2_diff_sql('food_yoy', 'all_yoy')} AS gap_pct
FROM agg WHERE n_food = 1 AND n_all = 1"""

CPI_OBSERVATION_REVISIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "INDEX", REGION, TIME_PERIOD ORDER BY landed_at ASC, OBS_VALUE DESC NULLS LAST) AS rf,
            row_number() OVER (PARTITION BY "INDEX", REGION, TIME_PERIOD ORDER BY landed_at DESC, OBS_VALUE DESC NULLS LAST) AS rl
  FROM cpi_obs WHERE REGION IS NOT NULL AND TIME_PERIOD IS NOT NULL),
agg AS (
  SELECT "INDEX", REGION, TIME_PERIOD,
         MAX(OBS_VALUE) FILTER (WHERE rf = 1) AS first_value, MAX(landed_at) FILTER (WHERE rf = 1) AS first_landed,
         MAX(OBS_VALUE) FILTER (WHERE rl = 1) AS last_value, MAX(landed_at) FILTER (WHERE rl = 1) AS last_landed,
         COUNT(DISTINCT COALESCE(OBS_VALUE, chr(0) || 'null')) AS versions
  FROM ranked GROUP BY ALL)
SELECT *, CAST(CAST({measure_sql('last_value')} AS DECIMAL(24,6)) - CAST({measure_sql('first_value')} AS DECIMAL(24,6)) AS DOUBLE) AS change
FROM agg WHERE versions >= 2"""

CPI_OBS_QUARANTINE_SQL = f"""
WITH checked AS (
  SELECT REGION, "INDEX", TIME_PERIOD, OBS_VALUE, source_file, landed_at,
         list_filter([CASE WHEN REGION IS NULL THEN 'null_region' END,
                      CASE WHEN NOT {valid_quarter_sql('TIME_PERIOD')} THEN 'bad_period' END,
                      CASE WHEN {measure_sql('OBS_VALUE')} IS NULL THEN 'bad_value' END,
                      CASE WHEN {measure_sql('OBS_VALUE')} <= 0 THEN 'non_positive_value' END], lambda x: x IS NOT NULL) AS reasons
  FROM cpi_obs)
SELECT * FROM checked WHERE len(reasons) > 0"""

CPI_OBS_MERGE_SQL = """
SELECT MEASURE, "INDEX", TSEST, REGION, FREQ, TIME_PERIOD,
       (arg_max({'v': OBS_VALUE}, (landed_at, COALESCE(OBS_VALUE, ''), OBS_VALUE IS NOT NULL, COALESCE(OBS_STATUS, ''), OBS_STATUS IS NOT NULL))).v AS OBS_VALUE,
       (arg_max({'v': OBS_STATUS}, (landed_at, COALESCE(OBS_VALUE, ''), OBS_VALUE IS NOT NULL, COALESCE(OBS_STATUS, ''), OBS_STATUS IS NOT NULL))).v AS OBS_STATUS,
       MAX(landed_at) AS landed_at,
       COUNT(DISTINCT COALESCE(OBS_VALUE, chr(0) || 'null')) - 1 AS revisions
FROM cpi_obs WHERE REGION IS NOT NULL AND TIME_PERIOD IS NOT NULL
GROUP BY ALL"""

CPI_SERIES_COVERAGE_SQL = f"""
WITH numbered AS (
  SELECT *, CASE WHEN {valid_quarter_sql('TIME_PERIOD')} THEN CAST(substr(TIME_PERIOD, 1, 4) AS INTEGER) * 4
                 + CAST(substr(TIME_PERIOD, 7, 1) AS INTEGER) - 1 END AS qn
  FROM cpi_obs)
SELECT "INDEX", REGION,
       (arg_min({{'v': TIME_PERIOD}}, qn) FILTER (WHERE qn IS NOT NULL)).v AS first_quarter,
       (arg_max({{'v': TIME_PERIOD}}, qn) FILTER (WHERE qn IS NOT NULL)).v AS last_quarter,
       COUNT(DISTINCT qn) AS quarters,
       MAX(qn) - MIN(qn) + 1 - COUNT(DISTINCT qn) AS gaps,
       COUNT(*) FILTER (WHERE NOT {valid_quarter_sql('TIME_PERIOD')} OR {measure_sql('OBS_VALUE')} IS NULL) AS bad_lines
FROM numbered GROUP BY ALL"""
