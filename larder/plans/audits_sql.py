"""DuckDB statements stating what the audits across both observation feeds return."""

from larder.codes import CPI_INDEXES, INDUSTRIES, STATES
from larder.plans.sql_text import decode_sql, quoted, valid_month_sql, valid_quarter_sql

CODE_DECODE_AUDIT_SQL = f"""
WITH codes AS (
  SELECT 'REGION' AS dimension, REGION AS code FROM retail_obs
  UNION ALL SELECT 'INDUSTRY', INDUSTRY FROM retail_obs
  UNION ALL SELECT 'REGION', REGION FROM cpi_obs
  UNION ALL SELECT 'INDEX', "INDEX" FROM cpi_obs)
SELECT dimension, code,
  CASE dimension WHEN 'REGION' THEN {decode_sql('code', STATES)} WHEN 'INDUSTRY' THEN {decode_sql('code', INDUSTRIES)}
       ELSE {decode_sql('code', CPI_INDEXES)} END AS label,
  CASE dimension WHEN 'REGION' THEN COALESCE(code IN ({quoted(STATES)}), false)
       WHEN 'INDUSTRY' THEN COALESCE(code IN ({quoted(INDUSTRIES)}), false)
       ELSE COALESCE(code IN ({quoted(CPI_INDEXES)}), false) END AS known,
  COUNT(*) AS lines
FROM codes GROUP BY dimension, code"""

PERIOD_PARSE_AUDIT_SQL = f"""
SELECT 'retail_obs' AS source, TIME_PERIOD AS time_period, COUNT(*) AS lines,
       COUNT(DISTINCT (MEASURE, INDUSTRY, TSEST, REGION)) AS series
FROM retail_obs WHERE NOT {valid_month_sql('TIME_PERIOD')} GROUP BY TIME_PERIOD
UNION ALL
SELECT 'cpi_obs', TIME_PERIOD, COUNT(*), COUNT(DISTINCT ("INDEX", REGION))
FROM cpi_obs WHERE NOT {valid_quarter_sql('TIME_PERIOD')} GROUP BY TIME_PERIOD"""

DUPLICATE_OBSERVATIONS_SQL = """
WITH r AS (SELECT source_file, COUNT(*) AS lines, COUNT(DISTINCT r) AS distinct_lines FROM retail_obs r GROUP BY source_file),
     c AS (SELECT source_file, COUNT(*) AS lines, COUNT(DISTINCT c) AS distinct_lines FROM cpi_obs c GROUP BY source_file)
SELECT 'retail_obs' AS source, source_file, lines, distinct_lines, lines - distinct_lines AS extra_lines FROM r WHERE lines > distinct_lines
UNION ALL
SELECT 'cpi_obs', source_file, lines, distinct_lines, lines - distinct_lines FROM c WHERE lines > distinct_lines"""
