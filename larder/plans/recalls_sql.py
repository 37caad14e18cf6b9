"""DuckDB statements stating what the recall queries return."""

from larder.codes import STATE_ABBREVIATIONS

RECALL_BRONZE_CTE = """
recall_bronze AS (
  SELECT json_extract_string(content, '$.url') AS url,
         json_extract_string(content, '$.title') AS title,
         json_extract_string(content, '$.full_text') AS full_text,
         json_extract_string(content, '$.publication_date') AS publication_date,
         json_extract_string(content, '$.error') AS error,
         path AS source_file, modificationTime AS landed_at
  FROM recall_files
  WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '_') AND ends_with(regexp_extract(path, '[^/]*$'), '.json')
    AND (CASE WHEN json_valid(content) THEN json_type(content) END) = 'OBJECT'
    AND (CASE WHEN json_valid(content) THEN json_extract_string(content, '$.url') END) IS NOT NULL)"""

_STATES = ", ".join(
    f"CASE WHEN contains(lower(full_text), '{name.lower()}') OR contains(full_text, '{abbr}') THEN '{abbr}' END"
    for abbr, name in STATE_ABBREVIATIONS
)

FOOD_RECALLS_CTE = f"""
food_recalls AS (
  SELECT CASE WHEN regexp_matches(publication_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(publication_date, 1, 10) AS DATE) END AS recall_date,
         regexp_extract(title, '^(.+?)\\s*[-–]\\s*', 1) AS company,
         regexp_extract(title, '[-–]\\s*(.+)$', 1) AS product_name,
         title AS recall_title, full_text AS description, url AS source_url,
         concat_ws(', ', {_STATES}) AS affected_states
  FROM {{source}})"""


def food_recalls_cte(source: str) -> str:
    return FOOD_RECALLS_CTE.replace("{source}", source)


RECALL_BRONZE_SQL = f"WITH {RECALL_BRONZE_CTE} SELECT url, title, full_text, publication_date, error, source_file FROM recall_bronze"

FOOD_RECALLS_SQL = f"WITH {RECALL_BRONZE_CTE}, {food_recalls_cte('recall_bronze')} SELECT * FROM food_recalls"

LATEST_CTE = """
latest AS (
  SELECT url, (arg_max({'v': title}, (landed_at, source_file))).v AS title, (arg_max({'v': full_text}, (landed_at, source_file))).v AS full_text,
         (arg_max({'v': publication_date}, (landed_at, source_file))).v AS publication_date, (arg_max({'v': error}, (landed_at, source_file))).v AS error,
         (arg_max({'v': source_file}, (landed_at, source_file))).v AS source_file, MAX(landed_at) AS landed_at, COUNT(*) AS copies
  FROM recall_bronze GROUP BY url)"""

RECALL_LATEST_NOTICE_SQL = f"WITH {RECALL_BRONZE_CTE}, {LATEST_CTE} SELECT * FROM latest"

RECALLS_BY_MONTH_SQL = f"""
WITH {RECALL_BRONZE_CTE}, {LATEST_CTE}, {food_recalls_cte('latest')}
SELECT date_trunc('month', recall_date)::DATE AS month, COUNT(*) AS notices,
       COUNT(*) FILTER (WHERE affected_states <> '') AS with_states,
       COUNT(DISTINCT CASE WHEN company <> '' THEN company END) AS companies
FROM food_recalls GROUP BY ALL"""

RECALL_STATE_TAGS_SQL = f"""
WITH {RECALL_BRONZE_CTE}, {food_recalls_cte('recall_bronze')}
SELECT source_url, recall_date, unnest(string_split(affected_states, ', ')) AS state
FROM food_recalls WHERE affected_states <> ''"""

RECALLS_BY_STATE_MONTH_SQL = f"""
WITH {RECALL_BRONZE_CTE}, {LATEST_CTE}, {food_recalls_cte('latest')},
tags AS (SELECT source_url, recall_date, unnest(string_split(affected_states, ', ')) AS state
         FROM food_recalls WHERE affected_states <> '')
SELECT state, date_trunc('month', recall_date)::DATE AS month, COUNT(DISTINCT source_url) AS notices
FROM tags WHERE recall_date IS NOT NULL GROUP BY ALL"""

RECALL_COMPANY_COUNTS_SQL = f"""
WITH {RECALL_BRONZE_CTE}, {LATEST_CTE}, {food_recalls_cte('latest')},
counts AS (
  SELECT company, COUNT(*) AS notices, MIN(recall_date) AS first_date, MAX(recall_date) AS last_date
  FROM food_recalls WHERE company IS NOT NULL AND company <> '' GROUP BY company)
SELECT CAST(row_number() OVER (ORDER BY notices DESC, company ASC) AS INTEGER) AS rank, company, notices, first_date, last_date
FROM counts ORDER BY rank LIMIT 20"""

RECALL_COMPANY_PACE_SQL = f"""
WITH {RECALL_BRONZE_CTE}, {LATEST_CTE}, {food_recalls_cte('latest')}
SELECT company, source_url, recall_date, lag(recall_date) OVER series AS previous_date,
       recall_date - lag(recall_date) OVER series AS days_since_previous,
       recall_date - lag(recall_date, 4) OVER series AS days_for_last_five
FROM food_recalls WHERE company <> '' AND recall_date IS NOT NULL
WINDOW series AS (PARTITION BY company ORDER BY recall_date, source_url)"""

RECALL_HAZARD_EXTRACT_SQL = f"""
WITH {RECALL_BRONZE_CTE}, {food_recalls_cte('recall_bronze')}
SELECT source_url, recall_title,
  CASE WHEN strpos(description, 'Problem:') > 0 THEN
    trim(split_part(substr(description, strpos(description, 'Problem:') + 8), chr(10), 1), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS problem,
  CASE WHEN strpos(description, 'Food safety hazard:') > 0 THEN
    trim(split_part(substr(description, strpos(description, 'Food safety hazard:') + 19), chr(10), 1), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS hazard
FROM food_recalls"""

RECALL_TITLE_SPLIT_AUDIT_SQL = f"""
WITH {RECALL_BRONZE_CTE}, {food_recalls_cte('recall_bronze')}
SELECT CASE WHEN recall_title IS NULL THEN 'null_title'
            WHEN company = '' AND product_name = '' THEN 'no_split'
            WHEN product_name = '' THEN 'company_only'
            WHEN company = '' THEN 'product_only' ELSE 'split' END AS outcome,
       COUNT(*) AS titles,
       COUNT(*) FILTER (WHERE contains(recall_title, '—')) AS em_dash,
       COUNT(*) FILTER (WHERE regexp_matches(recall_title, '^\\s')) AS leading_space
FROM food_recalls GROUP BY ALL"""

RECALL_NOTICE_CHANGES_SQL = f"""
WITH {RECALL_BRONZE_CTE}
SELECT url, COUNT(*) AS copies, arg_min(source_file, (landed_at, source_file)) AS first_file,
       arg_max(source_file, (landed_at, source_file)) AS last_file,
       COUNT(DISTINCT (title, full_text, publication_date)) > 1 AS text_changed
FROM recall_bronze GROUP BY url HAVING COUNT(*) >= 2"""

RECALL_FILE_QUARANTINE_SQL = """
WITH files AS (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM recall_files)
SELECT path, length,
  CASE WHEN NOT ends_with(name, '.json') THEN 'not_json_name'
       WHEN NOT json_valid(content) THEN 'malformed'
       WHEN json_type(content) <> 'OBJECT' THEN 'malformed'
       WHEN json_extract_string(content, '$.url') IS NULL THEN 'missing_url' END AS reason
FROM files WHERE NOT starts_with(name, '_') AND reason IS NOT NULL"""


RECALL_WEEKLY_COUNTS_SQL = f"""
WITH {RECALL_BRONZE_CTE}, {food_recalls_cte('recall_bronze')}
SELECT date_trunc('week', recall_date)::DATE AS week_start, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE affected_states <> '') AS with_states
FROM food_recalls WHERE recall_date IS NOT NULL GROUP BY ALL"""


RECALL_LANDING_LAG_SQL = f"""
WITH {RECALL_BRONZE_CTE}, {LATEST_CTE},
dated AS (
  SELECT CASE WHEN regexp_matches(publication_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(publication_date, 1, 10) AS DATE) END AS recall_date,
         CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day
  FROM latest)
SELECT date_trunc('month', recall_date)::DATE AS month, COUNT(*) AS notices,
       MIN(landed_day - recall_date) AS min_lag_days,
       round(AVG(landed_day - recall_date)::DECIMAL(20,6), 2)::DOUBLE AS avg_lag_days,
       MAX(landed_day - recall_date) AS max_lag_days
FROM dated WHERE recall_date IS NOT NULL GROUP BY ALL"""
