"""DuckDB statements stating what the report download queries return."""

DOWNLOAD_FAILURES_BY_HOST_SQL = """
SELECT CASE WHEN strpos(s.url, '://') > 0 THEN split_part(substr(s.url, strpos(s.url, '://') + 3), '/', 1) END AS host,
       CASE WHEN r.url IS NULL THEN 'no_response' WHEN r.status <> 200 THEN 'http_error'
            WHEN NOT COALESCE(starts_with(hex(r.body), '255044462D'), false) THEN 'not_pdf' ELSE 'ok' END AS kind,
       COUNT(*) AS sources
FROM document_sources s LEFT JOIN download_responses r ON s.url = r.url GROUP BY ALL"""

DOCUMENT_SOURCES_VALIDATION_SQL = """
SELECT pos, filename, url,
       NOT COALESCE(regexp_matches(url, '^https?://[^/]'), false) AS bad_url,
       description IS NULL OR regexp_full_match(description, '\\s*') AS missing_description,
       COUNT(*) OVER (PARTITION BY filename) - 1 AS shared_filename,
       filename IN ('', '.', '..') OR contains(filename, '/') OR NOT ends_with(lower(filename), '.pdf') AS bad_name
FROM document_sources"""

COLLECT_DOCUMENTS_SQL = """
WITH ok AS (
  SELECT s.pos, s.filename, s.url, octet_length(r.body) AS size_bytes
  FROM document_sources s JOIN download_responses r ON s.url = r.url
  WHERE r.status = 200 AND r.body IS NOT NULL
    AND s.filename NOT IN ('', '.', '..') AND NOT contains(s.filename, '/'))
SELECT filename, pos, url, size_bytes FROM ok
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY pos DESC) = 1"""
