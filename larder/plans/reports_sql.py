"""DuckDB statements stating what the report scan queries return."""

REPORT_BRONZE_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS filename, length, modificationTime AS modified_at, content
FROM report_files
WHERE ends_with(regexp_extract(path, '[^/]*$'), '.pdf') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_') AND length > 0"""

REPORT_FILE_INVENTORY_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS filename, length,
       ends_with(regexp_extract(path, '[^/]*$'), '.pdf') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_') AND length > 0 AS scanned,
       COALESCE(starts_with(hex(content), '255044462D'), false) AS pdf_header,
       COALESCE(contains(hex(CASE WHEN octet_length(content) > 1024 THEN content[octet_length(content) - 1023:] ELSE content END), '2525454F46'), false) AS pdf_trailer
FROM report_files"""
