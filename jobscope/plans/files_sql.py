"""Reference SQL (DuckDB dialect) for the posting-file jobs, over a view ``posting_lines``."""

# Commas outside quotes: the pieces between quotes at odd (1-based) positions are outside.
_CLASSIFIED = """
WITH c AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN line = '' THEN 'empty'
         WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1 THEN 'bad'
         WHEN length(o) - length(replace(o, ',', '')) + 1 <> 8 THEN 'bad'
         ELSE 'good' END AS kind,
    CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1 THEN 'unbalanced_quote'
         WHEN length(o) - length(replace(o, ',', '')) + 1 <> 8 THEN 'field_count' END AS reason
  FROM (SELECT *, array_to_string(list_filter(string_split(line, '"'), lambda s, i: i % 2 = 1), '') AS o
        FROM posting_lines))
"""

FILE_VALIDATION_REPORT_SQL = (
    _CLASSIFIED
    + """
SELECT file_name,
       coalesce(bool_or(line_no = 1 AND line = 'Title,Company,Location,Type,Level,YearsExp,Country,Skills'), false) AS header_ok,
       count(*) AS total_lines,
       count(*) FILTER (WHERE kind = 'empty') AS empty_lines,
       count(*) FILTER (WHERE kind = 'good') AS good_lines,
       count(*) FILTER (WHERE kind = 'bad') AS bad_lines
FROM c GROUP BY file_name
"""
)

QUARANTINE_BAD_LINES_SQL = _CLASSIFIED + "SELECT file_name, line_no, line, reason FROM c WHERE kind = 'bad'"

FILE_DROP_SUMMARY_SQL = (
    _CLASSIFIED
    + """
SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS "drop", count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE kind = 'good') AS good_lines,
       count(*) FILTER (WHERE reason = 'unbalanced_quote' AND kind = 'bad') AS unbalanced_quote_lines,
       count(*) FILTER (WHERE reason = 'field_count' AND kind = 'bad') AS field_count_lines,
       count(*) FILTER (WHERE kind = 'empty') AS empty_lines
FROM c GROUP BY 1
"""
)
