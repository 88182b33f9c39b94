"""DuckDB SQL equivalents of the queries in :mod:`sheetmill.queries.files`."""

from sheetmill.queries.values_sql import MONTH_NAMES, WHITESPACE_PATTERN, strip


def _clean_name(name_expr: str) -> str:
    suffix_patterns = [
        r"\.[xX][lL][sS][xX]?",
        r"_\d{8}_\d{6}",
        rf"{WHITESPACE_PATTERN}*\d\d?-\d\d?-\d{{4}}{WHITESPACE_PATTERN}+\d\d?-\d\d?-\d\d?",
        rf"{WHITESPACE_PATTERN}*\d\d?-\d\d?-\d{{4}}{WHITESPACE_PATTERN}+\d\d?:\d\d?:\d\d?",
        rf"{WHITESPACE_PATTERN}*\d\d?[./-]\d\d?[./-]\d\d+",
        rf"{WHITESPACE_PATTERN}*\d\d?[./-]\d\d?[./-]\d{{2,4}}-\d+",
        rf"{WHITESPACE_PATTERN}+\d{{1,4}}[./-]?\d{{0,2}}[./-]?\d{{0,4}}",
    ]
    for pattern in suffix_patterns:
        name_expr = f"regexp_replace({name_expr}, '{pattern}$', '')"
    for word in [*MONTH_NAMES, "חודש"]:
        name_expr = f"regexp_replace({name_expr}, '{WHITESPACE_PATTERN}*{word}{WHITESPACE_PATTERN}*', ' ', 'g')"
    for pattern in [r"-\d+", r"\d+", "[-_]+"]:
        name_expr = f"regexp_replace({name_expr}, '{pattern}$', '')"
    return strip(name_expr)


def _extract_json_key(json_expr: str) -> str:
    return f"""CASE WHEN json_valid({json_expr}) THEN
                    CASE WHEN json_type({json_expr}, '$.key') = 'VARCHAR' THEN nullif({json_expr} ->> '$.key', '') END END"""


FILE_DISCOVERY = """
SELECT file_id, carrier_id, object_key, string_split(object_key, '/')[-1] AS file_name,
       lower(string_split(object_key, '.')[-1]) AS extension, extension IN ('xlsx', 'xls') AS batch_eligible,
       size_bytes, modified_at
FROM workbooks
WHERE starts_with(object_key, 'input/') AND extension IN ('xlsx', 'xls', 'xlsm', 'xlsb')
"""

FILE_FETCH = """
SELECT file_id, size_bytes, modified_at, coalesce(content_type, 'unknown') AS content_type,
       octet_length(content) AS fetched_bytes, md5(content) AS fingerprint,
       CASE WHEN content IS NULL THEN 'failed' WHEN fetched_bytes = size_bytes THEN 'ok' ELSE 'incomplete' END AS status
FROM workbooks
"""

NORMALIZE_FILE_NAME = f"""
SELECT file_id, string_split(object_key, '/')[-1] AS file_name, {_clean_name("file_name")} AS clean_name FROM workbooks
"""

ROUTE_FILES = f"""
SELECT file_id, carrier_id, min(report) AS report, count(report) > 0 AS routed,
       count(DISTINCT sheet)::INT AS sheet_count, count(table_id)::INT AS spec_count
FROM workbooks JOIN ({NORMALIZE_FILE_NAME}) USING (file_id) LEFT JOIN table_specs ON report = clean_name
GROUP BY file_id, carrier_id
"""

ARRIVAL_EVENT_DECODE = f"""
WITH texts AS (
    SELECT DISTINCT *, try(decode(from_base64({strip("data_b64")}))) AS data_text, {strip("body")} AS body_text
    FROM arrival_events
), offers AS (
    SELECT *, nullif(subject, '') AS in_subject, {_extract_json_key("data_text")} AS in_data,
           {_extract_json_key("body_text")} AS in_json,
           CASE WHEN body_text <> '' AND NOT json_valid(body_text) AND body_text[1] <> '{{'
                THEN body_text END AS in_text
    FROM texts
)
SELECT event_id, carrier_id, coalesce(in_subject, in_data, in_json, in_text) AS object_key,
       CASE WHEN in_subject IS NOT NULL THEN 'subject' WHEN in_data IS NOT NULL THEN 'data'
            WHEN in_json IS NOT NULL THEN 'body_json' WHEN in_text IS NOT NULL THEN 'body_text' END AS key_source,
       string_split(object_key, '/')[-1] AS file_name,
       coalesce(job_run_id, 'unknown') AS job_run_id, coalesce(job_name, 'unknown') AS job_name
FROM offers
"""

REUPLOAD_FAMILIES = """
WITH RECURSIVE links AS (
    SELECT a.file_id AS here, b.file_id AS there FROM workbooks a JOIN workbooks b USING (carrier_id, object_key)
    UNION
    SELECT a.file_id, b.file_id FROM workbooks a JOIN workbooks b USING (carrier_id, content)
    WHERE octet_length(content) > 0
), reach AS (
    SELECT here, there FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT here AS file_id, carrier_id, min(there) AS family_id, count(*) AS family_size,
       last(there ORDER BY modified_at, there) AS current_file_id
FROM reach JOIN workbooks ON workbooks.file_id = there
GROUP BY here, carrier_id
"""
