"""DuckDB SQL equivalents of the queries in :mod:`sheetmill.queries.tracking`."""

from sheetmill.queries.files_sql import ARRIVAL_EVENT_DECODE

RESULTS_WITH_STATUS = """
WITH results AS (
    SELECT DISTINCT * REPLACE (coalesce(steps, []) AS steps) FROM run_results
), listed AS (
    SELECT *, [s FOR s IN steps IF s.outcome IN ('loaded', 'export_failed')] AS extracted,
           [concat(s.title, ': ', coalesce(s.message, 'Unknown error'))
            FOR s IN steps IF s.outcome = 'export_failed'] AS export_errors,
           [concat('Sheet ''', s.sheet, ''': ', coalesce(s.message, 'Unknown error'))
            FOR s IN steps IF s.outcome = 'sheet_failed'] AS sheet_errors,
           if(contains(ltrim(file_name, '.'), '.'), '.' || string_split(file_name, '.')[-1], '') AS extension
    FROM results
)
SELECT *, len(extracted)::INT AS table_count,
       CASE WHEN exception_text IS NOT NULL THEN 'Excel processing failed: ' || exception_text
            WHEN len(export_errors) > 0 THEN 'Database errors: ' || array_to_string(export_errors, ', ')
            WHEN table_count = 0 THEN 'No tables processed from file ' || file_name
                 || if(len(sheet_errors) = 0, '', '. Failed sheets: ' || array_to_string(sheet_errors, '; '))
       END AS error_message,
       if(error_message IS NULL, 'success', 'failed') AS status,
       left(file_name, length(file_name) - length(extension)) AS stem,
       strftime(finished_at, 'archive/%Y%m%d/') || status || '/' || stem || strftime(finished_at, '_%Y%m%d_%H%M%S')
           || extension AS archive_path,
       CASE WHEN status = 'success'
            THEN strftime(finished_at, '%d%m%Y/') || stem || strftime(finished_at, '_%d%m%Y') || extension
       END AS batch_path
FROM listed
"""

TIMESTAMPED_EVENTS = f"""
SELECT * FROM ({ARRIVAL_EVENT_DECODE}) JOIN (SELECT DISTINCT event_id, event_time FROM arrival_events) USING (event_id)
"""

FILE_OUTCOME = f"SELECT result_id, carrier_id, file_name, status, table_count, error_message FROM ({RESULTS_WITH_STATUS})"

ARCHIVE_MANIFEST = f"SELECT result_id, carrier_id, file_name, status, archive_path, batch_path FROM ({RESULTS_WITH_STATUS})"

RUN_STATISTICS = f"""
SELECT run_id, count(*) AS files_scanned, count(*) FILTER (recognized) AS files_valid,
       files_scanned - files_valid AS files_invalid, count(*) FILTER (processed) AS files_processed,
       coalesce(sum(table_count) FILTER (processed), 0)::BIGINT AS tables_extracted,
       coalesce(sum(list_sum([s.row_count FOR s IN extracted])) FILTER (processed), 0)::BIGINT AS rows_processed,
       coalesce(sum(len(export_errors) + len(sheet_errors)) FILTER (processed), 0)::BIGINT
           + files_valid - files_processed AS errors,
       errors = 0 AS succeeded
FROM (SELECT *, recognized AND exception_text IS NULL AS processed FROM ({RESULTS_WITH_STATUS})) GROUP BY run_id
"""

LATEST_FILE_STATUS = """
SELECT carrier_id, file_name, attempt_id, object_key, status, error_message, job_run, archive_path, started_at,
       ended_at, created_at
FROM file_ledger
QUALIFY row_number() OVER (PARTITION BY carrier_id, file_name ORDER BY created_at DESC, attempt_id DESC) = 1
"""

LEDGER_CLOSE = f"""
WITH queue AS (
    SELECT *, row_number() OVER (PARTITION BY carrier_id, file_name ORDER BY finished_at, result_id) AS turn
    FROM ({RESULTS_WITH_STATUS})
), waiting AS (
    SELECT attempt_id, carrier_id, file_name,
           row_number() OVER (PARTITION BY carrier_id, file_name ORDER BY created_at DESC, attempt_id DESC) AS turn
    FROM file_ledger WHERE status = 'processing'
), closed AS (
    SELECT attempt_id, carrier_id, file_name, status, error_message, archive_path, finished_at AS ended_at,
           finished_at AS updated_at, result_id AS closed_by
    FROM waiting JOIN queue USING (carrier_id, file_name, turn)
)
SELECT * FROM closed
UNION ALL
SELECT attempt_id, carrier_id, file_name, status, error_message, archive_path, ended_at, updated_at, NULL
FROM file_ledger ANTI JOIN closed USING (attempt_id)
"""

ARRIVAL_RECONCILIATION = f"""
WITH notices AS ({TIMESTAMPED_EVENTS}), objects AS (
    SELECT carrier_id, object_key, count(file_id) AS version_count, max(modified_at) AS last_modified
    FROM workbooks FULL JOIN (SELECT DISTINCT carrier_id, object_key FROM notices) USING (carrier_id, object_key)
    WHERE object_key IS NOT NULL GROUP BY ALL
), announced AS (
    SELECT objects.*, count(event_id) AS event_count, bool_or(event_time >= last_modified) AS is_announced
    FROM objects LEFT JOIN notices USING (carrier_id, object_key) GROUP BY ALL
)
SELECT carrier_id, object_key, version_count, event_count, count(attempt_id) AS attempt_count, last_modified,
       CASE WHEN version_count = 0 THEN 'no_object'
            WHEN bool_or(status = 'success' AND started_at >= last_modified) THEN 'done'
            WHEN bool_or(started_at >= last_modified) THEN 'unfinished'
            WHEN is_announced THEN 'waiting' ELSE 'unannounced' END AS state
FROM announced LEFT JOIN file_ledger USING (carrier_id, object_key)
GROUP BY carrier_id, object_key, version_count, event_count, last_modified, is_announced
"""

LEDGER_HEALTH = """
WITH attempts AS (
    SELECT *, started_at::DATE AS start_day, lag(status) OVER same_name AS status_before,
           lead(attempt_id) OVER same_name AS next_attempt,
           CASE WHEN ended_at >= started_at THEN date_diff('microsecond', started_at, ended_at) / 1e6 END AS duration
    FROM file_ledger WINDOW same_name AS (PARTITION BY carrier_id, file_name ORDER BY created_at, attempt_id)
), errors AS (
    SELECT carrier_id, start_day, error_message AS top_error FROM attempts
    WHERE status = 'failed' AND error_message IS NOT NULL GROUP BY carrier_id, start_day, error_message
    QUALIFY row_number() OVER (PARTITION BY carrier_id, start_day ORDER BY count(*) DESC, error_message) = 1
)
SELECT carrier_id, start_day, count(*) AS attempt_count, count(*) FILTER (status = 'success') AS success_count,
       count(*) FILTER (status = 'failed') AS failed_count, count(*) FILTER (status = 'processing') AS open_count,
       count(*) FILTER (status_before <> 'success') AS retry_count,
       count(next_attempt) FILTER (status = 'processing') AS abandoned_count,
       avg(duration) AS mean_seconds, max(duration) AS max_seconds, top_error
FROM attempts LEFT JOIN errors USING (carrier_id, start_day) GROUP BY ALL
"""
