"""DuckDB SQL equivalents of the final outputs of the streaming jobs in :mod:`sheetmill.queries.streams`."""

from sheetmill.queries.staging_sql import OVERWRITTEN_SPEEDS, UPSERT_KEEP_EXISTING
from sheetmill.queries.tracking_sql import TIMESTAMPED_EVENTS, RESULTS_WITH_STATUS

STREAM_LINE_SPEEDS = f"SELECT * EXCLUDE (action) FROM ({OVERWRITTEN_SPEEDS})"

STREAM_MILEAGE_HISTORY = UPSERT_KEEP_EXISTING

STREAM_ARRIVAL_COUNTS = f"""
SELECT carrier_id, event_time::DATE AS event_day, count(*) AS event_count,
       count(*) - count(object_key) AS keyless_count, min(event_time) AS first_event, max(event_time) AS last_event
FROM ({TIMESTAMPED_EVENTS}) GROUP BY ALL
"""

STREAM_FILE_STATUS = f"""
SELECT carrier_id, file_name, count(*) AS result_count, count(error_message) AS failure_count,
       last(result_id ORDER BY finished_at, result_id) AS last_result_id,
       last(status ORDER BY finished_at, result_id) AS last_status, max(finished_at) AS last_finished_at
FROM ({RESULTS_WITH_STATUS}) GROUP BY ALL
"""
