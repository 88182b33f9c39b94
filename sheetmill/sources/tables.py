"""Schemas and reader settings for the Parquet tables in a data folder."""

import re

CELL_TYPE = "struct<kind string, text string, num double, ts timestamp_ntz>"
STEP_TYPE = "struct<sheet string, title string, outcome string, row_count bigint, message string>"

# By default, a file stream ignores files over a week older than its latest one, which often skips copied or restored files.
STREAM_OPTIONS = {"maxFileAge": "36500d", "maxFilesPerTrigger": 1000}

SCHEMAS = {
    "workbooks": """file_id bigint, carrier_id bigint, object_key string, modified_at timestamp_ntz,
        size_bytes bigint, content_type string, content binary""",
    "grid_files": "file_id bigint, carrier_id bigint, report string, modified_at timestamp_ntz",
    "sheet_rows": f"file_id bigint, sheet string, row_idx int, cells array<{CELL_TYPE}>",
    "table_specs": """table_id string, report string, sheet string, anchor string, title string, header_row int,
        col_count int, from_end boolean, column_names array<string>, primary_keys array<string>,
        target_name string, to_database boolean, keep_existing boolean""",
    "key_specs": """spec_id bigint, report string, sheet string, sheet_ord int, key_name string, row_idx int,
        col_idx int, out_format string, add_days int, add_to_table boolean, placement string""",
    "speed_rows": """file_id bigint, pos int, carrier_id bigint, modified_at timestamp_ntz, date_text string,
        day_name string, line_no string, direction string, alternative string, slot string, speed string,
        remark string""",
    "speed_store": """carrier_id bigint, service_date date, line_no string, direction string, alternative string,
        slot string, day_name string, speed double, review_note string""",
    "mileage_rows": """file_id bigint, pos int, carrier_id bigint, modified_at timestamp_ntz, service_date date,
        day_name string, planned_rides bigint, made_rides bigint, missed_rides bigint, missed_rate double,
        total_km double, made_km_to_date double, extra_km_to_date double""",
    "mileage_store": """carrier_id bigint, service_date date, day_name string, planned_rides bigint,
        made_rides bigint, missed_rides bigint, missed_rate double, dispatch_missed bigint, dispatch_rate double,
        extra_rides bigint, total_km double, planned_rides_to_date double, planned_km_to_date double,
        made_rides_to_date double, made_km_to_date double, extra_km_to_date double, missed_rides_to_date double,
        missed_km_to_date double, missed_rate_to_date double, dispatch_rate_to_date double,
        missed_km_rate_to_date double, audit_rate_to_date double, service_rate_to_date double,
        extra_rides_to_date double, both_ends_to_date double, departure_only_to_date double,
        arrival_only_to_date double, total_km_to_date double""",
    "arrival_events": """event_id bigint, carrier_id bigint, event_time timestamp_ntz, subject string,
        data_b64 string, body string, job_run_id string, job_name string""",
    "file_ledger": """attempt_id bigint, carrier_id bigint, file_name string, object_key string, status string,
        error_message string, job_run string, job_name string, file_size_bytes bigint, started_at timestamp_ntz,
        ended_at timestamp_ntz, archive_path string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "run_results": f"""result_id bigint, run_id bigint, carrier_id bigint, file_name string,
        finished_at timestamp_ntz, recognized boolean, exception_text string, steps array<{STEP_TYPE}>""",
}

# Columns in which NaN represents a missing value. Jobs replace it with null, since NaN propagates through sum and max.
DOUBLE_COLUMNS = {
    name: re.findall(r"(\w+) double", SCHEMAS[name])
    for name in ("speed_store", "mileage_rows", "mileage_store")
}
