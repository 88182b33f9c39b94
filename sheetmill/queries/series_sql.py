"""DuckDB SQL equivalents of the queries in :mod:`sheetmill.queries.series`."""

from sheetmill.queries.staging_sql import UPSERT_KEEP_EXISTING
from sheetmill.queries.values_sql import nan_to_null, number

_SPEEDS = f"(SELECT *, {number('speed')} AS x FROM speed_rows)"
_STORED_SPEEDS = (
    f"(SELECT * REPLACE ({nan_to_null('speed')} AS speed) FROM speed_store)"
)
_DOUBLE_COLUMNS = ["missed_rate", "total_km", "made_km_to_date", "extra_km_to_date"]
_MILEAGE = f"(SELECT * REPLACE ({', '.join(f'{nan_to_null(name)} AS {name}' for name in _DOUBLE_COLUMNS)}) FROM mileage_rows)"
_FILE_WINDOW = "WINDOW w AS (PARTITION BY file_id ORDER BY pos)"
_HISTORY_WINDOW = (
    "WINDOW w AS (PARTITION BY carrier_id ORDER BY modified_at, file_id, pos)"
)
_SPEED_KEY = "carrier_id, service_date, line_no, direction, alternative, slot"

CUMULATIVE_AVERAGE = f"""
SELECT file_id, pos, carrier_id, x AS speed_value, avg(x) OVER w AS running_average FROM {_SPEEDS} {_HISTORY_WINDOW}
"""

CUMULATIVE_COUNT_IF = f"""
SELECT file_id, pos, carrier_id, count(*) FILTER (x > 1) OVER w AS moving_count,
       count(*) FILTER (x <= 15) OVER w AS slow_count, count(*) FILTER (x = 0) OVER w AS zero_count,
       count(*) FILTER (x IS DISTINCT FROM 0) OVER w AS not_zero_count
FROM {_SPEEDS} {_HISTORY_WINDOW}
"""

CUMULATIVE_SUM = f"""
SELECT file_id, pos, coalesce(sum(total_km) OVER w, 0) AS running_km,
       coalesce(sum(made_rides) OVER w, 0)::BIGINT AS running_rides
FROM {_MILEAGE} {_FILE_WINDOW}
"""

CUMULATIVE_COUNT = f"""
SELECT file_id, pos, count(speed) OVER w AS speeds_so_far, count(remark) OVER w AS remarks_so_far
FROM speed_rows {_FILE_WINDOW}
"""

CUMULATIVE_MAX = f"""
SELECT file_id, pos, carrier_id, max(missed_rate) OVER w AS worst_rate FROM {_MILEAGE}
WINDOW w AS (PARTITION BY carrier_id ORDER BY service_date NULLS LAST, modified_at, file_id, pos)
"""

CUMULATIVE_MIN = f"""
SELECT {_SPEED_KEY}, min(speed) OVER w AS lowest_speed FROM {_STORED_SPEEDS}
WINDOW w AS (PARTITION BY carrier_id, line_no ORDER BY service_date, slot, direction, alternative)
"""

ROLLING_AVERAGE = f"""
SELECT {_SPEED_KEY}, CASE WHEN count(speed) OVER w = 7 THEN avg(speed) OVER w END AS rolling_speed FROM {_STORED_SPEEDS}
WINDOW w AS (PARTITION BY carrier_id, line_no, direction, alternative, slot ORDER BY service_date ROWS 6 PRECEDING)
"""

ROLLING_SUM = f"""
SELECT file_id, pos,
       CASE WHEN count(missed_rides) OVER w = 7 THEN sum(missed_rides) OVER w END::BIGINT AS rolling_missed,
       CASE WHEN count(total_km) OVER w = 7 THEN sum(total_km) OVER w END AS rolling_km
FROM {_MILEAGE} WINDOW w AS (PARTITION BY file_id ORDER BY pos ROWS 6 PRECEDING)
"""

PERCENT_OF_TOTAL = """
SELECT file_id, pos, coalesce(sum(missed_rides) OVER (PARTITION BY file_id), 0)::BIGINT AS file_total,
       100 * missed_rides::DOUBLE / nullif(file_total, 0) AS percent
FROM mileage_rows
"""

PERCENT_CHANGE = f"""
SELECT file_id, pos, filled_km, 100 * (filled_km / nullif(lag(filled_km) OVER w, 0) - 1) AS percent
FROM (SELECT *, last_value(total_km IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY pos) AS filled_km FROM {_MILEAGE})
{_FILE_WINDOW}
"""

ORDER_FOR_CALCULATION = f"""
SELECT file_id, pos, (row_number() OVER w - 1)::INT AS new_pos, max(x) OVER w AS running_max,
       count(x) OVER w AS running_count
FROM {_SPEEDS} WINDOW w AS (PARTITION BY file_id ORDER BY date_text NULLS LAST, pos)
"""

CUSTOM_FORMULA = f"""
SELECT file_id, pos, made_km_to_date + extra_km_to_date AS total_km_to_date, missed_rate * 1000 AS missed_rate,
       coalesce(made_rides / nullif(planned_rides, 0), 0) AS made_share,
       CASE day_name WHEN 'Fri' THEN 'eve' WHEN 'Sat' THEN 'rest' END AS day_kind, 'mileage' AS origin,
       day_name || ' ' || day_kind AS label
FROM {_MILEAGE}
"""

DERIVE_COLUMNS = """
SELECT file_id, pos, planned_rides - made_rides AS gap, coalesce(sum(gap) OVER w, 0)::BIGINT AS gap_sum,
       max(gap) OVER w AS gap_peak, '2024-06-15' AS run_day,
       CASE WHEN lag(pos) OVER w IS NULL THEN '15/06/2024' END AS opened,
       CASE WHEN lead(pos) OVER w IS NULL THEN '2024-06-15 06:00:00' END AS closed
FROM mileage_rows WINDOW w AS (PARTITION BY file_id ORDER BY service_date NULLS LAST, pos)
"""

TABLE_FORMULAS = f"""
WITH paced AS (
    SELECT *, CASE WHEN x > 0 THEN 60 / x END AS pace,
           coalesce(bool_and(regexp_full_match(line_no, '[0-9]{{1,9}}')) OVER (PARTITION BY file_id), TRUE) AS converts
    FROM {_SPEEDS}
)
SELECT file_id, pos, x AS kmh, CASE WHEN converts THEN line_no::BIGINT END AS line_number,
       CASE WHEN converts THEN coalesce(line_no::BIGINT, 0) END AS line_code, x / nullif(sum(x) OVER w, 0) AS share,
       pace, pace / avg(pace) OVER w AS pace_index, CASE WHEN converts THEN 0 ELSE 2 END AS skipped_count
FROM paced WINDOW w AS (PARTITION BY file_id)
"""

MILEAGE_TREND = f"""
WITH days AS (
    SELECT *, last_value(total_km IGNORE NULLS) OVER (PARTITION BY carrier_id ORDER BY service_date) AS filled_km
    FROM ({UPSERT_KEEP_EXISTING})
)
SELECT carrier_id, service_date, total_km,
       coalesce(sum(total_km) OVER (in_month ORDER BY service_date), 0) AS month_to_date_km,
       100 * total_km / nullif(sum(total_km) OVER in_month, 0) AS month_percent,
       CASE WHEN count(total_km) OVER last_seven = 7 THEN avg(total_km) OVER last_seven END AS rolling_km,
       100 * (filled_km / nullif(lag(filled_km) OVER (PARTITION BY carrier_id ORDER BY service_date), 0) - 1)
           AS change_percent
FROM days
WINDOW in_month AS (PARTITION BY carrier_id, date_trunc('month', service_date)),
       last_seven AS (PARTITION BY carrier_id ORDER BY service_date ROWS 6 PRECEDING)
"""

MERGE_OUTER = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY carrier_id ORDER BY modified_at, file_id) AS upload,
           coalesce(service_date::VARCHAR, 'none') AS day_key
    FROM {_MILEAGE}
), earlier AS (
    SELECT * REPLACE (upload + 1 AS upload) FROM numbered
), pairs AS (
    SELECT carrier_id, upload, o.file_id AS file_id_old, n.file_id AS file_id_new
    FROM (SELECT DISTINCT carrier_id, upload, file_id FROM earlier) o
    JOIN (SELECT DISTINCT carrier_id, upload, file_id FROM numbered) n USING (carrier_id, upload)
)
SELECT carrier_id, file_id_old, file_id_new, coalesce(o.service_date, n.service_date) AS service_date,
       o.pos AS pos_old, n.pos AS pos_new, o.made_rides AS made_rides_old, n.made_rides AS made_rides_new,
       o.total_km AS total_km_old, n.total_km AS total_km_new
FROM earlier o FULL JOIN numbered n USING (carrier_id, upload, day_key) JOIN pairs USING (carrier_id, upload)
"""

MISSING_REPORT_DAYS = """
SELECT carrier_id, service_date + 1 AS gap_start,
       lead(service_date) OVER (PARTITION BY carrier_id ORDER BY service_date) - 1 AS gap_end,
       (gap_end - service_date)::INT AS missing_days
FROM (SELECT carrier_id, service_date FROM mileage_store UNION SELECT carrier_id, service_date FROM mileage_rows)
QUALIFY missing_days > 0
"""

_METRIC_COLUMNS = "planned_rides made_rides missed_rides missed_rate total_km made_km_to_date extra_km_to_date".split()

VALUE_HISTORY = f"""
WITH offers AS (
    SELECT carrier_id, service_date, file_id, pos, modified_at, unnest({_METRIC_COLUMNS}) AS column_name,
           unnest([{", ".join(_METRIC_COLUMNS)}]::DOUBLE[]) AS value
    FROM (FROM mileage_store UNION ALL BY NAME FROM mileage_rows) WHERE service_date IS NOT NULL
), changes AS (
    SELECT * FROM offers WHERE NOT isnan(value)
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY carrier_id, service_date, column_name
                                                    ORDER BY modified_at NULLS FIRST, file_id, pos)
)
SELECT carrier_id, service_date, column_name, (row_number() OVER figure)::INT AS version, value,
       file_id AS source_file_id, pos AS source_pos, modified_at AS valid_from,
       lead(modified_at) OVER figure AS valid_to
FROM changes
WINDOW figure AS (PARTITION BY carrier_id, service_date, column_name ORDER BY modified_at NULLS FIRST, file_id, pos)
"""
