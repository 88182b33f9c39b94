"""DuckDB SQL equivalents of the queries in :mod:`sheetmill.queries.staging`."""

from sheetmill.queries.values_sql import day, nan_to_null, number, strip, dash_to_null

_TEXT_COLUMNS = [
    "date_text",
    "day_name",
    "line_no",
    "direction",
    "alternative",
    "slot",
    "speed",
    "remark",
]
_SPEED_KEY = "carrier_id, service_date, line_no, direction, alternative, slot"
_NEWEST_FIRST = "modified_at DESC, file_id DESC, pos DESC"


def _is_date_column(name: str) -> str:
    is_date = rf"(regexp_full_match({strip(name)}, '\d\d/\d\d/\d{{4}}') AND {day(name)} IS NOT NULL)::INT"
    return f"coalesce(list_avg((list({is_date} ORDER BY pos) FILTER ({name} IS NOT NULL))[:10]) > 0.5, FALSE)"


def _latest_value(name: str, predicate: str, fallback_expr: str) -> str:
    return f"coalesce(first(r.{name} ORDER BY {_NEWEST_FIRST}) FILTER ({predicate}), any_value({fallback_expr})) AS {name}"


TYPED_SPEEDS = f"""
SELECT file_id, pos, modified_at, carrier_id, {day("date_text")} AS service_date, {dash_to_null("line_no")} AS line_no,
       CASE direction WHEN '1' THEN 'הלוך' WHEN '2' THEN 'חזור' END AS direction,
       {dash_to_null("alternative")} AS alternative, {dash_to_null("slot")} AS slot, {dash_to_null("day_name")} AS day_name,
       {number("speed")} AS speed
FROM speed_rows
"""

_HAS_SPEED_KEY = (
    "(service_date::VARCHAR || line_no || direction || alternative || slot) IS NOT NULL"
)

OVERWRITTEN_SPEEDS = f"""
WITH newest AS (
    SELECT * FROM ({TYPED_SPEEDS}) WHERE {_HAS_SPEED_KEY}
    QUALIFY row_number() OVER (PARTITION BY {_SPEED_KEY} ORDER BY {_NEWEST_FIRST}) = 1
)
SELECT {_SPEED_KEY}, if(file_id IS NULL, s.day_name, newest.day_name) AS day_name,
       if(file_id IS NULL, {nan_to_null("s.speed")}, newest.speed) AS speed, review_note,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN s.slot IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       file_id AS source_file_id
FROM speed_store s FULL JOIN newest USING ({_SPEED_KEY})
"""

NULL_MARKERS = f"""
SELECT file_id, pos, modified_at::DATE AS modified_on, {", ".join(f"{dash_to_null(name)} AS {name}" for name in _TEXT_COLUMNS)}
FROM speed_rows
"""

DATE_COLUMN_DETECT = f"""
WITH votes AS (
    SELECT file_id, {", ".join(f"{_is_date_column(name)} AS {name}_is_date" for name in _TEXT_COLUMNS)}
    FROM speed_rows GROUP BY file_id
)
SELECT file_id, pos, {", ".join(f"if({name}_is_date, {day(name)}::VARCHAR, {name}) AS {name}" for name in _TEXT_COLUMNS)},
       {" + ".join(f"{name}_is_date::INT" for name in _TEXT_COLUMNS)} AS converted_columns
FROM speed_rows JOIN votes USING (file_id)
"""

CONFORM_TO_TARGET = (
    f"SELECT {_SPEED_KEY}, day_name, speed, file_id, pos FROM ({TYPED_SPEEDS})"
)

UPSERT_OVERWRITE = f"SELECT * EXCLUDE (source_file_id) FROM ({OVERWRITTEN_SPEEDS})"


def _select_cast_failures(name: str, cast_expr: str, column_order: int) -> str:
    return f"""SELECT file_id, pos, {column_order} AS turn, '{name}' AS name, {name} AS text FROM speed_rows
               WHERE {strip(name)} NOT IN ('', '-') AND ({cast_expr}) IS NULL"""


UPSERT_ALL_OR_NOTHING = f"""
WITH refused AS (
    SELECT file_id, count(*) AS misfit_count, first({{'pos': pos, 'name': name, 'text': text}} ORDER BY pos, turn) AS e
    FROM ({_select_cast_failures("date_text", day("date_text"), 1)} UNION ALL {_select_cast_failures("speed", number("speed"), 2)})
    GROUP BY file_id
), committed AS (
    SELECT *, {_HAS_SPEED_KEY} AS has_key,
           row_number() OVER (PARTITION BY {_SPEED_KEY} ORDER BY {_NEWEST_FIRST}) = 1 AS wins
    FROM ({TYPED_SPEEDS}) ANTI JOIN refused USING (file_id)
)
SELECT file_id, 'failed' AS status, misfit_count, e.pos AS error_pos, e.name AS error_column, e.text AS error_value,
       0::BIGINT AS quarantined_rows, 0::BIGINT AS loaded_rows, 0::BIGINT AS final_rows
FROM refused
UNION ALL
SELECT file_id, 'success', 0, NULL, NULL, NULL, count(*) FILTER (NOT has_key), count(*) FILTER (has_key),
       count(*) FILTER (has_key AND wins)
FROM committed GROUP BY file_id
"""

_COALESCED_COUNTS = [
    _latest_value(name, f"r.{name} IS NOT NULL", f"s.{name}")
    for name in ("planned_rides", "made_rides", "missed_rides")
]
_COALESCED_MEASURES = [
    _latest_value(name, f"NOT isnan(r.{name})", nan_to_null(f"s.{name}"))
    for name in ("missed_rate", "total_km", "made_km_to_date", "extra_km_to_date")
]

UPSERT_KEEP_EXISTING = f"""
SELECT carrier_id, service_date, {_latest_value("day_name", strip("r.day_name") + " NOT IN ('', '-')", "s.day_name")},
       {", ".join(_COALESCED_COUNTS + _COALESCED_MEASURES)}, any_value(extra_rides) AS extra_rides
FROM mileage_store s FULL JOIN mileage_rows r USING (carrier_id, service_date)
WHERE service_date IS NOT NULL GROUP BY carrier_id, service_date
"""

INSERT_IF_ABSENT = f"""
WITH register AS (SELECT DISTINCT carrier_id, service_date, line_no FROM speed_store)
SELECT *, FALSE AS is_new FROM register
UNION ALL
SELECT *, TRUE FROM (SELECT carrier_id, service_date, line_no FROM ({TYPED_SPEEDS}) EXCEPT SELECT * FROM register)
WHERE service_date IS NOT NULL AND line_no IS NOT NULL
"""

UPSERT_CHANGE_AUDIT = f"""
WITH steps AS (
    SELECT t.*, row_number() OVER applied = 1 AS is_first, s.slot IS NOT NULL AS is_stored,
           if(is_first, s.day_name, lag(t.day_name) OVER applied) AS old_day_name,
           if(is_first, {nan_to_null("s.speed")}, lag(t.speed) OVER applied) AS old_speed
    FROM ({TYPED_SPEEDS}) t LEFT JOIN speed_store s USING ({_SPEED_KEY})
    WINDOW applied AS (PARTITION BY {_SPEED_KEY} ORDER BY modified_at, file_id, pos)
), effects AS (
    SELECT *, CASE WHEN NOT {_HAS_SPEED_KEY} THEN 'rejected' WHEN is_first AND NOT is_stored THEN 'inserted'
                   WHEN day_name IS DISTINCT FROM old_day_name OR speed IS DISTINCT FROM old_speed THEN 'changed'
                   ELSE 'unchanged' END AS effect
    FROM steps
)
SELECT file_id, count(*) FILTER (effect = 'rejected') AS rejected_rows,
       count(*) FILTER (effect = 'inserted') AS inserted_rows, count(*) FILTER (effect = 'changed') AS changed_rows,
       count(*) FILTER (effect = 'unchanged') AS unchanged_rows,
       count(old_speed) FILTER (effect = 'changed' AND speed IS NULL) AS erased_speeds
FROM effects GROUP BY file_id
"""

DATABASE_LOAD = f"""
SELECT carrier_id, service_date, {dash_to_null("day_name")} AS day_name, made_rides, {nan_to_null("total_km")} AS total_km
FROM (SELECT * FROM mileage_store UNION ALL BY NAME SELECT * FROM mileage_rows)
WHERE service_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY carrier_id, service_date ORDER BY file_id IS NULL, {_NEWEST_FIRST}) = 1
"""

CSV_EXPORT = f"""
SELECT file_id, pos, carrier_id, {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)} FROM speed_rows
"""
