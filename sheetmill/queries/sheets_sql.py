"""DuckDB SQL reference implementations of the queries in :mod:`sheetmill.queries.sheets`.

Unlike the Spark jobs, these queries use cell-level joins, so the two implementations share no logic.
"""

from sheetmill.queries.values_sql import (
    MONTH_NAMES,
    WHITESPACE_PATTERN,
    cell_day,
    cell_number,
    nan_to_null,
    strip,
    table_name,
    dash_to_null,
)


def _strip_years(text: str) -> str:
    return strip(rf"regexp_replace({text}, '\d{{4}}', '', 'g')")


_CONTAINS_TITLE = f"contains({_strip_years('text')}, {_strip_years('title')})"

EXTRACTION_CTES = f"""
WITH filled AS (
    SELECT *, cell.text AS text, {strip("cell.text")} AS stripped
    FROM (SELECT file_id, sheet, row_idx, unnest(range(len(cells))) AS col, unnest(cells) AS cell FROM sheet_rows)
    WHERE cell.text IS NOT NULL
), wanted AS (
    SELECT * FROM grid_files JOIN table_specs USING (report)
), key_cells AS (
    SELECT g.file_id, k.*, f.cell, f.text
    FROM grid_files g JOIN key_specs k USING (report)
    LEFT JOIN filled f ON f.file_id = g.file_id AND f.sheet = k.sheet AND f.row_idx = k.row_idx AND f.col = k.col_idx
), titles AS (
    SELECT wanted.* REPLACE (row_idx + 1 AS header_row), row_idx AS title_row, col AS title_col
    FROM wanted JOIN filled USING (file_id, sheet)
    WHERE anchor = 'title' AND stripped = title
    QUALIFY row_number() OVER (PARTITION BY file_id, table_id ORDER BY row_idx, col) = 1
), searches AS (
    SELECT file_id, table_id, sheet, min(row_idx) FILTER ({_CONTAINS_TITLE}) AS found_row,
           min(row_idx) FILTER (row_idx >= 20 AND {_CONTAINS_TITLE}) AS found_from_20,
           min(row_idx) FILTER (contains(stripped, title)) AS exact_row
    FROM wanted LEFT JOIN filled USING (file_id, sheet) WHERE anchor = 'search' GROUP BY ALL
), untitled AS (
    SELECT file_id, table_id, sheet, header_row, min(col) AS first_col,
           list(col) FILTER (row_idx = header_row) AS headed
    FROM (SELECT file_id, table_id, sheet, header_row FROM wanted WHERE anchor = 'offset' AND header_row >= 0
          UNION ALL SELECT file_id, table_id, sheet, found_row + 1 FROM searches)
    JOIN filled USING (file_id, sheet)
    WHERE stripped <> '' AND row_idx - header_row IN (0, 1) GROUP BY ALL
), titled AS (
    SELECT file_id, table_id, sheet, header_row, title_col, col_count, from_end, max(col) + 1 AS sheet_width,
           min(title_col) + count(*) FILTER (row_idx = header_row AND stripped <> '') AS end_col,
           coalesce(list(col) FILTER (row_idx = header_row AND stripped = ''), []) AS spacers
    FROM titles JOIN filled USING (file_id, sheet) GROUP BY ALL
), spans AS (
    SELECT file_id, table_id, sheet, header_row, FALSE AS has_title,
           range(first_col, list_min([c + 1 FOR c IN list_append(headed, first_col)
                                      IF NOT coalesce(list_contains(headed, c + 1), FALSE)])) AS cols
    FROM untitled
    UNION ALL
    SELECT file_id, table_id, sheet, header_row, TRUE,
           CASE WHEN col_count IS NULL THEN [c FOR c IN range(sheet_width) IF NOT list_contains(spacers, c)]
                WHEN NOT from_end THEN range(title_col, title_col + col_count)
                WHEN end_col >= col_count THEN range(end_col - col_count, end_col) END
    FROM titled
), table_cols AS (
    SELECT * EXCLUDE (cols), unnest(cols) AS col FROM spans
), body AS (
    SELECT file_id, table_id, row_idx, row_idx - header_row - 1 AS pos
    FROM table_cols JOIN filled USING (file_id, sheet, col)
    WHERE row_idx > header_row GROUP BY file_id, table_id, row_idx, header_row HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY file_id, table_id ORDER BY row_idx) = row_idx - header_row
), region AS (
    SELECT t.file_id, t.table_id, t.sheet, t.has_title, t.col, body.row_idx, body.pos, v.cell, v.text AS value,
           CASE WHEN t.has_title THEN h.text ELSE nullif(h.stripped, '') END AS header,
           count(v.text) OVER (PARTITION BY t.file_id, t.table_id, t.col) = 0 AS is_blank_column
    FROM table_cols t JOIN body USING (file_id, table_id)
    LEFT JOIN filled v ON (v.file_id, v.sheet, v.row_idx, v.col) = (t.file_id, t.sheet, body.row_idx, t.col)
    LEFT JOIN filled h ON (h.file_id, h.sheet, h.row_idx, h.col) = (t.file_id, t.sheet, t.header_row, t.col)
), cut AS (
    SELECT *, (dense_rank() OVER (PARTITION BY file_id, table_id ORDER BY col) - 1)::INT AS col_pos
    FROM region JOIN wanted USING (file_id, table_id, sheet) WHERE NOT (has_title AND is_blank_column)
), offsets AS (
    SELECT * FROM cut WHERE anchor = 'offset'
)"""

_SELECT_CELLS = "SELECT file_id, table_id, pos, col_pos, header, value"

KEY_CELL_LOOKUP = f"""{EXTRACTION_CTES}
SELECT file_id, spec_id, sheet, key_name, cell.kind AS kind, text AS cell_text, {nan_to_null("cell.num")} AS num,
       cell.ts AS ts
FROM key_cells
"""

KEY_DATE_FORMAT = f"""{EXTRACTION_CTES}
SELECT file_id, spec_id, key_name,
       coalesce(CASE out_format WHEN 'day' THEN strftime(shifted, '%d/%m/%Y') ELSE strftime(shifted, '%Y') END,
                text) AS value,
       shifted IS NOT NULL AS parsed
FROM (SELECT *, {cell_day("cell", time=False)} + coalesce(add_days, 0) AS shifted FROM key_cells)
WHERE out_format IN ('day', 'year')
"""

KEY_MONTH_START = f"""{EXTRACTION_CTES}, labels AS (
    SELECT *, [{strip("piece")}
               FOR piece IN string_split({strip("text")}, if(contains(text, '-'), '-', ' '))] AS pieces,
           list_min(pieces) AS year_piece, list_max(pieces) AS name_piece,
           coalesce(list_position({MONTH_NAMES}, name_piece),
                    list_position({[name[:3] for name in MONTH_NAMES]}, name_piece)) AS month_number
    FROM key_cells WHERE out_format = 'month'
)
SELECT file_id, spec_id,
       coalesce(CASE WHEN len(pieces) = 2 AND regexp_full_match(year_piece, '[0-9]{{4}}') AND year_piece <> '0000'
                     THEN make_date(year_piece::INT, month_number, 1) END,
                date_trunc('month', {cell_day("cell", loose=False)})::DATE) AS month_start,
       coalesce(month_start::VARCHAR, text) AS value
FROM labels
"""

FILE_KEY_CONTEXT = f"""{EXTRACTION_CTES}, present AS (
    SELECT file_id, sheet, row_number() OVER (PARTITION BY file_id ORDER BY min(sheet_ord), sheet) AS turn
    FROM key_cells SEMI JOIN sheet_rows USING (file_id, sheet) GROUP BY file_id, sheet
)
SELECT reader.file_id, reader.sheet, key_name, giver.sheet AS source_sheet, text AS value
FROM key_cells JOIN present giver USING (file_id, sheet)
JOIN present reader ON reader.file_id = giver.file_id AND reader.turn >= giver.turn
QUALIFY row_number() OVER (PARTITION BY reader.file_id, reader.sheet, key_name
                           ORDER BY giver.turn DESC, spec_id DESC) = 1
"""

TITLE_ANCHOR = f"{EXTRACTION_CTES} SELECT file_id, table_id, title_row, title_col::INT AS title_col, header_row FROM titles"

TEXT_SEARCH_ANCHOR = f"{EXTRACTION_CTES} SELECT * EXCLUDE (sheet) FROM searches"

TITLED_TABLE_AUTO = (
    f"{EXTRACTION_CTES} {_SELECT_CELLS} FROM cut WHERE has_title AND col_count IS NULL"
)

TITLED_TABLE_FIXED = f"{EXTRACTION_CTES} {_SELECT_CELLS} FROM cut WHERE has_title AND col_count IS NOT NULL AND NOT from_end"

TITLED_TABLE_FROM_END = f"{EXTRACTION_CTES} {_SELECT_CELLS} FROM cut WHERE has_title AND col_count IS NOT NULL AND from_end"

OFFSET_TABLE = f"{EXTRACTION_CTES} {_SELECT_CELLS} FROM offsets"

TABLE_BODY_CUT = f"""{EXTRACTION_CTES}, extents AS (
    SELECT file_id, table_id, sheet, min(row_idx) AS first_row, max(row_idx) AS last_row, count(*)::INT AS row_count
    FROM body JOIN table_specs USING (table_id) GROUP BY ALL
), below AS (
    SELECT file_id, table_id, row_idx, count(*) AS filled_cells
    FROM extents JOIN table_cols USING (file_id, table_id, sheet) JOIN filled USING (file_id, sheet, col)
    WHERE row_idx > last_row GROUP BY ALL
)
SELECT extents.*,
       CASE WHEN min(row_idx - last_row) = 1 THEN 'sparse_row' WHEN count(row_idx) > 0 THEN 'blank_row'
            ELSE 'end_of_data' END AS ended_by,
       count(*) FILTER (filled_cells >= 2)::INT AS rows_left_out
FROM extents LEFT JOIN below USING (file_id, table_id) GROUP BY ALL
"""

DROP_EMPTY_COLUMNS = f"""{EXTRACTION_CTES}
SELECT file_id, table_id, count(*) FILTER (NOT is_blank_column)::INT AS kept_columns,
       coalesce(string_agg(header, '|' ORDER BY col) FILTER (is_blank_column AND {strip("header")} <> ''), '')
           AS dropped_headers
FROM region WHERE has_title AND pos = 0 GROUP BY file_id, table_id
"""

EXCLUDE_COLUMNS = f"""{EXTRACTION_CTES}, complete AS (
    SELECT file_id FROM offsets WHERE table_id = 'driver_absence' AND header IN ('Run time', 'Counter')
    GROUP BY file_id HAVING count(DISTINCT header) = 2
)
SELECT file_id, table_id, pos, (dense_rank() OVER (PARTITION BY file_id ORDER BY col) - 1)::INT AS col_pos,
       header, value
FROM offsets SEMI JOIN complete USING (file_id)
WHERE table_id = 'driver_absence' AND coalesce(header, '') NOT IN ('Run time', 'Counter')
"""

MISSING_PARTS = f"""{EXTRACTION_CTES}
SELECT DISTINCT file_id, 'error' AS level, sheet AS item, sheet FROM wanted ANTI JOIN sheet_rows USING (file_id, sheet)
UNION ALL
SELECT file_id, 'warning', table_id, sheet
FROM wanted SEMI JOIN sheet_rows USING (file_id, sheet) ANTI JOIN body USING (file_id, table_id)
"""

EXPORT_ROUTING = f"""{EXTRACTION_CTES}, checked AS (
    SELECT *, coalesce(found, 0) AS row_count,
           CASE WHEN row_count = 0 THEN 'empty'
                WHEN to_database AND coalesce(len(primary_keys), 0) = 0 THEN 'no_keys' END AS error
    FROM wanted LEFT JOIN (SELECT file_id, table_id, count(*) AS found FROM body GROUP BY ALL) USING (file_id, table_id)
)
SELECT file_id, table_id, row_count,
       CASE WHEN error IS NOT NULL THEN NULL WHEN to_database AND target_name <> '' THEN target_name
            ELSE {table_name("title")} END AS target,
       CASE WHEN error IS NOT NULL THEN NULL WHEN NOT to_database THEN 'csv'
            WHEN keep_existing THEN 'keep_existing' ELSE 'overwrite' END AS mode,
       error
FROM checked
"""

ATTACH_KEYS = f"""{EXTRACTION_CTES}, labelled AS (
    SELECT *, max(pos) OVER (PARTITION BY file_id, table_id) AS last_pos FROM cut WHERE col_pos = 0
), added AS (
    SELECT file_id, sheet, key_name, last(text ORDER BY spec_id) AS text, first(placement ORDER BY spec_id) AS placement
    FROM key_cells GROUP BY file_id, sheet, key_name HAVING first(add_to_table ORDER BY spec_id)
)
SELECT file_id, table_id, pos, key_name, added.text AS value, labelled.value AS row_label
FROM labelled JOIN added USING (file_id, sheet)
WHERE pos = CASE placement WHEN 'all_rows' THEN pos WHEN 'first_row' THEN 0 ELSE last_pos END
"""

KEY_REFERENCE = f"""{EXTRACTION_CTES}
SELECT file_id, table_id, pos, formula, source, value
FROM (SELECT file_id, table_id, pos, key_name AS formula, 'key' AS source, text AS value, -spec_id AS choice
      FROM offsets JOIN key_cells USING (file_id, sheet) WHERE col_pos = 0
      UNION ALL
      SELECT file_id, table_id, pos, header, 'column', value, col_pos FROM offsets)
WHERE formula IN ('Speed', 'work_month')
QUALIFY row_number() OVER (PARTITION BY file_id, table_id, pos, formula ORDER BY source DESC, choice) = 1
"""

FLATTEN_TABLE = f"""{EXTRACTION_CTES}, named AS (
    SELECT *, header || '_' || coalesce(first(value) OVER (PARTITION BY file_id, table_id, pos ORDER BY col_pos), 'nan')
           AS flat_name
    FROM offsets WHERE table_id IN ('fines_by_area', 'tasks_today', 'tasks_tomorrow')
), periods AS (
    SELECT file_id, strftime({cell_day("cell")}, '%Y-%m') AS month FROM filled
    WHERE sheet = 'Mileage' AND row_idx = 3 AND col = 2
)
SELECT file_id, table_id, flat_name,
       row_number() OVER (PARTITION BY file_id, table_id ORDER BY min([pos, col_pos]))::INT AS flat_pos,
       coalesce(min(month), '2024-06') AS period, last(value ORDER BY pos, col_pos) AS value
FROM named LEFT JOIN periods USING (file_id) WHERE col_pos > 0 GROUP BY file_id, table_id, flat_name
"""

SELECT_AND_RENAME_COLUMNS = f"""{EXTRACTION_CTES}, kept AS (
    SELECT *, list_position(['Speed', 'Zone', 'Date', 'Tasks'], header) AS listed FROM offsets
    QUALIFY listed IS NOT NULL OR count(listed) OVER (PARTITION BY file_id, table_id) = 0
)
SELECT file_id, table_id, pos,
       (dense_rank() OVER (PARTITION BY file_id, table_id ORDER BY listed, col) - 1)::INT AS col_pos,
       CASE header WHEN 'Date' THEN 'service_date' WHEN 'Zone' THEN 'zone_name' WHEN 'Depot' THEN 'depot_name'
                   WHEN 'חודש' THEN 'month_name' ELSE header END AS column_name,
       value
FROM kept
"""

RENAME_BY_POSITION = f"""{EXTRACTION_CTES}
SELECT file_id, table_id, pos, col_pos,
       CASE WHEN col_pos < len(column_names) THEN column_names[col_pos + 1] ELSE header END AS column_name, value
FROM cut
UNION ALL
SELECT file_id, table_id, pos, added::INT, column_names[added + 1], NULL
FROM (SELECT file_id, table_id, pos, column_names, unnest(range(count(*), len(column_names))) AS added
      FROM cut GROUP BY file_id, table_id, pos, column_names)
"""

APPLY_HEADERS = f"""
SELECT renamed.* FROM ({RENAME_BY_POSITION}) renamed JOIN table_specs USING (table_id) WHERE anchor = 'offset'
QUALIFY max(col_pos) OVER (PARTITION BY file_id, table_id) < len(column_names)
"""

FILL_MISSING = rf"""{EXTRACTION_CTES}
SELECT file_id, table_id, pos, col_pos,
       count(*) FILTER (regexp_full_match(value, '-?\d*\.?\d*')) OVER one_column > 0 OR is_blank_column AS is_numeric,
       CASE WHEN is_numeric THEN coalesce({cell_number("cell")}, 0) END AS num,
       CASE WHEN NOT is_numeric THEN coalesce(value, '') END AS filled_text
FROM offsets WINDOW one_column AS (PARTITION BY file_id, table_id, col_pos)
"""

AUTO_DATE_SORT = f"""{EXTRACTION_CTES}, voted AS (
    SELECT *, avg((found IS NOT NULL)::INT) OVER (PARTITION BY file_id, table_id) > 0.5 AS was_sorted,
           CASE WHEN was_sorted THEN found END AS first_date
    FROM (SELECT *, {cell_day("cell")} AS found FROM offsets WHERE col_pos = 0)
)
SELECT file_id, table_id, pos,
       (row_number() OVER (PARTITION BY file_id, table_id ORDER BY first_date NULLS LAST, pos) - 1)::INT AS new_pos,
       first_date, was_sorted
FROM voted
"""

NORMALIZE_NAMES = f"""{EXTRACTION_CTES}
SELECT 'table' AS kind, title AS original, {table_name("title")} AS normalized
FROM (SELECT title FROM table_specs UNION SELECT unnest(steps).title FROM run_results) WHERE title IS NOT NULL
UNION
SELECT 'column', header, replace(replace(lower(header), ' ', '_'), '-', '_') FROM offsets WHERE header IS NOT NULL
"""

PROFILE_SCHEMA = f"""{EXTRACTION_CTES}
SELECT file_id, table_id, col_pos, count(kept) AS value_count, count(*) - count(kept) AS null_count,
       max(length(kept))::INT AS max_length,
       CASE value_count
            WHEN 0 THEN 'VARCHAR(500)'
            WHEN count(kept) FILTER (cell.kind = 'number' AND isfinite(cell.num) AND cell.num = floor(cell.num))
                 THEN 'INTEGER'
            WHEN count(kept) FILTER (cell.kind = 'number') THEN 'DECIMAL(10,2)'
            WHEN count(kept) FILTER (cell.kind = 'bool') THEN 'BOOLEAN'
            WHEN count(kept) FILTER ({cell_day("cell")} IS NOT NULL) THEN 'DATE'
            ELSE 'VARCHAR(' || least(1000, greatest(200, max_length + 100)) || ')' END AS sql_type
FROM (SELECT *, {dash_to_null("value")} AS kept FROM offsets) GROUP BY file_id, table_id, col_pos
"""

DRAFT_CATALOG_COLUMNS = f"""{EXTRACTION_CTES}, usual AS (
    SELECT table_id, col_pos, nullif(trim(regexp_replace(lower(header), '{WHITESPACE_PATTERN}|-', '_', 'g'), '_'), '') AS name
    FROM cut WHERE pos = 0 AND header IS NOT NULL
    GROUP BY table_id, col_pos, header
    QUALIFY row_number() OVER (PARTITION BY table_id, col_pos ORDER BY count(*) DESC, header) = 1
), unique_names AS (
    SELECT own.table_id, own.col_pos,
           CASE WHEN own.name IN ('file_id', 'carrier_id', 'modified_at', 'pos')
                     OR bool_or(own.name = other.name AND own.col_pos > other.col_pos)
                     OR bool_or(own.name = other.name || '_' || other.col_pos)
                THEN own.name || '_' || own.col_pos ELSE own.name END AS column_name
    FROM usual own JOIN usual other USING (table_id) GROUP BY own.table_id, own.col_pos, own.name
), tallies AS (
    SELECT table_id, col_pos, count(DISTINCT file_id) AS file_count,
           count(*) FILTER ({strip("value")} NOT IN ('', '-')) AS filled_count, count({cell_day("cell")}) AS dates,
           count({cell_number("cell")}) AS numbers, bool_and({cell_number("cell")} % 1 = 0) AS all_whole
    FROM cut GROUP BY table_id, col_pos
)
SELECT table_id, col_pos, column_name,
       CASE WHEN filled_count = 0 THEN 'string' WHEN 10 * dates >= 9 * filled_count THEN 'date'
            WHEN 10 * numbers < 9 * filled_count THEN 'string' WHEN all_whole THEN 'bigint' ELSE 'double'
       END AS column_type,
       file_count
FROM tallies LEFT JOIN unique_names USING (table_id, col_pos)
"""

LAYOUT_DRIFT = f"""{EXTRACTION_CTES}
SELECT table_id, signature, count(*) AS file_count, count(DISTINCT carrier_id) AS carrier_count,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       row_number() OVER (PARTITION BY table_id ORDER BY count(*) DESC, signature) = 1 AS is_usual
FROM (SELECT file_id, table_id, carrier_id, modified_at, string_agg(coalesce(header, ''), '|' ORDER BY col) AS signature
      FROM offsets WHERE pos = 0 GROUP BY ALL)
GROUP BY table_id, signature
"""
