"""Build the per-file results and issues of a load.

A single shuffle aggregates each file's metadata into one row, which is then validated against the tables
expected for the file's report.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import strip
from sheetmill.operators.attempts import with_file_status
from sheetmill.operators.calculations import SkippedCalculation
from sheetmill.operators.column_types import find_schema_mismatches
from sheetmill.operators.cutting import TABLE_KEYS
from sheetmill.plans.catalog import Catalog
from sheetmill.plans.extraction import Extraction, part_id
from sheetmill.plans.tables import key_value

ISSUE_COLUMNS = [
    "file_id",
    "carrier_id",
    "kind",
    "sheet",
    "table_name",
    "item",
    "message",
]

TextLike = Column | str | None

_EXAMPLE_LENGTH = 100
_EXPECTED_PARTS = "array<struct<id string, table_name string, sheet string, place string, label string>>"


def build_issue(
    kind: TextLike,
    message: TextLike,
    sheet: TextLike = None,
    table: TextLike = None,
    item: TextLike = None,
) -> Column:
    """Build an issue struct from Columns or string literals. ``item`` is the affected part or column."""
    fields = F.struct(*map(F.lit, [kind, sheet, table, item, message]))
    return fields.cast(
        "struct<kind string, sheet string, table_name string, item string, message string>"
    )


def build_file_results(
    extraction: Extraction, catalog: Catalog, run_time: datetime
) -> DataFrame:
    """Return one result row per file, as described in :mod:`sheetmill.operators.attempts`, plus its ``issues``.

    A step's ``row_count`` is the number of sheet rows extracted for the table.
    """

    def validate_parts(expected: Column) -> Column:
        return F.struct(
            expected.alias("expected"),
            F.transform(expected["parts"], _validate_part).alias("parts"),
        )

    tables = F.col("_tables")
    exception_text = F.col("exception_text")
    table_results = F.transform(
        F.transform(_build_expected_tables(catalog), validate_parts), _validate_table
    )
    table_issues = F.array_distinct(F.flatten(F.transform(tables, _build_table_issues)))
    workbook_issues = F.array(build_issue("unreadable", exception_text))
    return (
        _aggregate_file_metadata(extraction)
        .select("_file.*", exception_text, table_results.alias("_tables"))
        .withColumns(
            {
                "recognized": tables.isNotNull(),
                "finished_at": F.lit(run_time.isoformat()).cast("timestamp_ntz"),
                "steps": F.transform(tables, _build_table_step),
                "issues": F.when(exception_text.isNull(), table_issues).otherwise(
                    workbook_issues
                ),
            }
        )
        .drop("_tables")
    )


def file_outcomes(results_df: DataFrame) -> DataFrame:
    """Return each file's result and status, with a ``reason`` code for files that did not succeed."""
    reason = (
        F.when(~F.col("recognized"), "unrouted")
        .when(F.col("exception_text").isNotNull(), "unreadable")
        .when(F.col("table_count") == 0, "no_tables")
        .when(F.col("status") == "failed", "export_error")
    )
    return with_file_status(results_df).drop("issues").withColumn("reason", reason)


def explode_issues(
    results_df: DataFrame, skipped_by_table: Mapping[str, Sequence[SkippedCalculation]]
) -> DataFrame:
    """Return one row per issue. A table's skipped calculations are reported for every file that loaded it."""
    issue_arrays = [F.col("issues")]
    for table, calculations in skipped_by_table.items():
        if issues := [
            build_issue("skipped_calculation", str(calc), table=table)
            for calc in dict.fromkeys(calculations)
        ]:
            loaded_tables = F.filter("steps", lambda step: step["outcome"] == "loaded")[
                "title"
            ]
            issue_arrays.append(
                F.when(
                    F.array_contains(loaded_tables, table), F.array(*issues)
                ).otherwise(F.array())
            )
    return results_df.select("file_id", "carrier_id", F.inline(F.concat(*issue_arrays)))


def build_calculation_issues(
    failure_dfs: Sequence[DataFrame],
    files_df: DataFrame,
    table: str,
    on: str = "file_id",
) -> list[DataFrame]:
    """Build an issue for each calculation that could not be applied to a file's table."""
    if not failure_dfs:
        return []
    issue = build_issue(
        "skipped_calculation",
        F.concat_ws(": ", "name", "reason"),
        table=table,
        item=F.col("name"),
    )
    failed_df = (
        reduce(DataFrame.union, failure_dfs)
        .distinct()
        .join(files_df.select("file_id", "carrier_id"), on)
    )
    return [failed_df.select("file_id", "carrier_id", F.inline(F.array(issue)))]


def build_data_loss_issues(
    df: DataFrame,
    source_types: Mapping[str, str],
    target_types: Mapping[str, str],
    table: str,
    sink_name: str,
) -> DataFrame:
    """Build an issue per file and source column with values lost to a missing or incompatible target column."""
    column = F.col("column")
    count = F.col("count")
    example = F.left("example", F.lit(_EXAMPLE_LENGTH))
    message = F.format_string(
        "%s cannot hold %d value(s) of %s, such as '%s'",
        F.lit(sink_name),
        count,
        column,
        example,
    )
    kind = F.when(column.isin(list(target_types)), "lost_value").otherwise(
        "lost_column"
    )
    return (
        df.select(
            "file_id",
            "carrier_id",
            "pos",
            F.inline(find_schema_mismatches(source_types, target_types)),
        )
        .groupBy("file_id", "carrier_id", column)
        .agg(F.count("*").alias("count"), F.min_by("value", "pos").alias("example"))
        .select(
            "file_id",
            "carrier_id",
            F.inline(F.array(build_issue(kind, message, table=table, item=column))),
        )
    )


def _aggregate_file_metadata(extraction: Extraction) -> DataFrame:
    """Aggregate file columns, sheet errors, part metadata and keys per file. The catalog bounds the map sizes."""
    sheet_entry = F.when(F.col("sheet").isNotNull(), F.struct("sheet", "error"))
    part_entry = F.when(F.col("table_id").isNotNull(), F.struct("table_id", "head"))
    agg_exprs = [
        F.first("file", ignorenulls=True).alias("_file"),
        F.max(F.when(F.col("sheet").isNull(), F.col("error"))).alias("exception_text"),
        F.map_from_entries(F.collect_list(sheet_entry)).alias("_sheets"),
        F.map_from_entries(F.collect_list(part_entry)).alias("_heads"),
    ]
    part_metadata_df = extraction.heads.select(
        *TABLE_KEYS, F.struct("row_count", "rejection", "dropped_headers").alias("head")
    )
    metadata_df = (
        extraction.files.select("file_id", F.struct("*").alias("file"))
        .unionByName(extraction.sheets, allowMissingColumns=True)
        .unionByName(part_metadata_df, allowMissingColumns=True)
    )
    if extraction.keys is not None:
        metadata_df = metadata_df.unionByName(extraction.keys, allowMissingColumns=True)
        agg_exprs.append(F.first("_keys", ignorenulls=True).alias("_keys"))
    return metadata_df.groupBy("file_id").agg(*agg_exprs)


def _build_expected_tables(catalog: Catalog) -> Column:
    """Return the tables expected for a file's report, or null if the file has no report.

    Each entry holds the table's parts, the number of parts allowed to be missing (``may_lack``), and an error
    message if the file is missing a required key (``lacking_key``).
    """
    tables_by_report = defaultdict(list)
    for name, table in catalog.tables.items():
        labels = (
            [
                part.label or str(position)
                for position, part in enumerate(table.parts, 1)
            ]
            if table.parts[1:]
            else [None]
        )
        parts = [
            {
                "id": part_id(name, part_idx),
                "table_name": name,
                "sheet": part.sheet,
                "place": part.place,
                "label": label,
            }
            for part_idx, (part, label) in enumerate(zip(table.parts, labels))
        ]
        missing_key_errors = [
            F.when(key_value(key).isNull(), f"no {key.name}")
            for key in table.keys
            if key.required
        ]
        tables_by_report[table.report].append(
            F.struct(
                F.lit(name).alias("name"),
                F.from_json(F.lit(json.dumps(parts)), _EXPECTED_PARTS).alias("parts"),
                F.lit(len(parts) - 1 if table.join_on else 0).alias("may_lack"),
                F.coalesce(*missing_key_errors, F.lit(None).cast("string")).alias(
                    "lacking_key"
                ),
            )
        )
    report = F.col("_file.report")
    return F.coalesce(
        *(
            F.when(report == name, F.array(*tables))
            for name, tables in tables_by_report.items()
        )
    )


def _validate_part(part: Column) -> Column:
    """Validate an expected part and return its blocking ``problem`` (if any), ``row_count`` and ``warnings``."""
    sheet = part["sheet"]
    metadata = F.col("_heads")[part["id"]]
    sheet_error = F.col("_sheets")[sheet]
    rejection = metadata["rejection"]
    dropped_headers = metadata["dropped_headers"]
    location = sheet, part["table_name"]
    problem = (
        F.when(
            ~F.map_contains_key("_sheets", sheet),
            build_issue("missing_sheet", "the sheet is missing", sheet),
        )
        .when(
            sheet_error.isNotNull(), build_issue("malformed_sheet", sheet_error, sheet)
        )
        .when(
            metadata.isNull(),
            build_issue(
                "missing_table",
                F.concat(F.lit("no table "), part["place"]),
                *location,
                part["label"],
            ),
        )
        .when(
            rejection.isNotNull(),
            build_issue("rejected_table", rejection, *location, part["label"]),
        )
    )

    def build_warning(header: Column, idx: Column) -> Column:
        suffix = F.when(F.array_position(dropped_headers, header) > idx, "").otherwise(
            F.format_string(" (%d)", idx + 1)
        )
        return build_issue(
            "dropped_column",
            F.concat(F.lit("blank column dropped: "), header, suffix),
            *location,
            strip(header),
        )

    return F.struct(
        problem.alias("problem"),
        F.coalesce(F.when(rejection.isNull(), metadata["row_count"]), F.lit(0)).alias(
            "row_count"
        ),
        F.transform(F.coalesce(dropped_headers, F.array()), build_warning).alias(
            "warnings"
        ),
    )


def _validate_table(table: Column) -> Column:
    expected = table["expected"]
    parts = table["parts"]
    problems = F.array_compact(parts["problem"])
    is_found = F.size(problems) <= expected["may_lack"]
    return F.struct(
        expected["name"].alias("name"),
        expected["parts"][0]["sheet"].alias("sheet"),
        is_found.alias("found"),
        F.when(is_found, expected["lacking_key"]).alias("export_error"),
        F.aggregate(
            parts["row_count"], F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("row_count"),
        problems.alias("problems"),
        F.flatten(parts["warnings"]).alias("warnings"),
    )


def _build_table_step(table: Column) -> Column:
    is_found = table["found"]
    problem = table["problems"][0]
    outcome = (
        F.when(table["export_error"].isNotNull(), "export_failed")
        .when(is_found, "loaded")
        .when(problem["kind"].isin("missing_sheet", "malformed_sheet"), "sheet_failed")
        .otherwise("not_found")
    )
    return F.struct(
        F.when(is_found, table["sheet"]).otherwise(problem["sheet"]).alias("sheet"),
        table["name"].alias("title"),
        outcome.alias("outcome"),
        F.when(is_found, table["row_count"]).alias("row_count"),
        F.when(is_found, table["export_error"])
        .otherwise(problem["message"])
        .alias("message"),
    )


def _build_table_issues(table: Column) -> Column:
    error = table["export_error"]
    export_issues = F.when(
        error.isNotNull(),
        F.array(build_issue("export_error", error, table["sheet"], table["name"])),
    )
    return F.concat(
        table["problems"], table["warnings"], export_issues.otherwise(F.array())
    )
