"""Build the final rows of a catalog table from its extracted parts, across all files at once."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import cast_cell, quoted
from sheetmill.operators import measures, reshaping
from sheetmill.operators.calculations import CalculationResult, apply_calculations
from sheetmill.operators.cleaning import sort_by_first_date
from sheetmill.operators.columns import build_typed_columns
from sheetmill.operators.cutting import row_stripe
from sheetmill.operators.hot_keys import salted_join
from sheetmill.operators.keys import matches_placement
from sheetmill.operators.ordering import RowOrder
from sheetmill.plans.catalog import Catalog, KeyCell, TableSpec
from sheetmill.plans.extraction import FILE_COLUMNS, Extraction, part_id
from sheetmill.runtime import checkpoint_df

_POSITION_COLUMNS = ["pos", "_place", "_row_count", "_row_idx"]


def build_table(
    extraction: Extraction, catalog: Catalog, name: str, run_time: datetime
) -> CalculationResult:
    """Build a table with its declared columns, the file columns, ``pos`` in sheet order and the sheet ``_row_idx``."""
    result = _derive_rows(extraction, catalog, name, run_time)
    return result._replace(
        rows=result.rows.drop(*(set(_get_helper_columns(result.rows)) - {"_row_idx"}))
    )


def get_row_order(extraction: Extraction) -> RowOrder:
    """Return a table's row ordering: partitioned by file and ordered by ``_place``."""
    return RowOrder(["file_id"], ["_place"], fitted=extraction.all_short)


def extract_rows_with_headers(
    extraction: Extraction, name: str, table: TableSpec
) -> DataFrame:
    """Return the extracted rows and keys of a table that declares no ``columns``."""
    return _with_keys(_extract_single_part(extraction, name, table), extraction, table)


def build_text_table(
    extraction: Extraction, catalog: Catalog, name: str, run_time: datetime
) -> CalculationResult:
    """Build any table as text rows with the file columns, ``pos`` in processing order, ``header`` and ``texts``."""
    table = catalog.tables[name]

    def get_cell_text(heading: Column, col_idx: Column) -> Column:
        text = F.get("cells", col_idx)["text"]
        if table.sort_by_date:
            return F.when(
                F.col("was_sorted") & (col_idx == 0), F.col("first_date").cast("string")
            ).otherwise(text)
        return text

    if table.is_named:
        result = _derive_rows(extraction, catalog, name, run_time)
        header = texts = F.array()
        added_columns = [
            column
            for column in result.rows.columns
            if column not in [*FILE_COLUMNS, "pos", *_get_helper_columns(result.rows)]
        ]
    else:
        result = CalculationResult(extract_rows_with_headers(extraction, name, table))
        header, texts, added_columns = (
            F.col("header"),
            F.transform("header", get_cell_text),
            [key.name for key in table.keys],
        )
    text_df = result.rows.select(
        *FILE_COLUMNS,
        F.col("_place").cast("int").alias("pos"),
        F.concat(header, F.lit(added_columns)).alias("header"),
        F.concat(
            texts,
            F.array(
                *(F.col(quoted(column)).cast("string") for column in added_columns)
            ),
        ).alias("texts"),
    )
    return result._replace(rows=text_df)


def extract_table_rows(
    extraction: Extraction, name: str, table: TableSpec
) -> DataFrame:
    """Extract, cast, combine and flatten a table with declared columns, without adding derived columns.

    In addition to ``pos``, each row has its position in processing order (``_place``), the table's ``_row_count``
    and its sheet row index (``_row_idx``), which is null for joined or flattened rows.
    """
    part_columns = [
        build_typed_columns(part.columns, part.fill, part.scale) for part in table.parts
    ]
    if len(table.parts) == 1 and not table.join_on:
        df = _extract_single_part(extraction, name, table).select(
            *FILE_COLUMNS, *_POSITION_COLUMNS, *part_columns[0]
        )
    else:
        part_dfs = [
            _get_part_rows(extraction, name, part_idx).select(
                *FILE_COLUMNS,
                "pos",
                F.col("row_idx").alias(f"_row{part_idx}"),
                *columns,
            )
            for part_idx, columns in enumerate(part_columns)
        ]
        combined_df = _combine_parts(part_dfs, table, extraction.all_short)
        df = get_row_order(extraction).measure(
            combined_df, {"_row_count": measures.group_total(F.lit(1))}
        )
    if table.flatten:
        label, *metrics = (
            column
            for column in df.columns
            if column not in [*FILE_COLUMNS, *_POSITION_COLUMNS]
        )
        wide_df = reshaping.flatten_to_wide(
            df, FILE_COLUMNS, label, metrics, table.flatten
        )
        df = wide_df.withColumns(
            {
                "pos": F.lit(0),
                "_place": F.lit(0),
                "_row_count": F.lit(1),
                "_row_idx": F.lit(None).cast("int"),
            }
        )
    return df


def key_cell(key: KeyCell) -> Column:
    """Look up a key's cell. The row must include its file's ``_keys`` map."""
    return F.col("_keys")[key.address]


def key_value(key: KeyCell) -> Column:
    """Return a key's value. The row must include its file's ``_keys`` map."""
    value = cast_cell(key_cell(key), key.type)
    shifted = F.date_add(value, key.add_days) if key.add_days else value
    return (
        F.coalesce(F.date_format(shifted, key.format), key_cell(key)["text"])
        if key.format
        else shifted
    )


def _derive_rows(
    extraction: Extraction, catalog: Catalog, name: str, run_time: datetime
) -> CalculationResult:
    table = catalog.tables[name]
    df = _with_keys(extract_table_rows(extraction, name, table), extraction, table)
    for lookup in table.borrowed:
        source_df = build_table(extraction, catalog, lookup.table, run_time).rows
        first_values_df = source_df.groupBy("file_id").agg(
            F.min_by(quoted(lookup.column), "pos").alias(lookup.name)
        )
        df = _join_file_values(df, first_values_df, extraction)
    # A formula consisting only of a key name returns that key on every row, regardless of the key's placement.
    keys = {key.name: key for key in table.keys}
    calculations = list(table.calculations)
    for idx, calculation in enumerate(calculations):
        if isinstance(calculation.formula, str) and calculation.formula in keys:
            df = df.withColumn(f"_key{idx}", key_value(keys[calculation.formula]))
            calculations[idx] = replace(calculation, formula=f"_key{idx}")
    return apply_calculations(df, calculations, get_row_order(extraction), run_time)


def _get_part_rows(extraction: Extraction, name: str, part_idx: int) -> DataFrame:
    return extraction.parts.filter(F.col("table_id") == part_id(name, part_idx))


def _extract_single_part(
    extraction: Extraction, name: str, table: TableSpec
) -> DataFrame:
    df = _get_part_rows(extraction, name, 0)
    pos = F.col("pos")
    row_count = F.col("row_count")
    if skip_rows := table.parts[0].skip_rows:
        df = df.filter(pos >= skip_rows).withColumns(
            {"pos": pos - skip_rows, "row_count": row_count - skip_rows}
        )
    df, order_column = (
        (sort_by_first_date(df, extraction.all_short), "new_pos")
        if table.sort_by_date
        else (df, "pos")
    )
    return df.withColumns(
        {
            "_place": F.col(order_column),
            "_row_count": row_count,
            "_row_idx": F.col("row_idx"),
        }
    )


def _combine_parts(
    part_dfs: list[DataFrame], table: TableSpec, all_short: bool
) -> DataFrame:
    offsets = [part.skip_rows for part in table.parts]
    if table.join_on:
        trimmed_dfs = [
            part_df.filter(F.col("pos") >= offset) if offset else part_df
            for part_df, offset in zip(part_dfs, offsets)
        ]
        df = reshaping.join_tables(trimmed_dfs, FILE_COLUMNS, table.join_on, all_short)
    else:
        df = reshaping.zip_tables(
            [reshaping.JoinSide(*pair) for pair in zip(part_dfs, offsets)],
            FILE_COLUMNS,
            all_short,
        )
    row_idx_columns = [f"_row{part_idx}" for part_idx in range(len(part_dfs))]
    row_idx = F.lit(None).cast("int") if table.join_on else F.coalesce(*row_idx_columns)
    df = df.withColumns({"_place": F.col("pos"), "_row_idx": row_idx}).drop(
        *row_idx_columns
    )
    # Each split window scans its input several times, so checkpoint to truncate the lineage between chained windows.
    return df if all_short else checkpoint_df(df)


def _with_keys(df: DataFrame, extraction: Extraction, table: TableSpec) -> DataFrame:
    if not table.keys:
        return df
    df = _join_file_values(df, extraction.keys, extraction)
    key_columns = {}
    for key in table.keys:
        value = key_value(key)
        key_columns[key.name] = F.when(
            matches_placement(
                F.lit(key.placement), F.col("_place"), F.col("_row_count")
            ),
            value,
        )
        if key.required:
            df = df.filter(value.isNotNull())
    return df.withColumns(key_columns)


def _join_file_values(
    df: DataFrame, file_values_df: DataFrame, extraction: Extraction
) -> DataFrame:
    """Left join per-file values onto each row."""
    if extraction.all_short:
        return df.join(file_values_df, "file_id", "left")
    return salted_join(df, file_values_df, ["file_id"], row_stripe(F.col("pos")))


def _get_helper_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column.startswith("_")]
