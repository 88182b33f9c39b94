"""Spreadsheet-compatible CSV exports: UTF-8 with a byte-order mark, RFC 4180 quoting and unmodified values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.functions import quoted, table_name
from sheetmill.runtime import (
    escape_glob,
    resolve_hadoop_path,
    create_local_df,
    task_count,
)

BYTE_ORDER_MARK = "\ufeff"
LOAD_NUMBER_COL = "load_no"

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_PRESERVE_TEXT_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sanitize_name(spark: SparkSession, title: str) -> str:
    """Convert a title to a valid table or directory name."""
    return (
        create_local_df(spark, [{"title": title}], "title string")
        .select(table_name(F.col("title")))
        .first()[0]
    )


def export_csv(
    df: DataFrame,
    folder: str,
    title: str,
    per: str | None = None,
    order: Sequence[str] = (),
) -> str:
    """Write a CSV export named after ``title``, overwriting any previous export of that name, and return its path.

    If ``per`` is set, partition by that column (e.g. the source file), with one file per value, sorted by ``order``.
    """
    path = f"{folder}/{sanitize_name(df.sparkSession, title)}"
    _claim_export_path(df.sparkSession, path)
    if per:
        df = _repartition_by_value(df, per, order)
    _create_writer(df, per).option("partitionOverwriteMode", "static").csv(
        path, mode="overwrite"
    )
    return path


def export_changes(df: DataFrame, folder: str, load_number: int) -> None:
    """Write the rows affected by a load to ``<folder>/load_no=<load_number>``. Fails if the path already exists."""
    _create_writer(df).csv(f"{folder}/{LOAD_NUMBER_COL}={load_number}")


def read_changes(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all change exports in ``folder``, with their ``load_no``. The exported columns must match ``schema``."""
    return read_csv(
        spark, folder, StructType([*schema.fields]).add(LOAD_NUMBER_COL, "integer")
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, treating empty fields as null."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, **_CSV_OPTIONS)
        .csv(escape_glob(path))
    )


def export_with_per_file_headers(df: DataFrame, path: str, per: str) -> None:
    """Write one CSV file per value of ``per``, from rows with ``pos`` and the string arrays ``header`` and ``texts``.

    Each file has its own header line. Only the partitions present in ``df`` are overwritten.
    """
    _claim_export_path(df.sparkSession, path)
    header_line, data_line = (
        F.array_join(F.transform(name, _quote_field), ",", "")
        for name in ("header", "texts")
    )
    header = F.struct(
        F.lit(-1).alias("pos"),
        F.concat(F.lit(BYTE_ORDER_MARK), header_line).alias("line"),
    )
    body = F.struct("pos", data_line.alias("line"))
    lines_df = df.select(
        quoted(per),
        F.inline(
            F.when(F.col("pos") == 0, F.array(header, body)).otherwise(F.array(body))
        ),
    )
    sorted_df = _repartition_by_value(lines_df, per, ["pos"]).drop("pos")
    sorted_df.write.partitionBy(per).option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).text(path)


def _create_writer(df: DataFrame, per: str | None = None) -> DataFrameWriter:
    """Create a CSV writer that starts each file with a byte-order mark by prefixing the first data column's name."""
    first_col = next(name for name in df.columns if name != per)
    bom_df = df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
    return bom_df.write.partitionBy([per] if per else []).options(
        **_CSV_OPTIONS, **_PRESERVE_TEXT_OPTIONS
    )


def _claim_export_path(spark: SparkSession, path: str) -> None:
    """Mark the path as an export with a hidden sibling file. Raise if it exists unmarked, to protect unrelated data."""
    folder, _, name = path.rpartition("/")
    file_system, export_path = resolve_hadoop_path(spark, path)
    _, marker_path = resolve_hadoop_path(spark, f"{folder or '.'}/.{name}.export")
    if not file_system.exists(marker_path):
        if file_system.exists(export_path):
            raise FileExistsError(f"{path} exists and is not an earlier export")
        file_system.createNewFile(marker_path)


def _repartition_by_value(df: DataFrame, per: str, order: Sequence[str]) -> DataFrame:
    """Repartition by ``per`` and sort within partitions.

    The partition count is fixed because data size does not reflect the overhead of creating many small files.
    """
    return df.repartition(task_count(df.sparkSession), per).sortWithinPartitions(
        per, *order
    )


def _quote_field(text: Column) -> Column:
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(text.rlike(r'[",\r\n]'), quoted_text).otherwise(text)
