"""Upserts into a SQL database over JDBC.

Executors write the rows to a staging table in parallel, except on Derby, where a single task writes them all.
A single ``MERGE`` then applies them in one transaction, so each load is atomic. The statements are standard SQL,
tested on Apache Derby and designed to be compatible with PostgreSQL 15 and later.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import quoted
from sheetmill.operators.cleaning import (
    MIN_TEXT_WIDTH,
    TEXT_HEADROOM,
    clear_null_markers,
)
from sheetmill.operators.upsert import (
    UpsertMode,
    split_null_keys,
    merge_latest_values,
    with_versions,
    drop_version_columns,
)
from sheetmill.runtime import ScratchSpace, is_local

BATCH_SIZE = 1000

# Spark-to-SQL type mapping. Strings use VARCHAR up to the lowest length limit among the supported databases.
_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
}
_MAX_VARCHAR = 32_672

# Spark cannot write a null to a Derby VARCHAR. A dash is a safe sentinel, as lone dashes are nulled before staging.
_NULL_MARKER = "-"


class _DataProfile(NamedTuple):
    row_count: int
    text_widths: dict[str, int]


class Database:
    """Client for the database at a JDBC URL. ``properties`` are connection properties, such as user and password."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        is_derby = url.startswith("jdbc:derby:")
        self._long_text = "CLOB" if is_derby else "TEXT"
        # Derby can hit lock errors when concurrent connections generate values for the same identity column.
        self._writers = 1 if is_derby else connections

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        mode: UpsertMode = UpsertMode.OVERWRITE,
        replacing: str | None = None,
    ) -> None:
        """Upsert rows into a table, creating the table or widening its text columns as needed.

        Rows with the same key are applied in ``order``; without it, keys must be unique. Rows with a null key are
        dropped, as are columns missing from an existing table. A value that does not fit its column fails the load.
        If ``replacing`` is set, existing rows that match any incoming value of that column are deleted first.
        """
        with ScratchSpace(self._spark) as scratch, closing(
            self._connect()
        ) as connection:
            existing_widths = _get_column_widths(connection, table)
            extra_cols = [
                name
                for name in df.columns
                if existing_widths and name not in [*existing_widths, *order]
            ]
            df = split_null_keys(
                clear_null_markers(df.drop(*extra_cols)), keys
            ).accepted
            if order:
                df = drop_version_columns(
                    merge_latest_values([with_versions(df, keys, order, mode)], keys)
                )
            df = scratch.save(df)
            row_count, text_widths = _profile_data(df)
            types = {
                name: self._sql_type(dtype, text_widths.get(name))
                for name, dtype in df.dtypes
            }
            if existing_widths:
                cols_to_widen = [
                    name
                    for name, width in text_widths.items()
                    if existing_widths[name] and width > existing_widths[name]
                ]
                pre_merge_sql = [
                    sql
                    for name in cols_to_widen
                    for sql in _build_widen_column_sql(table, name, types[name])
                ]
            else:
                pre_merge_sql = [
                    _build_create_table_sql(
                        table, types, f"PRIMARY KEY ({_names(keys)})"
                    )
                ]
            with self._staged(connection, df, keys, types, row_count) as staging:
                if replacing:
                    delete_condition = f"{_quote_identifier(replacing)} IN (SELECT {_quote_identifier(replacing)} FROM {_quote_identifier(staging)})"
                    pre_merge_sql.append(
                        f"DELETE FROM {_quote_identifier(table)} WHERE {delete_condition}"
                    )
                _execute_in_transaction(
                    connection,
                    *pre_merge_sql,
                    _build_merge_sql(table, staging, types, keys, mode),
                )

    def types(self, table: str) -> dict[str, str]:
        """Return the Spark type of each column, or an empty dict if the table does not exist."""
        with closing(self._connect()) as connection:
            return (
                dict(self._reader(table).load().dtypes)
                if _get_column_widths(connection, table)
                else {}
            )

    def read(self, table: str, split_on: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the numeric or date column ``split_on``."""
        reader = self._reader(table)
        column = _quote_identifier(split_on)
        with closing(self._connect()) as connection:
            low, high = _fetch_one(
                connection,
                f"SELECT MIN({column}), MAX({column}) FROM {_quote_identifier(table)}",
            )
        if low is not None:
            reader.options(
                partitionColumn=split_on,
                lowerBound=low,
                upperBound=high,
                numPartitions=self._connections,
            )
        return reader.load()

    def _reader(self, table: str) -> DataFrameReader:
        reader = self._spark.read.format("jdbc").options(
            url=self._url, dbtable=_quote_identifier(table), **self._properties
        )
        return reader.options(fetchsize=BATCH_SIZE, preferTimestampNTZ=True)

    @contextmanager
    def _staged(
        self,
        connection: Any,
        df: DataFrame,
        keys: Sequence[str],
        types: dict[str, str],
        row_count: int,
    ) -> Iterator[str]:
        """Create a staging table that holds each row exactly once, yield its name and drop it on exit."""
        staging = f"staging_{uuid.uuid4().hex}"
        filled_df = df.fillna(
            _NULL_MARKER,
            [quoted(name) for name in types if types[name].startswith("VARCHAR")],
        )
        _execute_in_transaction(
            connection,
            _build_create_table_sql(
                staging, types, '"_arrival" BIGINT GENERATED ALWAYS AS IDENTITY'
            ),
        )
        try:
            writer = filled_df.write.options(
                batchsize=BATCH_SIZE, numPartitions=self._writers
            )
            writer.jdbc(
                self._url, _quote_identifier(staging), "append", self._properties
            )
            # Deduplicate: a task that commits just before its executor is lost is retried and writes its rows twice.
            if (
                int(
                    _fetch_one(
                        connection, f"SELECT COUNT(*) FROM {_quote_identifier(staging)}"
                    )[0]
                )
                != row_count
            ):
                first_ids_sql = f'SELECT MIN("_arrival") FROM {_quote_identifier(staging)} GROUP BY {_names(keys)}'
                duplicate_ids_sql = f'SELECT "_arrival" FROM {_quote_identifier(staging)} EXCEPT {first_ids_sql}'
                _execute_in_transaction(
                    connection,
                    f'DELETE FROM {_quote_identifier(staging)} WHERE "_arrival" IN ({duplicate_ids_sql})',
                )
            yield staging
        finally:
            _execute_in_transaction(
                connection, f"DROP TABLE {_quote_identifier(staging)}"
            )

    def _sql_type(self, data_type: str, text_width: int | None) -> str:
        if text_width is None:
            return _SQL_TYPES.get(data_type, data_type.upper())
        width = max(text_width + TEXT_HEADROOM, MIN_TEXT_WIDTH)
        return f"VARCHAR({width})" if width <= _MAX_VARCHAR else self._long_text

    def _connect(self) -> Any:
        jvm = self._spark._jvm
        if "driver" in self._properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self._properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self._properties)
        return jvm.java.sql.DriverManager.getConnection(self._url, properties)


@contextmanager
def in_memory_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary Derby database embedded in the local Spark JVM, for dry runs and tests. No port is opened."""
    if not is_local(spark):
        raise RuntimeError(
            "executors cannot see an in-memory database; give the address of a shared one"
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _profile_data(df: DataFrame) -> _DataProfile:
    """Compute the row count and the maximum width of each string column.

    Widths are measured in UTF-8 bytes, an upper bound on the string length in any database.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_count, *widths = df.agg(
        F.count("*"), *(F.max(F.octet_length(quoted(name))) for name in string_cols)
    ).first()
    return _DataProfile(
        row_count, {name: width or 0 for name, width in zip(string_cols, widths)}
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _names(names: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _build_create_table_sql(
    table: str, types: Mapping[str, str], extra_definition: str
) -> str:
    columns = ", ".join(
        f"{_quote_identifier(name)} {sql_type}" for name, sql_type in types.items()
    )
    return f"CREATE TABLE {_quote_identifier(table)} ({columns}, {extra_definition})"


def _build_widen_column_sql(table: str, column: str, sql_type: str) -> list[str]:
    table = _quote_identifier(table)
    column = _quote_identifier(column)
    if sql_type != "CLOB":
        return [f"ALTER TABLE {table} ALTER COLUMN {column} SET DATA TYPE {sql_type}"]
    return [
        f'ALTER TABLE {table} ADD COLUMN "_wider" CLOB',
        f'UPDATE {table} SET "_wider" = {column}',
        f"ALTER TABLE {table} DROP COLUMN {column} RESTRICT",
        f'RENAME COLUMN {table}."_wider" TO {column}',
    ]


def _build_merge_sql(
    table: str,
    staging: str,
    types: Mapping[str, str],
    keys: Sequence[str],
    mode: UpsertMode,
) -> str:
    values = {
        name: (
            f"NULLIF(s.{_quote_identifier(name)}, '{_NULL_MARKER}')"
            if sql_type.startswith("VARCHAR")
            else f"s.{_quote_identifier(name)}"
        )
        for name, sql_type in types.items()
    }
    assignment = (
        "{column} = {value}"
        if mode == UpsertMode.OVERWRITE
        else "{column} = COALESCE({value}, t.{column})"
    )
    updates = [
        assignment.format(column=_quote_identifier(name), value=value)
        for name, value in values.items()
        if name not in keys
    ]
    merge_condition = " AND ".join(
        f"t.{key} = s.{key}" for key in map(_quote_identifier, keys)
    )
    return (
        f"MERGE INTO {_quote_identifier(table)} t USING {_quote_identifier(staging)} s ON {merge_condition}"
        + (f" WHEN MATCHED THEN UPDATE SET {', '.join(updates)}" if updates else "")
        + f" WHEN NOT MATCHED THEN INSERT ({_names(list(values))}) VALUES ({', '.join(values.values())})"
    )


def _execute_in_transaction(connection: Any, *statements: str) -> None:
    connection.setAutoCommit(False)
    try:
        with closing(connection.createStatement()) as statement:
            for sql in statements:
                statement.executeUpdate(sql)
        connection.commit()
    finally:
        connection.rollback()
        connection.setAutoCommit(True)


def _fetch_one(connection: Any, sql: str) -> list[str | None]:
    with closing(connection.createStatement()) as statement:
        result = statement.executeQuery(sql)
        result.next()
        return [
            result.getString(i + 1)
            for i in range(result.getMetaData().getColumnCount())
        ]


def _get_column_widths(connection: Any, table: str) -> dict[str, int | None]:
    """Return each column's VARCHAR width (None for other types), or an empty dict if the table does not exist."""
    widths = {}
    with closing(
        connection.getMetaData().getColumns(None, connection.getSchema(), table, None)
    ) as columns:
        while columns.next():
            # JDBC treats the table name as a LIKE pattern, where an underscore matches any character.
            if columns.getString("TABLE_NAME") == table:
                is_varchar = columns.getString("TYPE_NAME").upper() == "VARCHAR"
                widths[columns.getString("COLUMN_NAME")] = (
                    columns.getInt("COLUMN_SIZE") if is_varchar else None
                )
    return widths
