"""Evaluate user-defined formulas, with aggregates scoped to each table and failures isolated per table.

A formula is one of the following:

- A Spark SQL expression or ``Column`` over the table's columns. Aggregates are computed over the row's table, so
  ``km / sum(km)`` is each row's share. The aggregate can also be written ``sum(km) OVER own_table``. The ``in_order``
  window follows the table's row order, as in ``lag(km) OVER in_order``. Other windows are rejected because they could
  include rows from other files.
- A Python function that builds such a Column from the columns matching its parameter names.
- A scalar ``pandas_udf``, ``arrow_udf`` or ``udf`` over the columns matching its parameter names.

Totals and failures are aggregated and joined back, so even a large table is processed in parallel. Only the
``in_order`` window sorts a table in a single task, which is acceptable within a sheet's million-row limit. For larger
inputs, use the running calculations.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import NumericType, StructType
from pyspark.util import PythonEvalType

from sheetmill.functions import quoted
from sheetmill.operators.hot_keys import lookup_join
from sheetmill.operators.ordering import RowOrder
from sheetmill.runtime import checkpoint_df

Formula = str | Column | Callable[..., Any]

OWN_TABLE, IN_ORDER = "own_table", "in_order"

# Spark's names for arithmetic operations, and for operations that return null instead of raising on invalid input.
_ARITHMETIC_OPS = {
    "add",
    "subtract",
    "multiply",
    "divide",
    "+",
    "-",
    "*",
    "/",
    "try_divide",
}
_SAFE_OPS = {
    *("literal", "add", "subtract", "+", "-", "try_divide", "concat"),
    *("coalesce", "casewhen", "if", "and", "or", "not", "isnull", "isnotnull"),
    *(
        "equalto",
        "lessthan",
        "lessthanorequal",
        "greaterthan",
        "greaterthanorequal",
        "between",
    ),
}
_COLUMN_NODES = {"unresolvedattribute", "unresolvednamedlambdavariable"}
_AGGREGATES_PACKAGE = "org.apache.spark.sql.catalyst.expressions.aggregate."
_MAX_REASON_LENGTH = 300


class EvaluationResult(NamedTuple):
    """Prepared rows, the formula's ``value`` expression, and the group keys and ``reason`` of each failed row."""

    rows: DataFrame
    value: Column
    failures: DataFrame | None = None


class Operands(NamedTuple):
    """Lowercase column names referenced by a formula, and the subset used in arithmetic."""

    names: set[str]
    numbers: set[str]


class TotalsFormula(NamedTuple):
    """A ``value`` expression and the aliased per-table aggregates (``totals``) that it requires on each row."""

    value: Column
    totals: list[Column]


def extract_operands(spark: SparkSession, formula: Formula) -> Operands:
    """Return the columns referenced by a formula. Malformed SQL raises a ``ParseException``."""
    if is_udf(formula):
        return Operands({name.lower() for name in _parameter_names(formula)}, set())
    nodes = _parse_expression_tree(spark, formula).nodes()
    numeric_columns = {
        child.column
        for node in nodes
        if node.operation in _ARITHMETIC_OPS
        for child in node.children
    }
    return Operands({node.column for node in nodes} - {None}, numeric_columns - {None})


def evaluate_formula(
    rows: DataFrame, formula: Formula, order: RowOrder
) -> EvaluationResult:
    """Prepare a formula for evaluation, treating each group of ``order`` as a table. May add helper columns."""
    if is_udf(formula):
        return _evaluate_udf(rows, formula, order)
    tree = _parse_expression_tree(rows.sparkSession, formula)
    operations = {node.operation for node in tree.nodes()} - _COLUMN_NODES
    if operations <= _SAFE_OPS:
        return EvaluationResult(rows, formula_to_column(formula))

    extractor = _AggregateExtractor(rows.sparkSession, order.window())
    value = extractor.column(extractor.rewrite(tree))
    flagged_rows = rows.withColumn(
        "_usable", _evaluates_without_error(*extractor.arguments)
    )
    if extractor.totals:
        totals = (
            flagged_rows.where(F.col("_usable"))
            .groupBy(*order.group)
            .agg(*extractor.totals)
        )
        flagged_rows = lookup_join(
            flagged_rows,
            checkpoint_df(totals),
            order.group,
            F.struct(*map(quoted, order.by)),
        )
    flagged_rows = flagged_rows.select("*", *extractor.running)
    if "pythonudf" in operations:
        return _evaluate_all_or_nothing(flagged_rows, value)
    evaluated_rows = flagged_rows.withColumn(
        "_usable", F.col("_usable") & _evaluates_without_error(value)
    )
    referenced_columns = {node.column for node in tree.nodes()}
    operands_json = F.to_json(
        F.struct(
            *(
                quoted(name)
                for name in rows.columns
                if name.lower() in referenced_columns
            )
        )
    )
    failures = _select_failures(
        evaluated_rows.where(~F.col("_usable")),
        order,
        F.concat(F.lit("it fails on "), operands_json),
    )
    return EvaluationResult(evaluated_rows, F.when(F.col("_usable"), value), failures)


def parse_totals_formula(
    rows: DataFrame, formula: Formula, order: RowOrder, prefix: str
) -> TotalsFormula | None:
    """Parse arithmetic on numbers and column aggregates, such as ``km / sum(km)``. Return None for other formulas.

    Such a formula never raises in a non-ANSI session, so it needs no per-row error check. Aggregate aliases start
    with ``prefix``.
    """
    if is_udf(formula):
        return None
    tree = _parse_expression_tree(rows.sparkSession, formula)
    extractor = _AggregateExtractor(rows.sparkSession, order.window(), prefix)
    if not extractor.is_arithmetic(tree):
        return None
    value = extractor.column(extractor.rewrite(tree))
    if not extractor.totals:
        return None
    try:
        (result_field,) = (
            rows.crossJoin(rows.agg(*extractor.totals)).select(value).schema
        )
    except AnalysisException:
        return None
    # Interval arithmetic can raise regardless of ANSI mode.
    return (
        TotalsFormula(value, extractor.totals)
        if isinstance(result_field.dataType, NumericType)
        else None
    )


def formula_to_column(formula: Formula) -> Column:
    """Convert a formula to a Column without scoping it to a table."""
    if isinstance(formula, Column):
        return formula
    if isinstance(formula, str):
        return F.expr(f"({formula})")
    return F.lit(formula(*(F.col(quoted(name)) for name in _parameter_names(formula))))


def summarize_failures_by_table(
    failures: Sequence[DataFrame], order: RowOrder
) -> DataFrame | None:
    """Return a checkpointed DataFrame with one ``reason`` per failed table, or None if no table failed."""
    if not failures:
        return None
    failed_tables = checkpoint_df(
        reduce(DataFrame.union, failures)
        .groupBy(*order.group)
        .agg(F.min("reason").alias("reason"))
    )
    return (
        None
        if failed_tables.where(F.col("reason").isNotNull()).isEmpty()
        else failed_tables
    )


def _evaluates_without_error(*expressions: Column) -> Column:
    """Return a per-row flag for whether all expressions evaluate without raising.

    ``try_to_binary`` returns null on an error anywhere in its argument. The always-true condition prevents Spark from
    evaluating a subexpression of that argument ahead of time.
    """
    try_result = F.try_to_binary(F.struct(*expressions).cast("string"), F.lit("utf-8"))
    return (
        F.when(F.spark_partition_id() >= 0, try_result).isNotNull()
        if expressions
        else F.lit(True)
    )


def _select_failures(
    failed_rows: DataFrame, order: RowOrder, reason: Column
) -> DataFrame:
    return failed_rows.select(
        *order.group, F.left(reason, F.lit(_MAX_REASON_LENGTH)).alias("reason")
    )


def _evaluate_all_or_nothing(rows: DataFrame, value: Column) -> EvaluationResult:
    """Evaluate a Column containing a UDF. Errors cannot be caught per row, so any error fails the whole formula."""
    try:
        return EvaluationResult(
            checkpoint_df(rows.withColumn("_result", value)), F.col("_result")
        )
    except PythonException as error:
        raise ValueError(str(error).strip().splitlines()[-1]) from error


def _evaluate_udf(rows: DataFrame, udf: Any, order: RowOrder) -> EvaluationResult:
    operands = map(quoted, _parameter_names(udf))
    evaluated_rows = checkpoint_df(
        rows.withColumn(
            "_result",
            _wrap_udf_with_error_capture(udf)(
                F.xxhash64(F.lit(0), *order.group), *operands
            ),
        )
    )
    error = F.col("_result.error")
    return EvaluationResult(
        evaluated_rows,
        F.col("_result.value"),
        _select_failures(evaluated_rows.where(error.isNotNull()), order, error),
    )


def _wrap_udf_with_error_capture(udf: Any) -> Callable[..., Column]:
    """Wrap a UDF to return a ``value, error`` struct. A failed batch is retried separately for each table."""
    func = udf.func
    value_type = to_arrow_type(udf.returnType)
    adapters = {
        PythonEvalType.SQL_SCALAR_ARROW_UDF: lambda columns: func(*columns),
        PythonEvalType.SQL_SCALAR_PANDAS_UDF: lambda columns: func(
            *(column.to_pandas() for column in columns)
        ),
        PythonEvalType.SQL_BATCHED_UDF: lambda columns: list(
            map(func, *map(pa.Array.to_pylist, columns))
        ),
    }
    adapters[PythonEvalType.SQL_ARROW_BATCHED_UDF] = adapters[
        PythonEvalType.SQL_BATCHED_UDF
    ]
    if udf.evalType not in adapters:
        raise ValueError("a function must give one value for each row")
    call_udf = adapters[udf.evalType]

    def evaluate_batch(columns: Sequence[pa.Array], num_rows: int) -> pa.StructArray:
        try:
            values, error = (
                pa.array(call_udf(columns), from_pandas=True).cast(value_type),
                None,
            )
            if len(values) != num_rows:
                raise ValueError(f"{len(values)} values for {num_rows} rows")
        except Exception as exc:
            values, error = (
                pa.nulls(num_rows, value_type),
                f"{type(exc).__name__}: {exc}",
            )
        return pa.StructArray.from_arrays(
            [values, pa.repeat(pa.scalar(error, pa.string()), num_rows)],
            ["value", "error"],
        )

    @F.arrow_udf(StructType().add("value", udf.returnType).add("error", "string"))
    def safe_udf(table_hashes: pa.Array, *columns: pa.Array) -> pa.Array:
        batch_result = evaluate_batch(columns, len(table_hashes))
        if batch_result.field("error").null_count:
            return batch_result
        indexed_rows = pa.table(
            {"table": table_hashes, "row": range(len(table_hashes))}
        )
        indices_by_table = (
            indexed_rows.group_by("table", use_threads=False)
            .aggregate([("row", "list")])["row_list"]
            .combine_chunks()
        )
        table_results = [
            evaluate_batch(
                [column.take(indices.values) for column in columns], len(indices)
            )
            for indices in indices_by_table
        ]
        return pa.concat_arrays(table_results).take(
            pc.sort_indices(indices_by_table.flatten())
        )

    return safe_udf


def is_udf(formula: Formula) -> bool:
    """Return whether a formula is a UDF, which reads only the columns matching its parameter names."""
    return not isinstance(formula, Column) and hasattr(formula, "evalType")


def _parameter_names(func: Callable[..., Any]) -> list[str]:
    return list(inspect.signature(func.func if is_udf(func) else func).parameters)


class _ExpressionNode(NamedTuple):
    """A Catalyst expression tree node, with its ``operation`` and, for a column reference, the ``column`` name."""

    expression: Any
    operation: str
    column: str | None
    children: list[_ExpressionNode]

    def nodes(self) -> list[_ExpressionNode]:
        return [self, *(node for child in self.children for node in child.nodes())]


def _parse_expression_tree(spark: SparkSession, formula: Formula) -> _ExpressionNode:
    def build_node(expression: Any) -> _ExpressionNode:
        node_type = expression.nodeName().lower()
        children = expression.children()
        operation = (
            expression.nameParts().last().lower()
            if node_type == "unresolvedfunction"
            else node_type
        )
        column = (
            expression.nameParts().head().lower()
            if node_type in _COLUMN_NODES
            else None
        )
        return _ExpressionNode(
            expression,
            operation,
            column,
            [build_node(children.apply(i)) for i in range(children.size())],
        )

    # An operator takes its ANSI error behavior from the session that is active at parse time.
    session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        return build_node(
            spark._jsparkSession.expression(formula_to_column(formula)._jc)
        )
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


class _AggregateExtractor:
    """Extract aggregates (``totals``) and window expressions (``running``) from a formula as aliased Columns.

    Their input expressions are recorded in ``arguments``.
    """

    def __init__(
        self, spark: SparkSession, ordered_window: WindowSpec, prefix: str = "_across"
    ):
        self.totals: list[Column] = []
        self.running: list[Column] = []
        self.arguments: list[Column] = []
        self._spark = spark
        self._in_order = ordered_window
        self._prefix = prefix

    def column(self, expression: Any) -> Column:
        return Column(
            getattr(
                self._spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
            ).column(expression)
        )

    def rewrite(self, node: _ExpressionNode) -> Any:
        """Return the node's expression with each aggregate and window expression replaced by a column reference."""
        window = self._window_of(node)
        call = node.children[0] if window else node
        name = f"{self._prefix}{len(self.totals) + len(self.running)}"
        if window == IN_ORDER:
            # Constants, such as a lag offset, must remain foldable.
            guarded_args = (
                self._where_usable(child) if self._note(child) else child.expression
                for child in call.children
            )
            self.running.append(
                self.column(self._with_children(call, list(guarded_args)))
                .over(self._in_order)
                .alias(name)
            )
        elif window or self._is_aggregate(node):
            for child in call.children:
                self._note(
                    child.children[0] if child.operation == "sortorder" else child
                )
            self.totals.append(self.column(call.expression).alias(name))
        else:
            return self._with_children(
                node, [self.rewrite(child) for child in node.children]
            )
        return self._expression(F.col(name))

    def is_arithmetic(self, node: _ExpressionNode) -> bool:
        """Return whether a node only adds, subtracts, multiplies or divides columns, literals and their aggregates."""
        if node.column or node.operation in {"literal", *_ARITHMETIC_OPS}:
            return all(map(self.is_arithmetic, node.children))
        call = node.children[0] if self._window_of(node) == OWN_TABLE else node
        return self._is_aggregate(call) and all(
            child.column or child.operation == "literal" for child in call.children
        )

    def _window_of(self, node: _ExpressionNode) -> str | None:
        if node.operation == "unresolvedwindowexpression":
            name = node.expression.windowSpec().name().lower()
        elif node.operation == "windowexpression":
            is_empty_spec = all(
                child.operation.startswith("unspecifiedframe")
                for child in node.children[1].children
            )
            name = OWN_TABLE if is_empty_spec else None
        else:
            return None
        if name not in (OWN_TABLE, IN_ORDER):
            raise ValueError(
                f"a window must stay within its table: write OVER {OWN_TABLE} or OVER {IN_ORDER}"
            )
        return name

    def _is_aggregate(self, node: _ExpressionNode) -> bool:
        catalog = self._spark.catalog
        name = node.operation
        if (
            name in _SAFE_OPS | _COLUMN_NODES
            or not name.isidentifier()
            or not catalog.functionExists(name)
        ):
            return False
        return catalog.getFunction(name).className.startswith(_AGGREGATES_PACKAGE)

    def _note(self, argument: _ExpressionNode) -> bool:
        """Record an argument if it references a column, and return whether it does."""
        if references_column := any(node.column for node in argument.nodes()):
            self.arguments.append(self.column(argument.expression))
        return references_column

    def _where_usable(self, argument: _ExpressionNode) -> Any:
        return self._expression(
            F.when(F.col("_usable"), self.column(argument.expression))
        )

    def _with_children(self, node: _ExpressionNode, children: list[Any]) -> Any:
        return node.expression.withNewChildren(
            self._spark._jvm.PythonUtils.toSeq(children)
        )

    def _expression(self, column: Column) -> Any:
        return self._spark._jsparkSession.expression(column._jc)
