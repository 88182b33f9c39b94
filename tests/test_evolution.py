"""Schema evolution: on new columns or wider types, a target either evolves or reports the data it cannot store."""

from datetime import date, datetime
from functools import reduce
from itertools import permutations, product

from sheetmill.operators.column_types import wider
from sheetmill.plans.warehouse import Warehouse
from sheetmill.sinks.database import in_memory_database
from tests.support.compare import collect_sorted_tuples
from tests.support.loads import load_sheets, make_single_table_catalog

SHEETS = {
    1: [
        ["A", "Code", "Km", "Seen", "Ok", "Note"],
        [1, 7, 3, "5.3.24", True, "-"],
        [None, "no key", "far"],
    ],
    2: [
        ["A", "Code", "Km", "Depot", "Note"],
        [2, "B12", 0.5, "North", datetime(2024, 3, 2, 8)],
    ],
    3: [["A", "Seen", "Ok"], ["x", "soon", 1], [2, "2024-3-6", None]],
}
EXPECTED_TYPES = {
    "a": "string",
    "code": "string",
    "km": "double",
    "seen": "string",
    "ok": "string",
    "note": "date",
}
EXPECTED_TYPES |= {"depot": "string", "carrier_id": "bigint"}
EXPECTED_ROWS = [
    ("1", "7", 3.0, "2024-03-05", "True", None, None, 1),
    ("2", "B12", 0.5, "2024-03-06", None, date(2024, 3, 2), "North", 1),
    ("x", None, None, "soon", "1", None, None, 1),
]
NARROW = 'columns = ["a", "n int"]'
WIDE = 'columns = ["a", "n double", "note"]'
LATER_SHEETS = {
    2: [["A", "N", "Note"], ["q", 2.5, "late"], ["r", 4, " "], [None, 0.5, "no key"]]
}


def test_type_widening_is_order_independent():
    for data_types in product(
        [
            "void",
            "int",
            "bigint",
            "double",
            "boolean",
            "date",
            "timestamp_ntz",
            "string",
        ],
        repeat=3,
    ):
        assert len({reduce(wider, order) for order in permutations(data_types)}) == 1


def test_incremental_loads_match_single_batch_load(spark, tmp_path):
    batch, incremental = (
        Warehouse(
            spark, str(tmp_path / name), make_single_table_catalog("lossless = true")
        )
        for name in "ab"
    )
    load_sheets(batch, SHEETS)
    for day, rows in SHEETS.items():
        load_sheets(incremental, {day: rows})
    for warehouse in batch, incremental:
        assert warehouse.targets["t"].types() == EXPECTED_TYPES
        assert (
            collect_sorted_tuples(warehouse.targets["t"].read(), *EXPECTED_TYPES)
            == EXPECTED_ROWS
        )
        assert collect_sorted_tuples(
            warehouse.quarantine.read(), "get_json_object(row, '$.km')"
        ) == [("far",)]

    changes = collect_sorted_tuples(
        incremental.schema_changes.read(),
        "day(changed_at)",
        "column_name",
        "old_type",
        "new_type",
    )
    assert (1, "note", None, "void") in changes
    assert [change for change in changes if change[0] > 1] == [
        (2, "code", "bigint", "string"),
        (2, "depot", None, "string"),
        (2, "km", "bigint", "double"),
        (2, "note", "void", "date"),
        (3, "a", "bigint", "string"),
        (3, "ok", "boolean", "string"),
        (3, "seen", "date", "string"),
    ]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(incremental.compact()[0]), *EXPECTED_TYPES
        )
        == EXPECTED_ROWS
    )


def test_fixed_schema_target_reports_lost_values_and_columns(spark, tmp_path):
    load_sheets(
        Warehouse(spark, str(tmp_path), make_single_table_catalog(NARROW)),
        {1: [["A", "N"], ["p", 1]]},
    )
    warehouse = Warehouse(spark, str(tmp_path), make_single_table_catalog(WIDE))
    assert collect_sorted_tuples(load_sheets(warehouse, LATER_SHEETS)) == [
        (1, "p", 1),
        (1, "q", None),
        (1, "r", 4),
    ]
    assert collect_sorted_tuples(
        warehouse.issues.read(), "file_id", "kind", "message"
    ) == [
        (2, "lost_column", "target t cannot hold 1 value(s) of note, such as 'late'"),
        (2, "lost_value", "target t cannot hold 1 value(s) of n, such as '2.5'"),
    ]


def test_evolving_target_keeps_all_data_and_reports_database_schema_mismatches(
    spark, tmp_path
):
    with in_memory_database(spark) as database:
        for columns, sheets in (NARROW, {1: [["A", "N"], ["p", 1]]}), (
            WIDE,
            LATER_SHEETS,
        ):
            catalog = make_single_table_catalog(columns, 'key = ["a"]\nevolve = true')
            warehouse = Warehouse(spark, str(tmp_path), catalog, database=database)
            target_df = load_sheets(warehouse, sheets)
        assert collect_sorted_tuples(database.read("t", "carrier_id"), "a", "n") == [
            ("p", 1),
            ("q", None),
            ("r", 4),
        ]
    assert collect_sorted_tuples(target_df, "a", "n", "note") == [
        ("p", 1.0, None),
        ("q", 2.5, "late"),
        ("r", 4.0, " "),
    ]
    issues = collect_sorted_tuples(warehouse.issues.read(), "item", "left(message, 16)")
    assert issues == [("n", "database table t"), ("note", "database table t")]
