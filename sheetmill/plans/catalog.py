"""Catalog configuration: reports, their source tables, and the targets they load into.

A catalog is defined in TOML (see ``catalogs/transit.toml``) or built from these classes. TOML keys match
the class attribute names.
"""

from __future__ import annotations

import tomllib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, fields
from importlib import resources
from pathlib import Path
from typing import Any

from sheetmill.functions import validate_cell_type
from sheetmill.operators.calculations import Calculation
from sheetmill.operators.columns import RESERVED_NAMES, SKIPPED_COLUMN, TypedColumn
from sheetmill.operators.upsert import UpsertMode

PLACEMENTS = ("all_rows", "first_row", "last_row")


class CatalogError(ValueError):
    """Raised when a catalog configuration is invalid."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise CatalogError(message)


@dataclass(frozen=True)
class Part:
    """A rectangular cell range on a sheet, located by exactly one of ``title``, ``search`` and ``header_row``.

    Attributes:
        sheet: The exact sheet name.
        title: The full text of the cell above the header.
        search: A phrase to search for in the row above the header.
        header_row: The zero-based index of the header row.
        columns: Column names and types by position, written as ``"name type"``. If omitted, names come from the sheet
            headers and types are inferred from the values in all files.
        types: Type overrides by column name, for a part without ``columns``.
        lossless: For a part without ``columns``, parse each value independently instead of by its column's majority
            type. Dates are recognized in any column, non-date text is never dropped, and only rows with a key are
            used for type inference. The target is identical regardless of how files are batched into loads.
        label: The name used in issues for this part of a multi-part table. Defaults to the part number.
        col_count: The width of a table located by ``title``, counted from the title's column.
        from_end: Take the last ``col_count`` columns instead.
        header_offset: The number of rows from the title or search phrase down to the header.
        start_row: The row at which to start searching for the title or phrase.
        ignore_years: Ignore four-digit groups when matching the search phrase.
        min_filled: The minimum number of non-empty cells per row. The body ends at the first row with fewer.
        exclude: Headers of columns to drop before names are assigned. A table missing any of them is rejected.
        select: Headers of the columns to keep, in order. If none of them is present, all columns are kept.
        rename: A mapping from sheet headers to new names, for a part without ``columns``.
        first_header: The expected header of the first column. A table that does not match is rejected.
        reject_wider: Reject a table with more columns than declared, instead of ignoring the extra columns.
        fill: Fill missing numbers with 0 and blank text with empty strings, and keep blank columns in place.
        scale: A multiplier for all ``double`` columns, such as 1000 for a table reported in thousands.
        skip_rows: The number of leading body rows to skip, such as a totals row.
    """

    sheet: str
    title: str | None = None
    search: str | None = None
    header_row: int | None = None
    columns: Sequence[TypedColumn] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    lossless: bool = False
    label: str | None = None
    col_count: int | None = None
    from_end: bool = False
    header_offset: int = 1
    start_row: int = 0
    ignore_years: bool = True
    min_filled: int = 2
    exclude: Sequence[str] = ()
    select: Sequence[str] = ()
    rename: Mapping[str, str] = field(default_factory=dict)
    first_header: str | None = None
    reject_wider: bool = False
    fill: bool = False
    scale: float = 1
    skip_rows: int = 0

    def __post_init__(self) -> None:
        anchors = [self.title, self.search, self.header_row]
        _require(
            anchors.count(None) == 2, "give exactly one of title, search and header_row"
        )
        _require(
            self.title is not None or self.col_count is None,
            "col_count goes with a title",
        )
        _require(
            self.col_count is not None or not self.from_end,
            "from_end needs a col_count",
        )
        _require(self.columns or not self.reject_wider, "reject_wider needs columns")
        names = [
            column.name for column in self.columns if column.name != SKIPPED_COLUMN
        ]
        _require(len(names) == len(set(names)), "a column is named twice")
        _require(not (self.columns and self.types), "give types within columns")
        _require(
            not (self.lossless and (self.columns or self.fill)),
            "lossless goes with neither columns nor fill",
        )
        for _, data_type in [*self.columns, *self.types.items()]:
            validate_cell_type(data_type)

    @property
    def anchor(self) -> str:
        return (
            "title"
            if self.title is not None
            else "search" if self.search is not None else "offset"
        )

    @property
    def place(self) -> str:
        """A human-readable description of the part's expected location."""
        if self.anchor == "offset":
            return f"with its header in row {self.header_row}"
        return f"below {self.title or self.search!r}"


@dataclass(frozen=True)
class KeyCell:
    """A single cell whose value is added to a table as a column.

    Attributes:
        name: The column name. Columns starting with ``_`` are available to formulas but are not loaded.
        sheet: Any sheet in the same workbook. In TOML, defaults to the table's first sheet.
        cell: The zero-based row and column indices.
        type: A column type, ``month`` (a label or date, converted to the first day of the month) or ``year``.
        add_days: The number of days to add to a date.
        format: A Spark date pattern such as ``MM/yyyy``. The result is a string; non-date values are left unchanged.
        placement: Which rows receive the value: ``all_rows``, ``first_row`` or ``last_row``.
        required: If the value is missing, load no rows from the table and fail the file with an export error.
    """

    name: str
    sheet: str
    cell: Sequence[int]
    type: str = "string"
    add_days: int = 0
    format: str | None = None
    placement: str = "all_rows"
    required: bool = False

    def __post_init__(self) -> None:
        _require(len(self.cell) == 2, f"key {self.name}: a cell is [row, column]")
        _require(
            self.placement in PLACEMENTS,
            f"key {self.name}: placement is one of {', '.join(PLACEMENTS)}",
        )
        _require(
            self.type == "date" or not self.add_days,
            f"key {self.name}: add_days needs the type date",
        )
        is_temporal = self.type in ("date", "month", "timestamp")
        _require(
            is_temporal or not self.format,
            f"key {self.name}: format needs a date, month or timestamp",
        )
        validate_cell_type(self.type)

    @property
    def address(self) -> str:
        return f"{self.cell[0]},{self.cell[1]},{self.sheet}"


@dataclass(frozen=True)
class LookupColumn:
    """A column ``name`` populated from ``column`` in the first row of an earlier ``table`` in the same workbook."""

    name: str
    table: str
    column: str


@dataclass(frozen=True)
class TableSpec:
    """Configuration for one table in a report. Processing steps run in attribute order.

    Attributes:
        report: The normalized file name of the workbooks that contain the table.
        target: The target to load into. In TOML, defaults to the table name.
        parts: The cell ranges to read. In TOML, a single part's settings may be set directly on the table.
        sort_by_date: Sort rows by date if the first column contains mostly dates.
        join_on: The join key for multiple parts. If omitted, parts are aligned by row position and all must exist.
        flatten: A label-to-suffix mapping for pivoting the first column into one row of ``<metric>_<suffix>`` columns.
        keys: Single cells to add as columns.
        borrowed: Columns to look up from other tables.
        calculations: Derived columns to compute.
    """

    report: str
    target: str
    parts: Sequence[Part]
    sort_by_date: bool = False
    join_on: str | None = None
    flatten: Mapping[str, str] = field(default_factory=dict)
    keys: Sequence[KeyCell] = ()
    borrowed: Sequence[LookupColumn] = ()
    calculations: Sequence[Calculation] = ()

    def __post_init__(self) -> None:
        _require(self.parts, "a table needs at least one part")
        _require(
            len(self.parts) == 1 or not self.sort_by_date,
            "sort_by_date needs a table of one part",
        )
        if len(self.parts) > 1 or self.join_on or self.flatten or self.borrowed:
            _require(
                self.is_named,
                "combining, flattening and borrowing need columns in every part",
            )
        for part in self.parts if self.join_on else ():
            _require(
                self.join_on in dict(part.columns),
                f"every part needs the column {self.join_on}",
            )
        reserved = sorted(RESERVED_NAMES & self.column_names)
        _require(not reserved, f"the column name(s) {', '.join(reserved)} are reserved")

    @property
    def is_named(self) -> bool:
        """Whether column names are declared in the catalog rather than read from sheet headers."""
        return all(part.columns for part in self.parts)

    @property
    def column_names(self) -> set[str]:
        part_columns = [column for part in self.parts for column in part.columns]
        return {
            item.name
            for item in (*part_columns, *self.keys, *self.borrowed, *self.calculations)
        }


@dataclass(frozen=True)
class Target:
    """A destination that source tables are loaded into.

    Attributes:
        key: The columns that, together with ``carrier_id``, uniquely identify a row. If empty, the target is only
            a CSV export of each carrier's latest table.
        mode: The upsert mode, ``overwrite`` or ``keep_existing``.
        csv: Also export the full keyed table as CSV after each load.
        csv_changes: Write a separate incremental CSV export of the rows affected by each load. Its size scales with
            the load, not the table.
        evolve: Enable schema evolution (adding columns and widening types). Always on when column names come from
            sheet headers. Otherwise the stored schema is enforced, and values that do not fit are reported as issues.
    """

    key: Sequence[str] = ()
    mode: UpsertMode = UpsertMode.OVERWRITE
    csv: bool = False
    evolve: bool = False
    csv_changes: bool = False

    def __post_init__(self) -> None:
        _require(self.key or not self.csv_changes, "csv_changes needs a key")


@dataclass(frozen=True)
class MergeSpec:
    """A join of two ``tables`` from different reports ``on`` a column, with ``calculations`` applied to the result."""

    title: str
    tables: Sequence[str]
    on: str
    calculations: Sequence[Calculation] = ()


@dataclass(frozen=True)
class Catalog:
    """Tables, targets and merges, keyed by name. A workbook's tables are processed in definition order."""

    tables: Mapping[str, TableSpec]
    targets: Mapping[str, Target]
    merges: Mapping[str, MergeSpec] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require(self.tables, "a catalog needs at least one table")
        for index, name in enumerate(self.tables):
            self._check_table(name, earlier=list(self.tables)[:index])
        for name in self.targets:
            _require(
                name.isidentifier(),
                f"target {name!r}: use letters, digits and underscores",
            )
            _require(self.tables_of(name), f"no table feeds the target {name}")
        for name, merge in self.merges.items():
            known_tables = set(merge.tables) & set(self.tables)
            _require(
                len(known_tables) == len(merge.tables) == 2,
                f"merge {name} needs two tables",
            )
            for side in merge.tables:
                _require(
                    self.tables[side].is_named,
                    f"merge {name}: table {side} needs columns",
                )
                _require(
                    merge.on in self.tables[side].column_names,
                    f"merge {name}: table {side} lacks {merge.on}",
                )

    def _check_table(self, name: str, earlier: list[str]) -> None:
        table = self.tables[name]
        _require(
            table.target in self.targets,
            f"table {name}: there is no target {table.target}",
        )
        shares_key = self.key_of(name) and len(self.tables_of(table.target)) > 1
        _require(
            table.is_named or not shares_key,
            f"table {name}: tables that share a keyed target need columns",
        )
        missing_keys = [
            column
            for column in self.key_of(name)
            if table.is_named and column not in table.column_names
        ]
        _require(
            not missing_keys,
            f"table {name} lacks the key column(s) {', '.join(missing_keys)}",
        )
        candidates = {
            other: self.tables[other]
            for other in earlier
            if self.tables[other].is_named
        }
        lookup_tables = {
            other: spec
            for other, spec in candidates.items()
            if spec.report == table.report
        }
        for lookup in table.borrowed:
            is_resolvable = (
                lookup.table in lookup_tables
                and lookup.column in lookup_tables[lookup.table].column_names
            )
            _require(is_resolvable, f"table {name}: nothing to borrow as {lookup.name}")

    def parts(self) -> list[Part]:
        """Return the parts of all tables."""
        return [part for table in self.tables.values() for part in table.parts]

    def tables_of(self, target: str) -> list[str]:
        """Return the names of a target's source tables."""
        return [name for name, table in self.tables.items() if table.target == target]

    def key_of(self, table: str) -> Sequence[str]:
        """Return the key columns of a table's target, or an empty sequence for a CSV-only target."""
        return self.targets[self.tables[table].target].key

    def evolves(self, target: str) -> bool:
        """Return whether a target allows schema evolution (adding columns and widening types)."""
        return self.targets[target].evolve or not all(
            self.tables[name].is_named for name in self.tables_of(target)
        )

    def sheets_by_report(self) -> dict[str, list[str]]:
        """Return the names of the sheets to decode for each report."""
        sheets: dict[str, dict] = {}
        for table in self.tables.values():
            sheets.setdefault(table.report, {}).update(
                dict.fromkeys(item.sheet for item in (*table.parts, *table.keys))
            )
        return {report: list(names) for report, names in sheets.items()}

    def only(self, targets: Collection[str]) -> Catalog:
        """Return a catalog restricted to the given targets and their transitive lookup dependencies."""
        selected = set(targets)
        tables = {
            name: table
            for name, table in self.tables.items()
            if table.target in selected
        }
        dependencies = {
            self.tables[lookup.table].target
            for table in tables.values()
            for lookup in table.borrowed
        }
        if not dependencies <= selected:
            return self.only(selected | dependencies)
        merges = {
            name: merge
            for name, merge in self.merges.items()
            if set(merge.tables) <= set(tables)
        }
        return Catalog(
            tables,
            {name: target for name, target in self.targets.items() if name in selected},
            merges,
        )


def read_catalog(path: str | Path) -> Catalog:
    """Read a catalog from a TOML file."""
    return parse_catalog(Path(path).read_text(encoding="utf-8"))


def bundled_catalog(name: str = "transit") -> Catalog:
    """Load a catalog bundled with the package."""
    return parse_catalog(
        resources.files(__package__)
        .joinpath("catalogs", f"{name}.toml")
        .read_text(encoding="utf-8")
    )


def parse_catalog(text: str) -> Catalog:
    """Parse a catalog from TOML text. A table with ``like = "<earlier table>"`` inherits that table's settings."""
    document = tomllib.loads(text)
    builders = {"tables": _table, "targets": _parse_target, "merges": _parse_merge}
    _require(
        set(document) <= set(builders),
        f"a catalog has only the sections {', '.join(builders)}",
    )
    sections: dict[str, dict] = {section: {} for section in builders}
    for section, entries in document.items():
        for name, settings in entries.items():
            try:
                if base_name := settings.pop("like", None):
                    _require(
                        base_name in sections[section],
                        f"there is no earlier entry {base_name}",
                    )
                    entries[name] = settings = entries[base_name] | settings
                sections[section][name] = builders[section](name, dict(settings))
            except (TypeError, ValueError) as error:
                raise CatalogError(f"{section}.{name}: {error}") from error
    return Catalog(**sections)


def _table(name: str, settings: dict[str, Any]) -> TableSpec:
    part_defaults = {
        item.name: settings.pop(item.name)
        for item in fields(Part)
        if item.name in settings
    }
    parts = [
        _parse_part(part_defaults | overrides)
        for overrides in settings.pop("parts", [{}])
    ]
    return TableSpec(
        target=settings.pop("target", name),
        parts=parts,
        keys=[
            KeyCell(**{"sheet": parts[0].sheet, **key})
            for key in settings.pop("keys", ())
        ],
        borrowed=[LookupColumn(**lookup) for lookup in settings.pop("borrowed", ())],
        calculations=_parse_calculations(settings),
        **settings,
    )


def _parse_part(settings: dict[str, Any]) -> Part:
    columns = [
        TypedColumn(*column.split(maxsplit=1)) for column in settings.pop("columns", ())
    ]
    return Part(columns=columns, **settings)


def _parse_target(name: str, settings: dict[str, Any]) -> Target:
    return Target(
        mode=UpsertMode(settings.pop("mode", UpsertMode.OVERWRITE)), **settings
    )


def _parse_merge(name: str, settings: dict[str, Any]) -> MergeSpec:
    return MergeSpec(
        title=settings.pop("title", name),
        calculations=_parse_calculations(settings),
        **settings,
    )


def _parse_calculations(settings: dict[str, Any]) -> list[Calculation]:
    return [
        Calculation(**calculation) for calculation in settings.pop("calculations", ())
    ]
