"""A small synthetic report type for end-to-end job tests. It is not part of the bundled catalogs."""

from sheetmill.plans.catalog import parse_catalog

CATALOG_TEXT = """
[tables.stock]
report = "Garage stock"
sheet = "Stock"
header_row = 1
reject_wider = true
columns = ["part", "amount int"]
keys = [{ name = "day", sheet = "Cover", cell = [0, 0], type = "date", required = true }]

[targets.stock]
key = ["day", "part"]

[tables.notes]
report = "Garage stock"
sheet = "Cover"
title = "Notes"
rename = { Who = "author" }

[targets.notes]
"""
CATALOG = parse_catalog(CATALOG_TEXT)


def report(*stock_rows, day="01/03/2024", note="fine"):
    """Build the sheets of a report with the given (part, amount) rows."""
    return {
        "Cover": [[day], ["Notes"], ["Who", "What"], ["Ada", note]],
        "Stock": [[], ["Part", "Amount"], *stock_rows],
    }


def read_exported_notes(root):
    """Return the contents of each carrier's CSV export, keyed by directory name."""
    return {
        file.parent.name: file.read_text(encoding="utf-8-sig")
        for file in root.glob("exports/notes/*/part-*")
    }
