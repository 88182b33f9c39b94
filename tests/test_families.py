"""Grouping related uploads on graph topologies that are hard for distributed connected components."""

from sheetmill.queries.files import group_related_uploads
from sheetmill.runtime import ScratchSpace
from tests.support.compare import collect_sorted_tuples
from tests.support.workbooks import table, upload


def test_long_chain_and_large_star_converge_in_few_iterations(spark, monkeypatch):
    chain = [
        upload(n, f"chain {n // 2:04}", str((n + 1) // 2).encode(), day=n % 7)
        for n in range(1, 401)
    ]
    star = [upload(n, f"copy {n}", b"same") for n in range(1000, 4000)]
    isolated = [
        upload(5001, "a", b""),
        upload(5002, "b", b""),
        upload(5003, "c", None),
        upload(5004, "d", None),
    ]
    other_carrier = upload(5005, "copy 1000", b"same", carrier_id=2)
    writes, original_save = [], ScratchSpace.save
    monkeypatch.setattr(
        ScratchSpace, "save", lambda *args: writes.append(1) or original_save(*args)
    )

    families_df = group_related_uploads(
        table(spark, "workbooks", [*chain, *star, *isolated, other_carrier])
    )

    counts_df = families_df.groupBy(
        "family_id", "family_size", "current_file_id"
    ).count()
    assert collect_sorted_tuples(counts_df) == [
        (1, 400, 398, 400),
        (1000, 3000, 3999, 3000),
        *((n, 1, n, 1) for n in range(5001, 5006)),
    ]
    assert len(writes) < 30
