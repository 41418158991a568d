"""The ticket ledger is loaded and compacted without redundant scans."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from pesoledger.plans import ticket_ledger
from pesoledger.sources import tables
from pesoledger.sources.schemas import LONG, make_schema
from tests.support import (
    add_file,
    to_multiset,
    track_rows_scanned,
    sorting_tasks,
    values,
)

DAYS = [
    None,
    "2023-12-31",
    "2024-01-01",
    "2024-04-01",
    "2024-09-30",
    "2024-12-31",
    "2025-01-01",
]


@pytest.fixture
def odd_tickets(extracts):
    """Write 210 tickets across three files, including nulls and duplicate numbers."""
    data_dir = extracts()
    for num_copies in (2, 3, 5):
        rows = [
            (1, n or None, n or None, day) for n in range(3) for day in DAYS
        ] * num_copies
        add_file(data_dir, "tickets_concierto", rows)
    return data_dir


def test_quarterly_loads_share_one_scan_and_preserve_row_numbers(
    spark, odd_tickets, monkeypatch
):
    with track_rows_scanned(spark) as rows_scanned:
        totals = to_multiset(ticket_ledger.ticket_ledger_compaction(spark, odd_tickets))
    # Scan budget: extract (3x), five closed loads (2x), full ledger (1x) and stored totals (1x).
    assert sum(rows_scanned) <= 3 * 210 + 2 * 150 + 210 + 5
    monkeypatch.setattr(
        ticket_ledger, "_append_from_one_reading", ticket_ledger._append_all
    )
    assert totals == to_multiset(
        ticket_ledger.ticket_ledger_compaction(spark, odd_tickets)
    )


@pytest.mark.parametrize(
    ("order", "files", "max_runs", "is_sorted"),
    [
        ("num", 1, 256, False),
        ("num", 3, 256, False),
        ("num", 1, 4, True),
        ("id", 1, 256, True),
    ],
)
def test_compaction_merges_numbered_loads_without_sorting(
    spark, warehouse, monkeypatch, order, files, max_runs, is_sorted
):
    monkeypatch.setattr(tables, "MAX_RUNS_PER_FILE", max_runs)
    monkeypatch.setattr(tables, "SORT_BYTES", 2**14)
    table = warehouse.table("t").create(make_schema(num=LONG, id=LONG))
    with track_rows_scanned(spark) as rows_scanned:
        for row_count in (2000, 0, 4000, 3000):
            df = spark.range(0, row_count, numPartitions=4).select(
                xxhash64("id").alias("id")
            )
            table.append(df, number_into="num")
    assert not rows_scanned
    original_rows = to_multiset(table.read())
    original_files = set(Path(table.folder).rglob("*.parquet"))
    assert table.version.last_row_number == max(values(table.read(), "num"))

    with sorting_tasks(spark) as sort_tasks:
        total_bytes = sum(path.stat().st_size for path in original_files)
        warehouse.table("t").compact(total_bytes // files + 1, order)
    assert bool(sort_tasks) == is_sorted
    compacted_files = set(Path(table.folder).rglob("*.parquet")) - original_files
    assert len(compacted_files) == files
    keys_per_file = sorted(
        pq.read_table(path)[order].to_pylist() for path in compacted_files
    )
    assert [key for keys in keys_per_file for key in keys] == sorted(
        values(table.read(), order)
    )
    assert to_multiset(warehouse.read("t")) == original_rows
