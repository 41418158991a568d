"""Tests that streaming results match batch results regardless of batching, order or restarts."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pesoledger.jobs import JOBS, check_sql
from pesoledger.operators import rollup
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.tables import Batch, StoredTable
from pesoledger.streaming import history
from pesoledger.streaming.ticket_sales import TICKETS_PER_BLOCK
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_as_sql,
    to_multiset,
    create_df,
    track_rows_scanned,
)

STREAMED_TABLES = (
    "asesoria",
    "tickets_concierto",
    "comisiones_ticket",
    "prestamo",
    "factura",
)

# Number of table commits per micro-batch for each streaming job.
COMMITS_PER_BATCH = {
    "stream_monthly_fees": 1,
    "stream_largest_ticket": 1,
    "stream_late_fines": 1,
    "stream_daily_invoices": 1,
    "stream_ticket_commissions": 2,
    "stream_premium_companies": 3,
}

TABLE_NAMES = {
    "stream_monthly_fees": "streamed_fees",
    "stream_largest_ticket": "top_tickets",
    "stream_late_fines": "fines",
    "stream_daily_invoices": "daily_invoices",
    "stream_ticket_commissions": "commission_totals",
    "stream_premium_companies": "premium_companies",
}

LONG_LIVED_STATE_JOBS = [
    "stream_largest_ticket",
    "stream_ticket_commissions",
    "stream_premium_companies",
]


class ArrivalSimulator:
    """Write edge-case extracts, delivering the streamed tables in three randomly ordered batches."""

    def __init__(self, extracts):
        tables = generate_edge_case_tables(seed=3)
        for table in STREAMED_TABLES:
            random.Random(table).shuffle(tables[table])
        self._waiting = [
            {table: tables[table][n::3] for table in STREAMED_TABLES} for n in range(3)
        ]
        self.data_dir = extracts(**tables | self._waiting.pop())

    def deliver_more(self):
        for table, rows in self._waiting.pop().items():
            add_file(self.data_dir, table, rows)


@pytest.fixture
def arrivals(extracts):
    return ArrivalSimulator(extracts)


def test_stream_reads_partition_column_of_extract(spark, awkward, tmp_path):
    invoices = read_extract(spark, awkward, "factura")
    invoices.write.parquet(f"{tmp_path}/factura.parquet", partitionBy="codpago")
    job = JOBS["stream_daily_invoices"]
    assert_same_as_sql(job(spark, str(tmp_path)), check_sql(job), awkward)


def test_stream_processes_new_file_with_old_modification_time(
    spark, arrivals, warehouse
):
    job = JOBS["stream_largest_ticket"]
    job(spark, arrivals.data_dir, warehouse=warehouse)
    arrivals.deliver_more()
    os.utime(
        max(Path(arrivals.data_dir, "tickets_concierto.parquet").iterdir()),
        (10**9, 10**9),
    )
    result = job(spark, arrivals.data_dir, warehouse=warehouse)
    assert_same_as_sql(result, check_sql(job), arrivals.data_dir)


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_history_lookup_with_and_without_broadcast(
    spark, tmp_path, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    store = history.HistoryStore(
        StoredTable(spark, str(tmp_path)), "id", block_size=100
    )
    store.commit(
        store.draft(
            spark.range(-5, 1000).union(create_df(spark, "id long", [(None,)]))
        ),
        Batch("a"),
    )
    matched_df = store.related(
        create_df(spark, "id long", [(-3,), (998,), (998,), (5000,), (None,)])
    )
    assert to_multiset(matched_df) == {-3: 1, 998: 1, None: 1}
    assert len(matched_df.inputFiles()) == 3


def add_period_data(data_dir, period, row_count):
    """Append sales, commissions and engagements with keys and timestamps far from other periods."""
    keys = range(period * TICKETS_PER_BLOCK, period * TICKETS_PER_BLOCK + row_count)
    event_time = datetime(2021, 1, 1) + timedelta(days=100 * period)
    add_file(data_dir, "tickets_concierto", [(n, n, 60_000, event_time) for n in keys])
    add_file(data_dir, "comisiones_ticket", [(n, 5) for n in keys])
    add_file(
        data_dir, "asesoria", [(n, n // 6, 10, event_time, event_time) for n in keys]
    )


@pytest.mark.usefixtures("large_table_paths")
@pytest.mark.parametrize("name", LONG_LIVED_STATE_JOBS)
def test_batch_with_late_key_reads_and_rewrites_only_affected_partitions(
    spark, extracts, warehouse, monkeypatch, name
):
    monkeypatch.setattr(rollup, "PART_BYTES", 1)
    monkeypatch.setattr(rollup, "MAX_PARTS", 32)
    data_dir, rows_per_period = extracts(), 300
    for period in range(6):
        add_period_data(data_dir, period, rows_per_period)
    JOBS[name](spark, data_dir, files_per_batch=1, warehouse=warehouse)
    files_before = set(Path(warehouse.folder).rglob("*.parquet"))

    add_period_data(data_dir, 6, 3)
    add_file(
        data_dir, "tickets_concierto", [(rows_per_period, 0, 200_000, "2021-01-01")]
    )
    add_file(data_dir, "comisiones_ticket", [(0, 5)])
    add_file(data_dir, "asesoria", [(0, 0, 10, "2021-01-01", "2021-01-01")])
    with track_rows_scanned(spark) as rows_scanned:
        result = JOBS[name](spark, data_dir, warehouse=warehouse)
    # Only the late key's history block is scanned; for tickets it holds both sales and commissions.
    if block_rows := {
        "stream_ticket_commissions": 2 * rows_per_period,
        "stream_premium_companies": rows_per_period,
    }.get(name):
        assert max(rows_scanned) == block_rows

    files_after = set(Path(warehouse.folder).rglob("*.parquet"))
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in files_after - files_before
    )
    assert files_before <= files_after
    # Only partitions containing the batch's keys are rewritten: one month of commission totals,
    # or 1/32 of the sellers or companies, per key.
    max_new_files = {"stream_ticket_commissions": 4, "stream_largest_ticket": 4}.get(
        name, 5
    )
    assert len(files_after - files_before) <= max_new_files
    assert rows_written <= 12 + rows_per_period // (
        6 if name == "stream_premium_companies" else 1
    )
    assert block_rows or max(rows_scanned) <= rows_written
    assert_same_as_sql(result, check_sql(JOBS[name]), data_dir)


@pytest.mark.parametrize("name", LONG_LIVED_STATE_JOBS)
def test_micro_batch_files_are_compacted(spark, arrivals, warehouse, monkeypatch, name):
    monkeypatch.setattr(history, "MAX_PIECES", 1)
    arrivals.deliver_more()
    arrivals.deliver_more()
    result = JOBS[name](
        spark, arrivals.data_dir, files_per_batch=1, warehouse=warehouse
    )
    assert_same_as_sql(result, check_sql(JOBS[name]), arrivals.data_dir)
    for commits_dir in Path(warehouse.folder).glob("**/_commits"):
        assert set(StoredTable(spark, str(commits_dir.parent)).pieces.values()) == {1}
