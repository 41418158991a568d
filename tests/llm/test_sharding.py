import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from pesoledger.llm.queries import balanced_shards
from pesoledger.llm.sharding import SlotMap, record_size, with_positions
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, index_by_key, values

ROWS = [(n, generate_text(n % 2500, 1 + n % 50)) for n in range(3000)]


def compute_shard_skew(slot_map, docs_df):
    """Return the difference between the largest and smallest shard sizes, divided by the mean."""
    shard_sizes = values(
        slot_map.assign(docs_df).groupBy("shard").agg(F.sum(record_size()).alias("n")),
        "n",
    )
    assert len(shard_sizes) == slot_map.shards
    return (max(shard_sizes) - min(shard_sizes)) * len(shard_sizes) / sum(shard_sizes)


def test_sample_shards_are_complete_balanced_and_contiguously_numbered(spark, sample):
    texts_by_id = index_by_key(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in balanced_shards(spark, sample).collect():
        text = texts_by_id.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (len(text) + 8, zlib.crc32(text))
        assert (row.law, row.grown_shard) == ("bytes", None)
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
    assert not texts_by_id and sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_slot_map_matches_greedy_largest_first_assignment(spark):
    slot_by_doc = {
        doc_id: xxhash.xxh64_intdigest(text.encode(), seed=42) % 256
        for doc_id, text in ROWS
    }
    slot_sizes = Counter()
    slots_by_shard = [[] for _ in range(7)]
    for doc_id, text in ROWS:
        slot_sizes[slot_by_doc[doc_id]] += len(text.encode()) + 8
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        min(
            slots_by_shard,
            key=lambda slots: (sum(slot_sizes[s] for s in slots), len(slots)),
        ).append(slot)
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    docs_df = documents(spark, ROWS)
    assigned_df = SlotMap.plan(docs_df, 7, slots=256).assign(docs_df)
    assert index_by_key(assigned_df, "doc_id", "virtual_slot", "shard") == {
        doc_id: (slot, shard_by_slot[slot]) for doc_id, slot in slot_by_doc.items()
    }


def test_splits_duplicate_group_too_large_for_one_shard(spark):
    docs_df = documents(
        spark, [*ROWS, *((-n, generate_text("hot", 25)) for n in range(1, 1500))]
    )
    slot_map = SlotMap.plan(docs_df, 12)
    assert len(slot_map.split_groups) == 1
    assert compute_shard_skew(slot_map, docs_df) < 0.01
    assert slot_map == SlotMap.plan(docs_df.repartition(7), 12)


def test_resharding_moves_only_slots_of_added_or_removed_shard(spark):
    docs_df = documents(spark, ROWS)
    initial_map = SlotMap.plan(docs_df, 8)
    grown_map = initial_map.rebalanced(docs_df, 9)
    shrunk_map = initial_map.rebalanced(docs_df, 7)
    assert initial_map.rebalanced(docs_df).moves_since(initial_map) == {}
    assert {
        new_shard for _, new_shard in grown_map.moves_since(initial_map).values()
    } == {8}
    assert {
        old_shard for old_shard, _ in shrunk_map.moves_since(initial_map).values()
    } == {7}
    assert (
        compute_shard_skew(grown_map, docs_df) <= 0.02
        and compute_shard_skew(shrunk_map, docs_df) <= 0.02
    )
    slots = [
        index_by_key(slot_map.assign(docs_df), "doc_id", "virtual_slot")
        for slot_map in (initial_map, grown_map)
    ]
    assert slots[0] == slots[1]


def test_rebalances_new_records_and_saves_new_map_version(spark, tmp_path):
    initial_map = SlotMap.plan(documents(spark, ROWS), 8)
    maps_dir = str(tmp_path / "maps")
    docs_df = documents(
        spark, [*ROWS, *((-n, generate_text(n, 2000)) for n in range(1, 6))]
    )
    rebalanced_map = initial_map.rebalanced(docs_df)
    assert (
        compute_shard_skew(rebalanced_map, docs_df)
        <= 0.02
        < compute_shard_skew(initial_map, docs_df)
    )
    assert len(rebalanced_map.moves_since(initial_map)) < 200

    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, maps_dir)
    initial_map.save(spark, maps_dir)
    rebalanced_map.save(spark, maps_dir)
    assert (SlotMap.load(spark, maps_dir, 1), SlotMap.load(spark, maps_dir)) == (
        initial_map,
        rebalanced_map,
    )
    with pytest.raises(FileExistsError):
        initial_map.rebalanced(docs_df, 3).save(spark, maps_dir)


@pytest.mark.usefixtures("large_table_paths")
def test_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    written_df = with_positions(
        SlotMap.plan(docs_df, 3).write(docs_df, str(tmp_path / "shards"))
    )
    assert to_multiset(written_df.select("doc_id", "text")) == Counter(
        make_edge_case_rows()
    )
    assert set(values(written_df, "_task", "_origin", "a.b")) == {("extra",) * 3}
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    positions = set(values(written_df, "shard", "position"))
    assert len(positions) == len(make_edge_case_rows()) and all(
        (shard, max(pos - 1, 0)) in positions for shard, pos in positions
    )


def test_handles_empty_input_and_rejects_zero_shards(spark, tmp_path):
    empty_df = documents(spark, [])
    slot_map = SlotMap.plan(empty_df, 4)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 1024)
    assert (
        with_positions(slot_map.write(empty_df, str(tmp_path / "shards"))).count() == 0
    )
    with pytest.raises(ValueError, match="0 shards"):
        SlotMap.plan(empty_df, 0)
