import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, lpad, xxhash64
from xxhash import xxh64

from pesoledger.llm import vantage
from pesoledger.llm.queries import simhash_groups
from pesoledger.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_pairs,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, create_df, values


def compute_fingerprint(text):
    words = split_words(text)
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, len(words) > 0))
    ]
    hashes = np.array(
        [xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def close(fingerprints, radius=3):
    fingerprints = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1)
    ).tolist()


def brute_force_clusters(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_fingerprint(text) for _, text in rows]
    return Counter(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            compute_component_ids(ids, close(fingerprints)),
        )
    )


def make_clustered_fingerprints():
    """Generate random walks of up to five bit flips per step, plus a cluster too dense to split."""
    rng, fingerprints = random.Random(1), set()
    for _ in range(700):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 5)):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    fingerprints |= {
        value ^ (low | high << 40) for low in range(16) for high in range(32)
    }
    return sorted(value - 2**63 for value in fingerprints)


@pytest.fixture
def many_shards(monkeypatch):
    monkeypatch.setattr(vantage, "MIN_SHARD_POINTS", 100)
    monkeypatch.setattr(vantage, "MAX_SHARD_POINTS", 200)


def test_simhash_groups_match_brute_force_on_sample_corpus(spark, sample):
    expected = brute_force_clusters(
        values(spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text")
    )
    assert to_multiset(simhash_groups(spark, sample)) == expected
    assert len({component for _, _, component in expected}) < len(expected)


@pytest.mark.parametrize(
    ("radius", "shards"), [(3, True), (6, True), (3, False), (0, False)]
)
def test_find_close_pairs_matches_brute_force(spark, request, radius, shards):
    if shards:
        request.getfixturevalue("many_shards")
    fingerprints = make_clustered_fingerprints()
    pairs_df = vantage.find_close_pairs(
        create_df(spark, "node long", [(value,) for value in fingerprints * 2]), radius
    )
    assert sorted(values(pairs_df)) == [
        (fingerprints[a], fingerprints[b]) for a, b in close(fingerprints, radius)
    ]


def test_vantage_point_tree_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    leaves = vantage.HammingSpace(vantage.HALF_MASKS[0], reach=1).leaves(points)
    assert sum(len(leaf) ** 2 for leaf in leaves) < 0.02 * len(points) ** 2


@pytest.mark.usefixtures("many_shards")
def test_spanning_links_preserve_components_with_fewer_edges(spark):
    fingerprints = make_clustered_fingerprints()
    edges = values(
        vantage.find_spanning_links(
            create_df(spark, "node long", [(v,) for v in fingerprints]), 3
        )
    )
    index_pairs = np.searchsorted(fingerprints, edges).tolist()
    assert compute_component_ids(fingerprints, index_pairs) == compute_component_ids(
        fingerprints, close(fingerprints)
    )
    assert len(edges) < len(close(fingerprints)) / 5


@pytest.mark.usefixtures("large_table_paths")
def test_deduplicates_edge_cases_and_large_duplicate_group(spark):
    base = generate_text("base", 400)
    rows = [*make_edge_case_rows(), *((100 + n, base) for n in range(200))]
    rows += [(500 + n, f"{base} {generate_text(n, 2)}") for n in range(40)]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_clusters(rows)
    assert to_multiset(near_duplicate_groups(docs)) == expected

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representative_indices = compute_component_ids(
        range(len(rows)), close([compute_fingerprint(text) for _, text in rows])
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        rows[i] for i in set(representative_indices)
    )


def test_near_duplicate_pairs_use_representative_doc_ids(spark):
    base = generate_text("base", 2000)
    variants = {f"{base} {generate_text(seed, 20)}" for seed in range(9)}
    distances = {
        text: (compute_fingerprint(base) ^ compute_fingerprint(text)).bit_count()
        for text in variants
    }
    expected_distance, nearest_variant = min(
        (distance, text) for text, distance in distances.items() if distance
    )
    docs = documents(spark, [(4, base), (2, base), (3, nearest_variant), (1, "other")])
    ((left_id, right_id, distance),) = values(near_duplicate_pairs(docs))
    assert ({left_id, right_id}, distance) == ({2, 3}, expected_distance)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    expected_df = spark.range(1).select(
        lower(lpad(F.hex(xxhash64(lit("É b"))), 16, "0"))
    )
    assert values(
        near_duplicate_groups(documents(spark, [(1, " É\tB")])), "fingerprint"
    ) == values(expected_df)


def test_empty_input_returns_no_rows(spark):
    for operator in (near_duplicate_groups, near_duplicate_pairs, drop_near_duplicates):
        assert operator(documents(spark, [])).count() == 0
