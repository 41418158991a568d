import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from pesoledger.llm.embeddings import (
    PivotIndex,
    measure_recall,
    find_near_duplicate_vectors,
)
from pesoledger.llm.pivots import Pivots
from pesoledger.llm.queries import embedding_groups
from tests.llm.support import compute_component_ids, with_conflicting_columns
from tests.support import to_multiset, create_df, index_by_key, values

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    components = compute_component_ids(ids.tolist(), np.argwhere(adjacency).tolist())
    return Counter(
        zip(
            ids.tolist(),
            adjacency.sum(axis=1).tolist(),
            components,
            (ids == components).tolist(),
        )
    )


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng, rows = np.random.default_rng(0), []
    for pair_id, vector in enumerate(rng.normal(size=(2000, 64))):
        neighbour = make_vector_at_cosine(
            rng, vector, 0.980001 if pair_id % 2 else 0.979999
        )
        rows += [
            (2 * pair_id, vector.tolist(), pair_id % 3),
            (2 * pair_id + 1, neighbour.tolist(), pair_id % 3),
        ]
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows)
    actual = index_by_key(find_near_duplicate_vectors(vectors_df), "vec_id", "n_links")
    exact = {vec_id: n_links for vec_id, n_links, _, _ in brute_force_clusters(rows)}
    assert all(actual[vec_id] <= n_links for vec_id, n_links in exact.items())
    assert sum(exact.values()) == 2000 and sum(actual.values()) >= 0.99 * 2000

    assert measure_recall(vectors_df, probes=4000) == sum(actual.values()) / 2000
    assert measure_recall(vectors_df, index=PivotIndex(postings=1, min_shared=11)) < 0.5


@pytest.mark.parametrize(("unrelated", "width"), [(0.85, 64), (0.9, 64), (0.9, 256)])
def test_index_stays_selective_with_high_baseline_similarity(
    spark, tmp_path, unrelated, width
):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=width)
    base_vectors = [
        make_vector_at_cosine(rng, centre, math.sqrt(unrelated)) for _ in range(1500)
    ]
    vectors = np.array(
        [
            *base_vectors,
            *(make_vector_at_cosine(rng, vector, 0.9801) for vector in base_vectors),
        ]
    )
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)],
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    linked_rows = values(embedding_groups(spark, str(tmp_path)).filter("n_links > 0"))
    assert all(row == (row[0], 1, row[0] % 1500, row[0] < 1500) for row in linked_rows)
    assert len(linked_rows) >= 0.95 * len(vectors)

    pivots = Pivots.choose(
        vectors_df.withColumnRenamed("vec_id", "digest"), 0.98, PivotIndex()
    )
    left_pivots, right_pivots = pivots.nearest(vectors)[
        rng.integers(len(vectors), size=(2, 20_000))
    ]
    assert pivots.index.are_candidates(left_pivots, right_pivots).mean() < 0.05


@pytest.mark.usefixtures("large_table_paths")
def test_dense_cluster_duplicates_and_chain_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(1)
    centre, duplicate, *chain = rng.normal(size=(3, 32))
    for _ in range(12):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.995))
    cluster = [make_vector_at_cosine(rng, centre, 0.995) for _ in range(300)]
    vectors = [
        *cluster,
        *cluster[:9],
        *[duplicate] * 200,
        *chain,
        *rng.normal(size=(400, 32)),
    ]
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(999).tolist(), vectors)
    ]
    rows.append((-1, centre.tolist(), 2))
    result_df = find_near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, rows), index=PivotIndex(tile_rows=40)
    )
    assert to_multiset(result_df) == brute_force_clusters(rows)


def test_splitting_long_posting_lists_does_not_change_approximate_results(spark):
    rng, rows = np.random.default_rng(3), []
    for group_id, vector in enumerate(rng.normal(size=(150, 32))):
        rows += [
            (4 * group_id + n, make_vector_at_cosine(rng, vector, 0.992).tolist(), 1)
            for n in range(4)
        ]
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows)
    make_low_recall_index = partial(PivotIndex, postings=3)
    unsplit_result, split_result = (
        to_multiset(
            find_near_duplicate_vectors(
                vectors_df, index=make_low_recall_index(tile_rows=tile_rows)
            )
        )
        for tile_rows in (4096, 8)
    )
    assert unsplit_result == split_result != brute_force_clusters(rows)


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unlinked_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unlinked_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [-1.0, 0.0], 1),
    ]
    linked_rows = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected = [
        (vec_id, 0, vec_id, vec_id is not None) for vec_id, _, _ in unlinked_rows
    ]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in linked_rows]
    assert to_multiset(
        find_near_duplicate_vectors(
            with_conflicting_columns(
                create_df(spark, VECTOR_SCHEMA, unlinked_rows + linked_rows)
            )
        )
    ) == Counter(expected)


def test_vectors_of_uncommon_dimension_are_compared_in_full_within_that_dimension(
    spark,
):
    rng = np.random.default_rng(2)
    rows = [
        (n, vector.tolist(), 1) for n, vector in enumerate(rng.normal(size=(200, 32)))
    ]
    for dimension in (9, 100_000):
        vector = rng.normal(size=dimension)
        neighbours = [
            make_vector_at_cosine(rng, vector, cosine) for cosine in (1, 0.999, 0.9)
        ]
        rows += [
            (-dimension - n, neighbour.tolist(), 1)
            for n, neighbour in enumerate(neighbours)
        ]
    linked_df = find_near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, rows)
    ).filter("n_links > 0")
    assert sorted(values(linked_df, "vec_id")) == [-100_001, -100_000, -10, -9]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_df(spark, VECTOR_SCHEMA, [])).count() == 0


def test_sample_clusters_match_brute_force(spark, sample):
    rows = values(spark.read.parquet(f"{sample}/embeddings.parquet"))
    assert to_multiset(embedding_groups(spark, sample)) == brute_force_clusters(rows)
