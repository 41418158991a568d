import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from pesoledger.llm.components import roots
from pesoledger.llm.tiles import group_into_tiles
from tests.llm.support import compute_component_ids
from tests.support import create_df, index_by_key, values


@pytest.mark.usefixtures("large_table_paths")
def test_finds_component_roots_in_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(400), 400)
    edges = [*pairwise(nodes[:30]), *((nodes[30], leaf) for leaf in nodes[31:200])]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(70)]
    roots_df = roots(
        create_df(spark, "node long, other long", [*edges, edges[0], (999, 999)])
    )
    expected = compute_component_ids(range(400), edges)
    assert index_by_key(roots_df, "node", "root") == {
        node: expected[node] for edge in edges for node in edge
    }


def test_bounded_tiles_cover_each_pair_in_a_large_group_exactly_once(spark):
    df = create_df(spark, "team int, id int", [(int(id >= 60), id) for id in range(65)])
    tiles_df = group_into_tiles(df, "team", ["id"], max_rows=10).applyInArrow(
        lambda tile: pa.table(
            {name: [tile[name].to_pylist()] for name in ("id", "piece")}
        ),
        "id array<long>, piece array<long>",
    )
    pair_counts = Counter()
    for ids, buckets in values(tiles_df):
        assert len(ids) <= 32
        pairs = combinations(sorted(zip(ids, buckets)), 2)
        pair_counts.update(
            (a, b)
            for (a, a_bucket), (b, b_bucket) in pairs
            if a_bucket != b_bucket or len(set(buckets)) == 1
        )
    assert pair_counts == Counter(
        [*combinations(range(60), 2), *combinations(range(60, 65), 2)]
    )
