import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np

from rentlens.llm.components import connected_components, union_components
from rentlens.llm.tasks import map_groups
from rentlens.llm.tiles import assign_tiles
from tests.llm.corpus import components


def test_union_components_uses_lowest_index_as_root():
    left, right = np.random.default_rng(1).integers(300, size=(2, 200))
    roots = np.arange(300)
    union_components(roots, left, right)
    assert dict(enumerate(roots)) == components(range(300), zip(left, right))


def test_connected_components_handles_long_chain_self_loops_and_nulls(spark):
    chain = random.Random(2).sample(range(-50, 150), 200)
    edges = [*pairwise(chain), (500, 501), (501, 500), (600, 600), (700, None)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        [(n, -50) for n in chain] + [(500, 500), (501, 500)]
    )


def test_connected_components_handles_high_degree_node(cramped):
    edges_df = cramped.createDataFrame(
        [(1000, leaf) for leaf in range(200)], "a long, b long"
    )
    assert Counter(
        row.component for row in connected_components(edges_df).collect()
    ) == {0: 201}


def test_pairs_with_different_or_null_labels_share_exactly_one_bounded_tile(spark):
    members = [(1, n, 7 if n < 150 else 8 if n < 160 else None) for n in range(190)]
    members += [(2, n, None) for n in range(5)] + [(3, n, 9) for n in range(60)]
    members_df = spark.createDataFrame(members, "group long, id long, label long")
    tiles = defaultdict(list)
    for row in assign_tiles(members_df.selectExpr("*", "1 AS weight"), 16).collect():
        tiles[row.group, row.low_block, row.high_block].append(row)

    pair_counts = Counter(
        (group, *sorted((a.id, b.id)))
        for (group, low, high), tile in tiles.items()
        for a, b in combinations(tile, 2)
        if (low == high or a.block != b.block)
        and (a.label is None or a.label != b.label)
    )
    candidate_pairs = [
        (a, b) for a, b in combinations(members, 2) if a[2] is None or a[2] != b[2]
    ]
    assert pair_counts == Counter(
        (a[0], a[1], b[1]) for a, b in candidate_pairs if a[0] == b[0]
    )
    assert max(map(len, tiles.values())) < 4 * 16
    assert len(tiles) <= 3 * 13 + 1


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    input_df = session.range(400).selectExpr("bigint(sqrt(id)) AS key")

    def compute_group_sizes(batch, bounds):
        return {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}

    actual = map_groups(
        input_df, ["key"], compute_group_sizes, "key long, size long"
    ).collect()
    assert sorted(map(tuple, actual)) == [(key, 2 * key + 1) for key in range(20)]
