"""Test hash-tree sharding: row distribution, rebalancing after layout changes, and slot numbering."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from ratingshift.llm.queries import NUM_SHARDS, shard_assignments
from ratingshift.llm.sharding import Shard, assign_shards, even_layout, shard_for_key
from ratingshift.session import default_settings
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.llm.tables import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)

NUM_KEYS = 40_000
UNEVEN_LAYOUT = [
    Shard(shard_id, f"r{shard_id // 6}", f"k{shard_id // 2 % 3}", 1 + shard_id % 3)
    for shard_id in range(16)
]


def compute_placements(spark, *layouts) -> np.ndarray:
    shard_exprs = (
        f"{shard_for_key('id', layout)} AS layout_{i}"
        for i, layout in enumerate(layouts)
    )
    return spark.range(NUM_KEYS).selectExpr(*shard_exprs).toPandas().to_numpy().T


def assert_proportional(shard_ids: np.ndarray, layout) -> None:
    weights = np.array([shard.weight * shard.is_open for shard in layout])
    expected = NUM_KEYS * weights / weights.sum()
    assert (
        abs(np.bincount(shard_ids, minlength=len(layout)) - expected)
        <= 4.5 * np.sqrt(expected)
    ).all()


def assert_contiguous_slots(sharded_df) -> None:
    for slots in (
        sharded_df.select("shard", "slot")
        .toPandas()
        .groupby("shard")["slot"]
        .apply(sorted)
    ):
        assert slots == list(range(len(slots)))


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    shard_counts = [1, 2, 7, 8, 9, 10, 24, 25, 26, 28, 29]
    placements = dict(
        zip(
            shard_counts,
            compute_placements(spark, *map(even_layout, shard_counts)),
            strict=True,
        )
    )
    for num_shards, shard_ids in placements.items():
        assert_proportional(shard_ids, even_layout(num_shards))
        if num_shards + 1 in placements:
            assert set(
                placements[num_shards + 1][placements[num_shards + 1] != shard_ids]
            ) == {num_shards}


def test_distribution_follows_weights_and_draining_shard_moves_only_its_rows(spark):
    drained_layout = [
        replace(shard, is_open=shard.number != 5) for shard in UNEVEN_LAYOUT
    ]
    before, reordered, after = compute_placements(
        spark, UNEVEN_LAYOUT, UNEVEN_LAYOUT[::-1], drained_layout
    )
    assert_proportional(before, UNEVEN_LAYOUT)
    assert_proportional(after, drained_layout)
    assert (before == reordered).all() and set(before[before != after]) == {5}


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees(spark):
    reweighted_layout = [replace(UNEVEN_LAYOUT[0], weight=4.0), *UNEVEN_LAYOUT[1:]]
    before, after = compute_placements(spark, UNEVEN_LAYOUT, reweighted_layout)
    assert_proportional(after, reweighted_layout)
    common_ancestor_depth = np.array([3, 2, 1, 1, 1, 1] + [0] * 10)
    moved = before != after
    assert (
        moved.any()
        and (
            common_ancestor_depth[after[moved]] > common_ancestor_depth[before[moved]]
        ).all()
    )


@pytest.mark.parametrize(
    "layout", [[], [UNEVEN_LAYOUT[0]] * 2, [replace(UNEVEN_LAYOUT[0], weight=0)]]
)
def test_rejects_invalid_layouts(layout):
    with pytest.raises(ValueError, match="(?i)shard"):
        shard_for_key("id", layout)


def test_skewed_key_numbering_is_distributed_and_independent_of_partitioning(spark):
    def shard_skewed_rows(num_partitions: int):
        df = spark.range(24_000, numPartitions=num_partitions).selectExpr(
            "IF(id % 2 = 0, NULL, id % 999) AS doc_id"
        )
        return assign_shards(df, even_layout(3))

    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = shard_skewed_rows(16)
    assert_contiguous_slots(sharded_df)
    assert (
        sharded_df.selectExpr("spark_partition_id()").toPandas().value_counts().max()
        < 24_000 / 4
    )
    assert_same_rows(sharded_df, shard_skewed_rows(1))


def test_handles_map_columns_clashing_columns_and_empty_tables(spark):
    docs = make_documents(spark, [None, "", "é" * 1_000_000])
    docs = docs.selectExpr("*", "map(1, 2) AS extra", "'x' AS shard", "1 AS SLOT")
    sharded_df = assign_shards(with_clashing_columns(docs), even_layout(1))
    assert_clashing_columns_preserved(sharded_df)
    assert_same_rows(
        sharded_df.selectExpr("length(text)", "shard", "slot"),
        [(None, 0, 0), (0, 0, 1), (1_000_000, 0, 2)],
    )
    assert assign_shards(make_documents(spark, []), even_layout(4)).isEmpty()


def test_shard_assignments_covers_every_document(spark, data_dir):
    sharded_df = shard_assignments(spark, data_dir)
    docs = to_tuples(
        run_sql(data_dir, "SELECT doc_id, encode(coalesce(text, '')) FROM documents")
    )
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content), "key")
        for doc_id, content in docs
    ]
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_contiguous_slots(sharded_df)
    rows = sharded_df.collect()
    assert {row.shard for row in rows} == set(range(NUM_SHARDS))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {
        NUM_SHARDS
    }
