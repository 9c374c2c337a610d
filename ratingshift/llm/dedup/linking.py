"""Cluster similar shingle sets from their sketches, without enumerating the pairs in any LSH bucket.

Sets that share a band, directly or transitively, form a *candidate component*, and no link crosses its boundary.
Nearly all candidate components fit in one block and are processed by a single task. An oversized (``crowded``) one,
such as a huge cluster of near duplicates or all pages with the same boilerplate, is reduced in three lossless steps:

1. Prefix filtering: two linked sets must share one of their rarest shingles, so the component is split on those, and
   sets with too many unique shingles are pruned.
2. Every set is compared with the *pivot*, the most representative set. Its matches form the *core* and need not be
   compared with each other.
3. Only the remaining *unmatched* sets are compared with all other sets, in tiles of two blocks.

Tables joined on a potentially skewed key are materialized first, so adaptive query execution can split the join.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from ratingshift.functions.sql import array, with_columns, aliased_columns, struct
from ratingshift.llm.batches import list_array, with_text_columns
from ratingshift.llm.dedup.components import connected_components
from ratingshift.llm.dedup.setsketch import REGISTER
from ratingshift.llm.dedup.similarity import (
    LINK_SCHEMA,
    Similarity,
    link_tile,
    shingle_sets,
)
from ratingshift.operators.joins import join_lookup
from ratingshift.sources.scratch import checkpoint_table

BLOCK_SETS = 1000
SHINGLES_PER_BLOCK = 2_000_000

# The columns that identify a document.
IDENTITY_COLUMNS = ["id", "text_hash"]

Materializer = Callable[[DataFrame], DataFrame]


def find_similar_components(
    sets: DataFrame, texts: DataFrame, similarity: Similarity, materialize: Materializer
) -> DataFrame:
    """Return ``node`` and ``component`` for every set that is linked to another.

    Args:
        sets: One row per distinct set: ``node``, ``n_shingles``, ``registers`` and a document's ``IDENTITY_COLUMNS``.
        texts: ``IDENTITY_COLUMNS`` and ``text`` for all documents. Only the candidates' texts are fetched.
        similarity: The settings that determine when two sets are linked.
        materialize: Writes a DataFrame to storage and reads it back, retaining it for as long as the result is needed.
    """
    candidate_components = _find_candidate_components(sets, similarity)
    candidates = checkpoint_table(
        sets.select("node", "n_shingles", *IDENTITY_COLUMNS).join(
            candidate_components, "node"
        )
    )
    size_flags = checkpoint_table(
        candidates.groupBy("component").agg(
            *aliased_columns(crowded=f"{_blocks()} > 1")
        )
    )
    candidate_texts = join_lookup(
        texts, candidates.join(size_flags, "component"), IDENTITY_COLUMNS
    )
    members = materialize(
        candidate_texts.drop(*IDENTITY_COLUMNS).dropDuplicates(["node"])
    )

    small_components = with_columns(
        members.filter("NOT crowded"),
        tile="0",
        probe="true",
        target="true",
        core="false",
    )
    components = _link_tiles(small_components, similarity).withColumnRenamed(
        "other", "component"
    )
    if not size_flags.filter("crowded").count():
        return components
    large_components = materialize(
        _split_by_rare_shingles(
            members.filter("crowded").drop("component"), similarity, materialize
        )
    )
    return components.unionByName(
        connected_components(_link_large_components(large_components, similarity))
    )


def _find_candidate_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Find components by connecting every set to the smallest node in each of its LSH buckets, one edge per member."""
    band_bytes = similarity.band_registers * REGISTER.itemsize
    band_hashes = (
        f"xxhash64({band}, substr(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    )
    node_buckets = sets.select(
        "node", *aliased_columns(bucket=f"explode({array(band_hashes)})")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        *aliased_columns(other="min(node)", n="count(*)")
    )
    return connected_components(
        node_buckets.join(checkpoint_table(buckets.filter("n > 1").drop("n")), "bucket")
    )


def _split_by_rare_shingles(
    members: DataFrame, similarity: Similarity, materialize: Materializer
) -> DataFrame:
    """Return the sets that pass prefix filtering, with their new ``component`` and its ``blocks`` and ``pivot``."""
    shingled = with_text_columns(
        members,
        "text",
        "shingles ARRAY<BIGINT>",
        lambda: partial(_compute_shingles, similarity),
    )
    node_shingles = shingled.selectExpr(
        "node", "n_shingles", "explode(shingles) AS shingle"
    )
    frequencies = materialize(
        node_shingles.groupBy("shingle").agg(
            *aliased_columns(frequency="count(*)", other="min(node)")
        )
    )
    rank = "row_number() OVER (PARTITION BY node ORDER BY frequency, shingle)"
    ranked = with_columns(node_shingles.join(frequencies, "shingle"), rank=rank)
    # A match lacks at most (100 - percent)% of a set's shingles, so the rarest shared shingle is in both prefixes.
    prefixes = materialize(
        ranked.filter(
            f"100 * (rank - 1L) <= {100 - similarity.percent} * n_shingles"
        ).drop("shingle", "rank")
    )

    node_stats = prefixes.groupBy("node").agg(
        *aliased_columns(
            n_shingles="max(n_shingles)",
            own="count_if(frequency = 1)",
            typicality="avg(frequency)",
        )
    )
    node_stats = checkpoint_table(
        node_stats.join(connected_components(prefixes), "node")
    )
    component_stats = node_stats.groupBy("component").agg(
        *aliased_columns(
            blocks=_blocks(),
            least_own="min(own)",
            pivot="max_by(node, struct(-own, typicality, node))",
        )
    )
    # Shingles unique to one set count towards every union but no intersection, which bounds its Jaccard similarity.
    candidates = node_stats.join(checkpoint_table(component_stats), "component").filter(
        f"100 * (n_shingles - own) >= {similarity.percent} * (n_shingles + least_own)"
    )
    return members.join(
        candidates.select("node", "component", "blocks", "pivot"), "node"
    )


def _link_large_components(members: DataFrame, similarity: Similarity) -> DataFrame:
    members = with_columns(members, block="pmod(xxhash64(node), blocks)")
    all_blocks = "sequence(0L, blocks - 1)"
    pivot_tiles = with_columns(
        members, tile=f"explode(IF(node = pivot, {all_blocks}, array(block)))"
    )
    pivot_tiles = with_columns(
        pivot_tiles, probe="node = pivot", target="node != pivot", core="node = pivot"
    )
    core_links = checkpoint_table(_link_tiles(pivot_tiles, similarity).distinct())

    flagged = members.join(
        core_links.selectExpr("node", "true AS core"), "node", "left"
    ).fillna(False, ["core"])
    unmatched_block_counts = checkpoint_table(
        flagged.filter("NOT core")
        .groupBy("component")
        .agg(*aliased_columns(stray_blocks=_blocks()))
    )
    with_blocks = with_columns(
        flagged.join(unmatched_block_counts, "component"),
        stray_block="IF(core, -1L, pmod(xxhash64(node), stray_blocks))",
    )
    target_tiles = f"transform(sequence(0L, stray_blocks - 1), i -> {struct(probes='i', targets='block')})"
    probe_tiles = f"transform(array_remove({all_blocks}, block), i -> {struct(probes='stray_block', targets='i')})"
    tiled = with_columns(
        with_blocks,
        tile=f"explode(IF(core, {target_tiles}, concat({target_tiles}, {probe_tiles})))",
    )
    tiled = with_columns(
        tiled, probe="tile.probes = stray_block", target="tile.targets = block"
    )
    return core_links.unionByName(_link_tiles(tiled, similarity))


def _link_tiles(tiled: DataFrame, similarity: Similarity) -> DataFrame:
    # A single struct key stops Spark reusing a partitioning by component, which would send all its tiles to one task.
    tiles = tiled.selectExpr(
        "struct(component, tile) AS tile", "node", "text", "probe", "target", "core"
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: link_tile(similarity, tile), LINK_SCHEMA
    )


def _blocks() -> str:
    """Return an aggregate expression for the number of blocks needed to hold a group of sets."""
    return f"ceil(greatest(count(*) / {BLOCK_SETS}, sum(n_shingles) / {SHINGLES_PER_BLOCK}))"


def _compute_shingles(similarity: Similarity, texts: pa.Array) -> list[pa.Array]:
    return [
        list_array(
            [shingles.view("int64") for shingles in shingle_sets(similarity, texts)]
        )
    ]
