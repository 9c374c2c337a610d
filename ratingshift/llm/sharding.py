"""Shard assignment using hierarchical weighted rendezvous hashing over regions, racks and shards.

At each level, every child gets an exponentially distributed arrival time, derived from a hash of the key and the
child's name, with a rate equal to its weight. The row goes to the child with the earliest arrival. Children are
selected in proportion to their weights and their samples are independent, so changing a weight only moves rows into
or out of a subtree that contains that weight.

A shard can also be *closed* (reserved or drained). It keeps its weight and samples but receives no rows. If the
earliest shard of a subtree is closed, the subtree is delayed by the gap to its earliest open shard. The exponential
distribution is memoryless, so open shards still fill in proportion to their weights, and opening a shard only moves
rows into that shard.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingshift.functions.sql import (
    with_columns,
    literal,
    aliased_columns,
    quoted,
    unique_column_name,
    struct,
)
from ratingshift.llm.expressions import let
from ratingshift.sources.scratch import checkpoint_table

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum over its shards, including closed ones."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    is_open: bool = True


def even_layout(
    shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, numbered from 0.

    The last region is padded with closed shards, so adding a shard only moves rows into the new shard, regardless of
    the shard count.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            is_open=number < shards,
        )
        for number in range(math.ceil(shards / shards_per_region) * shards_per_region)
    ]


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, determined only by the key and layout, and ``slot``, the row's zero-based index in its shard.

    Slots are contiguous and ordered by key, nulls first. Rows with the same key, including null keys and duplicate
    rows, share a shard and get consecutive slots ordered by content hash. Other columns can be of any type and are
    preserved unless named ``shard`` or ``slot``. Empty input produces empty output.

    No task has to hold a whole shard or all rows of a key: rows are range-partitioned and sorted, and slot offsets
    are computed from per-partition counts.
    """
    hash_col, partition_col, offset_col = (
        unique_column_name(df, name) for name in ("content", "task", "shift")
    )
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    sharded_df = with_columns(df, shard=shard_for_key(quoted(key), layout), slot="0L")
    sort_cols = ["shard", quoted(key), hash_col]
    # The input partition id lets even identical rows be split across ranges, and is stable across task retries.
    salted_df = with_columns(
        sharded_df,
        **{
            hash_col: f"xxhash64({', '.join(hashable_cols)})",
            partition_col: "spark_partition_id()",
        },
    )
    sorted_df = salted_df.repartitionByRange(
        *sort_cols, partition_col
    ).sortWithinPartitions(*sort_cols)
    indexed_df = checkpoint_table(
        with_columns(
            sorted_df,
            slot="monotonically_increasing_id()",
            **{partition_col: "spark_partition_id()"},
        )
    )

    # Ranges do not overlap, so there are fewer (shard, partition) groups than partitions plus shards.
    counts_df = indexed_df.groupBy("shard", partition_col).agg(
        *aliased_columns(lowest="min(slot)", n="count(*)")
    )
    preceding_rows_expr = "sum(n) OVER (PARTITION BY shard ORDER BY lowest) - n"
    offsets_df = counts_df.selectExpr(
        "shard", partition_col, f"{preceding_rows_expr} - lowest AS {offset_col}"
    )
    result_df = with_columns(
        indexed_df.join(F.broadcast(offsets_df), ["shard", partition_col]),
        slot=f"slot + {offset_col}",
    )
    return result_df.select(*map(quoted, sharded_df.columns))


def shard_for_key(key: str, layout: Sequence[Shard]) -> str:
    """Return a SQL expression for a key's shard number. Its cost scales with the fan-out, not the shard count.

    Raises:
        ValueError: If no shard is open, a shard number is duplicated or a weight is not positive.
    """
    if not any(shard.is_open for shard in layout):
        raise ValueError("A layout needs an open shard")
    if len({shard.number for shard in layout}) < len(layout) or not all(
        shard.weight > 0 for shard in layout
    ):
        raise ValueError("Shards need distinct numbers and positive weights")
    schema = "number INT"
    for _ in _LEVELS:
        schema = f"children ARRAY<STRUCT<name STRING, weight DOUBLE, all_open BOOLEAN, {schema}>>"
    tree_expr = f"from_json({literal(json.dumps({'children': _build_subtrees(layout)}))}, {literal(schema)})"
    return let(_select_shard(0), key_hash=f"xxhash64(string({key}))", parent=tree_expr)


def _build_subtrees(shards: Sequence[Shard], path: tuple = ()) -> list[dict]:
    shards_by_node: dict[str | int, list[Shard]] = {}
    for shard in shards:
        shards_by_node.setdefault(getattr(shard, _LEVELS[len(path)]), []).append(shard)
    return [
        {
            "name": json.dumps([*path, name]),
            "weight": math.fsum(shard.weight for shard in node_shards),
            "all_open": all(shard.is_open for shard in node_shards),
            **(
                {"number": name}
                if _is_leaf(len(path))
                else {"children": _build_subtrees(node_shards, (*path, name))}
            ),
        }
        for name, node_shards in shards_by_node.items()
    ]


def _select_shard(depth: int) -> str:
    """Return a SQL expression that descends from ``parent`` to a shard, taking the earliest arrival at each level."""
    arrivals = f"transform(parent.children, (node, i) -> {struct(arrival=_earliest_arrival_time(depth), place='i')})"
    earliest_child = f"parent.children[array_min({arrivals}).place]"
    return (
        f"{earliest_child}.number"
        if _is_leaf(depth)
        else let(_select_shard(depth + 1), parent=earliest_child)
    )


def _earliest_arrival_time(depth: int) -> str:
    """Return a SQL expression for the arrival time of the earliest open shard under ``node``."""
    sampled_time = f"-ln((shiftrightunsigned(xxhash64(key_hash, node.name), 12) + 0.5D) / {2**52}D) / node.weight"
    if _is_leaf(depth):
        delay = "double('inf')"
    else:
        min_over_children = "array_min(transform(node.children, node -> {}))".format
        delay = f"{min_over_children(_earliest_arrival_time(depth + 1))} - {min_over_children(sampled_time)}"
    return f"{sampled_time} + IF(node.all_open, 0D, {delay})"


def _is_leaf(depth: int) -> bool:
    return depth == len(_LEVELS) - 1
