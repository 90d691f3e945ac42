"""Best-fit bin packing of pieces into training sequences, with residual bins merged hierarchically.

Pieces are distributed evenly across leaf nodes. Each leaf packs its pieces with best-fit decreasing
and emits its nearly full bins. Underfull bins are promoted to the parent as indivisible items and
packed again with those from sibling nodes, up to the root. Every node has the same item limit as a leaf.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcast.llm.corpus import unique_column_name
from nearcast.llm.joins import broadcast_if_small
from nearcast.operators.ordered import with_row_index
from nearcast.scratch import materialize

_PLACEMENT_SCHEMA = "node long, item long, length long, row long, bin long, offset long, fill long, goes_up boolean"


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    nearly_full: float = 0.99,
    node_items: int = 32_768,
    fan_in: int = 16,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and a `length` of at most `capacity`.

    The pieces in a sequence are contiguous, starting at offset 0. Every row is placed exactly once,
    including duplicates and rows with a null id; duplicates are spread across leaves if there are several.
    Ties are broken by a hash of the id, so the result does not depend on partitioning. A null length is
    treated as 0. Existing `sequence_id` and `offset` columns are replaced and all others are preserved.
    Empty input returns no rows.
    """
    if not 2 <= fan_in <= node_items:
        raise ValueError("fan_in must be from 2 to node_items")
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    pieces_with_id = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    n_pieces = pieces_with_id.count()
    n_nodes = max(1, math.ceil(n_pieces / node_items))

    length = F.zeroifnull("length").cast("long")
    piece_hash = F.xxhash64("doc_id", "piece")
    sizes = pieces_with_id.select(
        piece_hash.alias("draw"),
        "doc_id",
        "piece",
        length.alias("length"),
        F.col(row_id_col).alias("row"),
    )
    items = with_row_index(sizes, [], sizes.columns, "item").selectExpr(
        f"item % {n_nodes} AS node", "item", "length", "row"
    )

    def pack_node(table: pa.Table) -> pa.Table:
        return _pack_node(
            table, capacity, full=nearly_full * capacity, most_up=node_items // fan_in
        )

    levels = [
        materialize(items.groupBy("node").applyInArrow(pack_node, _PLACEMENT_SCHEMA))
    ]
    while n_nodes > 1:
        n_nodes = math.ceil(n_nodes / fan_in)
        items = (
            levels[-1]
            .where("goes_up")
            .selectExpr(f"node div {fan_in} AS node", "item", "fill AS length", "row")
        )
        levels.append(
            materialize(
                items.groupBy("node").applyInArrow(pack_node, _PLACEMENT_SCHEMA)
            )
        )

    placements = levels.pop()
    for level in reversed(levels):
        bin_mapping = placements.select("item", "bin", "offset").toDF(
            "bin", "merged_bin", "shift"
        )
        remapped_cols = {
            "bin": F.coalesce("merged_bin", "bin"),
            "offset": F.col("offset") + F.zeroifnull("shift"),
        }
        placements = level.join(bin_mapping, "bin", "left").withColumns(remapped_cols)
    assignments = placements.select(
        F.col("row").alias(row_id_col), F.col("bin").alias("sequence_id"), "offset"
    )
    return pieces_with_id.join(
        broadcast_if_small(assignments, n_pieces), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `length`, concatenated token `ids` and `pieces` metadata."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _pack_node(items: pa.Table, capacity: int, full: float, most_up: int) -> pa.Table:
    """Pack one node's items into bins. A bin takes the id of its first item, whose row represents it if promoted.

    At most `most_up` underfull bins are promoted to the parent. The emptiest are chosen because they
    are the most likely to fit together; the remaining bins become final sequences.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    if lengths[0] > capacity or lengths[-1] < 0:
        raise ValueError(f"every length must be from 0 to {capacity}")
    bin_idx, offset = _pack_best_fit(lengths.tolist(), capacity)
    fill = np.bincount(bin_idx, weights=lengths, minlength=len(bin_idx)).astype(
        np.int64
    )
    underfull = np.flatnonzero((bin_idx == np.arange(len(bin_idx))) & (fill < full))
    is_promoted = np.zeros(len(bin_idx), bool)
    is_promoted[underfull[np.argsort(fill[underfull], kind="stable")[:most_up]]] = True
    placement = {
        "bin": items["item"].take(bin_idx),
        "offset": offset,
        "fill": fill,
        "goes_up": is_promoted,
    }
    return pa.table(dict(zip(items.column_names, items.columns)) | placement)


def _pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin it fits in. Return each item's bin (its first item's index) and offset."""
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    placements = []
    for item_idx, length in enumerate(lengths):
        pos = bisect_left(free_spaces, length)
        if pos == len(free_spaces):
            free_space, bin_idx = capacity, item_idx
        else:
            free_space = free_spaces[pos]
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[pos]
        placements.append((bin_idx, capacity - free_space))
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_idx)
    bin_idx, offset = np.array(placements, np.int64).T
    return bin_idx, offset
