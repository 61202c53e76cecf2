"""Compute exact link counts and duplicate classes from candidate clusters, without materializing pairs.

Exact duplicates are first collapsed into a single *node*, and a similarity search then proposes clusters of nodes.
Each node is assigned to one home block of bounded size, and two blocks form a *tile* if they share a cluster. A pair
of nodes occurs only in the tile of their home blocks, so it is compared once however many clusters contain it, and a
skewed cluster is split into many tiles of equal cost. Each tile emits counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, first, greatest, lit

from shardfit.llm.arrays import groups, label_components
from shardfit.llm.components import connected_components
from shardfit.llm.frames import (
    broadcast_join_if_small,
    repartition_and_sort,
    materialize,
    with_group_aggregates,
)

# Target size of a home block: about BLOCK_NODES nodes, or fewer if their contents reach BLOCK_BYTES.
BLOCK_NODES = 1024
BLOCK_BYTES = 2**22

# Takes two content arrays, possibly the same object, and returns a matrix indicating which pairs are linked.
Comparison = Callable[[pa.Array, pa.Array], np.ndarray]


def collapse_exact_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows with a unique ``id`` into ``members`` and ``nodes``, treating equal ``fingerprint`` as equal content.

    ``nodes`` has one row per fingerprint: ``node`` (its minimum id), ``copies`` and the remaining columns.
    ``members`` has ``id, node, copies`` for every row. A row with a null fingerprint is a singleton, not in ``nodes``.
    """
    df = materialize(df)
    other_columns = [
        first(name).alias(name)
        for name in df.columns
        if name not in ("id", "fingerprint")
    ]
    by_fingerprint = df.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(
            F.min("id").alias("node"), count("*").alias("copies"), *other_columns
        )
    )
    duplicates = nodes.filter("copies > 1").select("fingerprint", "node", "copies")
    members = broadcast_join_if_small(
        df.select("id", "fingerprint"), duplicates, ["fingerprint"], "left"
    )
    return members.selectExpr(
        "id", "nvl(node, id) AS node", "nvl(copies, 1) AS copies"
    ), nodes.drop("fingerprint")


def verify_clusters(
    clusters: DataFrame,
    nodes: DataFrame,
    fetch_content: Callable[[DataFrame], DataFrame],
    compare: Comparison,
) -> DataFrame:
    """Run the exact comparison on all nodes that share a cluster. Return ``node, n_links, root`` per tile and node.

    ``clusters`` has ``cluster, node``, and ``nodes`` has ``node, copies, n_bytes``. ``fetch_content`` maps a DataFrame
    of requested nodes to ``node, content``. ``n_links`` counts linked rows, including their exact duplicates.
    """
    clusters = materialize(clusters.select("cluster", "node").distinct())
    anchors = clusters.groupBy("node").agg(F.min("cluster").alias("anchor"))
    anchored_nodes = materialize(
        anchors.join(nodes.select("node", "copies", "n_bytes"), "node")
    )
    padded_bytes = F.sum(greatest("n_bytes", lit(BLOCK_BYTES // BLOCK_NODES)))
    with_block_counts = with_group_aggregates(
        anchored_nodes, "anchor", "node", n_blocks=ceil(padded_bytes / BLOCK_BYTES)
    )
    home_blocks = materialize(
        with_block_counts.selectExpr(
            "node", "copies", "xxhash64(anchor, pmod(xxhash64(node), n_blocks)) AS home"
        )
    )

    cluster_blocks = (
        clusters.join(home_blocks, "node")
        .selectExpr("cluster", "home AS away")
        .distinct()
    )
    target_blocks = (
        broadcast_join_if_small(clusters, cluster_blocks, ["cluster"])
        .select("node", "away")
        .distinct()
    )
    replicated_nodes = home_blocks.join(
        fetch_content(home_blocks.select("node")), "node"
    ).join(target_blocks, "node")
    tiles = replicated_nodes.selectExpr(
        "xxhash64(least(home, away), greatest(home, away)) AS tile",
        "home <= away AS is_left",
        "home >= away AS is_right",
        "node",
        "copies",
        "content",
    )
    kernel = partial(_compare_tiles, compare)
    return materialize(
        repartition_and_sort(tiles, "tile", "node").mapInArrow(
            kernel, "node long, n_links long, root long"
        )
    )


def _compare_tiles(
    compare: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in groups(batches, "tile"):
        node = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        content = tile["content"]
        left, right = (
            np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
            for side in ("is_left", "is_right")
        )
        if len(left) == len(right) == len(tile):
            adjacency = np.triu(compare(content, content), 1)
        else:
            adjacency = compare(content.take(left), content.take(right))
        rows, columns = np.nonzero(adjacency)
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += adjacency @ copies[right]
        n_links[right] += copies[left] @ adjacency
        root = label_components(node, left[rows], right[columns])
        yield pa.record_batch({"node": node, "n_links": n_links, "root": root}).filter(
            n_links > 0
        )


def assign_duplicate_classes(members: DataFrame, verified: DataFrame) -> DataFrame:
    """Return ``id, n_links, class_id`` per member: its degree and the minimum id in its connected component."""
    degrees = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = degrees.join(
        connected_components(verified.select("node", "root")), "node", "left"
    )
    return broadcast_join_if_small(members, linked_nodes, ["node"], "left").selectExpr(
        "id",
        "nvl(n_links, 0) + copies - 1 AS n_links",
        "nvl(component, node) AS class_id",
    )
