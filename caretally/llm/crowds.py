"""Pre-cluster large groups of near duplicates in linear time, before the similarity join splits them into tiles.

A bucket is *oversized* if it spans several blocks. Both functions take one row per `node` in an oversized bucket: its
`text`, `signature` and `bucket`, the bucket's block count (`sides`), and a random `position` in [0, `sides`). They
assign a `cluster` to some of the nodes, and pairs within a cluster can be skipped. All other pairs are still compared,
so clustering affects only the amount of remaining work, never the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    lit,
    sequence,
)

from caretally.llm.minhash import SimilarityConfig, lowest_connected
from caretally.operators.graphs import connected_components
from caretally.workspace import keeps_only_result

WINDOW_OVERLAP = 1 / 8


@keeps_only_result
def cliques(crowds: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find clusters in which every pair is linked, so links can be counted without pairwise comparison.

    A bucket's centroid is the set of shingles present in most texts of its first block. Jaccard distance satisfies the
    triangle inequality, so all texts within half the maximum distance of the centroid are linked to each other.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        shingle_sets = list(similarity.shingle_sets(block["text"].combine_chunks()))
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        centroid = pa.array([shingles[2 * doc_freqs > len(shingle_sets)].tobytes()])
        return (
            block.select(["bucket", "sides"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def filter_near_centroid(block: pa.Table, centroids: pa.Table) -> pa.Table:
        members = pa.table({"node": block["node"], "cluster": block["bucket"]})
        if not len(block) or not len(centroids):
            return members.slice(0, 0)
        centroid = np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
        shingle_sets = similarity.shingle_sets(block["text"].combine_chunks())
        return members.filter(
            [
                similarity.is_within_half_distance(shingles, centroid)
                for shingles in shingle_sets
            ]
        )

    blocks = crowds.select(
        "bucket", floor("position").alias("side"), "sides", "node", "text"
    )
    first_blocks = blocks.filter(col("side") == 0).groupBy("bucket")
    centroids = first_blocks.applyInArrow(
        compute_centroid, "bucket bigint, sides bigint, centre binary"
    )
    centroids = centroids.withColumn(
        "side", explode(sequence(lit(0), col("sides") - 1))
    )
    cogrouped = blocks.groupBy("bucket", "side").cogroup(
        centroids.groupBy("bucket", "side")
    )
    return cogrouped.applyInArrow(filter_near_centroid, "node bigint, cluster bigint")


def connected_clusters(crowds: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster nodes into connected components of verified links.

    This handles looser groups than `cliques`, but gives only duplicate class membership, not link counts. Each node is
    compared within its own block. Adjacent blocks overlap so that their components can be merged.
    """

    def find_edges(window: pa.Table) -> pa.Table:
        window = window.sort_by("node")
        node_ids = window["node"].to_numpy()
        links = similarity.links(window, np.triu_indices(len(window), 1))
        return pa.table(
            {"a": node_ids, "b": node_ids[lowest_connected(len(window), links)]}
        )

    own_block = floor("position")
    overlap_block = floor(col("position") + WINDOW_OVERLAP) % col("sides")
    window_id = explode(array_distinct(array(own_block, overlap_block))).alias("window")
    windows = crowds.select("bucket", window_id, "node", "signature", "text").groupBy(
        "bucket", "window"
    )
    return connected_components(
        windows.applyInArrow(find_edges, "a bigint, b bigint")
    ).toDF("node", "cluster")
