"""A Jaccard self-join on word shingles with Bayesian candidate pruning (Satuluri and Parthasarathy, 2012).

1. Documents with identical shingle sets (*copies*) are collapsed into one node, regardless of their number.
2. Nodes that match on a band of MinHash values are assigned to the same LSH bucket.
3. In an oversized bucket, one linear pass finds *clusters* of nodes that need not be compared; see `crowds`.
4. For all other pairs in a bucket, signatures are compared incrementally, and unlikely pairs are pruned early.
5. The remaining pairs are verified exactly on their texts.
6. Links (matching pairs) are counted, and each connected component becomes a duplicate class.

Pairs are never materialized as rows. Steps 4 and 5 operate on *tiles*, each comparing one size-limited block of nodes
with another. A tile emits one row per node, so a bucket or near-duplicate group of any size is distributed over many
tasks without losing links. In step 5 each node belongs to exactly one block, chosen to co-locate most similar nodes.
Each pair is therefore verified once, however many bands it shares, and a text is shuffled once for each block in which
it has a candidate match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from caretally.llm.crowds import cliques, connected_clusters
from caretally.llm.minhash import (
    HASH_BYTES,
    Pairs,
    SimilarityConfig,
    lowest_connected,
    to_signature_matrix,
)
from caretally.llm.text import iter_text_blocks, text_or_empty
from caretally.operators.graphs import connected_components
from caretally.operators.rows import create_small_df
from caretally.workspace import keeps_only_result, materialize

NODES_PER_BLOCK = 400
BLOCK_TEXT_BYTES = 4 << 20

_NO_CLUSTER = -1

ClusteringFn = Callable[[DataFrame, SimilarityConfig], DataFrame]


@keeps_only_result
def similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Group near duplicates into classes, returning `doc_id`, `class_id`, `n_links` and `n_copies` for each input row.

    `n_links` counts the other rows whose similarity to this one is at or above the threshold; `n_copies` of them have
    an identical shingle set. `class_id` is the lowest `doc_id` in the row's connected component.

    Words are compared without normalisation, and texts are never truncated. A text of under five words is a single
    shingle, so null, empty and blank texts are copies of each other. Rows with null or duplicate ids are treated as
    ordinary documents; a class with only null ids has a null `class_id`. Empty input gives an empty result.
    """
    sketches = _compute_sketches(docs, similarity)
    classes = materialize(
        _assign_duplicate_classes(
            docs, _build_nodes(sketches, block_nodes), similarity, cliques
        ),
        "classes",
    )
    return sketches.join(classes.drop("key"), "fingerprint").select(
        "key.doc_id", col("first.doc_id").alias("class_id"), "n_links", "n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    keep: Sequence[str] = ("doc_id", "text"),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Deduplicate `docs` to the row with the lowest `doc_id` per `similarity_join` class, returning the `keep` columns.

    Null ids sort last. Ties on the id are broken by a hash of the text, then by a hash of the `keep` columns.
    """
    keyed_rows = docs.select(_row_key(), struct(*keep).alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(xxhash64("row")))
    # Spark also applies this window limit before the shuffle, so a heavily duplicated row does not cause skew.
    deduplicated = keyed_rows.withColumn("place", row_number).filter(col("place") == 1)
    # The join reuses that shuffle. A semi join would too, but Spark would push it down below the limit.
    return deduplicated.join(
        _first_of_each_class(docs, similarity, block_nodes), "key"
    ).select("row.*")


@keeps_only_result
def _first_of_each_class(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    classes = _assign_duplicate_classes(
        docs,
        _build_nodes(_compute_sketches(docs, similarity), block_nodes),
        similarity,
        connected_clusters,
    )
    return classes.filter(col("key") == col("first")).select("key")


def _row_key() -> Column:
    """Build a join key that identifies a row even if its id is null or duplicated. Null ids sort last."""
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    # Cast to the type the key has after it is written. Mismatched join key types would cost an extra shuffle.
    return key.cast(
        "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"
    ).alias("key")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = list(similarity.shingle_sets(block["text"]))
            fingerprints = map(xxhash.xxh3_128_digest, shingle_sets)
            signatures = map(similarity.signature, shingle_sets)
            columns = {"fingerprint": list(fingerprints), "signature": list(signatures)}
            yield pa.record_batch(
                {"key": block["key"], "bytes": block["bytes"], **columns}
            )

    texts = docs.select(_row_key(), text_or_empty()).withColumn(
        "bytes", octet_length("text")
    )
    schema = (
        texts.drop("text")
        .schema.add("fingerprint", "binary")
        .add("signature", "binary")
    )
    return materialize(texts.mapInArrow(sketch_batches, schema), "sketches")


def _build_nodes(sketches: DataFrame, block_nodes: int) -> DataFrame:
    """Build one `node` per `fingerprint`, with its `copies`, lowest `key`, `signature` and block `load` in bytes."""
    grouped = sketches.groupBy("fingerprint").agg(
        F.min(struct("key", "bytes", "signature")).alias("lowest"),
        count("*").alias("copies"),
    )
    load = greatest("lowest.bytes", lit(BLOCK_TEXT_BYTES // block_nodes)).alias("load")
    node_id = monotonically_increasing_id().alias("node")
    return materialize(
        grouped.select(
            node_id, "fingerprint", "copies", "lowest.key", "lowest.signature", load
        ),
        "nodes",
    )


def _assign_duplicate_classes(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    clustering: ClusteringFn,
) -> DataFrame:
    """Return each `fingerprint` with its lowest row `key`, its class's lowest key (`first`), `n_copies` and `n_links`.

    `n_links` counts every pair within a cluster as a link, so it is only valid if `clustering` is `cliques`.
    """
    links = _links(docs, nodes, similarity, clustering)
    degrees = links.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    linked_nodes = degrees.join(
        connected_components(links.selectExpr("node AS a", "lowest AS b")), "node"
    )
    linked_nodes = materialize(
        linked_nodes.join(nodes.select("node", "key"), "node"), "linked-nodes"
    )
    representatives = materialize(
        linked_nodes.groupBy("component").agg(F.min("key").alias("first")),
        "class-firsts",
    )
    return nodes.join(
        linked_nodes.drop("key").join(representatives, "component"), "node", "left"
    ).select(
        "fingerprint",
        "key",
        coalesce("first", "key").alias("first"),
        (col("copies") - 1 + zeroifnull("linked_rows")).alias("n_links"),
        (col("copies") - 1).alias("n_copies"),
    )


@keeps_only_result
def _links(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    clustering: ClusteringFn,
) -> DataFrame:
    """Return each `node`'s `linked_rows` count and `lowest` connected node within each of its tiles or its cluster."""
    bucketed_nodes = materialize(
        _find_shared_buckets(nodes, similarity).join(nodes.drop("fingerprint"), "node"),
        "placed-nodes",
    )
    texts = _fetch_texts(docs, bucketed_nodes)
    oversized_members = texts.filter(col("bucket").isNotNull()).withColumn(
        "position", _uniform_node_hash() * col("sides")
    )
    empty_clusters = create_small_df(
        docs.sparkSession, [], "node bigint, cluster bigint"
    )
    clusters = (
        empty_clusters
        if oversized_members.isEmpty()
        else clustering(oversized_members, similarity)
    )
    clustered_nodes = materialize(
        bucketed_nodes.drop("key").join(clusters, "node", "left"), "clustered-nodes"
    )

    cluster_totals = clustered_nodes.filter(col("cluster").isNotNull()).groupBy(
        "cluster"
    )
    cluster_totals = materialize(
        cluster_totals.agg(
            F.min("node").alias("lowest"), F.sum("copies").alias("rows")
        ),
        "cluster-totals",
    )
    intra_cluster_links = clustered_nodes.join(cluster_totals, "cluster").selectExpr(
        "node", "lowest", "rows - copies AS linked_rows"
    )
    return intra_cluster_links.unionByName(
        _verify_candidates(
            texts,
            _prune_buckets(_assign_bucket_members(clustered_nodes), similarity),
            similarity,
        )
    )


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `buckets` and primary (lowest) bucket, `home`, of each `node` that shares a band with another.

    A bucket's id is its lowest node id. Node ids are effectively random, so bands with mostly the same members merge
    while unrelated ones rarely do. Each bucket is then remapped to that node's primary bucket. The many bands of a
    near-duplicate group thus collapse into one bucket, which is searched once.
    """
    band_bytes = similarity.band_hashes * HASH_BYTES
    band_keys = [
        xxhash64(lit(i), substring("signature", i * band_bytes + 1, band_bytes))
        for i in range(similarity.bands)
    ]
    bands = nodes.select("node", explode(array(*band_keys)).alias("value"))
    shared_bands = (
        bands.groupBy("value")
        .agg(F.min("node").alias("lowest"), count("*").alias("size"))
        .filter("size > 1")
    )
    band_members = bands.join(
        materialize(shared_bands.drop("size"), "shared-bands"), "value"
    )
    node_buckets = materialize(
        band_members.groupBy("node").agg(collect_set("lowest").alias("names")),
        "band-names",
    )
    primary_buckets = node_buckets.select(
        col("node").alias("name"), array_min("names").alias("bucket")
    )
    merged = node_buckets.select("node", explode("names").alias("name")).join(
        primary_buckets, "name"
    )
    return merged.groupBy("node").agg(
        collect_set("bucket").alias("buckets"), F.min("bucket").alias("home")
    )


def _fetch_texts(docs: DataFrame, bucketed_nodes: DataFrame) -> DataFrame:
    """Return each `node` with its `text` and, if any, its largest oversized `bucket` and its block count (`sides`)."""
    members = bucketed_nodes.select("node", "load", explode("buckets").alias("bucket"))
    oversized_buckets = (
        members.groupBy("bucket")
        .agg(_num_blocks(F.sum("load")).alias("sides"))
        .filter("sides > 1")
    )
    largest_buckets = members.join(
        materialize(oversized_buckets, "crowds"), "bucket"
    ).groupBy("node")
    largest_buckets = largest_buckets.agg(
        F.max(struct("sides", "bucket")).alias("crowd")
    )
    nodes_to_fetch = bucketed_nodes.join(largest_buckets, "node", "left").select(
        "key", "node", "copies", "signature", "crowd.*"
    )
    texts = docs.select(_row_key(), text_or_empty()).join(
        materialize(nodes_to_fetch, "wanted-texts"), "key"
    )
    return materialize(texts.dropDuplicates(["key"]).drop("key"), "placed-texts")


def _assign_bucket_members(clustered_nodes: DataFrame) -> DataFrame:
    """Return one row per `node` and `bucket` to search, with the node's block assignments.

    `side` is the node's block index within the bucket, `reach` is the number of blocks it must be compared against, and
    `block` is its verification block. The largest cluster of an oversized bucket takes the last block indices, and
    those blocks are never tiled against each other.
    """
    by_bucket_and_cluster = clustered_nodes.withColumn(
        "bucket", explode("buckets")
    ).groupBy("bucket", "cluster")
    cluster_loads = by_bucket_and_cluster.agg(F.sum("load").alias("load"))
    largest_cluster = F.max(when(col("cluster").isNotNull(), struct("load", "cluster")))
    bucket_totals = cluster_loads.groupBy("bucket").agg(
        F.sum("load").alias("total"), largest_cluster.alias("main")
    )
    oversized_buckets = bucket_totals.filter(col("total") > BLOCK_TEXT_BYTES).select(
        "bucket",
        col("main.cluster").alias("main_cluster"),
        _num_blocks(zeroifnull("main.load")).alias("main_sides"),
        _num_blocks(col("total") - zeroifnull("main.load")).alias("open_sides"),
    )
    oversized_buckets = materialize(oversized_buckets, "crowded-buckets")

    in_main_cluster = col("cluster") == col("main_cluster")
    num_other_blocks = coalesce("open_sides", lit(1))
    block_index = when(
        in_main_cluster,
        num_other_blocks + floor(_uniform_node_hash() * col("main_sides")),
    ).otherwise(floor(_uniform_node_hash() * num_other_blocks))
    num_blocks_to_compare = when(in_main_cluster, num_other_blocks).otherwise(
        num_other_blocks + zeroifnull("main_sides")
    )
    primary_members = clustered_nodes.withColumnRenamed("home", "bucket").join(
        oversized_buckets, "bucket", "left"
    )
    block_assignments = primary_members.select(
        "node",
        "cluster",
        "signature",
        xxhash64("bucket", block_index).alias("block"),
        "buckets",
    )
    members = (
        block_assignments.withColumn("bucket", explode("buckets"))
        .join(oversized_buckets, "bucket", "left")
        .filter(num_blocks_to_compare > 0)
    )
    return members.select(
        "bucket",
        "node",
        "cluster",
        "signature",
        "block",
        block_index.alias("side"),
        num_blocks_to_compare.alias("reach"),
    )


def _num_blocks(load_bytes: Column) -> Column:
    return ceil(load_bytes / BLOCK_TEXT_BYTES)


def _uniform_node_hash() -> Column:
    return pmod(xxhash64("node"), lit(2**32)) / 2**32


def _prune_buckets(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `node` with candidates after pruning: its `cluster`, `block` and candidates' blocks (`partners`)."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        signatures, (left, right) = to_signature_matrix(
            tile["signature"]
        ), _generate_tile_pairs(tile)
        blocks, block_indices = np.unique(tile["block"].to_numpy(), return_inverse=True)
        has_candidate = np.zeros((len(tile), len(blocks)), bool)
        # In a tile of near duplicates, a small sample of pairs finds every candidate block, so the rest can be skipped.
        for stride in (61, 1) if len(left) > 1_000 else (1,):
            a, b = left[::stride], right[::stride]
            is_unresolved = ~(
                has_candidate[a, block_indices[b]] & has_candidate[b, block_indices[a]]
            )
            a, b = similarity.prune(signatures, (a[is_unresolved], b[is_unresolved]))
            has_candidate[a, block_indices[b]] = has_candidate[b, block_indices[a]] = (
                True
            )
        row, column = np.nonzero(has_candidate)
        return (
            tile.select(["node", "cluster", "block"])
            .take(row)
            .append_column("partner", pa.array(blocks[column]))
        )

    tiles = members.withColumn(
        "other_side", explode(sequence(lit(0), col("reach") - 1))
    )
    schema = "node bigint, cluster bigint, block bigint, partner bigint"
    candidates = tiles.groupBy("bucket", *_tile_key()).applyInArrow(prune_tile, schema)
    return candidates.groupBy("node", "cluster", "block").agg(
        collect_set("partner").alias("partners")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates and return each linked `node`'s `linked_rows` count and `lowest` connected node per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right = similarity.links(tile, _generate_tile_pairs(tile))
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        component_ids = node_ids[lowest_connected(len(tile), (left, right))]
        return pa.table(
            {
                "node": node_ids,
                "lowest": component_ids,
                "linked_rows": link_counts.astype(np.int64),
            }
        ).filter(link_counts > 0)

    members = texts.join(materialize(candidates, "candidates"), "node").select(
        *["node", "cluster", "copies", "signature", "text"],
        col("block").alias("side"),
        explode("partners").alias("other_side"),
    )
    return members.groupBy(*_tile_key()).applyInArrow(
        verify_tile, "node bigint, lowest bigint, linked_rows bigint"
    )


def _tile_key() -> list[Column]:
    return [
        least("side", "other_side").alias("low_side"),
        greatest("side", "other_side").alias("high_side"),
    ]


def _generate_tile_pairs(tile: pa.Table) -> Pairs:
    """Return each pair across the tile's two blocks (or within its only block) once, excluding same-cluster pairs."""
    side = tile["side"].to_numpy()
    other_side = tile["other_side"].to_numpy()
    order = np.arange(len(tile)) if side[0] == other_side[0] else side
    cluster_ids = tile["cluster"].fill_null(_NO_CLUSTER).to_numpy()
    return np.nonzero(
        (order[:, None] < order)
        & ((cluster_ids[:, None] != cluster_ids) | (cluster_ids == _NO_CLUSTER))
    )
