"""Approximate nearest neighbour search by inner product over a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, so heavily duplicated vectors do not cause skew.
One task builds each shard's graph. A search replicates every query block to every shard, runs a beam search there,
rescores the candidates exactly, and merges the per-shard results. Cost scales with queries times shards, so use the
largest shards that fit in a task's memory.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from caretally.llm.proximity_graph import (
    BATCH_SIZE,
    ProximityGraph,
    GraphSettings,
    build_graph,
)
from caretally.workspace import keeps_only_result, materialize

VECTORS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 16_384

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@keeps_only_result
def build_index(
    vectors: DataFrame,
    shard_vectors: int = VECTORS_PER_SHARD,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index every valid `vec_id` and `embedding`. The index is a plain DataFrame that can be saved and reloaded.

    Adds each vector's `shard`, its `node` in that shard, the node's `edges`, and whether it is a search entry point.
    Identical vectors in a shard share a node. Rows are dropped if the id is null, or if the vector is null, empty, zero
    or contains a null or non-finite value. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        graph = build_graph(unique_vectors[order].astype(np.float64), settings)
        node_ids = np.argsort(order)[inverse.ravel()]
        edges = pa.array(list(graph.edges[node_ids].astype(np.int32)))
        columns = {
            "node": node_ids,
            "edges": edges,
            "is_entry": np.isin(node_ids, graph.entries),
        }
        return pa.table({**dict(zip(shard.column_names, shard.columns)), **columns})

    valid_df = _filter_valid_vectors(vectors)
    sharded_df = valid_df.withColumn(
        "shard", _hash_partition_id(math.ceil(valid_df.count() / shard_vectors))
    )
    schema = (
        f"{sharded_df.schema.toDDL()}, node bigint, edges array<int>, is_entry boolean"
    )
    return sharded_df.groupBy("shard", "dimensions").applyInArrow(build_shard, schema)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 96,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, with ties broken by lowest `vec_id`. A
    query never matches its own id or a vector of a different dimension. Queries are filtered as in `build_index`.
    The result is empty if either input is empty. A larger `beam_width` improves recall.
    """

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        searcher = _ShardSearcher(shard, k, max(beam_width, k + 1))
        return pa.concat_tables(
            [
                searcher.nearest(block.slice(start, BATCH_SIZE))
                for start in range(0, len(block), BATCH_SIZE)
            ]
        )

    queries_df = _filter_valid_vectors(queries)
    num_blocks = max(math.ceil(queries_df.count() / block_queries), 1)
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    shards_df = index.withColumn("block", _explode_range(num_blocks - 1))
    queries_df = queries_df.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_range(max_shard_id))
    group_keys = ["shard", "block", "dimensions"]
    candidates_df = (
        shards_df.groupBy(group_keys)
        .cogroup(queries_df.groupBy(group_keys))
        .applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


class _ShardSearcher:
    def __init__(self, shard: pa.Table, k: int, beam_width: int):
        shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        self.k = k
        self.beam = beam_width
        self.ids = shard["vec_id"].to_numpy()
        _, self.first_row, self.copies = np.unique(
            shard["node"].to_numpy(), return_index=True, return_counts=True
        )
        nodes = shard.take(self.first_row)
        self.vectors = _to_matrix(nodes["embedding"]).astype(np.float64)
        points = (self.vectors / np.abs(self.vectors).max()).astype(np.float32)
        entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
        self.graph = ProximityGraph(
            points, _to_matrix(nodes["edges"]).astype(np.int64), entry_points
        )

    def nearest(self, block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        queries = _to_matrix(block["embedding"]).astype(np.float64)
        scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        nodes = self.graph.search(scaled_queries, self.beam)[0]
        # Sum in a fixed order so that identical vectors get exactly the same score in every shard.
        scores = sum(
            self.vectors[nodes, dim] * queries[:, dim, None]
            for dim in range(queries.shape[1])
        )

        # Among identical vectors, only the k + 1 lowest ids can appear in any query's top k.
        duplicate_range = np.arange(min(self.copies.max(), self.k + 1))
        query_idx, beam_idx, duplicate_idx = np.nonzero(
            (nodes >= 0)[:, :, None]
            & (duplicate_range < self.copies[nodes][:, :, None])
        )
        ids = self.ids[self.first_row[nodes[query_idx, beam_idx]] + duplicate_idx]
        scores = scores[query_idx, beam_idx]
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != query_ids[query_idx[order]]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.k
        ]
        return pa.table(
            [query_ids[query_idx[order]], ids[order], scores[order]],
            _RESULT_SCHEMA.names,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    df = df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    deduplicated_df = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return materialize(
        deduplicated_df.withColumn("dimensions", size("embedding")), "vectors"
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(num_partitions, 1)))


def _explode_range(max_value: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(max_value)))


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)
