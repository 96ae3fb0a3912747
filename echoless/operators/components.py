"""Connected components of an undirected graph."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.operators.skew import skew_aware_left_join, get_hot_key_threshold
from echoless.sources.folders import short_lived_stashes, stash


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a graph of ``(one, other)`` edges, of any diameter.

    Returns each node's ``name``, the smallest name in its component as ``group_name``, and the
    component's size as ``group_size``.

    Each iteration ranks the nodes randomly, merges every node into the lowest-ranked node within
    two hops, and drops the resulting self-loops (Lacki, Mirrokni and Wlodarczyk, "Connected
    Components at Scale via Local Contractions", 2018). A star contracts in one iteration and a path
    shrinks to a third, so there are few iterations, each cheaper than the last. A high-degree node
    needs only partial aggregates and skew-aware joins, both of which are spread across tasks. Once
    a count shows that the remaining edges fit in one task, that task merges them all.
    """
    with short_lived_stashes() as stash_result:
        edges = stash(_deduplicate_edges(edges))
        merge_history = []
        for seed in count():
            if edges.count() < get_hot_key_threshold(edges):
                break
            merges = stash(_choose_merge_targets(edges, seed))
            merge_history.append(merges)
            partially_merged = stash(_apply_merges(edges, "one", merges))
            edges = stash(
                _deduplicate_edges(_apply_merges(partially_merged, "other", merges))
            )

        assignments = stash(_merge_in_single_partition(edges))
        while merge_history:
            assignments = stash(
                _apply_merges(merge_history.pop(), "target", assignments)
            )
        components = assignments.groupBy("target").agg(
            F.min("name").alias("group_name"), F.count("*").alias("group_size")
        )
        return stash_result(
            skew_aware_left_join(assignments, stash(components), ["target"]).drop(
                "target"
            )
        )


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node ID below ``num_nodes`` with the smallest ID in its connected component."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src, dst = np.sort([root[src[unmerged]], root[dst[unmerged]]], axis=0)
        np.minimum.at(root, dst, src)
        while (root[root] != root).any():
            root = root[root]
    return root


def _merge_in_single_partition(edges: DataFrame) -> DataFrame:
    def merge_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[column] for column in ("one", "other") for batch in batches]
            )
            encoded = endpoints.dictionary_encode()
            names = encoded.dictionary
            root = min_component_labels(
                len(names), *encoded.indices.to_numpy().reshape(2, -1)
            )
            yield pa.record_batch({"name": names, "target": names.take(root)})

    return edges.coalesce(1).mapInArrow(
        merge_nodes, edges.toDF("name", "target").schema
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return edges.filter("one != other").select(*endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("target")
        )

    neighbours = edges.union(edges.select("other", "one")).toDF("name", "neighbour")
    lowest_ranked = F.min(F.least(rank_node("name"), rank_node("neighbour"))).alias(
        "first"
    )
    one_hop = stash(neighbours.groupBy("neighbour").agg(lowest_ranked))
    two_hop = skew_aware_left_join(neighbours, one_hop, ["neighbour"])
    return two_hop.groupBy("name").agg(F.min("first")["target"].alias("target"))


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    lookup = merges.select(F.col("name").alias(column), F.col("target").alias("merged"))
    joined = skew_aware_left_join(df, lookup, [column])
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")
