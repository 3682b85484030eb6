"""Connected components by distributed union-find.

Each task runs a local union-find over a bounded subset of the edges and replaces them with star graphs. Stars that
different tasks built for the same component are then merged by the small-star and large-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Each step is an aggregation and a join, so a component of any
size is distributed across many tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tableguard.plans.joins import skew_join
from tableguard.plans.scratch import IterationCheckpointer

EDGES_PER_TASK = 500_000
_FOREST_SCHEMA = "id BIGINT, component BIGINT"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``id`` with its ``component``, the smallest id reachable through the edges (``a``, ``b``).

    Component roots are omitted from the result.
    """
    checkpointer = IterationCheckpointer()
    forest = checkpointer.store(
        edges.select(greatest("a", "b").alias("id"), least("a", "b").alias("component"))
    )
    while True:
        n_partitions = forest.count() // edges_per_task + 1
        forest = checkpointer.store(
            forest.coalesce(n_partitions).mapInArrow(
                partial(_contract_edges, edges_per_task), _FOREST_SCHEMA
            )
        )
        if n_partitions == 1 or _is_flat(forest):
            return forest
        forest = checkpointer.store(
            _compress_paths(checkpointer.store(_union_parents(forest)))
        )


def local_union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find within one task. Return the non-root ids and the smallest id connected to each."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(ids))
    endpoints = endpoints.reshape(2, len(src))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(ids))
    return ids[is_non_root], ids[parent[is_non_root]]


def _contract_edges(
    most_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        return pa.record_batch(
            list(local_union_find(edges[0].to_numpy(), edges[1].to_numpy())),
            edges.column_names,
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most_links:
            yield contract(buffer)
            buffer = []
    if buffer:
        yield contract(buffer)


def _is_flat(forest: DataFrame) -> bool:
    """Return True if no id has multiple parents, or both a parent and a child."""
    endpoints = forest.select(
        posexplode(array("component", "id")).alias("as_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("as_child").alias("n_parents"), count("*").alias("n_links")
    )
    return degrees.filter("n_parents > 0 AND n_links > 1").count() == 0


def _get_min_parents(forest: DataFrame) -> DataFrame:
    return forest.groupBy("id").agg(F.min("component").alias("least"))


def _union_parents(forest: DataFrame) -> DataFrame:
    """Keep the smallest parent of each id and attach its other parents to that one."""
    child = when(col("component") == col("least"), col("id")).otherwise(
        col("component")
    )
    joined = skew_join(forest, _get_min_parents(forest), ["id"])
    return joined.select(child.alias("id"), col("least").alias("component")).distinct()


def _compress_paths(forest: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(forest).withColumnRenamed("id", "component")
    return skew_join(forest, grandparents, ["component"]).select(
        "id", coalesce("least", "component").alias("component")
    )
