"""Graph traversals with no depth limit."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tableguard.functions.arrays import let
from tableguard.plans.joins import skew_join
from tableguard.plans.scratch import IterationCheckpointer, materialize

_HOPS_PER_PASS = 3
# Pruning unreachable paths costs a join, so it is only worthwhile above this ratio of paths to open paths.
_MAX_PATHS_PER_OPEN = 8
# A graph is collected into a single row only if this many passes are guaranteed to cover its longest path.
_LOCAL_PASSES = 5
_MAX_LOCAL_NODES = (_HOPS_PER_PASS + 1) ** _LOCAL_PASSES


def follow_links(
    links: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Aggregate values along the path from each node, following ``next`` until it is null or matches no node.

    ``links`` has one row per ``node`` with its ``next`` and ``value``. ``combine(prefix, suffix)`` merges the values
    of two adjacent path segments and must be associative. The result has each ``node`` with the aggregated ``value``
    of its full path, or null if the path reaches a cycle.

    Uses pointer jumping: each pass extends every open (unfinished) path with the next three paths, quadrupling its
    length. As long as any open path can terminate, every pass closes at least one, so a pass that closes none means
    only cycles remain. Closed paths are not extended and are pruned from the joins once no open path points to them.
    The cost of the extra passes needed by a few long paths is therefore proportional to those paths alone.
    """
    is_open = col("next").isNotNull()
    current = materialize(links.select("node", "next", "value"))
    closed, suffixes = [], []
    n_paths = current.count()
    n_open = current.filter(is_open).count()
    n_open_before = None
    combined_value = combine(col("value"), col("onward.value"))
    while n_open not in (0, n_open_before):
        closed.append(current.filter(~is_open))
        suffixes.append(closed[-1])
        active = current.filter(is_open)
        if n_paths > _MAX_PATHS_PER_OPEN * n_open:
            # A hop only propagates the ``next`` of an open path, so a node that is unreferenced now stays unreachable.
            next_nodes = active.select(col("next").alias("node")).distinct()
            suffixes = [
                materialize(
                    skew_join(
                        reduce(DataFrame.unionByName, suffixes),
                        next_nodes,
                        ["node"],
                        "left_semi",
                    )
                )
            ]
            n_paths = n_open + suffixes[0].count()
        paths = reduce(DataFrame.unionByName, suffixes, active)
        for _ in range(_HOPS_PER_PASS):
            active = _hop(active, paths, combined_value)
        current = materialize(active)
        n_open, n_open_before = current.filter(is_open).count(), n_open
    all_paths = reduce(DataFrame.unionByName, closed, current)
    return all_paths.select("node", when(~is_open, col("value")).alias("value"))


def _hop(walks: DataFrame, paths: DataFrame, glued: Column) -> DataFrame:
    # A path that has just closed joins on its own node and ignores the match, so null never becomes a hot key.
    lookup = paths.select(
        col("node").alias("via"), struct("next", "value").alias("onward")
    )
    joined = skew_join(
        walks.withColumn("via", coalesce("next", "node")), lookup, ["via"]
    )
    has_successor = col("next").isNotNull() & col("onward").isNotNull()
    return joined.select(
        "node",
        when(has_successor, col("onward.next")).alias("next"),
        when(has_successor, glued).otherwise(col("value")).alias("value"),
    )


def follow_links_per_graph(
    links: DataFrame, graph_key: str, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute :func:`follow_links` for links that only connect nodes with the same non-null ``graph_key`` value.

    A graph of up to 1,024 nodes is shuffled once and runs all passes locally. Larger graphs are partitioned by node,
    which shuffles their growing values at every hop. Both strategies combine values in the same grouping.
    """
    links = materialize(links.select(graph_key, "node", "next", "value"))
    large_graphs = materialize(
        links.groupBy(graph_key)
        .count()
        .filter(col("count") > _MAX_LOCAL_NODES)
        .select(graph_key)
    )
    local_paths = (
        skew_join(links, large_graphs, [graph_key], "left_anti")
        .groupBy(graph_key)
        .agg(collect_list(struct("node", "next", "value")).alias("links"))
        .select(inline(_follow_links_locally(col("links"), combine)))
        .select("node", when(col("next").isNull(), col("value")).alias("value"))
    )
    return local_paths.unionByName(
        follow_links(skew_join(links, large_graphs, [graph_key], "left_semi"), combine)
    )


def _follow_links_locally(
    links: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Run the :func:`follow_links` passes on an array of one graph's links. Only cycles leave ``next`` non-null."""

    def index_links(nodes: Column) -> Column:
        def resolve_next_index(link: Column) -> Column:
            position = array_position(nodes, link["next"]).cast("int")
            return link.withField(
                "next", let(position, lambda index: when(index > 0, index))
            )

        return transform(links, resolve_next_index)

    def run_pass(paths: Column) -> Column:
        def extend_path(prefix: Column) -> Column:
            suffix = element_at(paths, prefix["next"])
            combined = combine(prefix["value"], suffix["value"])
            extended = struct(
                prefix["node"].alias("node"),
                suffix["next"].alias("next"),
                combined.alias("value"),
            )
            return when(prefix["next"].isNull(), prefix).otherwise(extended)

        return transform(paths, lambda path: _repeat(extend_path, _HOPS_PER_PASS, path))

    return _repeat(run_pass, _LOCAL_PASSES, let(links["node"], index_links))


def _repeat(
    step: Callable[[Column], Column], n_iterations: int, start: Column
) -> Column:
    return aggregate(
        array_repeat(lit(0), n_iterations), start, lambda acc, _: step(acc)
    )


def shortest_paths_from_sources(
    source_edges: DataFrame, edges: DataFrame, graph_key: str
) -> DataFrame:
    """Compute :func:`shortest_paths` for the sources in ``source_edges``, which must hold all their outgoing edges.

    Uses breadth-first search: each pass advances the frontier one hop, so only pairs in the result are generated.
    """
    pair_key = [graph_key, "source", "target"]
    levels = []
    next_edges = edges.withColumnRenamed("source", "via")
    reached = source_edges.select(*pair_key)
    while True:
        frontier = materialize(
            reached.filter(col("source") != col("target")).distinct()
        )
        levels.append(frontier.withColumn("distance", lit(len(levels) + 1)))
        distances = reduce(DataFrame.unionByName, levels)
        if frontier.isEmpty():
            return distances
        extended = frontier.withColumnRenamed("target", "via").join(
            next_edges, [graph_key, "via"]
        )
        reached = extended.select(*pair_key).join(distances, pair_key, "left_anti")


def shortest_paths(edges: DataFrame, graph_key: str) -> DataFrame:
    """Compute the shortest ``distance`` in hops between each connected ``source`` and ``target`` per ``graph_key``.

    Once all distances up to ``radius`` are known, any remaining pair up to twice as far apart has a node at exactly
    ``radius`` on its shortest path. Only pairs at that distance are extended, and ``radius`` doubles with each pass.
    Self-pairs are excluded, and the work is partitioned by node rather than by graph.
    """
    pair_key = [graph_key, "source", "target"]
    checkpointer = IterationCheckpointer()
    endpoints_differ = col("source") != col("target")
    distances = checkpointer.store(
        edges.filter(endpoints_differ)
        .select(*pair_key)
        .distinct()
        .withColumn("distance", lit(1))
    )
    radius = 1
    while not (frontier := distances.filter(col("distance") == radius)).isEmpty():
        prefixes = frontier.select(graph_key, "source", col("target").alias("via"))
        extended = (
            prefixes.join(
                distances.withColumnRenamed("source", "via"), [graph_key, "via"]
            )
            .filter(endpoints_differ)
            .select(*pair_key, (col("distance") + radius).alias("distance"))
        )
        distances = checkpointer.store(
            distances.unionByName(extended)
            .groupBy(*pair_key)
            .agg(F.min("distance").alias("distance"))
        )
        radius *= 2
    return distances
