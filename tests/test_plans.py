"""Tests for the skew-safe primitives and the physical plans built from them."""

import random
import re
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    last,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tableguard import files
from tableguard.cli import get_reports_and_jobs
from tableguard.plans import graphs
from tableguard.plans.graphs import (
    follow_links,
    follow_links_per_graph,
    shortest_paths,
    shortest_paths_from_sources,
)
from tableguard.plans.joins import skew_join
from tableguard.plans.pruning import prune_by_id_ranges
from tableguard.plans.scratch import (
    IterationCheckpointer,
    Workspace,
    materialize,
    get_shared_folder,
)
from tableguard.plans.timeline import (
    RunningSum,
    Timeline,
    following,
    position,
    preceding,
)
from tableguard.session import settings
from tests.support import to_multiset, create_df


def generate_timestamped_rows(seed, num_rows):
    """Generate (key, at, id, value) rows with many duplicate timestamps, before and after the Unix epoch."""
    rng = random.Random(seed)
    start = datetime(1969, 12, 31, 23, 58)
    return [
        (
            rng.choice("aaab"),
            start + timedelta(seconds=4 * rng.randrange(60)),
            row_id,
            rng.choice([None, None, row_id]),
        )
        for row_id in range(num_rows)
    ]


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_timeline_matches_native_window_functions(spark):
    df = create_df(
        spark,
        "key STRING, at TIMESTAMP_NTZ, id INT, value INT",
        *generate_timestamped_rows(1, 200),
    )
    value_col = col("value")
    row_window = Window.partitionBy("key").orderBy("at", "id")
    time_window = Window.partitionBy("key").orderBy("at")
    annotated_df = Timeline(["key"], "at", ["id"]).annotate(
        df,
        n=position(),
        total=RunningSum(col("id"), whole_instant=True),
        before=preceding(value_col),
        after=following(value_col),
    )
    assert to_multiset(annotated_df) == to_multiset(
        df.select(
            "*",
            row_number().over(row_window),
            F.sum("id").over(time_window),
            last(value_col, True).over(
                row_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            first(value_col, True).over(
                row_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        )
    )


@pytest.mark.parametrize("nearest", [preceding, following])
def test_as_of_join_excludes_exact_timestamp_matches(spark, nearest):
    probes = generate_timestamped_rows(2, 80)
    events = generate_timestamped_rows(3, 40)
    schema_ddl = "key STRING, at TIMESTAMP_NTZ, id INT, value INT"
    joined_df = Timeline(["key"], "at", ["id"]).as_of(
        create_df(spark, schema_ddl, *probes),
        "at",
        create_df(spark, schema_ddl, *events),
        match=nearest(col("id")),
    )

    def find_expected_match(key, timestamp):
        if nearest is preceding:
            return max(
                (event for event in events if event[0] == key and event[1] < timestamp),
                default=[None] * 3,
            )[2]
        return min(
            (event for event in events if event[0] == key and event[1] > timestamp),
            default=[None] * 3,
        )[2]

    assert to_multiset(joined_df.select("id", "match")) == to_multiset(
        (row_id, find_expected_match(key, timestamp))
        for key, timestamp, row_id, _ in probes
    )


@pytest.mark.parametrize(
    "gap, largest_share", [("1 MINUTE", 1 / 6), ("10 MILLISECONDS", 1 / 3)]
)
def test_timeline_distributes_hot_key_across_partitions(spark, gap, largest_share):
    df = spark.range(20_000).selectExpr(
        "'hot' AS key", f"TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL {gap} AS at"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = Timeline(["key"], "at").annotate(df, n=position())
        by_partition = numbered_df.groupBy(spark_partition_id())
        partition_stats = by_partition.agg(
            count("*").alias("size"), F.sum("n").alias("total")
        ).collect()
    assert max(stats.size for stats in partition_stats) < 20_000 * largest_share
    assert sum(stats.total for stats in partition_stats) == 20_000 * 20_001 / 2


def test_skew_join_lets_aqe_split_hot_key_when_joining_aggregate(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    counts_df = spark.range(90_000).groupBy((col("id") % 50_000).alias("key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            skew_join(skewed_df, counts_df, ["key"])
        )


def test_follow_links_has_no_depth_limit_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node - 1, 1) for node in range(3000)]
    cyclic_edges = [(5000, 5001, 1), (5001, 5002, 1), (5002, 5001, 1), (6000, 6000, 1)]
    result_df = follow_links(
        create_df(
            spark, "node INT, next INT, value BIGINT", *chain_edges, *cyclic_edges
        ),
        lambda a, b: a + b,
    )
    assert to_multiset(result_df) == to_multiset(
        [(node, node + 1) for node, _, _ in chain_edges]
        + [(node, None) for node, _, _ in cyclic_edges]
    )


def test_follow_links_excludes_completed_paths_from_joins(spark, monkeypatch):
    original_hop, join_row_counts = graphs._hop, []

    def hop_spy(walks_df, paths_df, combine):
        join_row_counts.append(paths_df.count())
        return original_hop(walks_df, paths_df, combine)

    monkeypatch.setattr(graphs, "_hop", hop_spy)
    chain_edges = [(node, node - 1 if node else None, 1) for node in range(20)]
    isolated_nodes = [(node, None, 1) for node in range(1000, 2000)]
    result_df = follow_links(
        create_df(
            spark, "node INT, next INT, value BIGINT", *chain_edges, *isolated_nodes
        ),
        lambda a, b: a + b,
    )
    assert to_multiset(result_df) == to_multiset(
        [(node, node + 1) for node, _, _ in chain_edges]
        + [(node, 1) for node, _, _ in isolated_nodes]
    )
    assert max(join_row_counts) <= len(chain_edges)


def test_small_and_large_graphs_use_same_reduction_order(spark):
    small_graph = [
        ("small", node, node - 1 if node else None, node) for node in range(1024)
    ]
    large_graph = [("large", node, node - 1, node) for node in range(2000, 3025)]
    irregular_edges = {
        5000: 5001,
        5001: 5002,
        5002: 5001,
        5003: 5003,
        5004: 9999,
        5005: 5004,
        5006: 5004,
        5007: None,
    }
    irregular_graph = [
        ("odd", node, next_node, node if node % 2 else None)
        for node, next_node in irregular_edges.items()
    ]
    edges_df = create_df(
        spark,
        "graph STRING, node INT, next INT, value BIGINT",
        *small_graph,
        *large_graph,
        *irregular_graph,
    )
    # Hashing is neither commutative nor associative, so it exposes any difference in order or grouping.
    assert to_multiset(
        follow_links_per_graph(edges_df, "graph", xxhash64)
    ) == to_multiset(follow_links(edges_df, xxhash64))


def test_shortest_paths_in_cyclic_graph(spark):
    edges_df = create_df(
        spark,
        "graph INT, source INT, target INT",
        *((0, node, (node + 1) % 12) for node in range(12)),
        (1, 0, 5),
    )
    expected = [
        (0, source, target, (target - source) % 12)
        for source in range(12)
        for target in range(12)
        if source != target
    ]
    assert to_multiset(shortest_paths(edges_df, "graph")) == to_multiset(
        [*expected, (1, 0, 5, 1)]
    )
    assert to_multiset(
        shortest_paths_from_sources(edges_df.filter("source = 3"), edges_df, "graph")
    ) == to_multiset(row for row in expected if row[1] == 3)


def test_pruning_uses_separate_range_for_late_arriving_id(spark):
    stored_df = materialize(spark.range(100_000))
    batch_df = create_df(spark, "id BIGINT", [7], [99_990], [99_995])
    assert to_multiset(prune_by_id_ranges(stored_df, batch_df, "id")) == to_multiset(
        zip([7, *range(99_990, 99_996)])
    )
    assert "PushedFilters: [Or(" in get_executed_plan(
        prune_by_id_ranges(stored_df, batch_df, "id")
    )
    assert prune_by_id_ranges(stored_df, batch_df.filter("id < 0"), "id").isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    second_df = checkpointer.store(first_df.selectExpr("id + 1 AS id"))
    assert not any(files.exists(spark, path) for path in first_df.inputFiles())
    assert to_multiset(second_df) == to_multiset([(1,), (2,), (3,)])


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace() as workspace:
        intermediate_df = workspace.store(spark.range(3))
        result_df = materialize(intermediate_df)
    assert (
        not any(files.exists(spark, path) for path in intermediate_df.inputFiles())
        and result_df.count() == 3
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize(
    "name",
    [
        "split_statements",
        "ambiguous_statements",
        "detect_ddl",
        "risky_targets",
        "script_risk",
        "invert_ddl",
    ],
)
def test_per_script_reports_split_once_without_shuffle_or_python_udfs(
    spark, messy_dir, name
):
    plan = get_executed_plan(get_reports_and_jobs()[name](spark, messy_dir))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("regexp_extract_all(sql_text") == 1
    assert "file_path" not in plan


def test_snapshot_coverage_shuffles_only_risky_audit_rows_without_ranking(
    spark, messy_dir
):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_executed_plan(
            get_reports_and_jobs()["snapshot_coverage"](spark, messy_dir)
        )
    assert plan.count("FileScan") == 4 and plan.count("Exchange") <= 9
    assert "_slot" not in plan
    assert re.search(r"Filter .*= EXECUTE.*TRUNCATE", plan)
