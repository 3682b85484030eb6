"""Plan the snapshot restores for git reverts and find the changes those restores would overwrite."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    lit,
    lower,
    sequence,
    struct,
    transform,
    when,
)

from tableguard.functions.arrays import index_range
from tableguard.functions.names import parse_snapshot_timestamp
from tableguard.operators.gate import flag_reverts
from tableguard.operators.history import TABLE_KEY
from tableguard.plans.joins import skew_join
from tableguard.plans.scratch import materialize
from tableguard.plans.timeline import RunningSum, Timeline, preceding

_RESTORE_KEY = ["revert_commit", *TABLE_KEY]

# Timeline event kinds, in tie-break order. A visit groups one commit's changes to a table at one timestamp.
_VISIT, _SNAPSHOT, _REVERT = 0, 1, 2


def revert_restore_plan(commits: DataFrame, snapshot_records: DataFrame) -> DataFrame:
    """For each revert, return the earliest snapshot that the reverted commit took of each table."""
    reverts = (
        flag_reverts(commits)
        .filter(col("reverted_commit").isNotNull())
        .withColumnRenamed("commit_id", "revert_commit")
        .drop("message", "is_revert")
    )
    earliest_snapshots = (
        snapshot_records.groupBy(
            col("commit_id").alias("reverted_commit"),
            lower("schema_name").alias("schema_name"),
            lower("original_table").alias("table_name"),
        )
        .agg(F.min(struct("stamp", "backup_table")).alias("snapshot"))
        .select("reverted_commit", *TABLE_KEY, "snapshot.*")
    )
    return skew_join(reverts, earliest_snapshots, ["reverted_commit"], "inner")


def revert_collateral(restore_plan: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize the changes each restore would lose: those by other commits in the span from snapshot to revert.

    A range join of restores to changes is quadratic on a frequently changed table, so span totals come from running
    sums instead. The change count is a difference of sums. The commit count adds the commits that first change the
    table within the span (``debuts``, also a difference) to the repeat commits that changed it by the time of the
    snapshot and again within the span (``n_returns``). Only the reverting and reverted commits are excluded, so the
    earliest lost change is among the first three of either group.
    """
    timed_plan = restore_plan.select(
        *_RESTORE_KEY,
        "reverted_commit",
        parse_snapshot_timestamp(col("stamp")).alias("taken_at"),
        "committed_at",
    )
    restores = materialize(timed_plan.filter(col("taken_at") < col("committed_at")))
    events = _compute_running_totals(restores, changes)
    change_events = events.filter(col("kind") == _VISIT)
    spans = materialize(
        _compute_span_totals(events, _count_reverting_changes(restores, change_events))
    )

    first_changes = change_events.filter(col("last_visit").isNull()).select(
        *TABLE_KEY, "debuts", "commit_id", "at"
    )
    first_change_probes = spans.withColumn(
        "debuts", explode(sequence(col("debuts") + 1, col("debuts") + 3))
    )
    repeat_counts, earliest_repeats = _count_repeat_commits_in_spans(
        spans, change_events
    )
    candidates = skew_join(
        first_change_probes, first_changes, [*TABLE_KEY, "debuts"], "inner"
    ).unionByName(earliest_repeats)
    is_excluded = col("commit_id").isin(col("revert_commit"), col("reverted_commit"))
    return (
        candidates.filter((col("at") <= col("committed_at")) & ~is_excluded)
        .unionByName(repeat_counts, allowMissingColumns=True)
        .groupBy(*_RESTORE_KEY, "n_changes")
        .agg(
            (F.max("n_commits") + coalesce(F.sum("n_returns"), lit(0))).alias(
                "n_commits"
            ),
            F.min("at").alias("first_lost_at"),
        )
    )


def _compute_running_totals(restores: DataFrame, changes: DataFrame) -> DataFrame:
    """Return change, snapshot and revert events with running totals. The last two are keyed by the reverted commit."""

    def build_restore_events(time_column: str, kind: int) -> DataFrame:
        return restores.select(
            *_RESTORE_KEY,
            col("reverted_commit").alias("commit_id"),
            col(time_column).alias("at"),
        ).withColumns({"kind": lit(kind), "n": lit(0)})

    kind = col("kind")
    events = (
        skew_join(
            changes, restores.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_semi"
        )
        .groupBy(*TABLE_KEY, "commit_id", col("logged_at").alias("at"))
        .agg(lit(_VISIT).alias("kind"), count("*").alias("n"))
        .unionByName(
            build_restore_events("taken_at", _SNAPSHOT).drop("revert_commit").distinct()
        )
        .unionByName(
            build_restore_events("committed_at", _REVERT), allowMissingColumns=True
        )
    )
    per_commit = Timeline([*TABLE_KEY, "commit_id"], "at", ["kind"]).annotate(
        events,
        own=RunningSum(col("n")),
        last_visit=preceding(when(kind == _VISIT, col("at"))),
    )
    per_table = Timeline(TABLE_KEY, "at", ["kind", "commit_id"]).annotate(
        materialize(per_commit),
        changes=RunningSum(col("n")),
        debuts=RunningSum(((kind == _VISIT) & col("last_visit").isNull()).cast("int")),
        snapshots=RunningSum((kind == _SNAPSHOT).cast("int")),
    )
    return materialize(per_table)


def _count_reverting_changes(
    restores: DataFrame, change_events: DataFrame
) -> DataFrame:
    """Count the changes made by the reverting commit itself within each restore's span."""
    keyed_changes = change_events.select(
        *TABLE_KEY, col("commit_id").alias("revert_commit"), "at", "n"
    )
    return (
        skew_join(
            keyed_changes,
            restores.filter(col("revert_commit") != col("reverted_commit")),
            _RESTORE_KEY,
            "inner",
        )
        .filter((col("at") > col("taken_at")) & (col("at") <= col("committed_at")))
        .groupBy(*_RESTORE_KEY)
        .agg(F.sum("n").alias("n_reverting"))
    )


def _compute_span_totals(events: DataFrame, reverting_counts: DataFrame) -> DataFrame:
    """Return restores that lose changes, with ``n_changes``, ``n_commits`` (excluding repeats) and starting totals."""
    join_keys = [*TABLE_KEY, "commit_id"]
    start_totals = events.filter(col("kind") == _SNAPSHOT).select(
        *join_keys, struct("own", "changes", "debuts", "snapshots").alias("start")
    )
    n_reverted = col("own") - col("start.own")
    n_reverting = coalesce("n_reverting", lit(0))
    n_excluded_commits = (n_reverted > 0).cast("int") + (n_reverting > 0).cast("int")
    return (
        skew_join(
            events.filter(col("kind") == _REVERT), start_totals, join_keys, "inner"
        )
        .join(reverting_counts, _RESTORE_KEY, "left")
        .select(
            *_RESTORE_KEY,
            col("commit_id").alias("reverted_commit"),
            col("at").alias("committed_at"),
            (col("changes") - col("start.changes") - n_reverted - n_reverting).alias(
                "n_changes"
            ),
            (col("debuts") - col("start.debuts") - n_excluded_commits).alias(
                "n_commits"
            ),
            "start.debuts",
            "start.snapshots",
        )
        .filter(col("n_changes") > 0)
    )


def _count_repeat_commits_in_spans(
    spans: DataFrame, change_events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``spans`` with partial counts ``n_returns``, and with the earliest repeats' ``commit_id`` and ``at``.

    A change event is a repeat for every snapshot taken since the same commit's previous change event. That range of
    snapshot numbers is split into aligned power-of-two blocks (dyadic intervals), each with a running count of its
    repeats. A span sums the blocks that contain its snapshot, so both sides expand by only a logarithmic factor.
    """
    commit_keys = [*TABLE_KEY, "commit_id"]
    block_keys = [*TABLE_KEY, "block"]
    previous_events = change_events.select(
        *commit_keys,
        col("at").alias("last_visit"),
        col("snapshots").alias("snapshots_then"),
    )
    covering_block = explode(
        _blocks_covering(col("snapshots_then") + 1, col("snapshots"))
    ).alias("block")
    repeats = change_events.join(previous_events, [*commit_keys, "last_visit"]).select(
        *commit_keys, "at", covering_block
    )
    probes = spans.withColumn("block", explode(_blocks_containing(col("snapshots"))))

    events = repeats.unionByName(
        probes.withColumn("at", col("committed_at")), allowMissingColumns=True
    )
    running_counts = Timeline(block_keys, "at", ["is_probe", "commit_id"]).annotate(
        events.withColumn("is_probe", col("revert_commit").isNotNull()),
        n_returns=RunningSum((~col("is_probe")).cast("int")),
    )
    running_counts = materialize(running_counts.filter("n_returns > 0"))
    earliest_repeats = running_counts.filter("NOT is_probe AND n_returns <= 3").select(
        *repeats.columns
    )
    repeat_counts = running_counts.filter("is_probe").select(
        *spans.columns, "n_returns"
    )
    return repeat_counts, skew_join(probes, earliest_repeats, block_keys, "inner").drop(
        "block"
    )


def _blocks_containing(number: Column) -> Column:
    return transform(
        _block_lengths(number),
        lambda length: _block_key(length, floor(number / length)),
    )


def _blocks_covering(first: Column, last: Column) -> Column:
    """Return the minimal set of aligned blocks that exactly covers ``first`` to ``last``, inclusive."""

    def get_boundary_blocks(length: Column) -> Column:
        left = ceil(first / length)
        right = floor((last + 1) / length)
        return array(
            when((left < right) & (left % 2 == 1), _block_key(length, left)),
            when((left < right) & (right % 2 == 1), _block_key(length, right - 1)),
        )

    return array_compact(
        flatten(transform(_block_lengths(last - first + 1), get_boundary_blocks))
    )


def _block_lengths(max_length: Column) -> Column:
    return transform(
        index_range(F.length(F.bin(max_length))),
        lambda level: F.pow(2, level).cast("long"),
    )


def _block_key(length: Column, index: Column) -> Column:
    return concat_ws("x", index, length)
