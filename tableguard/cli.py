"""Command-line interface: ``python -m tableguard <command>``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tableguard.functions.names import SNAPSHOT_TIMESTAMP_FORMAT
from tableguard.jobs import (
    advice,
    changesets,
    drill,
    feed,
    preflight,
    reconcile,
    review,
    streams,
)
from tableguard.jobs.deploy import Push, apply_in_catalog, deploy_push
from tableguard.models.hosted import HostedModel
from tableguard.operators.gate import BLOCKED
from tableguard.reports import drift, history, recovery, releases, scripts, snapshots
from tableguard.session import build_session
from tableguard.sources.tables import Inputs
from tableguard.warehouse.apply import StatementFailed
from tableguard.warehouse.catalog import (
    SESSION_CATALOG,
    Clock,
    Schema,
    TableError,
    utc_now,
)
from tableguard.warehouse.dry_run import dry_run_script_file
from tableguard.warehouse.ledger import Run, write_record_file
from tableguard.warehouse.reconcile import reconcile_schema
from tableguard.warehouse.restore import restore_from_record_file
from tableguard.warehouse.rollout import apply_scripts
from tableguard.warehouse.snapshots import snapshot_schema, snapshot_table

EXIT_FAILED, EXIT_BLOCKED = 1, 3

_REPORTS = (scripts, releases, recovery, snapshots, drift, history)
_JOBS = (changesets, review, preflight, reconcile, feed, drill, advice, streams)


def get_reports_and_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the report and job functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: func
        for module in _REPORTS + _JOBS
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:28}{_get_docstring_summary(func)}"
                for name, func in sorted(get_reports_and_jobs().items())
            )
        )
        return 0
    try:
        return options.handler(build_session(dict(options.conf)), options) or 0
    except (
        StatementFailed,
        TableError,
        AnalysisException,
        OSError,
        ValueError,
    ) as error:
        print(error, file=sys.stderr)
        return EXIT_FAILED


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report or job over a folder of input tables."""
    func = get_reports_and_jobs()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(func).parameters
    result_df = func(
        spark,
        options.data,
        **({"output_dir": options.output} if accepts_output_dir else {}),
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=60)


def _deploy(spark: SparkSession, options: argparse.Namespace) -> int:
    """Review, gate, apply and reconcile one push, or restore on a revert."""
    approved = None if options.approval is None else options.approval == "approved"
    push = Push(options.script, options.commit, options.message, approved)
    model = HostedModel.from_settings(spark)
    deployment = deploy_push(
        _build_schema(spark, options),
        push,
        options.manifest,
        options.output,
        model and model.connect,
        options.strict,
    )
    print(deployment.decision, *deployment.applied, *deployment.restored, sep="\n")
    if deployment.drift is not None:
        deployment.drift.show(truncate=False)
    return EXIT_BLOCKED if deployment.decision == BLOCKED else 0


def _apply(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply or resume one script with snapshots and audit logging, bypassing the approval gate."""
    print(
        *apply_in_catalog(
            spark, options.catalog, options.schema, options.script, options.commit
        ),
        sep="\n",
    )


def _dry_run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Preview a script's row and column changes without modifying its tables."""
    report_df = dry_run_script_file(_build_schema(spark, options), options.script)
    report_df.show(report_df.count(), truncate=False)
    return 0 if report_df.dropna(subset="failed_seq").isEmpty() else EXIT_FAILED


def _roll_out(spark: SparkSession, options: argparse.Namespace) -> int:
    """Apply one schema's released scripts from the input tables, in push order."""
    outcome_counts = apply_scripts(
        _build_schema(spark, options),
        preflight.get_released_scripts(Inputs(spark, options.data)),
    )
    print(dict(outcome_counts))
    return EXIT_FAILED if outcome_counts.total() > outcome_counts["applied"] else 0


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Snapshot one table."""
    record = snapshot_table(_build_schema(spark, options), options.table)
    if options.record:
        write_record_file(spark, options.record, record)
    print(record.backup_table)


def _snapshot_all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Snapshot every table in a schema with the same timestamp; reuse that timestamp to resume an interrupted run."""
    clock = (
        (lambda: datetime.strptime(options.stamp, SNAPSHOT_TIMESTAMP_FORMAT))
        if options.stamp
        else utc_now
    )
    print(
        *(
            record.backup_table
            for record in snapshot_schema(_build_schema(spark, options, clock))
        ),
        sep="\n",
    )


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore the table specified in a snapshot record file."""
    print(restore_from_record_file(spark, options.record))


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare a schema with its manifest."""
    reconcile_schema(
        _build_schema(spark, options), options.manifest, options.auto_fix
    ).show(truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the employee feed into a typed table."""
    feed.load_table(
        spark,
        options.data,
        options.output,
        _build_schema(spark, options).table(options.table),
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Snapshot a table, then upsert the employee feed into it."""
    feed_df = Inputs(spark, options.data)["employee_feed"]
    record = feed.merge_feed(
        _build_schema(spark, options),
        options.table,
        feed_df,
        Run(options.commit),
        options.output,
    )
    print(record.backup_table)


def _build_schema(
    spark: SparkSession, options: argparse.Namespace, clock: Clock = utc_now
) -> Schema:
    return Schema(spark, options.schema, clock, options.catalog)


_OPTIONS = {
    "approval": {
        "choices": ["approved", "refused"],
        "help": "the answer to the approval request, if there is one",
    },
    "auto-fix": {"action": "store_true", "help": "create the missing tables"},
    "catalog": {"default": SESSION_CATALOG, "help": "the catalog of the schema"},
    "commit": {"help": "the hash of the commit"},
    "data": {"help": "the folder of input tables"},
    "manifest": {"help": "the YAML file that declares the schema's tables"},
    "message": {"help": "the whole commit message"},
    "output": {
        "help": "the folder to publish in; by default a new one in the shared folder"
    },
    "record": {"help": "the snapshot's JSON record file"},
    "result": {
        "help": "a new folder for the returned rows; without it the first rows are printed"
    },
    "schema": {"help": "the schema to work in"},
    "script": {"help": "the SQL file"},
    "stamp": {"help": "yyyyMMdd_HHmmss; by default the current time"},
    "strict": {
        "action": "store_true",
        "help": "require approval for truncates and column drops too",
    },
    "table": {"help": "the table's name"},
}

# Command name -> (handler, required options, optional options). Commands that take --schema also accept --catalog.
_COMMANDS = {
    "run": (_run, "data", "output result"),
    "deploy": (
        _deploy,
        "schema script commit message manifest",
        "approval output strict",
    ),
    "apply": (_apply, "schema script commit", ""),
    "dry-run": (_dry_run, "schema script", ""),
    "roll-out": (_roll_out, "data schema", ""),
    "snapshot": (_snapshot, "schema table", "record"),
    "snapshot-all": (_snapshot_all, "schema", "stamp"),
    "restore": (_restore, "record", ""),
    "reconcile": (_reconcile, "schema manifest", "auto-fix"),
    "load": (_load, "data schema table", "output"),
    "merge": (_merge, "data schema table commit", "output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tableguard", description="Safe table change on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda pair: pair.split("=", 1),
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports and jobs.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(handler))
        subparser.set_defaults(handler=handler)
        if handler is _run:
            subparser.add_argument(
                "name", choices=sorted(get_reports_and_jobs()), metavar="name"
            )
        for option in f"{required} {optional}".replace(
            "schema", "catalog schema"
        ).split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
