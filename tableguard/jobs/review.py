"""Jobs that review pushes in bulk without touching user tables."""

from pyspark.sql import DataFrame, SparkSession

from tableguard.operators.labels import model_verdicts
from tableguard.operators.review import review_releases
from tableguard.operators.risk import script_risk
from tableguard.plans.newest import get_latest_per_key
from tableguard.sources.batches import KeyedTable
from tableguard.sources.changesets import build_changeset_documents
from tableguard.sources.outputs import OutputStore
from tableguard.sources.tables import Inputs


def release_review_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Review every push from raw script to release decision.

    Publishes ``decisions``, ``labelled_changesets`` and ``rollback_scripts``. The last two are derived from the
    ``decisions`` table, so all three outputs are consistent.
    """
    inputs = Inputs(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    inputs.check(
        "change_scripts",
        "git_commits",
        "approvals",
        "model_replies",
        "snapshot_records",
    )
    reviews = review_releases(
        inputs["change_scripts"],
        inputs["git_commits"],
        inputs["approvals"],
        model_verdicts(inputs["model_replies"]),
        inputs["snapshot_records"],
    )
    decisions = outputs.publish_table("decisions", reviews)
    outputs.publish_json(
        "labelled_changesets", build_changeset_documents(decisions, "script_id")
    )
    outputs.publish_table(
        "rollback_scripts", decisions.select("script_id", "commit_id", "rollback_sql")
    )
    return decisions.drop("commit_id", "ddls")


class LatestReviews:
    """An incrementally updated table that stores the review of each script file's latest version."""

    _SCHEMA = (
        "schema_name STRING, file_path STRING, script_id BIGINT, pushed_at TIMESTAMP_NTZ, "
        "n_ddl BIGINT, is_drop BOOLEAN, destroys_data BOOLEAN"
    )
    _FILE, _VERSION = ["schema_name", "file_path"], ["pushed_at", "script_id"]

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, self._SCHEMA, self._FILE, self._VERSION)

    def add(self, scripts: DataFrame) -> None:
        """Review the latest version of each file in a batch. Tolerates late, out-of-order and duplicate batches."""
        latest = get_latest_per_key(
            scripts.select(*self._FILE, *self._VERSION, "sql_text"),
            self._FILE,
            self._VERSION,
        )
        self.table.append(self.table.next_batch_id(), script_risk(latest))

    def read(self) -> DataFrame:
        return self.table.read()
