"""Reconcile a catalog schema with its manifest file. Existing tables are never altered or dropped."""

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tableguard.functions.times import timestamp_literal
from tableguard.operators.audit import FAILED, SUCCESS
from tableguard.operators.drift import (
    MISSING,
    build_drift_audit_rows,
    build_drift_report,
)
from tableguard.operators.history import TABLE_KEY
from tableguard.operators.inventory import get_listings
from tableguard.plans.joins import flag_matches
from tableguard.plans.scratch import materialize
from tableguard.sources.manifests import read_manifest_file
from tableguard.warehouse.audit import write_audit
from tableguard.warehouse.catalog import Schema

log = logging.getLogger(__name__)


def reconcile_schema(
    schema: Schema, manifest_path: str, auto_fix: bool = False
) -> DataFrame:
    """Report the schema's missing and extra tables, and record the extra ones in the audit log for review.

    With ``auto_fix``, each missing table is created and the attempt audited; one failure does not stop the others.
    Raises if the manifest is missing or invalid, since every table would otherwise be reported as extra.
    """
    manifest_df = read_manifest_file(schema.spark, manifest_path, schema.name.lower())
    report_df = materialize(
        build_drift_report(manifest_df, schema.listing()).drop("columns")
    )
    if auto_fix:
        report_df = _create_missing(schema, report_df)
    write_audit(
        schema, build_drift_audit_rows(report_df, timestamp_literal(schema.clock()))
    )
    return report_df


def _create_missing(schema: Schema, report_df: DataFrame) -> DataFrame:
    is_missing = col("drift") == MISSING
    for row in report_df.filter(is_missing).toLocalIterator():
        try:
            schema.execute(row.statement)
        except PySparkException as error:
            log.warning("Could not create %s: %s", row.table_name, error)
    status = (
        when(~is_missing, col("status")).when(col("created"), SUCCESS).otherwise(FAILED)
    )
    flagged_df = flag_matches(
        report_df, get_listings(schema.listing()), TABLE_KEY, "created"
    )
    return flagged_df.withColumn("status", status).drop("created")
