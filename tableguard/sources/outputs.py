"""Output storage for job results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tableguard import files
from tableguard.functions.strict_json import UNLIMITED_STRING_OPTIONS
from tableguard.plans.scratch import new_scratch_path
from tableguard.sources.rejects import PROBLEM_COLUMN


class OutputStore:
    """Stores each result in a named subfolder of ``folder``, which defaults to a new shared scratch path.

    Publishing overwrites any earlier result of the same name, so an interrupted job can safely be rerun. Paths that
    the store did not publish are never overwritten. Write methods return the stored data, read back with the
    declared schema.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def claim(self, name: str) -> str:
        """Reserve an output path with a marker file and return it. Raises if the path exists without a marker."""
        marker_path = self.path(f"_published_{name}")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} is in the way and was not published by this library"
                )
            files.write_text(self.spark, marker_path, "")
        return self.path(name)

    def publish_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        df.write.parquet(self.claim(name), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as JSON Lines, omitting null fields."""
        df.write.json(self.claim(name), mode="overwrite", ignoreNullFields=True)
        return self.spark.read.options(**UNLIMITED_STRING_OPTIONS).json(
            self.path(name), df.schema, mode="FAILFAST"
        )

    def set_aside(
        self, name: str, parsed_df: DataFrame, raw_column: str | None = None
    ) -> DataFrame:
        """Quarantine the invalid rows of ``parsed_df`` and return the valid ones.

        Rows are partitioned into ``<name>/rejected=true`` and ``<name>/rejected=false`` in a single pass.
        ``raw_column`` holds the unparsed input and is retained only for rejected rows.
        """
        flagged_df = parsed_df.withColumn("rejected", col(PROBLEM_COLUMN).isNotNull())
        if raw_column:
            flagged_df = flagged_df.withColumn(
                raw_column, when(col("rejected"), col(raw_column))
            )
        published_df = self.publish_table(name, flagged_df, partition_by="rejected")
        return published_df.filter(~col("rejected")).drop(
            "rejected", PROBLEM_COLUMN, *filter(None, [raw_column])
        )
