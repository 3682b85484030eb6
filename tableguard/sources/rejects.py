"""Invalid input is quarantined with a rejection reason and never fails a job.

Parsers keep every input row and add a ``problem`` column, which is null for valid rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

PROBLEM_COLUMN = "problem"


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col(PROBLEM_COLUMN).isNull()).drop(PROBLEM_COLUMN)


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col(PROBLEM_COLUMN).isNotNull())
