import pytest

from tableguard.session import settings
from tests.support import read_input


@pytest.fixture(autouse=True)
def few_tasks(spark):
    """Limit parallelism, as these operators run many stages. Three partitions still spread rows across tasks."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return [(row["doc_id"], row["text"]) for row in read_input(sample_dir, "documents")]
