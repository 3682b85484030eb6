import pytest

from tableguard.llm import queries
from tableguard.plain_sql import load_plain_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.decontamination, queries.warc_round_trip]
)
def test_result_matches_plain_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), sample_dir, load_plain_sql(query.__name__)
    )
