import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableguard.llm.union_find import connected_components, local_union_find
from tests.llm import brute_force
from tests.support import to_multiset, create_df


def compute_expected_roots(edges):
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    return to_multiset((node, root) for node, root in roots.items() if node != root)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_union_find_matches_brute_force(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert to_multiset(zip(*local_union_find(src, dst))) == compute_expected_roots(
        edges
    )


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_merges_chain_and_star_components_across_tasks(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
        (8, 9),
        (9, 8),
    ]
    rng.shuffle(edges)
    assert to_multiset(
        connected_components(
            create_df(spark, "a BIGINT, b BIGINT", *edges), links_per_task
        )
    ) == compute_expected_roots(edges)
