"""Helpers for generating synthetic text and document DataFrames in tests."""

import random
from string import ascii_lowercase

from pyspark.sql.functions import lit

from tests.support import create_df

BLANK_TEXTS = [None, "", " \t\r\n\n"]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    a b bands bucket component count digest doc end id kept line line_no part payload place size start tokens values
    words odd.name
""".split()


def generate_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, replacement in zip(
        random.Random(seed).sample(range(len(words)), n_edits),
        generate_words(f"edit {seed}", n_edits),
    ):
        words[index] = replacement
    return " ".join(words)


def create_documents_df(spark, rows):
    return create_df(spark, "doc_id BIGINT, text STRING", *rows)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
