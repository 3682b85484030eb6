"""Extract model features from SQL skeletons: statements with their identifiers and literals removed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    upper,
)

from tableguard.functions.statements import mask_quoted_text
from tableguard.functions.text import WORD

# SQL keywords that identify a statement's operation.
_KEYWORDS = """
    ADD ALTER ANALYZE AS CASCADE CHANGE COLUMN COLUMNS COMMENT CONSTRAINT CREATE DATABASE DELETE DROP EXISTS FROM
    FUNCTION GRANT IF INDEX INSERT INTO JOIN LOCATION MERGE NOT OPTIMIZE OR OVERWRITE PARTITION PARTITIONED PURGE
    RENAME REPLACE REVOKE SCHEMA SELECT SET TABLE TBLPROPERTIES TO TRUNCATE TYPE UNSET UPDATE USING VACUUM VALUES VIEW
    WHERE
""".split()

_SYNTAX_MARKERS = ["--", "/*", ";", "'", '"', "`"]


def extract_skeleton(statement: Column) -> Column:
    """Reduce a statement to its first word (always kept), keywords, comment markers, semicolons and unclosed quote."""
    tokens = regexp_extract_all(
        upper(mask_quoted_text(statement)), lit(rf"""^{WORD}|\w++|--|/\*|[;'"`]"""), 0
    )
    return array_join(
        F.filter(
            tokens,
            lambda token, index: (index == 0) | token.isin(_KEYWORDS + _SYNTAX_MARKERS),
        ),
        " ",
    )


def extract_skeleton_ngrams(skeleton: Column) -> Column:
    """Return the distinct 1- to 3-grams of an :func:`extract_skeleton` result, padded with ``^`` and ``$``."""
    padded = concat_ws(" ", lit("^"), skeleton, lit("$"))
    ngrams = (
        regexp_extract_all(
            padded, lit(rf"(?<!\S)(?=(\S++(?: \S++){{{extra_tokens}}}))"), 1
        )
        for extra_tokens in range(3)
    )
    return array_distinct(concat(*ngrams))
