"""Tests for splitting, classifying and inverting SQL statements."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableguard.functions import statements as stmt
from tableguard.functions.statements import Terminator
from tableguard.functions.undo import build_rollback_line
from tableguard.operators.risk import script_risk
from tableguard.operators.rollback import build_rollback_scripts
from tableguard.operators.statements import ambiguous_statements, split_statements
from tests.support import (
    TABLE_LIFECYCLE_SQL,
    to_multiset,
    evaluate_expression,
    create_df,
)

SCRIPT_SCHEMA = "script_id BIGINT, sql_text STRING"
BACKUP_RECORD_SCHEMA = (
    "script_id BIGINT, original_table STRING, backup_table STRING, stamp STRING"
)

TEXT_FRAGMENTS = [
    *"aé😀;- \t\xa0\x1f\N{BYTE ORDER MARK}\n\r\x0b\x1d\x85\N{PARAGRAPH SEPARATOR}",
    "--",
    "\r\n",
]


@pytest.mark.parametrize(
    "terminator, closing",
    [(Terminator.ENDS_LINE, ";$"), (Terminator.ANYWHERE_IN_LINE, ";.*?$")],
)
@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=40,
        max_size=60,
    )
)
def test_split_script_matches_python_reference(spark, terminator, closing, texts):
    def reference_split(text):
        code = "\n".join(
            line
            for line in map(str.strip, text.splitlines())
            if line[:2] not in ("", "--")
        )
        return [
            statement.replace("\n", " ")
            for statement in re.findall(rf"(?ms)^(?=.).*?(?:{closing}|\Z)", code)
        ]

    assert evaluate_expression(
        spark, lambda text: stmt.split_script(text, terminator), texts
    ) == list(map(reference_split, texts))


def test_large_scripts_are_fully_parsed(spark):
    large_insert = (
        "INSERT INTO t VALUES\n"
        + "('a\\'b', 1),\n" * 100_000
        + "('"
        + "\\\\" * 100_000
        + "');\n"
    )
    padded_select = "SELECT" + " " * 300_000 + "1;\n"
    scripts = create_df(
        spark,
        SCRIPT_SCHEMA,
        (1, large_insert + padded_select + "DROP TABLE t; -- at the very end"),
    )
    assert to_multiset(script_risk(scripts)) == to_multiset([(1, 3, 1, True, True)])
    assert to_multiset(
        ambiguous_statements(split_statements(scripts)).select("seq")
    ) == to_multiset([(2,)])


def test_risky_table_names(spark):
    cases = {
        "DROP TABLE IF EXISTS A;": "a",
        "drop\ttable\xa0db.`T`;": "db.`t`",
        "ALTER TABLE iffy ADD COLUMN x INT": "iffy",
        "DROP TABLE IF EXISTS ;": None,
        "TRUNCATE a;": None,
        "DROP TABLES a;": None,
        "DROP VIEW a;": None,
    }
    assert evaluate_expression(spark, stmt.risky_table, cases) == list(cases.values())


def test_is_ambiguous_ignores_quoted_text(spark):
    cases = {
        "INSERT INTO t VALUES ('a; -- /* b', \"it's\", 'it\\'s');": False,
        "SELECT `a\\`, -'x'-1;": False,
        "CREATE TABLE a (x INT); DROP TABLE b;": True,
        "/* x */ DROP TABLE a;": True,
        "SELECT 1 -- x": True,
        "SELECT 'a\\';": True,
    }
    assert evaluate_expression(spark, stmt.is_ambiguous, cases) == list(cases.values())


def test_build_rollback_line(spark):
    cases = {
        "create table if not exists Pots(x INT);": "DROP TABLE IF EXISTS Pots;",
        "CREATE VIEW v AS SELECT 1;": None,
        "CREATE OR REPLACE TABLE t (x INT);": None,
        "ALTER TABLE t ADD COLUMN c INT;": "ALTER TABLE t DROP COLUMN c;",
        "ALTER TABLE t RENAME COLUMN a TO b;": "ALTER TABLE t RENAME COLUMN b TO a;",
        "ALTER TABLE t DROP COLUMN c;": "-- DROP COLUMN detected on t: manual restore required",
        "ALTER TABLE t%s ADD COLUMNS (c INT);": "-- Unsupported ALTER operation on t%s",
        "ALTER VIEW v RENAME TO w;": "-- Could not detect table name for ALTER",
        "DROPX a;": "-- Unsupported DDL type: DROPX",
    }
    assert evaluate_expression(
        spark, lambda text: build_rollback_line(text, stmt.statement_type(text)), cases
    ) == list(cases.values())


def test_restore_replaces_rollback_steps_after_snapshot(spark):
    scripts = create_df(
        spark,
        SCRIPT_SCHEMA,
        (1, TABLE_LIFECYCLE_SQL),
        (2, TABLE_LIFECYCLE_SQL),
        (3, None),
    )
    backup_records = create_df(
        spark,
        BACKUP_RECORD_SCHEMA,
        (2, "KILNS", "kilns_backup_2", "2"),
        (2, "Kilns", "Kilns_backup_1", "1"),
    )
    rollbacks = build_rollback_scripts(
        scripts, split_statements(scripts), backup_records
    )
    assert {
        row.script_id: row.rollback_sql.split("\n") for row in rollbacks.collect()
    } == {
        1: [
            "-- Metadata not found for DROP: manual restore required",
            "-- Unsupported ALTER operation on kilns",
            "ALTER TABLE kilns DROP COLUMN fuel;",
            "DROP TABLE IF EXISTS kilns;",
        ],
        2: [
            "DROP TABLE IF EXISTS kilns;",
            "CREATE TABLE kilns AS SELECT * FROM Kilns_backup_1;",
            "DROP TABLE IF EXISTS kilns;",
        ],
        3: ["-- No rollback required"],
    }
