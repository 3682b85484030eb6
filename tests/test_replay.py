"""Tests for replaying DDL from the audit log."""

import random
from datetime import timedelta

from tableguard.operators import replay
from tableguard.operators.history import extract_table_changes
from tableguard.plans import graphs
from tableguard.plans.timeline import Timeline
from tableguard.reports.history import replay_schema, table_column_history
from tableguard.sources.tables import SCHEMAS
from tests.support import BASE_TIME, to_multiset, create_df, write_input


def make_audit_rows(statements):
    return [
        (
            "s",
            BASE_TIME + timedelta(minutes=7 * index),
            "c",
            statement,
            "EXECUTE",
            "SUCCESS",
        )
        for index, statement in enumerate(statements)
    ]


def make_catalog_row(table_name, **columns):
    return (
        "S",
        table_name,
        False,
        None,
        None,
        [{"name": column, "type": data_type} for column, data_type in columns.items()]
        or None,
    )


def generate_random_ddl(rng, tables):
    """Return a random DDL statement valid for ``tables`` and the resulting columns of each affected table, by name."""
    table_name, other_table = rng.sample("abcde", 2)
    data_type = rng.choice(["INT", "DECIMAL(10, 2)", "MAP<STRING, ARRAY<INT>>"])
    columns = tables.get(table_name)
    if columns is None:
        if tables.get(other_table) and rng.random() < 0.7:
            return f"CREATE TABLE {table_name} AS SELECT * FROM {other_table};", {
                table_name: tables[other_table]
            }
        return f"CREATE TABLE IF NOT EXISTS {table_name} (c0 {data_type}, c1 INT);", {
            table_name: {"c0": data_type, "c1": "INT"}
        }
    old_column = rng.choice(list(columns))
    new_column = next(f"c{index}" for index in range(99) if f"c{index}" not in columns)
    alterations = {
        f"ADD COLUMN {new_column} {data_type}": columns | {new_column: data_type},
        f"ALTER COLUMN {old_column} TYPE {data_type}": columns
        | {old_column: data_type},
        f"RENAME COLUMN {old_column} TO {new_column}": {
            new_column if column == old_column else column: column_type
            for column, column_type in columns.items()
        },
        "SET TBLPROPERTIES ('a' = 'b')": columns,
    }
    if len(columns) > 1:
        alterations[f"DROP COLUMN {old_column}"] = {
            column: column_type
            for column, column_type in columns.items()
            if column != old_column
        }
    candidates = [
        (f"ALTER TABLE {table_name} {clause};", {table_name: updated_columns})
        for clause, updated_columns in alterations.items()
    ] * 2
    candidates += [
        (f"CREATE TABLE IF NOT EXISTS {table_name} (z INT);", {table_name: columns}),
        (f"DROP TABLE {table_name};", {table_name: None}),
    ]
    if not tables.get(other_table):
        candidates += [
            (
                f"ALTER TABLE {table_name} RENAME TO {other_table};",
                {table_name: None, other_table: columns},
            )
        ] * 4
    return rng.choice(candidates)


def test_column_history_matches_sequential_replay(spark, tmp_path):
    rng, tables, steps = random.Random(5), {}, []
    for _ in range(400):
        steps.append(generate_random_ddl(rng, tables))
        tables |= steps[-1][1]
    audit_rows = make_audit_rows(statement for statement, _ in steps)
    write_input(tmp_path, "audit_log", audit_rows)
    history_df = table_column_history(spark, str(tmp_path)).select(
        "table_name", "logged_at", "is_complete", "columns"
    )
    assert to_multiset(history_df) == to_multiset(
        (table_name, row[1], columns and True, columns and list(columns.items()))
        for row, (_, affected_tables) in zip(audit_rows, steps)
        for table_name, columns in affected_tables.items()
    )


def test_changes_with_same_timestamp_are_ordered_without_shuffling_text_columns(
    spark, tmp_path, monkeypatch
):
    original_annotate = Timeline.annotate
    shuffled_columns = set()

    def annotate_spy(timeline, df, **measures):
        shuffled_columns.update(df.columns)
        return original_annotate(timeline, df, **measures)

    monkeypatch.setattr(Timeline, "annotate", annotate_spy)
    steps = [
        ("c1", "CREATE TABLE t (a INT);", ["a"]),
        ("c2", "ALTER TABLE t ADD COLUMN b INT;", ["a", "b"]),
        ("c2", "ALTER TABLE t RENAME COLUMN b TO c;", ["a", "c"]),
        ("c3", "ALTER TABLE t DROP COLUMN a;", ["c"]),
    ]
    write_input(
        tmp_path,
        "audit_log",
        [("s", BASE_TIME, *step[:2], "EXECUTE", "SUCCESS") for step in reversed(steps)],
    )
    history_df = table_column_history(spark, str(tmp_path)).select(
        "commit_id", "statement", "columns.name"
    )
    assert to_multiset(history_df) == to_multiset(steps)
    assert shuffled_columns and not shuffled_columns & {"commit_id", "statement"}


def test_only_large_schemas_shuffle_edits_on_each_iteration(
    spark, tmp_path, monkeypatch
):
    original_hop, join_row_counts = graphs._hop, []

    def hop_spy(walks_df, paths_df, combine):
        join_row_counts.append(paths_df.count())
        return original_hop(walks_df, paths_df, combine)

    monkeypatch.setattr(graphs, "_hop", hop_spy)
    rng = random.Random(7)
    statement_counts = {"large": 1100, "medium": 600, "small": 30}
    expected = []
    for schema_name, num_statements in statement_counts.items():
        tables, steps = {}, []
        for _ in range(num_statements):
            steps.append(generate_random_ddl(rng, tables))
            tables |= steps[-1][1]
        audit_rows = [
            (schema_name, *row[1:])
            for row in make_audit_rows(statement for statement, _ in steps)
        ]
        write_input(tmp_path, "audit_log", audit_rows)
        expected += [
            (*row[:2], table_name, columns and list(columns.items()))
            for row, (_, affected_tables) in zip(audit_rows, steps)
            for table_name, columns in affected_tables.items()
        ]
    history_df = table_column_history(spark, str(tmp_path)).select(
        "schema_name", "logged_at", "table_name", "columns"
    )
    assert to_multiset(history_df) == to_multiset(expected)
    assert max(join_row_counts) == statement_counts["large"]


def test_column_list_parsing_ignores_comments_and_constraints(spark):
    cases = {
        "CREATE TABLE t(`A b` INT NOT NULL COMMENT 'x, y)', /* c, */ c STRUCT<d: INT, e: DATE>, "
        "PRIMARY KEY (c)) PARTITIONED BY (c);": [
            (None, "a b", "INT"),
            (None, "c", "STRUCT<d: INT, e: DATE>"),
        ],
        "alter table t add columns (a int, b date); DROP TABLE u;": [
            (None, "a", "int"),
            (None, "b", "date"),
        ],
        "ALTER TABLE t ADD COLUMN a INT COMMENT 'do not; drop column b' -- why": [
            (None, "a", "INT")
        ],
        "ALTER TABLE t DROP COLUMNS IF EXISTS (a, B);": [
            ("a", None, None),
            ("b", None, None),
        ],
        "CREATE TABLE t AS SELECT f(x y) FROM u;": [],
        "TRUNCATE TABLE t;": [],
    }
    effects_df = replay.with_effects(
        extract_table_changes(
            create_df(spark, SCHEMAS["audit_log"], *make_audit_rows(cases))
        )
    )
    assert to_multiset(effects_df.select("statement", "edit")) == to_multiset(
        cases.items()
    )


def test_replay_schema_compares_only_known_state_with_catalog(spark, tmp_path):
    create_statements = [
        f"CREATE TABLE {table_name} (x INT, y INT);"
        for table_name in ("same", "edited", "lost", "bare")
    ]
    other_statements = [
        "ALTER TABLE older RENAME COLUMN w TO x;",
        "DROP TABLE gone;",
        "DROP TABLE zombie;",
    ]
    write_input(
        tmp_path, "audit_log", make_audit_rows(create_statements + other_statements)
    )
    catalog_rows = [
        make_catalog_row("Same", Y="int", x="INT"),
        make_catalog_row("edited", x="DATE", z="INT"),
        make_catalog_row("older", x="INT", v="INT"),
    ]
    write_input(
        tmp_path,
        "live_tables",
        [*catalog_rows, make_catalog_row("bare"), make_catalog_row("zombie")],
    )
    verdicts_df = replay_schema(spark, str(tmp_path)).select(
        "table_name", "verdict", "n_missing", "n_extra", "n_retyped"
    )
    verdicts_without_column_diffs = dict(
        same="MATCHES",
        older="MATCHES",
        lost="NOT_LISTED",
        bare="NOT_DESCRIBED",
        gone="GONE",
        zombie="STILL_LISTED",
    )
    assert to_multiset(verdicts_df) == to_multiset(
        [
            ("edited", "DIFFERS", 1, 1, 1),
            *((*item, 0, 0, 0) for item in verdicts_without_column_diffs.items()),
        ]
    )


def test_replay_handles_deeply_nested_types_and_expressions(spark, tmp_path):
    nested_type = "MAP<INT, " * 50 + "DECIMAL(9, 2)" + ">" * 50
    nested_check = "f(1, " * 50 + "a < b" + ")" * 50
    statements = [
        f"CREATE TABLE t (id INT CHECK ({nested_check}), d {nested_type} DEFAULT 2 > 1, "
        "z STRUCT <a: INT, b: INT>) USING x;",
        f"ALTER TABLE t ALTER COLUMN id TYPE {nested_type};",
    ]
    write_input(tmp_path, "audit_log", make_audit_rows(statements))
    unchanged_columns = [("d", nested_type), ("z", "STRUCT <a: INT, b: INT>")]
    history_df = table_column_history(spark, str(tmp_path)).select("columns")
    assert to_multiset(history_df) == to_multiset(
        [
            ([("id", "INT"), *unchanged_columns],),
            ([("id", nested_type), *unchanged_columns],),
        ]
    )
