"""Tests for statements that modify rows in file-based tables, in both live and dry runs."""

import pytest

from tableguard.jobs.deploy import apply_in_catalog
from tableguard.warehouse.catalog import Schema, TableError
from tableguard.warehouse.dry_run import dry_run_script
from tableguard.warehouse.runner import StatementRunner
from tests.support import to_multiset, get_table_names

POTS = [(1, "a"), (2, "b"), (2, "b"), (None, "c")]


@pytest.fixture
def pots(schema):
    schema.execute(
        "CREATE TABLE pots AS VALUES (1, 'a'), (2, 'b'), (2, 'b'), (NULL, 'c') AS pots(id, glaze)"
    )
    schema.execute(
        "CREATE VIEW news AS VALUES (1, 'gone'), (2, 'x'), (3, 'y'), (4, 'z') AS news(id, glaze)"
    )
    return schema.table("pots")


@pytest.mark.parametrize(
    "statement, expected",
    [
        ("DELETE FROM pots;", []),
        (
            "delete from POTS p where p.id in (select max(id) from pots where glaze != ' where ');",
            [POTS[0], POTS[3]],
        ),
        (
            "UPDATE pots SET glaze = id || ', WHERE', id = instr(glaze, 'a') WHERE id < 2",
            [(1, "1, WHERE"), *POTS[1:]],
        ),
        (
            "MERGE INTO pots USING news ON pots.id = news.id "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
            [(1, "gone"), (2, "x"), (2, "x"), (None, "c"), (3, "y"), (4, "z")],
        ),
        (
            "MERGE INTO pots AS p USING (SELECT * FROM news) n ON p.id = n.id "
            "WHEN MATCHED AND n.glaze = 'gone' THEN DELETE "
            "WHEN MATCHED THEN UPDATE SET glaze = CASE WHEN p.id = 2 THEN p.glaze || n.glaze END "
            "WHEN NOT MATCHED AND n.id > 3 THEN INSERT (id) VALUES (n.id * 10) "
            "WHEN NOT MATCHED BY SOURCE THEN UPDATE SET p.id = 0;",
            [(2, "bx"), (2, "bx"), (0, "c"), (40, None)],
        ),
        (
            "MERGE INTO pots p USING (SELECT DISTINCT id - 1 AS id, glaze FROM pots) q ON p.id = q.id "
            "WHEN MATCHED THEN UPDATE SET *",
            [(1, "b"), *POTS[1:]],
        ),
        ("INSERT OVERWRITE TABLE pots SELECT DISTINCT * FROM pots;", set(POTS)),
        (
            "CREATE OR REPLACE TABLE pots AS SELECT glaze FROM pots WHERE id = 1;",
            [("a",)],
        ),
        (
            "ALTER TABLE pots DROP COLUMNS IF EXISTS (absent, `Glaze`);",
            [(1,), (2,), (2,), (None,)],
        ),
        ("ALTER TABLE pots DROP COLUMN IF EXISTS absent;", POTS),
    ],
)
def test_runner_invokes_callback_before_applying_statement(
    schema, pots, statement, expected
):
    captured_rows = []
    StatementRunner(
        schema, lambda table: captured_rows.append(to_multiset(table.rows()))
    ).execute(statement, "writer")
    assert (
        captured_rows == [to_multiset(POTS)]
        and to_multiset(pots.rows()) == to_multiset(expected)
        and get_table_names(schema) == {"pots", "news"}
    )


def test_failed_statement_leaves_table_unchanged(schema, pots):
    schema.execute("CREATE TABLE cups (id INT)")
    for statement, expected_error in {
        "MERGE INTO pots USING news ON pots.id <= news.id WHEN MATCHED THEN DELETE": "more than one row",
        "INSERT OVERWRITE pots SELECT int(glaze), glaze FROM news": "CAST_INVALID_INPUT",
        "CREATE OR REPLACE TABLE pots AS SELECT absent FROM pots": "UNRESOLVED_COLUMN",
        "UPDATE pots SET glaze.id = 1": "whole columns",
        "DELETE FROM pots LIMIT 1": "not understood",
        "ALTER TABLE pots RENAME TO cups": "ALREADY_EXISTS",
    }.items():
        with pytest.raises(Exception, match=expected_error):
            StatementRunner(schema, lambda table: None).execute(statement, "writer")
    assert to_multiset(pots.rows()) == to_multiset(POTS) and get_table_names(
        schema
    ) == {"pots", "news", "cups"}


def test_partition_overwrite_preserves_other_partitions(schema):
    schema.execute(
        "CREATE TABLE t USING parquet PARTITIONED BY (site) AS VALUES (1, 'n'), (2, 's') AS t(id, site)"
    )
    StatementRunner(schema, lambda table: None).execute(
        "INSERT OVERWRITE t PARTITION (site = 'n') VALUES (3);", "writer"
    )
    assert to_multiset(schema.table("t").rows()) == to_multiset([(3, "n"), (2, "s")])


def test_dry_run_reports_changes_without_side_effects(spark, schema, pots):
    script = f"""
        DELETE FROM {schema.name}.pots WHERE id IN (SELECT id FROM news WHERE glaze = 'x');
        CREATE TABLE cups AS SELECT * FROM pots;
        ALTER TABLE pots DROP COLUMN glaze;
        SELECT glaze FROM pots;
        DROP TABLE cups;
    """
    schema_count = spark.sql("SHOW SCHEMAS").count()
    report_df = dry_run_script(schema, script)
    expected = [
        ("pots", 4, 2, ["glaze"], 3),
        ("news", 4, 4, [], 3),
        ("cups", None, 2, [], 3),
    ]
    assert to_multiset(report_df.drop("failure")) == to_multiset(expected)
    assert (
        "UNRESOLVED_COLUMN" in report_df.first().failure
        and spark.sql("SHOW SCHEMAS").count() == schema_count
    )
    assert to_multiset(pots.rows()) == to_multiset(POTS) and get_table_names(
        schema
    ) == {"pots", "news"}


def test_dry_run_rejects_statements_that_escape_sandbox(spark, schema, pots, tmp_path):
    other_schema = Schema.scratch(spark)
    for statement in (
        f"TRUNCATE TABLE {schema.name}.pots;",
        f"INSERT INTO IDENTIFIER('{schema.name}.pots') VALUES (5, 'e');",
        f"WITH one AS (SELECT 5, 'e') INSERT INTO {schema.name}.pots SELECT * FROM one;",
        f"USE {schema.name};",
        f"DROP VIEW {schema.name} . news;",
        f"CREATE TABLE outside USING parquet LOCATION '{tmp_path}/outside' AS SELECT 1;",
    ):
        assert (
            "outside the trial"
            in dry_run_script(other_schema, statement).first().failure
        )
    assert (
        to_multiset(pots.rows()) == to_multiset(POTS)
        and not (tmp_path / "outside").exists()
    )


def test_apply_in_catalog_uses_target_schema_regardless_of_current_schema(
    spark, schema, pots, tmp_path
):
    target_schema = Schema.scratch(spark)
    script_path = tmp_path / "empty.sql"
    target_schema.execute("CREATE TABLE pots AS SELECT 1 AS id")
    script_path.write_text("TRUNCATE TABLE pots;")
    with schema.made_current():
        with pytest.raises(TableError, match="no catalog"):
            apply_in_catalog(
                spark, "unknown", target_schema.name, str(script_path), "commit"
            )
        apply_in_catalog(
            spark, "spark_catalog", target_schema.name, str(script_path), "commit"
        )
    assert target_schema.table("pots").rows().isEmpty() and to_multiset(
        pots.rows()
    ) == to_multiset(POTS)
    assert len(get_table_names(target_schema)) == 4 and get_table_names(schema) == {
        "pots",
        "news",
    }
