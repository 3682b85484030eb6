"""Tests for strict parsing of replies, change sets, manifests and feed values. Malformed inputs are synthetic."""

from decimal import Decimal

from pyspark.sql.types import DecimalType, LongType

from tableguard.functions.conversions import convert, is_malformed_value
from tableguard.operators.labels import reply_label
from tableguard.sources.changesets import parse_changesets
from tableguard.sources.manifests import parse_manifests
from tableguard.sources.script_files import scan_script_files
from tests.support import to_multiset, evaluate_expression, create_df


def test_reply_label_requires_single_strict_json_object_with_known_label(spark):
    valid_json = '{"classification": "reversible"}'
    valid_replies = [
        f" \r\n{valid_json}\t",
        '{"classification": "\\u0052eversible\\u00a0"}',
        '{"\\u0063lassification": "reversible"}',
        '{"classification": {"a": 1, "a": 2}, "classification": "reversible"}',
        '{"note": "a \\"quoted\\" \\\\", "classification": "reversible"}',
    ]
    invalid_replies = [
        *(
            valid_json + suffix
            for suffix in (
                "]",
                "}",
                ",",
                valid_json,
                f",{valid_json}",
                ',{"closing": true}]',
                " // done",
            )
        ),
        f"[{valid_json}]",
        f"\ufeff{valid_json}",
        f"```json\n{valid_json}\n```",
        '{"Classification": "reversible"}',
        '{"classification": "reversible", "classification": null}',
        '{"classification": ["reversible"]}',
        '{"classification": "reversible",}',
        '{"classification": "reversible", "score": NaN}',
        '{"classification": "reversible", "score": 01}',
        '{"classification": "reversible", "note": "raw\nline"}',
        '"reversible"',
        "null",
        "",
        None,
    ]
    assert evaluate_expression(spark, reply_label, valid_replies + invalid_replies) == [
        "reversible"
    ] * len(valid_replies) + [None] * len(invalid_replies)


def test_parse_changesets_rejects_change_set_with_any_invalid_element(spark):
    cases = {
        "{}": [],
        '{"DDLS": 1}': [],
        '{"ddls": 5, "ddls": [{"statement": "a", "statement": "\\u00e9", "type": "drop"}]}': [
            ("é", "DROP")
        ],
        '{"ddls": [{"statement": "", "type": true}, {"statement": "$1\\\\"}]}': [
            ("", ""),
            ("$1\\", ""),
        ],
        '{"ddls": [], "ddls": 5}': None,
        '{"ddls": "[]"}': None,
        '{"ddls": null}': None,
        '{"ddls": {"statement": "a"}}': None,
        '{"ddls": [{"statement": "a"}, null]}': None,
        '{"ddls": [{"statement": "a"}, "b"]}': None,
        '{"ddls": [{"statement": "a"}, ""]}': None,
        '{"ddls": [[{"statement": "a"}]]}': None,
        '{"ddls": [{"statement": 1}]}': None,
        '{"ddls": [{"statement": "a"}]': None,
        "[]": None,
    }
    parsed_df = parse_changesets(
        create_df(spark, "file_id BIGINT, json_text STRING", *enumerate(cases))
    )
    actual = [
        None if row.problem else list(map(tuple, row.ddls))
        for row in parsed_df.orderBy("file_id").collect()
    ]
    assert dict(zip(cases, actual)) == cases


def test_parse_manifests_keeps_scalars_as_strings_and_isolates_errors(spark):
    cases = {
        "other: 1": [],
        "tables: []": [],
        "tables: [{name: 007, columns: [{name: no, type: ~}]}]": [
            ("007", [("no", "~")])
        ],
        "c: &c [{name: &n on, type: INT}]\ntables: [{name: *n, columns: *c}]": [
            ("on", [("on", "INT")])
        ],
        "tables: 1\r\ntables:\r\n- name: a\r\n  name: B\r\n  columns: []": [("B", [])],
        "tables:": None,
        "tables: [{name: a}]": None,
        "tables: [{name: [a], columns: []}]": None,
        "tables: [{name: a, columns: [{name: x}]}]": None,
        "tables: *unknown": None,
        "tables: &self [*self]": None,
        "tables: []\n---\ntables: []": None,
        "- tables": None,
        "- " * 50_000 + "deep": None,
        "a: \x00": None,
        "# only a comment": None,
        None: None,
    }
    parsed_df = parse_manifests(
        create_df(spark, "manifest_id BIGINT, yaml_text STRING", *enumerate(cases))
    )
    actual = [
        (
            None
            if row.problem
            else [(table.name, list(map(tuple, table.columns))) for table in row.tables]
        )
        for row in sorted(parsed_df.collect())
    ]
    assert actual == list(cases.values())


def test_numbers_are_converted_strictly(spark):
    salary_cases = {
        " +1.005 ": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99999999.994": Decimal("99999999.99"),
        " ": None,
    }
    assert evaluate_expression(
        spark, lambda text: convert(text, DecimalType(10, 2)), salary_cases
    ) == list(salary_cases.values())
    assert all(
        evaluate_expression(
            spark,
            lambda text: is_malformed_value(text, DecimalType(10, 2)),
            ["99999999.995", ".5", "5.", "1e2", "1\n", "٣"],
        )
    )
    id_cases = {
        "9223372036854775808": True,
        "-9223372036854775808": False,
        "1.0": True,
        "+": True,
        "": False,
        None: False,
    }
    assert evaluate_expression(
        spark, lambda text: is_malformed_value(text, LongType()), id_cases
    ) == list(id_cases.values())


def test_scan_script_files_reads_whole_files_verbatim(spark, tmp_path):
    sql_text = "\ufeffDROP TABLE é;\r\n\r \n"
    file_contents = {
        "my shop/1.sql": sql_text,
        "schema_name=_a%2Fb/2.sql": sql_text,
        "my shop/3.sql": "",
        "my shop/notes.txt": "no",
    }
    file_contents |= {
        "_staging/4.sql": sql_text,
        "my shop/_5.sql": sql_text,
        "my shop/.deeper/6.sql": sql_text,
    }
    for relative_path, content in file_contents.items():
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_bytes(content.encode())
    size_bytes = len(sql_text.encode())
    script_keys = [
        (1, "my shop"),
        (2, "_a/b"),
        (4, "_staging"),
        (None, "my shop"),
        (6, ".deeper"),
    ]
    scripts_df = scan_script_files(spark, str(tmp_path)).drop("file_path")
    assert to_multiset(scripts_df) == to_multiset(
        (*key, sql_text, size_bytes) for key in script_keys
    )
    assert scan_script_files(spark, str(tmp_path / "absent")).isEmpty()
