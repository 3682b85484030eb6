"""Generate synthetic input tables with far more data quality issues than real data.

Names, commits and timestamps are drawn from small pools, so ties, duplicates, cycles and hot keys are common. All
hashes, authors, model responses and malformed files are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import write_input

SCHEMAS = ["hot", "hot", "hot", "HOT", "cold", "Küche"]
TABLES = ["a", "a", "a", "A", "b", "b", "c", "`b`", "hot.a", "if", "Ünï"]
VIEWS = [f"v{i}" for i in range(9)]
COLUMNS = ["x", "X", "y", "z", "no", "007"]
TYPES = [
    "INT",
    "int",
    "STRING",
    "DECIMAL(10, 2)",
    "decimal(10,2)",
    "MAP<STRING,INT>",
    "INTEGER",
    "STRNG",
]
COMMITS = [f"{i:02x}" * 20 for i in range(160, 250)]
SCRIPT_IDS = range(1, 141)

STATEMENTS = [
    "CREATE TABLE {t} ({c} {type});",
    "CREATE TABLE IF NOT EXISTS {t}({c} {type}) USING parquet;",
    "CREATE OR REPLACE TABLE {t} AS SELECT * FROM {u};",
    "CREATE VIEW {v} AS SELECT * FROM {w};",
    "CREATE OR REPLACE VIEW {v} AS SELECT 1 FROM {t} JOIN {w} ON true;",
    "ALTER TABLE {t} ADD COLUMN {c} {type};",
    "ALTER TABLE {t} ADD COLUMNS ({c} {type});",
    "ALTER TABLE {t} RENAME COLUMN {c} TO y;",
    "ALTER TABLE {t} DROP COLUMN {c};",
    "ALTER TABLE IF EXISTS {t} ADD COLUMN {c} INT COMMENT 'a; never drop column';",
    "ALTER TABLE {t} RENAME TO {u};",
    "ALTER TABLE {u} RENAME TO {t} ;",
    "ALTER VIEW {v} RENAME TO {w};",
    "DROP TABLE {t};",
    "DROP TABLE IF EXISTS {t};",
    "DROP VIEW IF EXISTS {v};",
    "TRUNCATE TABLE {t};",
    "INSERT INTO {t} VALUES ('--', \"/*\", 'it\\'s;');",
    "INSERT OVERWRITE TABLE {t} SELECT 1;",
    "INSERT OVERWRITE {t}(x) SELECT 1;",
    "DELETE FROM {t};",
    "UPDATE {t} SET x = 1;",
    "MERGE INTO {t} USING {u} ON true;",
]
MALFORMED_STATEMENTS = [
    "TRUNCATE {t};",
    "DROP TABLE;",
    "DROP TABLE IF EXISTS ;",
    "DROP;",
    "DROP",
    "DROPP TABLE {t};",
    ";",
    "\ufeffDROP TABLE {t};",
    "/* note */ DROP TABLE {t};",
    "CREATE TABLE {t} (x INT); DROP TABLE {u};",
    "DROP TABLE {t}; -- note",
    "COMMENT ON TABLE {t} IS 'open;",
    "SELECT `open \\",
]
CLASSIFIER_RESPONSES = [
    '{"classification": "reversible"}',
    '{"classification": "irreversible"}',
    '\n {"why": [1], "classification": " Irreversible\\n"}\r\n',
    '{"classification": "unsure"}',
    '{"classification": "reversible"} Anything else?',
    "{'classification': 'reversible'}",
    '[{"classification": "reversible"}]',
    "",
    None,
]
NUMBERS = [
    "1",
    " 2 ",
    "+3",
    "-4",
    "005",
    "",
    "  ",
    None,
    "1.5",
    "2.345",
    "-0.005",
    "1e3",
    "1.",
    "\t6",
    "7\n",
    "٨",
    "9" * 19,
]
STATUSES = ["SUCCESS"] * 7 + ["FAILED", "FAILED", "success"]
PRICES = [1.005, -2.675, 0.004, 9e15, 1e16, float("nan"), float("-inf"), None]


def write_all_inputs(data_dir, seed=0):
    for table_name, rows in tables(seed).items():
        write_input(data_dir, table_name, rows)


def tables(seed=0):
    gen = _TestDataGenerator(seed)
    pushes = [
        (script_id, gen.choice(SCHEMAS), gen.choice(COMMITS), gen.statements())
        for script_id in SCRIPT_IDS
    ]
    scripts = [
        (
            script_id,
            schema,
            commit_id,
            gen.choice(["f.sql", "F.sql"]),
            gen.time(),
            gen.script(statements),
        )
        for script_id, schema, commit_id, statements in pushes
    ]
    approval_delays = [
        timedelta(minutes=minutes) for minutes in (-1, 0, 7, 7, 90.01, 1440, 1441)
    ]
    return {
        "change_scripts": scripts,
        "git_commits": [gen.commit(index) for index in range(len(COMMITS) - 5)],
        "approvals": gen.repeat(
            (
                script[0] + gen.choice([0, 0, 0, 1000]),
                script[4] + gen.choice(approval_delays),
                gen.choice([True, False, None]),
            )
            for script in gen.choices(scripts, k=200)
        ),
        "audit_log": gen.repeat(
            row for push in pushes for row in gen.audit_rows(*push[1:])
        ),
        "snapshot_records": gen.repeat(
            gen.record(*push[:3]) for push in gen.choices(pushes, k=400)
        ),
        "manifests": [
            (
                manifest_id,
                gen.choice([*SCHEMAS, "bare"]),
                gen.choice("mMn"),
                gen.choice(COMMITS),
                gen.time(),
                gen.manifest(),
            )
            for manifest_id in range(50)
        ],
        "live_tables": gen.repeat(gen.listing() for _ in range(150)),
        "changeset_files": [
            (file_id, "hot", gen.time(), gen.changeset()) for file_id in range(50)
        ],
        "model_replies": [
            (reply_id, gen.statement(), gen.time(), gen.choice(CLASSIFIER_RESPONSES))
            for reply_id in range(900)
        ],
        "employee_feed": gen.repeat(
            (
                line_id,
                gen.time(),
                gen.choice(NUMBERS),
                gen.choice(["", " É ", None]),
                "Ops",
                gen.choice(NUMBERS),
            )
            for line_id in range(200)
        ),
        "orders": [
            (order_key, gen.choice(["F", "f", "", None]), gen.choice(PRICES))
            for order_key in range(60)
        ],
        "opening_tables": [
            (listing_id, gen.choice(SCHEMAS), gen.choice(TABLES), gen.random() < 0.3)
            for listing_id in range(12)
        ],
        "statement_runs": gen.repeat(
            (
                gen.choice(scripts)[0],
                gen.randint(1, 3),
                gen.randrange(6),
                gen.time(),
                gen.choice(STATUSES),
            )
            for _ in range(3000)
        ),
    }


class _TestDataGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.backups = []

    def repeat(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def time(self):
        """Return a timestamp at or near a five-minute boundary, usually on the night of the spring DST transition."""
        offset = timedelta(
            minutes=5 * self.randrange(70),
            microseconds=self.choice([0, 0, 0, 1, -1, 1500]),
        )
        return (
            datetime(2024, 3, 9, 23)
            + offset
            - timedelta(days=self.choice([0] * 12 + [20]))
        )

    def statement(self):
        template = self.choice(
            STATEMENTS if self.random() < 0.9 else MALFORMED_STATEMENTS
        )
        pools = {
            "t": TABLES,
            "u": TABLES,
            "v": VIEWS,
            "w": VIEWS,
            "c": COLUMNS,
            "type": TYPES,
        }
        sql = template.format(
            **{placeholder: self.choice(pool) for placeholder, pool in pools.items()}
        )
        if self.random() < 0.15:
            sql = sql.replace(
                " ",
                self.choice(["\t", "  ", "\xa0", "\x1f", "\u3000"]),
                self.randrange(1, 6),
            )
        return sql.lower() if self.random() < 0.15 else sql

    def statements(self):
        statements = [self.statement() for _ in range(self.randrange(9))]
        return statements + statements[: self.randrange(2)]

    def script(self, statements):
        line_endings = [
            "\n",
            "\r\n",
            "\r",
            " \n\t",
            "\u2028",
            "\x85",
            "\x1c",
            "\n\xa0-- DROP TABLE a;\n\n",
        ]
        lines = (
            statement.replace(" ", self.choice([" ", " ", " ", *line_endings]), 1)
            for statement in statements
        )
        return "".join(
            line + self.choice(line_endings) for line in lines
        ) or self.choice([None, "", "-- nothing"])

    def commit(self, index):
        reverted_commit = self.choice(COMMITS[:12] + COMMITS)
        commit_ref = self.choice(
            [reverted_commit] * 6 + [reverted_commit.upper(), reverted_commit[:7]]
        )
        subject = self.choice(
            [
                'Revert "x"',
                'Revert "x"',
                '\xa0\nRevert "x"',
                'revert "x"',
                "Revert x",
                "",
            ]
        )
        parent_id = self.choice(
            [COMMITS[index - 1]] * 25
            + [None, COMMITS[index], COMMITS[index + 2], COMMITS[0]]
        )
        message = f"{subject}\n\nThis reverts commit {commit_ref}."
        return (
            COMMITS[index],
            parent_id,
            1,
            self.choice(["ann", "bo", None]),
            self.time(),
            message,
        )

    def audit_rows(self, schema, commit_id, statements):
        for _ in range(self.choice([0, 1, 1, 2])):
            for statement in statements[: self.randrange(1, 14)]:
                status = self.choice(STATUSES)
                yield self.choice(
                    [schema] * 9 + ["Hot"]
                ), self.time(), commit_id, statement, "EXECUTE", status
        table = self.choice(TABLES)
        drift_event = (
            f"DROP TABLE IF EXISTS {table}",
            "DRIFT_EXTRA_TABLE",
            "REVIEW_REQUIRED",
        )
        create_event = (
            f"CREATE TABLE {table} (x INT)",
            "AUTO_CREATE",
            self.choice(["SUCCESS", "FAILED"]),
        )
        yield schema, self.time(), "reconciliation", *self.choice(
            [drift_event, create_event]
        )

    def record(self, script_id, schema, commit_id):
        table = self.choice(TABLES)
        timestamp_suffix = self.choice(
            [f"{self.time():%Y%m%d_%H%M%S}"] * 20
            + ["20240230_000000", "20240310_250000", "2024", ""]
        )
        self.backups.append((schema, f"{table}_backup_{timestamp_suffix}"))
        source_ids = self.choice([(script_id, commit_id)] * 9 + [(None, None)])
        return (
            self.choice(["lake", "LAKE"]),
            schema,
            table,
            self.backups[-1][1],
            timestamp_suffix,
            *source_ids,
        )

    def listing(self):
        table_names = [
            *TABLES,
            *VIEWS[::2],
            "extra",
            "DDL_audit_log",
            "mybackups",
            "_backup_20240101_000000",
        ]
        random_table = self.choice(SCHEMAS), self.choice(table_names)
        columns = [
            {"name": self.choice([*COLUMNS, None]), "type": self.choice([*TYPES, None])}
            for _ in range(3)
        ]
        return (
            *self.choice(
                [random_table, self.choice(self.backups), self.choice(self.backups)]
            ),
            self.random() < 0.2,
            self.choice([self.time(), None]),
            self.choice([1, 2, None]),
            self.choice([columns, columns[:1], [None], [], None]),
        )

    def manifest(self):
        def generate_table_entry():
            columns = (
                f"{{name: {self.choice(COLUMNS)}, type: '{self.choice(TYPES)}'}}"
                for _ in range(self.randrange(3))
            )
            return f"\n- name: '{self.choice([*TABLES, 'new', 'other'])}'\n  columns: [{', '.join(columns)}]"

        yaml_text = "tables:" + "".join(
            generate_table_entry() for _ in range(self.randrange(6))
        )
        return self.choice(
            [yaml_text] * 12
            + [None, "tables: []", "other: 1", "tables: [{name: a}]", "tables: ['open"]
        )

    def changeset(self):
        type_fields = [
            {"type": "DROP"},
            {"type": "alter"},
            {"type": "CREATE"},
            {"type": 1},
            {},
        ]
        ddls = [
            {"statement": statement, **self.choice(type_fields)}
            for statement in self.statements()
        ]
        json_text = json.dumps(
            {"commit_id": self.choice([COMMITS[0], 5, None]), "ddls": ddls},
            indent=self.choice([None, 2]),
        )
        return self.choice(
            [json_text] * 10
            + [
                json_text[:-1],
                f"[{json_text}]",
                "{}",
                '{"ddls": null}',
                '{"ddls": [{"statement": 1}]}',
                None,
            ]
        )
