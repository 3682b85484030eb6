"""Load the ``sql/*.sql`` files, which are DuckDB reference implementations of the reports and jobs.

The files reference the input tables and each other by name. They are used to validate the Spark code.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# Substituted for \s in the SQL files, because DuckDB's \s matches only ASCII whitespace.
_WHITE_SPACE = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"


def load_plain_sql(name: str) -> str:
    """Return a DuckDB query for the SQL file ``name`` that depends only on the input tables."""
    return with_ctes(f"SELECT * FROM {name}")


def with_ctes(query: str) -> str:
    """Prepend the SQL files that ``query`` depends on as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})"


def _read_sql_file(name: str) -> str:
    text = _FILES[name].read_text(encoding="utf-8")
    return text.replace(r"[^\s", f"[^{_WHITE_SPACE}").replace(
        r"\s", f"[{_WHITE_SPACE}]"
    )


def _resolve_dependencies(query: str) -> list[str]:
    """Return the direct and transitive SQL file dependencies of ``query`` in topological order."""
    direct = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", query) if name in _FILES
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct
            for dep in (*_resolve_dependencies(_read_sql_file(name)), name)
        )
    )
