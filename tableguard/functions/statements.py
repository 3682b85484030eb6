"""Split change scripts into statements, classify them and extract the tables they reference.

Splitting is line-based and classification uses leading keywords. Neither handles quotes or comments;
:func:`ambiguity_flags` identifies the statements that may be misparsed as a result.
"""

from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    upper,
    when,
)

from tableguard.functions.text import (
    SPACE,
    WHITE_SPACE,
    WORD,
    extract_group,
    keyword_pattern,
)

REVERSIBLE = "reversible"
IRREVERSIBLE = "irreversible"

# A name ends at whitespace or ';', and also at '(' where a column list may follow.
NAME = f"[^{WHITE_SPACE};]++"
NAME_BEFORE_LIST = f"[^{WHITE_SPACE};(]++"

_LINE_ENDS = r"\n-\r\x1c-\x1e\x85\x{2028}\x{2029}"
# The leading printable ASCII range in each character class is redundant, but makes Java match several times faster.
_IN_LINE = f"[ -~[^{_LINE_ENDS}]]"
_VISIBLE = f"[!-~[^{WHITE_SPACE}]]"
_COMMENT_OR_CODE_LINE = f"--{_IN_LINE}*+|({_VISIBLE}(?:{_IN_LINE}*{_VISIBLE})?)"
_QUOTED_TEXT = (
    r"""(?s)(?=['"`])(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|`[^`]*+`|(.).*+)"""
)
_IF_CLAUSE = "(?:IF (?:NOT )?EXISTS )?"

_TABLE_CHANGE = keyword_pattern(
    f"^(CREATE|ALTER|TRUNCATE|DROP)(?:(?<=CREATE) OR REPLACE)? TABLE {_IF_CLAUSE}({NAME_BEFORE_LIST})"
)
_VIEW_CHANGE = keyword_pattern(
    rf"^(?:CREATE(?: OR REPLACE)?|DROP) VIEW {_IF_CLAUSE}([\w.]++)"
)

# Statements that overwrite or delete rows without triggering a snapshot, keyed by operation.
_DATA_CHANGES = {
    "DELETE": "DELETE FROM",
    "UPDATE": "UPDATE",
    "MERGE": "MERGE INTO",
    "OVERWRITE": "INSERT OVERWRITE(?: TABLE)?",
    "REPLACE": "CREATE OR REPLACE TABLE",
}


class Terminator(Enum):
    """Where a semicolon must appear for a line to terminate a statement: at the end, or anywhere in the line."""

    ENDS_LINE = auto()
    ANYWHERE_IN_LINE = auto()


def split_script(text: Column, terminator: Terminator = Terminator.ENDS_LINE) -> Column:
    """Split a script into an ordered array of single-line statements. Null input returns an empty array.

    Lines are stripped, blank and ``--`` lines are skipped, and the rest are joined with single spaces. Semicolons
    are preserved, and unterminated trailing text counts as a statement.
    """
    code = concat_ws(
        "\n", array_remove(regexp_extract_all(text, lit(_COMMENT_OR_CODE_LINE), 1), "")
    )
    # The extracted lines contain no carriage returns, so that character is safe to use as a statement delimiter.
    if terminator is Terminator.ENDS_LINE:
        delimited = replace(code, lit(";\n"), lit(";\r"))
    else:
        delimited = regexp_replace(code, r"(;[^\n]*+)\n?", "$1\r")
    return array_remove(split(replace(delimited, lit("\n"), lit(" ")), "\r"), "")


def is_ddl(statement: Column) -> Column:
    """Check for a leading CREATE, ALTER or DROP. Typos such as ``DROPP`` also match, so they are not overlooked."""
    return statement.rlike("(?i)^(?:CREATE|ALTER|DROP)")


def statement_type(statement: Column) -> Column:
    """Return the text before the statement's first whitespace, in uppercase."""
    return upper(regexp_extract(statement, f"^{WORD}", 0))


def is_drop(statement: Column) -> Column:
    """Check whether the statement type is exactly DROP."""
    return statement.rlike(rf"(?i)^DROP(?:{SPACE}|\z)")


def rule_label(ddl_type: Column) -> Column:
    """Return the rule-based fallback label: irreversible for DROP, otherwise reversible."""
    return when(ddl_type == "DROP", IRREVERSIBLE).otherwise(REVERSIBLE)


def risky_operation(statement: Column) -> Column:
    """Return DROP, ALTER or TRUNCATE if the statement requires a snapshot first, otherwise null."""
    return upper(
        extract_group(
            statement, keyword_pattern("^((?:DROP|ALTER)(?= TABLE)|TRUNCATE)")
        )
    )


def risky_table(statement: Column) -> Column:
    """Extract the lowercase table name, if any, that follows the TABLE keyword in a risky statement."""
    return lower(
        extract_group(
            statement,
            keyword_pattern(f"^(?:DROP|ALTER|TRUNCATE) TABLE (?:IF EXISTS )?+({NAME})"),
        )
    )


def destroys_data(statement: Column) -> Column:
    """Check whether the statement drops a table, truncates a table or drops a column."""
    return statement.rlike(
        keyword_pattern("(?s)^(?:DROP TABLE|TRUNCATE|ALTER TABLE.*?DROP COLUMN)")
    )


def data_change_operation(statement: Column) -> Column:
    """Return DELETE, UPDATE, MERGE, OVERWRITE or REPLACE for a statement that overwrites or deletes rows."""
    return coalesce(
        *(
            when(statement.rlike(keyword_pattern(f"^{prefix} ")), operation)
            for operation, prefix in _DATA_CHANGES.items()
        )
    )


def data_change_table(statement: Column) -> Column:
    """Extract the lowercase name of the table whose rows the statement overwrites or deletes."""
    prefix_pattern = "|".join(_DATA_CHANGES.values())
    return lower(
        extract_group(
            statement, keyword_pattern(f"^(?:{prefix_pattern}) ({NAME_BEFORE_LIST})")
        )
    )


def inserted_table(statement: Column) -> Column:
    """Extract the lowercase target table name from an INSERT INTO statement."""
    return lower(
        extract_group(
            statement, keyword_pattern(f"^INSERT INTO(?: TABLE)? ({NAME_BEFORE_LIST})")
        )
    )


def is_table_change(statement: Column) -> Column:
    """Check whether the statement creates, alters, truncates or drops a named table."""
    return statement.rlike(_TABLE_CHANGE)


def parse_table_change(statement: Column) -> dict[str, Column]:
    """Extract ``table_name``, ``operation`` and ``renamed_to`` from a statement matching :func:`is_table_change`."""
    rename_pattern = keyword_pattern(
        f"^ALTER TABLE {_IF_CLAUSE}{NAME_BEFORE_LIST} RENAME TO ({NAME_BEFORE_LIST})"
    )
    return {
        "table_name": lower(regexp_extract(statement, _TABLE_CHANGE, 2)),
        "operation": upper(regexp_extract(statement, _TABLE_CHANGE, 1)),
        "renamed_to": lower(extract_group(statement, rename_pattern)),
    }


def strip_leading_comments(statement: Column) -> Column:
    """Remove leading block comments, which the warehouse ignores when parsing the statement."""
    return regexp_replace(statement, rf"(?s)^(?:/\*.*?\*/{SPACE}*+)++", "")


def text_after_table_name(statement: Column) -> Column:
    """Return the text after the table name in a statement matching :func:`is_table_change`."""
    return regexp_replace(statement, _TABLE_CHANGE, "")


def changed_view(statement: Column) -> Column:
    """Extract the lowercase name of the view that the statement creates, replaces or drops."""
    return lower(extract_group(statement, _VIEW_CHANGE))


def extract_referenced_tables(statement: Column) -> Column:
    """Extract every name that follows FROM or JOIN, preserving case."""
    return regexp_extract_all(
        statement, lit(keyword_pattern(rf"{SPACE}(?:FROM|JOIN)(?= ([\w.]++))")), 1
    )


def mask_quoted_text(statement: Column) -> Column:
    """Replace each quoted string or identifier with ``_``. An unclosed quote character is left at the end."""
    return regexp_replace(statement, _QUOTED_TEXT, "_$1")


def ambiguity_flags(masked_statement: Column) -> dict[str, Column]:
    """Return flags indicating that a statement masked by :func:`mask_quoted_text` may have been split incorrectly."""
    return {
        "has_line_comment": masked_statement.contains("--"),
        "has_block_comment": masked_statement.contains("/*"),
        "has_inner_semicolon": masked_statement.rlike("(?s);."),
        "has_open_quote": masked_statement.rlike("['\"`]"),
    }


def is_ambiguous(statement: Column) -> Column:
    """Check in a single pass whether any of the :func:`ambiguity_flags` conditions applies."""
    return mask_quoted_text(statement).rlike(r"""(?s)--|/\*|;.|['"`]""")
