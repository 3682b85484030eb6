"""Parse table DDL into composable column edits.

An edit is an array of (``origin``, ``name``, ``type``) structs holding a column's old name, new name and new type.
A null origin means the column was added, a null name means it was dropped, and a null type means its type is unchanged.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    get,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tableguard.functions.arrays import let, prefix_scan
from tableguard.functions.statements import NAME_BEFORE_LIST
from tableguard.functions.text import SPACE, extract_group, keyword_pattern

# Sentinels inserted after each list item and after each bracket that closes an item's outermost group.
_END_OF_ITEM, _END_OF_GROUP = "\x00", "\x01"
# An angle bracket opens a group only after a type name; elsewhere it is a comparison operator.
_LIST_TOKEN = rf"(?is)`[^`]*+`|(?:ARRAY|MAP|STRUCT){SPACE}*+<|\w++[^\w`()<>,]*+|."
_LITERAL_OR_COMMENT = r"""(?s)(?=['"/;-])(?:'(?:[^'\\]++|\\.)*+'?|"(?:[^"\\]++|\\.)*+"?|/\*.*?(?:\*/|\z)|--.*|;.*)"""
_COLUMN = r"(`[^`]++`|\w++)"
_TYPE = rf"(\w++(?:{SPACE}*+[(<][^{_END_OF_GROUP}]*+(?={_END_OF_GROUP}))?)"
_COLUMN_DEFINITION = keyword_pattern(
    rf"^{SPACE}*+(?!(?:CONSTRAINT|PRIMARY KEY|FOREIGN KEY)\b){_COLUMN} {_TYPE}"
)


def clean_table_clause(clause: Column) -> Column:
    """Remove literals, comments and any subsequent statement on the line from the text after a table name."""
    return regexp_replace(clause, _LITERAL_OR_COMMENT, " ")


def extract_source_table(clause: Column) -> Column:
    """Extract the lowercase name of the table whose schema a CREATE copies via LIKE or ``SELECT *`` without a join."""
    source_pattern = rf"(?s)(?:^ LIKE|AS(?<=\bAS) SELECT(?: DISTINCT)? \* FROM) ({NAME_BEFORE_LIST})(?!.* JOIN )"
    return lower(extract_group(clause, keyword_pattern(source_pattern)))


def parse_column_edit(operation: Column, clause: Column) -> Column:
    """Parse a CREATE column list or an ALTER clause into an edit, which is empty if no columns are named."""
    rename_pattern = keyword_pattern(f"^ RENAME COLUMN {_COLUMN} TO {_COLUMN}")
    alter_type_prefix = f" (?:ALTER|CHANGE)(?: COLUMN)? {_COLUMN} TYPE "
    alter_type_pattern = keyword_pattern(rf"^{alter_type_prefix}\w")
    null = lit(None)

    def parse_added_column(item: Column) -> Column:
        return _build_edit_entry(
            null,
            _extract_identifier(item, _COLUMN_DEFINITION, 1),
            regexp_extract(item, _COLUMN_DEFINITION, 2),
        )

    def parse_dropped_column(item: Column) -> Column:
        return _build_edit_entry(_extract_identifier(item, _COLUMN, 1), null, null)

    altered_column = _extract_identifier(clause, alter_type_pattern, 1)
    new_type = regexp_extract(
        get(_split_list_items(clause, alter_type_prefix), 0), _TYPE, 1
    )
    edit = (
        when(
            operation == "CREATE",
            transform(
                _split_list_items(clause, f"(?={SPACE}*+[(])"), parse_added_column
            ),
        )
        .when(
            clause.rlike(rename_pattern),
            array(
                _build_edit_entry(
                    _extract_identifier(clause, rename_pattern, 1),
                    _extract_identifier(clause, rename_pattern, 2),
                    null,
                )
            ),
        )
        .when(
            clause.rlike(alter_type_pattern),
            array(_build_edit_entry(altered_column, altered_column, new_type)),
        )
        .otherwise(
            concat(
                transform(
                    _split_list_items(clause, r" ADD COLUMNS?\b"), parse_added_column
                ),
                transform(
                    _split_list_items(clause, r" DROP COLUMNS?\b(?: IF EXISTS)?"),
                    parse_dropped_column,
                ),
            )
        )
    )
    return F.filter(edit, _is_column)


def compose_edits(later: Column, earlier: Column) -> Column:
    """Return a single edit equivalent to applying ``earlier`` and then ``later``, preserving column order."""

    def apply_later_edit(entry: Column) -> Column:
        change = get(
            F.filter(later, lambda later_entry: later_entry["origin"] == entry["name"]),
            0,
        )
        is_replaced = array_contains(later["name"], entry["name"])
        name = (
            when(change.isNotNull(), change["name"])
            .when(is_replaced, None)
            .otherwise(entry["name"])
        )
        return _build_edit_entry(
            entry["origin"], name, coalesce(change["type"], entry["type"])
        )

    unmatched_entries = F.filter(
        later,
        lambda entry: ~array_contains(earlier["name"], entry["origin"]).eqNullSafe(
            True
        ),
    )
    return F.filter(
        concat(transform(earlier, apply_later_edit), unmatched_entries), _is_column
    )


def get_resulting_columns(edit: Column) -> Column:
    """Return (``name``, ``type``) for each column known to exist after an edit. The type is null if only renamed."""
    remaining_entries = F.filter(edit, lambda entry: entry["name"].isNotNull())
    return transform(remaining_entries, lambda entry: entry.dropFields("origin"))


def _split_list_items(clause: Column, prefix: str) -> Column:
    """Split the optionally parenthesized, comma-separated list that follows ``prefix`` at the start of the clause."""
    prefix_pattern = keyword_pattern(f"^{prefix}{SPACE}*+[(]?")
    tokens = regexp_extract_all(
        regexp_replace(clause, prefix_pattern, ""), lit(_LIST_TOKEN), 0
    )
    return when(
        clause.rlike(prefix_pattern),
        split(let(tokens, _mark_list_boundaries), _END_OF_ITEM),
    ).otherwise(array())


def _mark_list_boundaries(tokens: Column) -> Column:
    """Concatenate tokens up to the first unmatched ``)``, marking item and group boundaries with sentinels.

    Depth is tracked as a running count, so there is no nesting limit.
    """

    def depth_delta(is_opening: Column, is_closing: Column) -> Column:
        return is_opening.cast("int") - is_closing.cast("int")

    def concat_tokens(
        paren_depths: Column, angle_depths: Column, min_angle_depths: Column
    ) -> Column:
        def mark_token(token: Column, i: Column) -> Column:
            # An unmatched ">" lowers the running minimum, which becomes the new baseline depth.
            is_nested = (paren_depths[i] > 0) | (
                angle_depths[i] > least(min_angle_depths[i], lit(0))
            )
            boundary = when(token == ",", _END_OF_ITEM).when(
                token.isin(")", ">"), concat(token, end_of_group)
            )
            return coalesce(when(~is_nested, boundary), token)

        length = array_position(array_append(paren_depths, -1), -1).cast("int") - 1
        return array_join(transform(F.slice(tokens, 1, length), mark_token), "")

    def mark_with_paren_depths(paren_depths: Column) -> Column:
        angle_deltas = zip_with(
            tokens,
            paren_depths,
            lambda token, depth: when(
                depth == 0, depth_delta(token.like("_%<"), token == ">")
            ).otherwise(0),
        )
        return let(
            prefix_scan(angle_deltas),
            lambda angle_depths: let(
                prefix_scan(angle_depths, least),
                partial(concat_tokens, paren_depths, angle_depths),
            ),
        )

    end_of_group = lit(_END_OF_GROUP)
    return let(
        prefix_scan(
            transform(tokens, lambda token: depth_delta(token == "(", token == ")"))
        ),
        mark_with_paren_depths,
    )


def _extract_identifier(text: Column, pattern: str, group: int) -> Column:
    return when(
        text.rlike(pattern),
        lower(btrim(regexp_extract(text, pattern, group), lit("`"))),
    )


def _build_edit_entry(origin: Column, name: Column, data_type: Column) -> Column:
    return struct(
        origin.cast("string").alias("origin"),
        name.cast("string").alias("name"),
        data_type.cast("string").alias("type"),
    )


def _is_column(entry: Column) -> Column:
    return entry["origin"].isNotNull() | entry["name"].isNotNull()
