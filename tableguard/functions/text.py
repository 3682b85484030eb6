"""Text helpers that share a Unicode-aware definition of whitespace.

Spark's ``trim`` and Java's ``\\s`` handle only ASCII whitespace, but scripts pasted from editors and wikis contain
non-breaking spaces and Unicode line separators. Possessive quantifiers keep matching linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    upper,
)

# Character class contents: Unicode White_Space plus the four ASCII separators.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{WHITE_SPACE}]"
GAP = f"{SPACE}++"
WORD = f"[^{WHITE_SPACE}]++"


def keyword_pattern(pattern: str) -> str:
    """Build a case-insensitive regex in which each space in ``pattern`` matches one or more whitespace characters."""
    return "(?i)" + pattern.replace(" ", GAP)


def extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, rf"^{GAP}|(?<!{SPACE}){GAP}\z", "")


def leading_words(text: Column, count: int) -> Column:
    """Return an array of up to ``count`` leading words, in uppercase."""
    prefix = regexp_extract(text, f"^(?:{SPACE}*+{WORD}){{0,{count}}}", 0)
    return regexp_extract_all(upper(prefix), lit(WORD), 0)
