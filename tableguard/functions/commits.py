"""Detect and parse revert commit messages."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from tableguard.functions.text import SPACE, extract_group


def is_revert(message: Column) -> Column:
    """Check whether the message starts with the exact prefix generated by ``git revert``."""
    return message.rlike(f'^{SPACE}*+Revert "')


def extract_reverted_commit(message: Column) -> Column:
    """Extract the full reverted commit hash in lowercase; null for non-reverts and for short or missing hashes."""
    return when(
        is_revert(message),
        lower(extract_group(message, "This reverts commit ([0-9a-fA-F]{40})")),
    )
