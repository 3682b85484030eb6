"""Strict casting of raw strings to a declared column type."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

# Spark's casts also accept exponents, tabs, bare decimal points and non-ASCII digits, which are invalid in a feed.
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]++(?:\.[0-9]++)?\z"


def convert(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is blank or invalid. Strings pass through untrimmed."""
    if isinstance(data_type, StringType):
        return text
    trimmed = trim(text)
    value = trimmed.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(trimmed.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, DecimalType):
        return when(trimmed.rlike(_DECIMAL_PATTERN), value)
    return value


def is_malformed_value(text: Column, data_type: DataType) -> Column:
    """Check whether ``text`` is a non-blank value that :func:`convert` cannot cast to ``data_type``."""
    return text.isNotNull() & (trim(text) != "") & convert(text, data_type).isNull()
