"""Strict casts that return null instead of raising an error.

Spark's built-in casts parse '2024' as a date and ignore tabs around numbers. To avoid loading
ambiguous values, strings must match the expected format exactly, apart from surrounding spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

TIME_TYPES = (DateType, TimestampNTZType, TimestampType)
_TYPE_FAMILIES = (NumericType, TIME_TYPES)

# Accepted string formats; the first capture group is the part that is cast.
_ISO_DATE_FRAGMENT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = rf"({_ISO_DATE_FRAGMENT})"
_TIMESTAMP_PATTERN = (
    rf"({_ISO_DATE_FRAGMENT} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?)"
)
_INTEGER_PATTERN = r"([+-]?[0-9]+)"
_TRUNCATABLE_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]+)?"


def safe_cast(
    value: Column, source: DataType, target: DataType, truncate: bool
) -> Column:
    """Cast ``value`` to the ``target`` type, returning null if it cannot be converted.

    With ``truncate``, fractional parts, times of day and characters beyond a varchar's length are
    dropped; otherwise such values become null. Casts between boolean, numeric and temporal types
    always return null.
    """
    if isinstance(target, VarcharType):
        text = value.cast("string")
        if truncate:
            return F.substring(text, 1, target.length)
        return F.when(F.length(text) <= target.length, text)
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(target, StringType):
        return value.cast(target)
    if isinstance(source, StringType):
        return _parse_string(value, target, truncate)
    if any(
        isinstance(source, family) and isinstance(target, family)
        for family in _TYPE_FAMILIES
    ):
        converted = value.try_cast(target)
        return (
            converted
            if truncate
            else F.when(converted.try_cast(source) == value, converted)
        )
    return F.lit(None).cast(target)


def _parse_string(text: Column, target: DataType, truncate: bool) -> Column:
    if isinstance(target, IntegralType):
        pattern = _TRUNCATABLE_NUMBER_PATTERN if truncate else _INTEGER_PATTERN
    elif isinstance(target, TIME_TYPES):
        pattern = _DATE_PATTERN if isinstance(target, DateType) else _TIMESTAMP_PATTERN
    elif isinstance(target, (NumericType, BooleanType)):
        return text.try_cast(target)
    else:
        return F.lit(None).cast(target)
    return F.nullif(
        F.regexp_extract(text, rf"\A *{pattern} *\z", 1), F.lit("")
    ).try_cast(target)
