"""Strict casts that return null for malformed values instead of failing the job or coercing them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Spark's built-in casts also accept padded strings, suffixes such as 1.5d, and year-only timestamps.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"(?i)\A(?:[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?)"
    r"|nan)\z",
    "timestamp_ntz": r"\A[+-]?[0-9]{4,6}(?:-[0-9]{2}){2}(?:[ T][0-9:]{8}(?:\.[0-9]{1,6})?)?\z",
}


def strict_cast(value: Column, from_type: str, to_type: str) -> Column:
    """Cast ``value`` from ``from_type`` to ``to_type``, returning null if it is invalid.

    Values are never trimmed, truncated or clamped. NaN and infinities are valid doubles, but a
    finite number that overflows to infinity is not.
    """
    if from_type in (to_type, "void") or to_type == "string":
        return value.cast(to_type)
    result = value.try_cast(to_type)
    if from_type != "string":
        return (
            when(result.try_cast(from_type) == value, result)
            if to_type.endswith("int")
            else result
        )
    is_well_formed = value.rlike(_TYPE_PATTERNS[to_type])
    if to_type == "double":
        is_well_formed &= (F.abs(result) != float("inf")) | ~value.rlike("[0-9]")
    return when(is_well_formed, result)
