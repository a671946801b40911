"""General-purpose column expressions shared by the operators."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero. Return null on division by zero."""
    return F.call_function("div", dividend, F.nullifzero(F.lit(divisor)))


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    literal_map = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(literal_map, key)


def explode_literals(values: Iterable) -> Column:
    """Explode a small collection of literals, repeating each input row once per value."""
    return F.explode(F.array(*map(F.lit, values)))
