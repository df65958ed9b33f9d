"""Exact integer arithmetic and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when
from pyspark.sql.types import DataType

# Wide enough to sum 64-bit integers without intermediate overflow.
WIDE_INTEGER_TYPE = "decimal(38,0)"

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def trunc_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero. Unlike ``/``, this stays exact above 2**53."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive integer and round up, e.g. to get the number of batches for a row count."""
    return trunc_div(dividend, divisor) + (dividend % divisor > 0).cast("long")


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_integer(text: Column, data_type: DataType | str = "long") -> Column:
    """Parse an optionally signed integer, returning null for any other text or on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a finite decimal number. Unlike a cast, return null for text such as ``NaN``, ``1d`` or ``0x1p3``."""
    number = text.try_cast(data_type)
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
