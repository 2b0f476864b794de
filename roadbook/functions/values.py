"""Validation and cleaning helpers for scalar values."""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    inline,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    trim,
    when,
)

KMH_PER_MS = 3.6
# Recorders send -1 for an unknown speed and 255 for a spike.
MAX_PLAUSIBLE_SPEED_KMH = 250


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    During predicate pushdown, the optimizer inlines a column's full expression wherever a filter references it.
    It cannot do this with generator output.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def all_not_null(*values: Column | str) -> Column:
    """Check that all values are non-null."""
    return reduce(operator.and_, (as_column(value).isNotNull() for value in values))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def has_valid_speed() -> Column:
    """Check that ``speed`` is finite and non-negative."""
    return (col("speed") >= 0) & (col("speed") < math.inf)


def valid_speed_or_null() -> Column:
    """Return ``speed`` if it is finite and non-negative, otherwise null."""
    return when(has_valid_speed(), col("speed"))


def has_plausible_speed() -> Column:
    """Check that ``speed`` is in the plausible range, which excludes unknown values and spikes."""
    return col("speed").between(0, MAX_PLAUSIBLE_SPEED_KMH)


def trim_or_unknown(text: Column) -> Column:
    """Trim leading and trailing spaces, returning ``unknown`` if the result is null or empty."""
    return when(trim(text) != "", trim(text)).otherwise("unknown")


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function(
        "div", as_column(value) - pmod(value, lit(divisor)), lit(divisor)
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double; null otherwise, even for ``NaN`` and ``1f``, which a cast would accept."""
    decimal_pattern = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
    return when(text.rlike(decimal_pattern), text.try_cast("double"))


def deterministic_uuid(namespace: str, *identity: Column | str) -> Column:
    """Derive a version 8 UUID from a namespace and a row's key columns, so task retries produce the same IDs."""
    digest = sha2(concat_ws("/", lit(namespace), *identity), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
