"""Arithmetic, number parsing and deterministic pseudorandom sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName, as_column

# A decimal with optional sign, fraction and exponent, or NaN, Infinity or -Infinity.
NUMBER_PATTERN = (
    r"\A *(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity) *\z"
)

_DOUBLE_BITS = 53


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def round_down(value: ColumnOrName, step: int) -> Column:
    """Round the integer ``value`` down to the nearest multiple of ``step``."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def is_multiple(value: ColumnOrName, divisor: int) -> Column:
    """Check whether ``value`` is a multiple of ``divisor``, including zero and negative multiples."""
    return as_column(value) % divisor == 0


def is_finite(value: ColumnOrName) -> Column:
    """Check whether ``value`` is finite, propagating nulls. NaN is excluded because Spark orders it above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_prime(value: ColumnOrName) -> Column:
    """Test primality by trial division. Intended for counts, as the cost is O(sqrt(n))."""
    value = as_column(value)
    odd_divisors = F.sequence(F.lit(3).cast("bigint"), F.floor(F.sqrt(value)), F.lit(2))
    return (
        F.when(value < 9, value.isin(2, 3, 5, 7))
        .when(value % 2 == 0, False)
        .otherwise(F.forall(odd_divisors, lambda divisor: value % divisor != 0))
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double (null if invalid). Unlike a cast, this rejects ``1d``, ``inf`` and hex."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def deterministic_uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Sample uniformly from [0, 1) by hashing the arguments, so partitioning and retries have no effect.

    Different ``salt`` values produce independent samples.
    """
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def deterministic_choice(
    choices: Sequence[str], seed: int, salt: str, *key_cols: ColumnOrName
) -> Column:
    """Select one of ``choices`` with equal probability using ``deterministic_uniform``."""
    index = F.floor(deterministic_uniform(seed, salt, *key_cols) * len(choices)).cast(
        "int"
    )
    return F.get(F.lit(list(choices)), index)


def deterministic_normal(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Generate a standard normal value from two uniform samples using the Box-Muller transform."""
    radius = F.sqrt(
        -2 * F.log1p(-deterministic_uniform(seed, f"{salt} radius", *key_cols))
    )
    return radius * F.cos(
        math.tau * deterministic_uniform(seed, f"{salt} angle", *key_cols)
    )
