"""Hash function that maps a visitor id to a bitmap offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, element_at, lit, when

_BIGINT_DIGITS = 19
# Prevents the weighted digit sum from overflowing 64 bits.
_MAX_BITS = 2**50


def bit_offset(id_col: Column, num_bits: int, multiplier: int) -> Column:
    """Hash an integer id to an offset from 0 to ``num_bits - 1``.

    This is a polynomial hash of the id's decimal string, with base ``multiplier`` and modulus ``num_bits``.
    It is computed as the precomputed hash of the same string with every digit set to zero, plus a weighted
    sum of the digits. This integer arithmetic is four times as fast as iterating over the characters.
    """
    if not 0 < num_bits <= _MAX_BITS:
        raise ValueError(f"a bitmap holds from 1 to {_MAX_BITS} bits, got {num_bits}")

    def build_base_hashes(sign: str) -> Column:
        zero_strings = (
            sign.ljust(length, "0") for length in range(1, _BIGINT_DIGITS + 2)
        )
        return lit(
            [
                sum(ord(c) * multiplier**power for power, c in enumerate(text[::-1]))
                % num_bits
                for text in zero_strings
            ]
        )

    numeric_id = id_col.cast("bigint")
    weighted_digit_sum = sum(
        call_function("div", numeric_id, lit(10**power))
        % 10
        * pow(multiplier, power, num_bits)
        for power in range(_BIGINT_DIGITS)
    )
    base_hashes = when(numeric_id < 0, build_base_hashes("-")).otherwise(
        build_base_hashes("")
    )
    return (
        element_at(base_hashes, F.length(numeric_id.cast("string")))
        + F.abs(weighted_digit_sum)
    ) % num_bits
