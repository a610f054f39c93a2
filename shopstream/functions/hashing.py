"""Hashing of visitor ids to bitmap positions."""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, shiftright

# Default size of the hourly visitor bitmap (64 MiB when full) and default hash multiplier.
BITMAP_BITS = 2**29
HASH_MULTIPLIER = 61

_MAX_DIGITS = len(str(2**63))
_MAX_BITS = 2**45


def bit_position(
    id_col: str, bits: int = BITMAP_BITS, multiplier: int = HASH_MULTIPLIER
) -> Column:
    """Compute a polynomial hash, modulo ``bits``, of the character codes in an id's decimal string.

    The hash is linear, so it equals the hash of an all-zero string with the id's length and sign,
    plus each digit times its weight. The unrolled sum stays below 2^53, so it is exact in doubles,
    which avoids integer overflow checks.
    """
    if not 0 < bits <= _MAX_BITS:
        raise ValueError(f"bits must be between 1 and {_MAX_BITS}, got {bits}")
    weights = [pow(multiplier, power, bits) for power in range(_MAX_DIGITS + 1)]
    zero_hashes = list(accumulate((ord("0") * weight for weight in weights), initial=0))
    signed_zero_hashes = [
        0,
        *(
            zero_hash + ord("-") * weight
            for zero_hash, weight in zip(zero_hashes, weights)
        ),
    ]
    id_expr = f"`{id_col}`"
    length = f"length(string(`{id_col}`))"
    base_hash = f"if({id_expr} < 0, array{tuple(signed_zero_hashes)}, array{tuple(zero_hashes)})[{length}]"
    terms = (
        f"{id_expr} div {10**power} % 10 * {weights[power]}D"
        for power in range(_MAX_DIGITS)
    )
    return expr(f"({base_hash} + bigint(abs({' + '.join(terms)}))) % {bits}")


def word_and_bit(position: Column) -> tuple[Column, Column]:
    """Return the 64-bit word index and the bit mask for a bitmap position."""
    bit_offset = position.bitwiseAND(63).cast("int")
    return shiftright(position, 6), call_function(
        "shiftleft", lit(1).cast("long"), bit_offset
    )
