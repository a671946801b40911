"""Integer sets encoded as 64-bit bitmap words, which reduces shuffled rows by 64x for dense values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def word_base(value: Column) -> Column:
    """Round ``value`` down to a multiple of 64, the lowest integer in its bitmap word."""
    return value.bitwiseAND(-WORD_BITS)


def bitmap_word_agg(value: Column) -> Column:
    """Aggregate integers with the same ``word_base`` into a word with one bit set per distinct value."""
    return F.bit_or(_shift_left(1, value.bitwiseAND(WORD_BITS - 1)))


def bits_below(word: Column, position: Column) -> Column:
    """Clear the bits of ``word`` at and above ``position``."""
    return word.bitwiseAND(F.bitwise_not(_shift_left(-1, position)))


def highest_bit(word: Column) -> Column:
    """Return the position of the highest set bit, or null if no bit is set."""
    return F.when(word != 0, F.length(F.bin(word)) - 1)


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), num_bits.cast("int"))
