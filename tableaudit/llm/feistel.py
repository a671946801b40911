"""A keyed permutation of mixed-radix numerals, implemented as a column expression.

This is an alternating Feistel network with symbol-wise addition, as in the FFX mode of Bellare, Rogaway and Spies
(2010), with SHA-256 as its round function. Each symbol stays within its own range, which makes the permutation
format-preserving. It is not a certified cipher such as FF1.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableaudit.llm.columns import let

ROUNDS = 10
# If a third of the numerals match the invariant, cycle walking exceeds this limit with probability 1 in 10**22.
MAX_STEPS = 128


def symbol(value: Column, low: Column | int, high: Column | int) -> Column:
    """Build a struct for one digit of a numeral: its ``value`` and inclusive bounds."""
    fields = {"value": value, "low": F.lit(low), "high": F.lit(high)}
    return F.struct(
        *(column.cast("int").alias(name) for name, column in fields.items())
    )


def permute_symbols(
    symbols: Column,
    key: Column,
    tweak: Column,
    inverse: bool = False,
    invariant: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the permuted values of a ``symbol`` array. ``key`` and ``tweak`` select the permutation.

    The Feistel halves are the even and odd positions. Each round adds a keyed hash of one half to the other, so
    ``inverse`` reverses the permutation by subtracting the same hashes in reverse order.

    If ``invariant`` is given, the network is reapplied until that function returns the same result as for the input.
    This *cycle walking* (Black and Rogaway, 2002) permutes numerals within each group that shares an invariant value.
    """

    def apply_round(values: Column, round_index: Column) -> Column:
        def shift_symbol(digest: Column, value: Column, index: Column) -> Column:
            low = symbols[index]["low"]
            high = symbols[index]["high"]
            offset = F.conv(F.substring(_digest(digest, index), 1, 15), 16, 10).cast(
                "long"
            )
            shifted = low + F.pmod(
                value - low + (-offset if inverse else offset), high - low + 1
            )
            return F.when(index % 2 == round_index % 2, shifted.cast("int")).otherwise(
                value
            )

        fixed_half = F.filter(
            values, lambda _, index: index % 2 != round_index % 2
        ).cast("array<string>")
        return let(
            _digest(key, tweak, round_index, F.size(values), fixed_half),
            lambda digest: F.transform(
                values, lambda value, index: shift_symbol(digest, value, index)
            ),
        )

    first_round, last_round = (ROUNDS - 1, 0) if inverse else (0, ROUNDS - 1)

    def apply_network(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(first_round), F.lit(last_round)), values, apply_round
        )

    def cycle_walk(target: Column) -> Column:
        def apply_step(values: Column, step: Column) -> Column:
            return F.when((step > 1) & (invariant(values) == target), values).otherwise(
                apply_network(values)
            )

        steps = F.sequence(F.lit(1), F.when(target.isNull(), 1).otherwise(MAX_STEPS))
        return F.aggregate(steps, symbols["value"], apply_step)

    return (
        let(invariant(symbols["value"]), cycle_walk)
        if invariant
        else apply_network(symbols["value"])
    )


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws(",", *parts), 256)
