"""A keyed permutation of mixed-radix numbers, as an expression of built-in functions.

This is an alternating Feistel network with digit-wise addition, after Bellare, Rogaway and Spies,
"The FFX Mode of Operation for Format-Preserving Encryption" (2010). Its round function is SHA-256
of the key and the resting half. Every digit stays below its own radix, so the output is always in
the input's format and no value has to be tried twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
)

from saverscope.llm.columns import let

_NUM_ROUNDS = 10


def digit(value: Column, radix: Column | int) -> Column:
    """One place of a mixed-radix number. A radix of 1 marks a place that never changes."""
    return struct(
        value.cast("long").alias("value"), lit(radix).cast("long").alias("radix")
    )


def permute(digits: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """The values that an array of `digit` maps to under `key` and `tweak`, or maps back to."""
    secret = lit(hashlib.sha256(key.encode()).hexdigest())
    steps = sorted(range(_NUM_ROUNDS), reverse=inverse)

    def run(number: Column) -> Column:
        # The places that can change alternate between the halves, so neither half is left empty.
        halves = transform(
            number,
            lambda _, place: size(array_remove(F.slice(number["radix"], 1, place), 1))
            % 2,
        )
        return let(
            halves,
            lambda half: aggregate(
                lit(steps),
                number["value"].cast("array<long>"),
                lambda values, step: advance(values, number["radix"], half, step),
            ),
        )

    def advance(values: Column, radices: Column, half: Column, step: Column) -> Column:
        resting = F.filter(values, lambda _, place: half[place] != step % 2)
        message = concat_ws(
            "|", secret, tweak, step, radices.cast("string"), resting.cast("string")
        )

        def shifted(seed: Column, value: Column, place: Column) -> Column:
            digest = sha2(concat_ws("|", seed, place), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            moved = pmod(value - shift if inverse else value + shift, radices[place])
            return when(half[place] == step % 2, moved).otherwise(value)

        return let(
            message,
            lambda seed: transform(
                values, lambda value, place: shifted(seed, value, place)
            ),
        )

    return let(digits, run)
