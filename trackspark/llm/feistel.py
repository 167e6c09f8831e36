"""Keyed, format-preserving permutations as column expressions.

The cipher is an alternating Feistel network over mixed-radix digits (Hoang and Rogaway, "On Generalized Feistel
Networks", 2010) with SHA-256 as its round function. It is not a certified implementation of FF1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackspark.llm.expressions import let

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by ``key``, ``tweak`` and the input format. Set ``inverse`` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False
    tweak: str = ""

    def tweaked(self, tweak: str) -> FeistelCipher:
        return replace(self, tweak=tweak)

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map an array of digits, each less than its radix, to another array with the same radices.

        Even and odd positions form the two Feistel halves. Rounds alternately shift one by a keyed hash of the other.
        """
        rounds = sorted(range(_ROUNDS), reverse=self.inverse)
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_num: Column, moduli: Column) -> Column:
            def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
                shift = F.conv(
                    F.substring(F.sha2(F.concat_ws(":", seed, pos), 256), 1, 15), 16, 10
                ).cast("long")
                return F.when(
                    (pos + round_num) % 2 == 0,
                    F.pmod(digit + sign * shift, moduli[pos]),
                ).otherwise(digit)

            fixed_half = F.filter(state, lambda _, pos: (pos + round_num) % 2 == 1)
            inputs = F.concat(moduli, fixed_half).cast("array<string>")
            round_hash = F.sha2(
                F.concat_ws(":", F.lit(self.key), F.lit(self.tweak), round_num, inputs),
                256,
            )
            return let(
                round_hash,
                lambda seed: F.transform(
                    state, lambda digit, pos: shift_digit(seed, digit, pos)
                ),
            )

        def apply_all_rounds(moduli: Column) -> Column:
            initial = digits.cast("array<bigint>")
            return F.aggregate(
                F.lit(rounds),
                initial,
                lambda state, round_num: apply_round(state, round_num, moduli),
            )

        return let(radices.cast("array<bigint>"), apply_all_rounds)

    def permute_characters(self, text: Column, alphabets: Sequence[str]) -> Column:
        """Replace each character with one from the same lowercase alphabet, preserving case.

        Characters outside ``alphabets`` are unchanged. Inputs that differ only in case produce outputs that differ
        only in case.
        """

        def classify_char(char: Column) -> Column:
            matches = F.filter(
                F.lit(list(alphabets)),
                lambda alphabet: alphabet.contains(F.lower(char)),
            )
            return F.struct(
                char.alias("character"), F.get(matches, 0).alias("alphabet")
            )

        def char_to_digit(char: Column) -> Column:
            return F.zeroifnull(
                F.instr(char["alphabet"], F.lower(char["character"])) - 1
            )

        def digit_to_char(char: Column, digit: Column) -> Column:
            new_char = F.substr(char["alphabet"], digit.cast("int") + 1, F.lit(1))
            cased = F.when(
                char["character"] == F.lower(char["character"]), new_char
            ).otherwise(F.upper(new_char))
            return F.coalesce(cased, char["character"])

        def apply_cipher(chars: Column) -> Column:
            digits = F.transform(chars, char_to_digit)
            radices = F.transform(
                chars, lambda char: F.coalesce(F.length(char["alphabet"]), F.lit(1))
            )
            return F.concat_ws(
                "", F.zip_with(chars, self.permute(digits, radices), digit_to_char)
            )

        return let(F.transform(F.split(text, ""), classify_char), apply_cipher)

    def permute_numbers(
        self, numbers: Column, bounds: Sequence[Sequence[int]]
    ) -> Column:
        """Map each number in an array to a value in the same interval of its ascending ``bounds``.

        Return null if any number is below its first bound, or at or above its last.
        """
        all_bounds = F.array(*(F.lit(list(number_bounds)) for number_bounds in bounds))

        def find_interval(number: Column, number_bounds: Column) -> Column:
            low = F.array_max(F.filter(number_bounds, lambda bound: bound <= number))
            high = F.array_min(F.filter(number_bounds, lambda bound: bound > number))
            return F.struct(
                low.alias("low"),
                (number - low).alias("digit"),
                (high - low).alias("radix"),
            )

        def apply_cipher(intervals: Column) -> Column:
            permuted = F.zip_with(
                intervals["low"],
                self.permute(intervals["digit"], intervals["radix"]),
                lambda low, offset: low + offset,
            )
            return F.when(
                F.forall(intervals, lambda interval: interval["radix"].isNotNull()),
                permuted,
            )

        return let(
            F.zip_with(numbers.cast("array<int>"), all_bounds, find_interval),
            apply_cipher,
        )
