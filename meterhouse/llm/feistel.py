"""A keyed permutation of the integers below an arbitrary bound.

Uses a Feistel network over two nearly equal factors, with cycle walking, based on Black and
Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). The round function is keyed BLAKE2b.
"""

import hashlib
import math
from collections.abc import Callable, Sequence

_ROUNDS = 10


class Feistel:
    """A family of keyed permutations, or their inverses if `inverse` is set.

    Each combination of `tweak` and bound selects an independent permutation.
    """

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = hashlib.blake2b(key.encode()).digest()
        self._inverse = inverse

    def _network(self, value: int, moduli: tuple[int, int], tweak: str) -> int:
        halves = list(divmod(value, moduli[1]))
        for round_idx in reversed(range(_ROUNDS)) if self._inverse else range(_ROUNDS):
            half_idx = round_idx % 2
            message = f"{tweak}|{round_idx}|{halves[1 - half_idx]}".encode()
            round_output = int.from_bytes(
                hashlib.blake2b(message, key=self._key).digest()
            )
            halves[half_idx] += -round_output if self._inverse else round_output
            halves[half_idx] %= moduli[half_idx]
        return halves[0] * moduli[1] + halves[1]

    def number(
        self,
        value: int,
        bound: int,
        tweak: str,
        accept: Callable[[int], bool] | None = None,
    ) -> int:
        """Permute within the integers below `bound` that satisfy `accept`; `value` must be one."""
        left_modulus = math.isqrt(bound - 1) + 1
        moduli = left_modulus, -(-bound // left_modulus)
        while True:
            value = self._network(value, moduli, f"{tweak}|{bound}")
            if value < bound and (accept is None or accept(value)):
                return value

    def symbols(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, keeping each value in its own alphabet."""
        number = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(value)
        number = self.number(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]
