"""The same power of many numbers modulo one large number, as RSA needs it.

Python's ``pow`` takes one number at a time and divides by the modulus after
every step. Here a number is an array of its remainders by many small moduli,
which have no factor in common (a residue number system), so the products of a
whole batch are products of arrays. The small moduli form two bases. Montgomery's
method leaves out the division by the large modulus: it adds the multiple of it
that the first base's product A divides, and divides by A. The result is known in
the second base only, from where a matrix product takes it back to the first.

Remainders are the ones nearest to zero, at most 2**21. Sums of fewer than 1,000
products of them stay below 2**52, so floats hold them exactly.
"""

from __future__ import annotations

import math

import numpy as np

#: Small moduli lie just below this.
LARGEST = 2**22
#: Numbers are taken in and given back in digits of 16 bits.
DIGIT_BITS = 16
#: Numbers that are worked on at once: few enough to stay in a core's cache.
CHUNK = 256


def _nearest(x: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """The remainders of ``x`` by ``moduli`` that are nearest to zero."""
    return x - np.rint(x / moduli) * moduli


def _remainders(numbers: list[int], moduli: list[int]) -> np.ndarray:
    """A row for each of ``numbers`` with its remainders by ``moduli``."""
    return _nearest(np.array([[x % m for m in moduli] for x in numbers], float), np.array(moduli, float))


def _bases(modulus: int) -> tuple[list[int], list[int]]:
    """Two lists of small moduli without common factors; the product of each leaves 24 bits of room above ``modulus``."""
    first, second, product, m = [], [], 1, LARGEST
    while product < modulus << 24 or len(first) > len(second):
        if math.gcd(m, modulus * product * math.prod(first)) == 1:
            if len(first) > len(second):
                second.append(m)
                product *= m
            else:
                first.append(m)
        m -= 1
    return first, second


class PowersModulo:
    """``PowersModulo(exponent, modulus)(numbers)`` is ``[pow(x, exponent, modulus) for x in numbers]``.

    Numbers are from 0 up to the modulus, which has at most 16,384 bits.
    """

    def __init__(self, exponent: int, modulus: int):
        if modulus.bit_length() > 16_384:
            raise ValueError("a modulus of more than 16,384 bits would need sums that floats don't hold exactly")
        self.exponent, self.modulus = exponent, modulus
        first, second = _bases(modulus)
        a, b = math.prod(first), math.prod(second)
        self.first, self.second = np.array(first, float), np.array(second, float)
        # A number is the sum of its shares, one by each modulus m of a base, times the base's product without m.
        self.multiple = _nearest(np.array([pow(-modulus * (a // m), -1, m) for m in first], float), self.first)
        self.share = _nearest(np.array([pow(b // m, -1, m) for m in second], float), self.second)
        over_a = pow(a, -1, b)
        self.over_a = _remainders([over_a], second)
        self.to_second = _remainders([a // m * modulus * over_a % b for m in first], second)
        self.to_first, self.b_in_first = _remainders([b // m for m in second], first), _remainders([b], first)

        self.size = -(-b.bit_length() // DIGIT_BITS) + 1
        places = [1 << DIGIT_BITS * i for i in range(self.size)]
        self.from_digits = _remainders(places, first), _remainders(places, second)
        digits = np.array([[x >> DIGIT_BITS * i & 2**DIGIT_BITS - 1 for i in range(self.size)] for x in [*(b // m for m in second), b]], float)
        self.to_digits, self.b_digits = digits[:-1], digits[-1]
        # Every product is divided by A once; this undoes it for the whole power.
        self.undo = tuple(_remainders([pow(a, exponent, modulus)], base) for base in (first, second))

    def __call__(self, numbers: list[int]) -> list[int]:
        return [y for i in range(0, len(numbers), CHUNK) for y in self._powers(numbers[i : i + CHUNK])]

    def _shares(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares of numbers known in the second base, and how often the sum of the shares holds B too much."""
        shares = _nearest(x * self.share, self.second)
        return shares, np.rint((shares / self.second).sum(1, keepdims=True))

    def _product(self, x: tuple, y: tuple) -> tuple[np.ndarray, np.ndarray]:
        """``x * y / A`` modulo the large modulus, in both bases; it may be some hundred times the modulus off."""
        multiple = _nearest(_nearest(x[0] * y[0], self.first) * self.multiple, self.first)
        second = _nearest(_nearest(x[1] * y[1], self.second) * self.over_a + multiple @ self.to_second, self.second)
        shares, extra = self._shares(second)
        return _nearest(shares @ self.to_first - extra * self.b_in_first, self.first), second

    def _powers(self, numbers: list[int]) -> list[int]:
        digits = np.frombuffer(b"".join(x.to_bytes(2 * self.size, "little") for x in numbers), "<u2").reshape(len(numbers), -1).astype(float)
        x = _nearest(digits @ self.from_digits[0], self.first), _nearest(digits @ self.from_digits[1], self.second)
        power = x
        for bit in bin(self.exponent)[3:]:
            power = self._product(power, power)
            if bit == "1":
                power = self._product(power, x)
        shares, extra = self._shares(self._product(power, self.undo)[1])
        digits = (shares @ self.to_digits - extra * self.b_digits).astype(np.int64).T.copy()
        for low, high in zip(digits, digits[1:]):
            high += low >> DIGIT_BITS
        return [int.from_bytes(row.tobytes(), "little", signed=True) % self.modulus for row in digits.T.astype("<u2")]
