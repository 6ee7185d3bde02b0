"""Keyed permutations of integer ranges, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hmac

NUM_ROUNDS = 10


class FeistelPermutation:
    """A pseudorandom permutation of `range(size)`, for sizes up to 2**1024, independent for each key and tweak."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._key = hmac.digest(key, f"{size}:{tweak}".encode(), "sha256")
        self._size = size
        self._half_bits = ((size - 1).bit_length() + 1) // 2

    def _walk(self, value: int, rounds: range) -> int:
        modulus = 1 << self._half_bits
        while True:
            left, right = divmod(value, modulus)
            for round_index in rounds:
                round_output = int.from_bytes(
                    hmac.digest(self._key, f"{round_index}:{right}".encode(), "sha512")
                )
                left, right = right, left ^ (round_output % modulus)
            value = right * modulus + left
            if value < self._size:
                return value

    def encrypt(self, value: int) -> int:
        """Apply the permutation to `value`."""
        return self._walk(value, range(NUM_ROUNDS))

    def decrypt(self, value: int) -> int:
        """Apply the inverse permutation to `value`."""
        return self._walk(value, range(NUM_ROUNDS)[::-1])

    def advance(self, value: int, steps: int) -> int:
        """Move `steps` positions along a keyed cycle of all values. Unlike `encrypt`, one step has no fixed points."""
        return self.decrypt((self.encrypt(value) + steps) % self._size)
