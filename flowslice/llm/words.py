"""The characters and words of several texts as flat arrays, for NumPy code inside tasks."""

import sys
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np
import regex

from flowslice.llm.tasks import sizes_to_offsets

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

# The odd 64-bit constants of the SplitMix64 generator.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values in which every bit depends on every other."""
    mixed = values.copy()
    for multiplier in MIX_MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values, in the order of their starts."""
    count = max(len(values) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for shift in range(size):
        hashes *= HASH_BASE
        hashes += values[shift : shift + count]
    return mix64(hashes)


def to_lowercase_code_points(
    texts: Sequence[str], alphabet: str
) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end as lower-case code points, and the offset of each text.

    Characters outside ``alphabet`` are 0. So is one extra place before and after every text, and
    the offsets point to the place before.
    """
    joined = "".join(f" {text} " for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return _case_folding_table(alphabet).take(codes), sizes_to_offsets(
        [len(text) + 2 for text in texts]
    )


class TokenizedTexts:
    """The runs of letters and digits in some texts, ignoring case.

    The words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``, and ``row`` gives
    each word's text.
    """

    def __init__(self, texts: Sequence[str]):
        codes, self._offsets = to_lowercase_code_points(texts, LETTERS_AND_DIGITS)
        edges = np.flatnonzero(np.diff(codes != 0))
        self._start, self._end = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self._start, self._offsets)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        powers, self._inverse_powers = _hash_base_powers(len(codes).bit_length())
        self._sums = np.cumsum(codes * powers[: len(codes)])

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's start and exclusive end in its own text, in code points."""
        origin = self._offsets[self.row]
        return self._start - origin, self._end - origin

    def hashes(self) -> np.ndarray:
        return self._hash(self._start, self._end)

    def prefix_hashes(self, size: int) -> np.ndarray:
        return self._hash(self._start, np.minimum(self._start + size, self._end))

    def suffix_hashes(self, size: int) -> np.ndarray:
        return self._hash(np.maximum(self._start, self._end - size), self._end)

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A polynomial hash: the difference of two running sums, shifted back to place 0."""
        return mix64(
            (self._sums[end] - self._sums[start]) * self._inverse_powers[start]
        )


@cache
def _case_folding_table(alphabet: str) -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = codes.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros_like(codes)
    for run in regex.finditer(f"{alphabet}+", characters):
        table[run.start() : run.end()] = codes[run.start() : run.end()]
    for capital in regex.finditer(r"[\p{Lu}\p{Lt}]", characters):
        table[capital.start()] = ord(capital[0].lower()[0])
    return table


@lru_cache(maxsize=4)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of `BASE` and of its inverse, modulo ``2 ** 64``."""
    inverse = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
    return np.cumprod(np.full(1 << bits, HASH_BASE)), np.cumprod(
        np.full(1 << bits, inverse)
    )
