"""Word hashes of many texts at once, computed with numpy over their UTF-8 bytes.

A word is a maximal run of bytes outside ASCII white space (space and \\t \\n \\v \\f \\r). Its 64-bit
hash is a polynomial over random byte values, read off prefix sums, so no Python
code runs per word. Equal words have equal hashes in every process; two different
words share one with a probability of about 2^-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Characters whose words are hashed at once. Hashing takes some 40 bytes of memory for each of them.
RUN = 500_000
_WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]")
#: Powers of each base, as many as the longest run so far needed.
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class HashedTexts:
    """UTF-8 bytes of many texts in a row, each followed by a line feed, with the hash of any stretch of them at hand."""

    def __init__(self, texts: list[str | None], table: bytes | None = None):
        """``table`` maps bytes before anything else looks at them. A null text is empty."""
        raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
        joined = b"\n".join(raw) + b"\n"
        self.data = np.frombuffer(joined.translate(table) if table else joined, np.uint8)
        self.ends = np.cumsum([len(r) + 1 for r in raw]) if raw else np.zeros(0, np.int64)
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table(_BASE, len(self.data)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power_table(_INVERSE, len(self.data) + 1)[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words."""
        space = _SPACE[self.data]
        change = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            change = np.concatenate(([0], change))
        return change[0::2], change[1::2]

    def per_text(self, places: np.ndarray) -> np.ndarray:
        """How many of the ascending ``places`` fall into each text."""
        return np.diff(np.searchsorted(places, self.ends), prepend=0)


def hash_words(texts: list[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words of all texts in order, number of words of each text).

    ``lower`` folds A-Z (and no other letters) first. A null text has no words. Texts are hashed in runs of
    whole words, so memory beyond the result doesn't grow with their length.
    """
    found, counts = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
    for numbers, pieces in _word_runs(texts):
        hashed = HashedTexts(pieces, _LOWER if lower else None)
        starts, ends = hashed.words()
        found.append(hashed.hashes(starts, ends))
        np.add.at(counts, numbers, hashed.per_text(starts))
    return np.concatenate(found), counts


def _word_runs(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in pieces that end at white space: (number of each piece's text, pieces), about ``RUN`` characters at a time."""
    numbers, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        begin, length = 0, len(text or "")
        while begin < length:
            space = _WHITE_SPACE.search(text, begin + RUN) if length - begin > RUN else None
            end = space.start() if space else length
            numbers.append(i)
            pieces.append(text[begin:end])
            size += end - begin
            begin = end
            if size >= RUN:
                yield numbers, pieces
                numbers, pieces, size = [], [], 0
    if pieces:
        yield numbers, pieces


def text_runs(texts, budget: int = 2_000_000):
    """Slices of ``texts`` with about ``budget`` characters each; a longer text has a slice of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text is not None else 0
        if size and size + n > budget:
            yield slice(begin, i)
            begin, size = i, 0
        size += n + 1
    if begin < len(texts):
        yield slice(begin, len(texts))
