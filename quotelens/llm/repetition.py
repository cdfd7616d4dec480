"""Quality rules on repetition inside a text, found with a suffix array over its words.

Suffixes that share a long prefix stand next to each other in the suffix array. The longest
common prefixes of neighbours give every maximal repeated run of words; the runs' spans are
united, and a text fails when too much of it is covered or one repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import limit_batches
from quotelens.llm.wordhash import HashedTexts, mix, text_runs

#: Shortest repeated run of words that counts.
WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD_BASE = 0xD6E8FEB86659FD93
_WORD_INVERSE = pow(_WORD_BASE, -1, 2**64)


class _Runs:
    """Hashes of runs of words, from prefix sums."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.inverse, power = np.full(n + 1, _WORD_INVERSE, np.uint64), np.full(n + 1, _WORD_BASE, np.uint64)
        self.inverse[0] = power[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)
        np.multiply.accumulate(power, out=power)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words * power[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order that sorts the keys, number of each sorted key's group)."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.cumsum(np.concatenate(([0], (ordered[1:] != ordered[:-1]).astype(np.int64))))


def repeated_runs(words: np.ndarray, ends: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places where a run of ``window`` or more words starts that stands elsewhere in the same text, and the longest such run's length.

    ``words`` are the word hashes of several texts in a row, ``ends`` the end of each word's text.
    """
    # Words of different texts never match.
    runs = _Runs(mix(words + mix(ends.astype(np.uint64))))
    starts = np.flatnonzero(np.arange(len(words)) + window <= ends)
    if not len(starts):
        return starts, starts
    order, group = _groups(runs.of(starts, window))
    several = np.bincount(group)[group] > 1
    # Suffix array of these places: those that agree in `length` words are told apart by what follows, which doubles the length.
    suffixes, group = starts[order][several], group[several]
    rank = np.arange(len(words) + 1) + len(words)  # every other place stands for itself
    length = window
    while True:
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        rank[suffixes] = group
        if len(first) == len(suffixes):
            break
        after = rank[np.minimum(suffixes + length, len(words))]
        after = np.where(suffixes + length < ends[suffixes], after, -1 - suffixes)
        order = np.lexsort((after, group))
        suffixes, group, after = suffixes[order], group[order], after[order]
        group = np.cumsum(np.concatenate(([0], ((group[1:] != group[:-1]) | (after[1:] != after[:-1])).astype(np.int64))))
        length *= 2
    if not len(suffixes):
        return suffixes, suffixes
    # Longest common prefix of neighbours, by halving.
    left, right = suffixes[:-1], suffixes[1:]
    most = np.minimum(ends[left] - left, ends[right] - right)
    common = np.zeros(len(left), np.int64)
    step = 1 << max(0, int(most.max(initial=1)).bit_length() - 1)
    while step:
        tried = common + step
        can = np.flatnonzero(tried <= most)
        same = runs.of(left[can], tried[can]) == runs.of(right[can], tried[can])
        common[can[same]] += step
        step //= 2
    longest = np.maximum(np.concatenate(([0], common)), np.concatenate((common, [0])))
    return suffixes, longest


def measure(texts: list[str | None]) -> pd.DataFrame:
    """Counts of every text; see repetition_rules."""
    hashed = HashedTexts(texts)
    starts, stops = hashed.words()
    n_words = hashed.per_text(starts)
    first = np.cumsum(n_words) - n_words
    owner = np.repeat(np.arange(len(texts)), n_words)
    hashes = hashed.hashes(starts, stops)

    def summed(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[hashed.ends], prepend=0)

    data = hashed.data
    letters = ~np.isin(data, (9, 10, 11, 12, 13, 32)) & ((data & 0xC0) != 0x80)
    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = np.searchsorted(hashed.ends, line_ends, side="right")[filled]
    lines = mix(hashed.hashes(line_starts[filled], line_ends[filled]) + mix(line_owner.astype(np.uint64)))
    _, kept = np.unique(lines, return_index=True)
    copies = np.bincount(line_owner, minlength=len(texts)) - np.bincount(line_owner[kept], minlength=len(texts))

    covered, longest = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    if len(hashes):
        places, lengths = repeated_runs(hashes, (first + n_words)[owner])
        # A span opens where a run starts and closes where it ends; words with an open span are covered.
        edges = np.bincount(places, minlength=len(hashes) + 1) - np.bincount(places + lengths, minlength=len(hashes) + 1)
        inside = np.cumsum(edges)[:-1] > 0
        covered = np.bincount(owner[inside], minlength=len(texts))
        np.maximum.at(longest, owner[places], lengths)
    return pd.DataFrame({"n_words": n_words, "word_chars": summed(letters), "n_symbols": summed(_SYMBOLS[data]), "n_dup_lines": copies,
                         "n_repeat_words": covered, "longest_repeat": longest})


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20, most_repeated: float = 0.3,
                     most_covered: float = 0.3, longest_repeat: int = 150) -> DataFrame:
    """Repetition measures and verdict of every text.

    Returns one row per input row: ``id_col``, n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in runs of eight or more that stand
    elsewhere in the text too), longest_repeat (words), base_failed (too short, or over ``most_repeated`` of the words repeated)
    and kept: not failed, at most ``most_covered`` of the words covered by repeats and none longer than
    ``longest_repeat``. Null, empty and blank texts have no words and fail. Other input columns are not looked at.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_runs(texts):
                found = measure(texts[part])
                found.insert(0, "id", batch["id"].to_numpy()[part])
                yield found

    limit_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text")).mapInPandas(
        run, "id string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * F.lit(round(most_repeated * 100)))
    passes = (F.col("n_repeat_words") <= F.col("n_words") * most_covered) & (F.col("longest_repeat") <= longest_repeat)
    return found.select(F.col("id").cast(kind).alias(id_col), *found.columns[1:], failed.alias("base_failed"), (~failed & passes).alias("kept"))
