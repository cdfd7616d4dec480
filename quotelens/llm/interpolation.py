"""Score texts with a word bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often it follows that word, how
often it occurs at all, and a uniform one. The mixture depends on how often the preceding word was seen:
each frequency bucket has weights of its own, which expectation-maximisation learns on counts from which
the word being predicted has been deleted.

Counts cover every training text and are never gathered in one place: texts come in blocks, each block asks for
the counts of its distinct words and word pairs, and hash ranges of these keys are counted separately.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import saved
from quotelens.llm.wordhash import hash_words, mix, text_runs

#: Characters of text in one block, about.
BLOCK_CHARACTERS = 5_000_000
#: Characters of text whose words and pairs are counted in one fragment.
FRAGMENT_CHARACTERS = 10_000_000
#: Buckets of context frequency, by powers of two; the last one is open.
BUCKETS = 32
#: Steps per power of two when estimates are counted for the learning of weights, and their range.
STEPS, POWERS = 4, 44
ROUNDS = 200
_END, _START = np.array([0x2545F4914F6CDD1D], np.uint64), np.array([0x9E3779B97F4A7C15], np.uint64)


class _Tokens:
    """Tokens of a block of texts (their words, then an end each) and the keys under which they are counted."""

    def __init__(self, texts: list[str | None]):
        hashed = [hash_words(texts[part]) for part in text_runs(texts, 2_000_000)]
        words, n = (np.concatenate(x) for x in zip(*hashed, strict=True))
        token = np.insert(words, np.cumsum(n), _END[0])
        self.counts = n + 1
        self.owner = np.repeat(np.arange(len(n)), self.counts)
        starts = np.cumsum(self.counts) - self.counts
        before = np.concatenate((_START, token[:-1]))
        before[starts] = _START[0]
        # Keys of single tokens are even, those of pairs odd.
        single, singles = _distinct(mix(token) & ~np.uint64(1))
        pair, pairs = _distinct(mix(mix(before) + token) | np.uint64(1))
        self.keys = np.concatenate((singles, pairs))
        order = np.argsort(self.keys)
        self.keys = self.keys[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.single, self.pair = place[single], place[pair + len(singles)]
        # A start is seen as often as an end, which is every text's last token.
        self.context = np.concatenate((self.single[-1:], self.single[:-1]))
        self.context[starts] = self.single[-1]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pd.factorize(keys)


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, byte by byte: the high bytes are 0 and compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _narrow(counts: np.ndarray) -> tuple[bytes, int]:
    """Counts in as few bytes each as the largest needs, and that number."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return counts.astype(kind).tobytes(), kind.itemsize


def _ask(fragments: int):
    """A block's distinct keys with its own training counts, one row per range of keys."""
    def ask(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tokens = _Tokens(rows["text"].tolist())
        learned = rows["learn"].to_numpy(bool)[tokens.owner]
        counts = np.bincount(tokens.single[learned], minlength=len(tokens.keys)) + np.bincount(tokens.pair[learned], minlength=len(tokens.keys))
        edges = (np.arange(1, fragments, dtype=object) * 2**64 // fragments).astype(np.uint64)
        bounds = np.concatenate(([0], np.searchsorted(tokens.keys, edges), [len(tokens.keys)]))
        return pd.DataFrame([(f, key[0], _packed(tokens.keys[a:b]), *_narrow(counts[a:b]))
                             for f, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a], columns=["fragment", "block", "keys", "counts", "width"])
    return ask


def _answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Total counts of one range of keys, for each block in the order in which it asked."""
    keys = [_unpacked(k) for k in rows["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate([np.frombuffer(c, f"u{w}") for c, w in zip(rows["counts"], rows["width"], strict=True)]), len(distinct)).astype(np.int64)
    single = total[distinct % np.uint64(2) == 0]
    ends = np.cumsum([len(k) for k in keys])
    answers = [_narrow(total[place[a:b]]) for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)]
    out = pd.DataFrame({"fragment": key[0], "block": rows["block"], "totals": [t for t, _ in answers], "width": [w for _, w in answers]})
    out["seen"], out["known"] = 0, 0
    out.loc[out.index[0], ["seen", "known"]] = int(single.sum()), int((single > 0).sum())
    return out


def _estimates(tokens: _Tokens, answers: pd.DataFrame, seen: int, deleted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, pair estimate, single estimate) of each token; ``deleted`` is 1 for tokens to take out of the counts."""
    answers = answers.sort_values("fragment")
    total = np.concatenate([np.frombuffer(t, f"u{w}").astype(np.int64) for t, w in zip(answers["totals"], answers["width"], strict=True)])
    context = np.maximum(total[tokens.context] - deleted, 0)
    pair = np.maximum(total[tokens.pair] - deleted, 0) / np.maximum(context, 1)
    single = np.maximum(total[tokens.single] - deleted, 0) / max(1, seen - 1 if deleted.any() else seen)
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1), pair, single


def _step(estimate: np.ndarray) -> np.ndarray:
    """0 for an estimate of 0, else 1 and more, falling with the estimate."""
    return np.where(estimate > 0, 1 + np.minimum(np.rint(-np.log2(np.maximum(estimate, 2.0**-POWERS)) * STEPS), POWERS * STEPS), 0).astype(np.int64)


def learn_weights(cells: pd.DataFrame, uniform: float) -> np.ndarray:
    """Mixture weights (pair, single, uniform) of each bucket from numbers of tokens per (bucket, pair step, single step)."""
    weights = np.full((BUCKETS, 3), 1 / 3)

    def value(step: pd.Series) -> np.ndarray:
        return np.where(step > 0, 2.0 ** (-(step.to_numpy() - 1) / STEPS), 0)

    parts = np.stack([value(cells["pair"]), value(cells["single"]), np.full(len(cells), uniform)], axis=1)
    bucket, n = cells["bucket"].to_numpy(), cells["n"].to_numpy(float)
    for _ in range(ROUNDS):
        share = weights[bucket] * parts
        share *= (n / share.sum(axis=1))[:, None]
        # One token's worth of each estimate keeps buckets without tokens defined.
        sums = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every text under a model learned from the rows for which ``learn`` holds.

    Returns one row per input row: ``id_col``, held_out (``learn`` doesn't hold), n_tokens (words with A-Z folded, and an end), n_known
    (tokens seen in training), train_tokens, base_score (single words with one added to every count) and score. Null and empty
    texts consist of their end. Without training texts every estimate is uniform. Other input columns are not looked at.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    texts = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(int(size // BLOCK_CHARACTERS) + 1))).groupBy("block")

    answers = saved(texts.applyInPandas(_ask(int(size // FRAGMENT_CHARACTERS) + 1), "fragment long, block long, keys binary, counts binary, width int")
                    .groupBy("fragment").applyInPandas(_answer, "fragment long, block long, totals binary, width int, seen long, known long"), "counts")
    seen, known = (int(x or 0) for x in answers.agg(F.sum("seen"), F.sum("known")).first())
    by_block = answers.select("fragment", "block", "totals", "width").groupBy("block")
    uniform, steps = 1 / (known + 1), POWERS * STEPS + 2

    def tally(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tokens = _Tokens(rows["text"].tolist())
        learned = rows["learn"].to_numpy(bool)[tokens.owner]
        bucket, pair, single = _estimates(tokens, answers, seen, learned.astype(np.int64))
        n = np.bincount(((bucket * steps + _step(pair)) * steps + _step(single))[learned])
        cell = np.flatnonzero(n)
        return pd.DataFrame({"bucket": cell // steps**2, "pair": cell // steps % steps, "single": cell % steps, "n": n[cell]})

    # At most BUCKETS * (POWERS * STEPS + 2)^2 cells, whatever the size of the corpus.
    cells = saved(texts.cogroup(by_block).applyInPandas(tally, "bucket long, pair long, single long, n long")
                  .groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")), "cells").toPandas()
    weights = learn_weights(cells, uniform)

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tokens = _Tokens(rows["text"].tolist())
        bucket, pair, single = _estimates(tokens, answers, seen, np.zeros(len(tokens.single), np.int64))
        chance = weights[bucket, 0] * pair + weights[bucket, 1] * single + weights[bucket, 2] * uniform
        count = np.rint(single * max(1, seen))
        return pd.DataFrame({
            "id": rows["id"], "held_out": ~rows["learn"].to_numpy(bool), "n_tokens": tokens.counts,
            "n_known": np.bincount(tokens.owner, count > 0, len(rows)).astype(np.int64), "train_tokens": seen,
            "base_score": np.bincount(tokens.owner, np.log10((count + 1) / (seen + known + 1)), len(rows)),
            "score": np.bincount(tokens.owner, np.log10(chance), len(rows))})

    scored = texts.cogroup(by_block).applyInPandas(
        score, "id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
