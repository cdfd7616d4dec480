"""Language of texts that may switch between languages, with a linear-chain conditional random field.

Every word gets a label. A word speaks for a language by its spelling: the word itself (a learned
lexicon), its first and last letters and its letter trigrams; neighbouring words speak for each other through learned
transitions. The forward-backward algorithm gives each word's probabilities, and their sum over a text decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import limit_batches
from quotelens.llm.wordhash import HashedTexts, mix, text_runs

#: What a text without letters gets.
UNDETERMINED = "und"
#: Labelled documents that the model is fitted on, shared evenly by the languages, and the fewest for each, both in expectation.
TRAINING_DOCUMENTS = 2_000
LANGUAGE_DOCUMENTS = 50
#: Words used of each of them, and letters in these at most.
TRAINING_WORDS = 200
TRAINING_LETTERS = 4_000
#: Feature weights; features share them by hash.
SLOTS = 1 << 17
#: Bits of a feature's hash that tell whether the training texts have it.
FAMILIAR_BITS = 22
#: Words in a chain. Longer texts are several chains, in which all words take part.
CHAIN = 64
#: Longest stretch of one language in the code-switched chains that the model is trained on.
STRETCH = 24

#: A-Z become a-z; bytes from 0x80 on belong to letters outside ASCII; everything else separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 if b != 10 else 10 for b in range(256))


def word_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashed features of all distinct words in a row, end of each distinct word's features, distinct word of each word, words per text)."""
    hashed = HashedTexts(texts, _LETTERS)
    starts, ends = hashed.words()
    counts = hashed.per_text(starts)
    whole = hashed.hashes(starts, ends)
    _, first, word = np.unique(whole, return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    length = ends - starts
    kinds = [whole[first]]
    for n in (1, 2, 3):
        kinds.append(mix(hashed.hashes(starts, np.minimum(starts + n, ends)) + np.uint64(n)))
        kinds.append(mix(hashed.hashes(np.maximum(ends - n, starts), ends) + np.uint64(10 + n)))
    trigrams = np.maximum(length - 2, 0)
    total = int(trigrams.sum())
    places = np.repeat(starts - np.cumsum(trigrams) + trigrams, trigrams) + np.arange(total)
    features = np.concatenate([*kinds, mix(hashed.hashes(places, places + 3) + np.uint64(20))]) if len(starts) else np.zeros(0, np.uint64)
    owner = np.concatenate([np.tile(np.arange(len(starts)), len(kinds)), np.repeat(np.arange(len(starts)), trigrams)])
    order = np.argsort(owner, kind="stable")
    return features[order], np.cumsum(len(kinds) + trigrams), word, counts


def _slots(features: np.ndarray) -> np.ndarray:
    return (features % np.uint64(SLOTS)).astype(np.int32)


def _bits(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - FAMILIAR_BITS)).astype(np.int32)


def _emissions(weights: np.ndarray, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Score of each distinct word for each language: the mean weight of its features, scaled."""
    if not len(ends):
        return np.zeros((0, weights.shape[1]), np.float32)
    starts = np.concatenate(([0], ends[:-1]))
    return np.add.reduceat(weights[slots], starts, axis=0) / np.sqrt(ends - starts)[:, None]


def forward_backward(emissions: np.ndarray, mask: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the labels of each word of many chains, and expected numbers of transitions.

    ``emissions`` is chains x words x labels; ``mask`` marks the words that exist, from the start of each chain.
    """
    chains, words, labels = emissions.shape
    own = np.exp(emissions - emissions.max(axis=2, keepdims=True)) * mask[:, :, None] + ~mask[:, :, None]
    step = np.exp(transitions)
    forward, backward = np.empty_like(own), np.empty_like(own)
    forward[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, words):
        reached = np.where(mask[:, t, None], (forward[:, t - 1] @ step) * own[:, t], forward[:, t - 1])
        forward[:, t] = reached / reached.sum(axis=1, keepdims=True)
    backward[:, -1] = 1 / labels
    expected = np.zeros((labels, labels))
    for t in range(words - 1, 0, -1):
        ahead = own[:, t] * backward[:, t]
        pairs = forward[:, t - 1, :, None] * step[None] * ahead[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True))[mask[:, t]].sum(axis=0)
        reached = np.where(mask[:, t, None], ahead @ step.T, backward[:, t])
        backward[:, t - 1] = reached / reached.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), expected


def _chains(word: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text into chains: (place of each word, whether it exists, text of each chain)."""
    pieces = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), pieces)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (np.cumsum(counts) - counts)[text] + piece * CHAIN
    size = np.minimum(counts[text] - piece * CHAIN, CHAIN)
    mask = np.arange(CHAIN)[None, :] < size[:, None]
    return np.minimum(first[:, None] + np.arange(CHAIN)[None, :], max(0, len(word) - 1)), mask, text


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray, transitions: np.ndarray, familiar: np.ndarray):
        self.languages, self.weights, self.transitions, self.familiar = languages, weights, transitions, familiar

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.5, decay: float = 1e-4) -> LanguageModel:
        """Maximise the chains' likelihood by gradient steps scaled per weight. Chains switch between the languages at random places."""
        languages = sorted(set(labels))
        random = np.random.Generator(np.random.PCG64(7))
        weights, transitions = np.zeros((SLOTS, len(languages)), np.float32), np.zeros((len(languages), len(languages)))
        features, ends, word, counts = word_features(texts)
        familiar = np.zeros(1 << FAMILIAR_BITS, bool)
        familiar[_bits(features)] = True
        model, slots = cls(languages, weights, transitions, familiar), _slots(features)
        if len(languages) < 2 or not len(word):
            return model
        label = np.repeat(np.searchsorted(languages, labels), counts)
        # Stretches of words from all texts in random order make code-switched sequences.
        cuts = np.unique(np.concatenate((np.cumsum(counts) - counts, np.flatnonzero(random.random(len(word)) < 2 / STRETCH))))
        cuts = cuts[cuts < len(word)]
        lengths = np.diff(np.append(cuts, len(word)))
        mixed = random.permutation(len(cuts))
        places = np.repeat(cuts[mixed] - np.cumsum(lengths[mixed]) + lengths[mixed], lengths[mixed]) + np.arange(len(word))
        places = places[:max(1, len(places) // CHAIN) * CHAIN]
        size = min(CHAIN, len(places))
        sequences = places[:len(places) // size * size].reshape(-1, size)
        starts = np.concatenate(([0], ends[:-1]))
        seen, seen_steps = np.full(SLOTS, 1e-2, np.float32), 1e-2
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(len(sequences)), max(1, len(sequences) // 128)):
                words, inverse = np.unique(word[sequences[batch]], return_inverse=True)
                n = ends[words] - starts[words]
                at = np.repeat(starts[words] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
                scores = _emissions(weights, slots[at], np.cumsum(n))
                shape = (len(batch), size)
                chance, expected = forward_backward(scores[inverse.reshape(shape)].astype(float), np.ones(shape, bool), transitions)
                truth = label[sequences[batch]]
                error = -chance
                np.put_along_axis(error, truth[:, :, None], np.take_along_axis(error, truth[:, :, None], 2) + 1, 2)
                per_word = np.stack([np.bincount(inverse.ravel(), error[:, :, k].ravel(), len(words)) for k in range(len(languages))], 1) / np.sqrt(n)[:, None]
                used, slot = np.unique(slots[at], return_inverse=True)
                spread = np.repeat(per_word, n, axis=0)
                slope = np.stack([np.bincount(slot, spread[:, k], len(used)) for k in range(len(languages))], 1) - decay * weights[used]
                seen[used] += (slope**2).sum(1)
                weights[used] += rate * slope / np.sqrt(seen[used])[:, None]
                real = np.zeros_like(transitions)
                np.add.at(real, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
                slope = real - expected - decay * transitions
                seen_steps += float((slope**2).sum())
                transitions += rate * slope / np.sqrt(seen_steps)
        return model

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index of the language with most words, its share of the words, how familiar the words are) of each text; -1, 0 and 0 without words."""
        features, ends, word, counts = word_features(texts)
        best, share, familiar = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
        if len(word) and self.languages:
            places, mask, text = _chains(word, counts)
            chance, _ = forward_backward(_emissions(self.weights, _slots(features), ends)[word[places]].astype(float), mask, self.transitions)
            sums = np.zeros((len(texts), len(self.languages)))
            np.add.at(sums, text, (chance * mask[:, :, None]).sum(axis=1))
            some = counts > 0
            best[some] = sums[some].argmax(axis=1)
            share[some] = sums[some].max(axis=1) / counts[some]
            begins = np.concatenate(([0], ends[:-1]))
            of_word = np.add.reduceat(self.familiar[_bits(features)].astype(float), begins) / (ends - begins)
            familiar[some] = np.bincount(np.repeat(np.arange(len(texts)), counts), of_word[word], len(texts))[some] / counts[some]
        return best, np.clip(share, 0, 1), familiar


def fit_language_model(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                       documents: int = TRAINING_DOCUMENTS, words: int = TRAINING_WORDS) -> LanguageModel:
    """Fit the model on a bounded sample of the labelled documents for which ``learn`` holds.

    Every language that labels a text with letters is learned, however rare it is: each gives about as many documents,
    drawn by hash, and each document its first ``words`` words. Without labelled documents the model knows no language.
    """
    text = F.col(text_col).cast("string")
    labelled = docs.filter(learn & F.col(label_col).isNotNull() & text.rlike(r"\p{L}")).select(
        F.col(label_col).cast("string").alias("label"), F.pmod(F.xxhash64(id_col, text), F.lit(1 << 50)).alias("hash"), text.alias("text"))
    # One row per language. Copies share a hash and count once; the smallest hash is always drawn.
    languages = labelled.groupBy("label").agg(F.approx_count_distinct("hash").alias("n"), F.min("hash").alias("least")).collect()
    if not languages:
        return LanguageModel.fit([], [])
    wanted = max(LANGUAGE_DOCUMENTS, documents // len(languages))
    # The largest hash to draw of each language, looked up where the texts are read.
    upto = F.create_map(*[F.lit(x) for r in languages for x in (r["label"], max(r["least"], int(min(1.0, wanted / max(1, r["n"])) * (1 << 50))))])
    spelled = F.ltrim(F.regexp_replace("text", r"[\x00-\x40\x5B-\x60\x7B-\x7F]+", " "))
    start = F.substring_index(F.substring(spelled, 1, TRAINING_LETTERS), " ", words)
    drawn = labelled.filter(F.col("hash") <= F.try_element_at(upto, F.col("label"))).select("label", "hash", start.alias("text"))
    rows = drawn.groupBy("label", "hash").agg(F.min("text").alias("text")).orderBy("hash", "label").collect()
    return LanguageModel.fit([r["text"] for r in rows], [r["label"] for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with lang_pred, score, the share of the words in that language, and familiar.

    ``familiar`` is the share of the words' spelling that occurs in the training texts of any language: near 1 in known languages, also
    where a text mixes them, and near 0 in an unknown script. A null text, one without a letter, or any text under a model that knows no language gets ``und``, 0 and 0. Input columns
    of these names are replaced.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c not in ("lang_pred", "score", "familiar")]

    @F.pandas_udf("lang_pred string, score double, familiar double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            texts = batch.tolist()
            found = [known.predict(texts[part]) for part in text_runs(texts, 1_000_000)]
            best, share, familiar = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0), np.zeros(0))
            yield pd.DataFrame({"lang_pred": names[best], "score": share, "familiar": familiar})

    text = F.col(text_col).cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = docs.select(*[F.col(f"`{c}`") for c in own], lettered.alias("_lettered"), predict(F.when(lettered, text)).alias("_found"))
    return found.select(*[F.col(f"`{c}`") for c in own], F.when(F.col("_lettered"), F.col("_found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        *[F.when(F.col("_lettered"), F.col(f"_found.{c}")).otherwise(0.0).alias(c) for c in ("score", "familiar")])
