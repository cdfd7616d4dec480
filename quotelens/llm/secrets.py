"""Secrets in text: fixed patterns, and strings that look random rather than written by a person.

Two character models, first-order Markov chains of random strings and of ordinary
identifiers, are trained from labelled samples. A long unbroken string is reported when the
log-likelihood ratio says that a stretch of it is far likelier random than an identifier.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.once import once
from quotelens.llm.tables import text_or_empty


class Pattern(NamedTuple):
    """A kind of secret; ``secret`` is the group with the secret itself, which must have ``least`` characters."""

    kind: str
    regex: str
    secret: int
    least: int


#: Runs are cut by length in the pattern itself where no shorter match could use up a longer one.
PATTERNS = (
    Pattern("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: What the two character models judge.
CANDIDATE = Pattern("random", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}", 0, 16)

#: Characters of candidates, by code; the models are tables over pairs of them.
FIRST, LAST = 43, 122
CODES = LAST - FIRST + 1
#: Documents that labelled samples are taken from, in expectation.
SAMPLE_DOCUMENTS = 20_000
#: Mean log-likelihood ratio per character from which a string counts as random.
THRESHOLD = 1.5
_ROUNDING = 1e-9


def labelled_samples(docs: DataFrame, id_col: str, text_col: str, bound: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(word, random) from about ``bound`` documents: what the patterns hold are random strings, other words are not."""
    share = min(1.0, bound / max(1, docs.count()))
    # The hash is compared with the share of its whole range, so that no share is too small.
    texts = docs.filter(F.xxhash64(id_col) <= F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1))).select(text_or_empty(text_col).alias("text"))
    secrets = F.concat(*[F.regexp_extract_all("text", F.lit(p.regex), F.lit(p.secret)) for p in PATTERNS])
    words = texts.select(once(secrets).alias("secrets"), "text").select(
        "secrets", F.array_except(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0)), "secrets").alias("words"))
    return words.select(F.explode(F.concat(
        F.transform(F.filter("secrets", lambda w: F.length(w) >= 16), lambda w: F.struct(w.alias("word"), F.lit(True).alias("random"))),
        F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(False).alias("random"))))).alias("s")).select("s.*")


def train_ratio(samples: DataFrame) -> list[float]:
    """log P(b | a, random) - log P(b | a, identifier) of every pair of characters (a, b), by code.

    The counts that reach the driver are at most two per pair of characters. With no samples
    both models are uniform and every ratio is 0.
    """
    codes = samples.select("random", F.transform(F.split("word", ""), lambda c: F.ascii(c) - FIRST).alias("codes"))
    pairs = codes.select("random", F.explode(F.zip_with(F.slice("codes", F.lit(2), F.size("codes")), F.col("codes"), lambda b, a: a * CODES + b)).alias("pair"))
    counts = {True: [0] * CODES**2, False: [0] * CODES**2}
    for row in pairs.filter(F.col("pair").between(0, CODES**2 - 1)).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] = row["count"]
    ratio = []
    for a in range(CODES):
        random, plain = (counts[k][a * CODES:(a + 1) * CODES] for k in (True, False))
        n_random, n_plain = sum(random), sum(plain)
        # Add one for random strings, which use all characters alike; add little for identifiers, which don't.
        ratio += [math.log((r + 1) / (n_random + CODES)) - math.log((p + 0.1) / (n_plain + 0.1 * CODES)) for r, p in zip(random, plain, strict=True)]
    return ratio


def _with(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _delayed(values: Column, places: int, fill: Column) -> Column:
    return F.slice(F.concat(F.array_repeat(fill, places), values), 1, F.size(values))


def looks_random(word: Column, ratio: list[float], threshold: float) -> Column:
    """Whether some stretch of ``word`` has a mean log-likelihood ratio of ``threshold`` or more per character.

    A stretch has at least as many characters as a candidate, so that a key counts alike alone and joined to a name or path.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratio)), ",").cast("array<double>")  # folded to a constant
    least = CANDIDATE.least

    def excess(code: Column, before: Column) -> Column:
        seen = (before >= 0) & code.between(0, CODES - 1)
        return F.when(seen, F.get(table, before * CODES + code)).otherwise(0.0) - threshold

    def step(s: Column, x: Column) -> Column:
        window = s["window"] + x["new"] - x["gone"]
        # The best stretch that ends here is the one that ended before, made longer, or the shortest.
        ending = F.greatest(s["ending"] + x["new"], F.when(s["n"] >= least - 1, window))
        return F.struct((s["n"] + 1).alias("n"), window.alias("window"), ending.alias("ending"), F.greatest(s["best"], s["ending"]).alias("best"))

    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) - FIRST)
    excesses = _with(codes, lambda c: F.zip_with(c, _delayed(c, 1, F.lit(-1)), excess))
    moves = _with(excesses, lambda e: F.zip_with(e, _delayed(e, least, F.lit(0.0)), lambda new, gone: F.struct(new.alias("new"), gone.alias("gone"))))
    none = F.lit(None).cast("double")
    start = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("window"), none.alias("ending"), none.alias("best"))
    return F.aggregate(moves, start, step, lambda s: F.coalesce(F.greatest(s["best"], s["ending"]) >= -_ROUNDING, F.lit(False)))


_SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Matches are placed in runs of this many, which keeps the time linear in texts full of matches.
_RUN = 1000


def _placed(text: Column, pattern: Pattern, order: int, reported) -> Column:
    """Spans of the matches for which ``reported`` holds, in code points: the lengths of gaps and matches add up to the offsets."""
    gaps = F.transform(F.split(text, pattern.regex, -1), lambda g: F.length(g))
    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.secret))
    matches = F.zip_with(F.slice(gaps, 1, F.size(found)), F.zip_with(found, secret, lambda m, w: F.struct(F.length(m).alias("length"), reported(w).alias("reported"))),
                         lambda g, m: F.struct(g.alias("gap"), m["length"].alias("length"), m["reported"].alias("reported")))
    empty = F.array().cast(_SPANS)

    def place(s: Column, m: Column) -> Column:
        start = s["at"] + m["gap"]
        end = start + m["length"]
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["reported"], F.concat(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    def place_run(s: Column, run: Column) -> Column:
        placed = F.aggregate(run, F.struct(s["at"].alias("at"), empty.alias("spans")), place)
        return F.struct(placed["at"].alias("at"), F.concat(s["runs"], F.array(placed["spans"])).alias("runs"))

    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / _RUN).cast("int")), lambda i: F.slice(matches, i * _RUN + 1, _RUN))
    placed = F.aggregate(runs, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("runs")), place_run, lambda s: F.flatten(s["runs"]))
    return F.when(text.rlike(pattern.regex), placed).otherwise(empty)


def find_secrets(docs: DataFrame, ratio: list[float], text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs`` and ``secrets``: an array of (start, kind, end), ordered.

    start and end (exclusive) count code points; kind is the index in PATTERNS, or their number for strings that only the character
    models (``ratio``) report. One string may be reported under several kinds. An input column named secrets is replaced;
    null and empty texts hold none.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    rows = docs.select(*own, once(text_or_empty(text_col)).alias("_text"))
    text = F.col("_text")
    spans = [_placed(text, p, i, lambda w, p=p: F.length(w) >= p.least) for i, p in enumerate(PATTERNS)]
    spans.append(_placed(text, CANDIDATE, len(PATTERNS), lambda w: looks_random(w, ratio, threshold)))
    return rows.select(*own, once(F.array_sort(F.concat(*spans))).alias("secrets"))
