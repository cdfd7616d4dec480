"""Word discovery in text without spaces: which character strings behave like words.

A word's characters occur together more often than their own frequencies suggest (cohesion), and many different
characters stand next to it (freedom). Both follow from the counts of all short strings alone: how often a
character stands before a word is the count of the string one character longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.config import work_dir

#: Runs of Chinese characters.
HAN = "[一-鿿]+"


def string_counts(texts: DataFrame, text_col: str, longest: int, pattern: str = HAN) -> DataFrame:
    """s, size and n: every string of up to ``longest`` characters inside the runs that match ``pattern``, with its occurrences."""
    runs = texts.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(pattern), F.lit(0))).alias("run"))
    # One row per place, holding the longest string from there; the shorter ones are its beginnings.
    longest_at = runs.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("run")), lambda i: F.substring("run", i, F.lit(longest)))).alias("s"))
    places = longest_at.groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    starts = places.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("s")), lambda k: F.left("s", k))).alias("s"), "n")
    return starts.groupBy("s").agg(F.sum("n").alias("n")).select("s", F.length("s").alias("size"), "n")


def discover_words(texts: DataFrame, text_col: str = "text", longest: int = 4, least_count: int = 5, least_cohesion: float = 3.3,
                   least_freedom: float = 1.1, pattern: str = HAN) -> DataFrame:
    """word, n, cohesion and freedom of the strings of 2 to ``longest`` characters that reach all limits.

    Cohesion is the smallest pointwise mutual information (bits) of the two parts of the word, over all ways to cut it. Freedom is the
    smaller entropy (bits) of the characters before and after it; at the edge of a run every occurrence has a neighbour of its own.
    Cohesion and freedom must lie above their limits. Null texts have no words.
    """
    work_dir(texts.sparkSession)
    counts = string_counts(texts, text_col, longest + 1, pattern).checkpoint()
    # At most ``longest`` rows.
    totals = F.broadcast(counts.where(F.col("size") <= longest).groupBy("size").agg(F.sum("n").alias("total")))
    shares = counts.where(F.col("n") >= least_count).join(totals, "size").select("s", "size", "n", (F.col("n") / F.col("total")).alias("share"))

    # Parts of a word are at least as frequent as the word, so they pass the same limit.
    cuts = shares.where(F.col("size") > 1).select("s", "share", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("s", "share", F.left("s", F.col("cut")).alias("head"), F.substring("s", F.col("cut") + 1, F.length("s")).alias("tail"))
    for part in ("head", "tail"):
        cuts = cuts.join(shares.select(F.col("s").alias(part), F.col("share").alias(f"{part}_share")), part)
    cohesion = (cuts.groupBy("s").agg(F.min(F.log2(F.col("share") / (F.col("head_share") * F.col("tail_share")))).alias("cohesion"))
                .where(F.col("cohesion") > least_cohesion))

    # Entropy is log2(n) - sum(c * log2(c)) / n over the neighbours' counts c; neighbours that occur once add nothing.
    longer = counts.where((F.col("size") > 2) & (F.col("n") > 1)).withColumn("x", F.col("n") * F.log2("n"))
    sides = longer.select(F.explode(F.array(
        F.struct(F.substring("s", F.lit(2), F.col("size")).alias("s"), F.col("x").alias("before"), F.lit(0.0).alias("after")),
        F.struct(F.left("s", F.col("size") - 1).alias("s"), F.lit(0.0).alias("before"), F.col("x").alias("after")))).alias("e")).select("e.*")
    known = sides.groupBy("s").agg(F.greatest(F.sum("before"), F.sum("after")).alias("known"))
    freedom = F.log2("n") - F.coalesce("known", F.lit(0.0)) / F.col("n")
    return (cohesion.join(shares.select("s", "n"), "s").join(known, "s", "left")
            .select(F.col("s").alias("word"), "n", "cohesion", freedom.alias("freedom")).where(F.col("freedom") > least_freedom))
