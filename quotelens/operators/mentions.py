"""Stocks that a post names in its text, by their English names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.once import once
from quotelens.functions.text import trimmed_tags
from quotelens.operators.posts import exchange_day_of_iso


def latin_words(text: str | Column) -> Column:
    """Runs of ASCII letters and digits in lower case, so that case, spacing and punctuation don't matter."""
    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), F.lit(0)), lambda w: F.lower(w))


def mentioned_stocks(posts: DataFrame, aliases: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``posts`` without their text, once per alias that the text holds word for word, with its stock_code.

    A stock with two aliases in one text comes twice. Aliases without words match nothing. Texts are cut into all runs of as many
    words as aliases have, which are looked up with an equi-join.
    """
    phrases = (aliases.select("stock_code", once(latin_words("alias")).alias("w")).where(F.size("w") > 0)
               .select("stock_code", F.size("w").alias("n"), F.array_join("w", " ").alias("phrase")).distinct())
    lengths = [r["n"] for r in phrases.select("n").distinct().collect()] or [1]

    def runs(n: int) -> Column:
        starts = F.when(F.size("_words") >= n, F.sequence(F.lit(1), F.size("_words") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice("_words", i, n), " "))

    kept = [c for c in posts.columns if c != text_col]
    held = (posts.select(*kept, once(latin_words(text_col)).alias("_words"))
            .select(*kept, F.explode(F.array_distinct(F.concat(*[runs(n) for n in lengths]))).alias("phrase")))
    return held.join(phrases.select("phrase", "stock_code"), "phrase").drop("phrase")


def post_mentions_daily(envelopes: DataFrame, aliases: DataFrame, members: DataFrame) -> DataFrame:
    """Posts that name a stock in their text per stock and exchange day, and how many of them a rule tag assigns to it too.

    Posts without id, text or a valid ISO time are left out; versions of a row that share an id count once a day.
    """
    posts = (envelopes.where(F.col("data.id").isNotNull() & F.col("data.text").isNotNull())
             .select(F.col("data.id").alias("post_id"), F.col("data.text").alias("text"), trimmed_tags().alias("tags"),
                     once(exchange_day_of_iso("data.created_at")).alias("day"))
             .where(F.col("day").isNotNull()))
    names = members.groupBy("stock_code").agg(F.collect_set("stock_name").alias("names"))
    tagged = F.coalesce(F.arrays_overlap("tags", "names"), F.lit(False))
    per_post = (mentioned_stocks(posts, aliases).join(names, "stock_code", "left")
                .groupBy("stock_code", "day", "post_id").agg(F.max(tagged).alias("tagged")))
    return (per_post.groupBy("stock_code", "day")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("tagged").alias("n_tagged"))
            .withColumn("tag_share", F.col("n_tagged") / F.col("n_posts")))
