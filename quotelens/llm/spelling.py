"""Spelling variants: words that differ by one inserted, deleted or replaced letter, and the form that each stands for.

The words are held in two tries, one read from the front and one from the back, whose nodes are numbered. Leaving out the
letter at one place of a word leaves a pair of integers: the node of what stands before and the node of what
stands after it. Two words share such a pair if they differ at this place alone; a word shares it with a pair of
neighbouring nodes of another word if it has one letter more. Pairs are met by equality, so all neighbours are found
and nothing else, and a pair holds no more words than the alphabet has letters.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import saved

#: Up to this depth a trie node is numbered by its letters, 21 bits each, and below it within its branch.
SHALLOW = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column, least: int = 1) -> Column:
    """Array of the maximal runs of Latin letters with at least ``least`` letters, A-Z folded. Null has none."""
    runs = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    # lower() folds accented letters too, so it serves ASCII runs only.
    return F.transform(runs, lambda r: F.when(F.octet_length(r) == F.length(r), F.lower(r)).otherwise(F.translate(r, _UPPER, _LOWER)))


def _trie_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The trie node after each letter of sorted words. Words that share a node below SHALLOW must be in one partition."""
    base, number, last, path = TaskContext.get().partitionId() << 40, 0, "", []
    for batch in batches:
        nodes, turns = [], []
        for word in batch["word"]:
            common = len(os.path.commonprefix((last, word)))
            path[common:] = range(base + number, base + number + len(word) - common)
            number += len(word) - common
            last = word
            letters = np.array(list(map(ord, word)), np.int64)
            node = np.array(path, np.int64)
            packed = -1
            for depth, letter in enumerate(letters[:SHALLOW].tolist()):
                packed -= letter << 21 * depth
                node[depth] = packed
            nodes.append(node)
            turns.append(np.diff(letters, prepend=-1) != 0)
        yield pd.DataFrame({"word_id": batch["word_id"], "nodes": nodes, "turns": turns})


def _trie(words: DataFrame) -> DataFrame:
    branch = F.left("word", F.lit(SHALLOW + 1))
    return words.repartition(branch).sortWithinPartitions("word").mapInPandas(_trie_nodes, "word_id long, nodes array<long>, turns array<boolean>")


def near_words(words: DataFrame) -> DataFrame:
    """For every word with a near word: word_id, n_near and ``best``, the first of its near words and itself.

    ``words`` has word_id and word; words are distinct and not empty.
    """
    forward = _trie(words)
    backward = _trie(words.select("word_id", F.reverse("word").alias("word"))).select("word_id", F.col("nodes").alias("back"))
    letters = F.size("nodes")

    def node(nodes: str, depth: Column) -> Column:
        return F.when(depth > 0, F.get(nodes, depth - 1)).otherwise(0)

    # Place i of a word is left out, or lies between two letters (whole).
    places = forward.join(backward, "word_id").select("word_id", "nodes", "turns", "back", F.explode(F.sequence(F.lit(0), 2 * letters)).alias("place"))
    i, whole = F.col("place") % (letters + 1), F.col("place") > letters
    places = places.select("word_id", "nodes", "turns", "back", F.when(whole, i).otherwise(F.col("place")).alias("i"), (~whole).alias("whole"))
    # Of a run of equal letters leaving out the first counts, as the others leave the same word.
    pairs = places.select("word_id", "whole", (~F.col("whole") & F.get("turns", F.col("i"))).alias("first"), node("nodes", F.col("i")).alias("before"),
                          node("back", letters - F.col("i") - (~F.col("whole")).cast("int")).alias("after"))

    pair, word = Window.partitionBy("before", "after"), F.col("word_id")
    shorter, longer = F.min(F.when(F.col("whole"), word)).over(pair), F.min(F.when(F.col("first"), word)).over(pair)
    met = pairs.select(
        "word_id", "whole", "first", shorter.alias("shorter"), longer.alias("longer"), F.min(F.when(~F.col("whole"), word)).over(pair).alias("replaced"),
        F.count_if("first").over(pair).alias("n_longer"), F.count_if(~F.col("whole")).over(pair).alias("n_replaced"))
    near = met.select("word_id", F.when(F.col("whole"), F.struct(F.col("n_longer").alias("n"), F.col("longer").alias("best"))).otherwise(F.struct(
        (F.col("n_replaced") - 1 + (F.col("first") & F.col("shorter").isNotNull()).cast("int")).alias("n"),
        F.least("replaced", F.when(F.col("first"), F.col("shorter"))).alias("best"))).alias("near")).filter("near.n > 0")
    return near.groupBy("word_id").agg(F.sum("near.n").alias("n_near"), F.min("near.best").alias("best"))


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with its spelling variants' number and the form it stands for.

    ``occurrences`` has one row per occurrence in ``word_col``; other columns are not looked at, and null and short words are
    left out, as are those with fewer than ``least_count`` occurrences. Returns word, form (the most
    frequent near word, ties to the smallest in code-point order, if it is at least ``ratio`` times as frequent; else null), root (the last
    of the forms that follow from a word; itself without a form), n, n_near and form_n.
    """
    word = F.col(word_col).cast("string")
    counted = occurrences.select(word.alias("word")).filter(F.length("word") >= max(1, least_letters)).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)
    # Numbered from the most frequent word on, ties in code-point order: of several words the smallest number is the form.
    words = saved(counted.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("word_id"), "word", "n"), "words")
    best = words.select(F.col("word_id").alias("best"), F.col("n").alias("form_n"))
    near = saved(words.select("word_id", "n").join(near_words(words.select("word_id", "word")), "word_id", "left").join(best, "best", "left").select(
        "word_id", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(name) for c, name in (("best", "form_id"), ("form_n", "form_n"))]), "near")

    # Each round doubles the way that a word has gone towards its root. Counts grow along it, so it ends.
    ways = near.filter("form_id is not null").select("word_id", F.col("form_id").alias("to"))
    while True:
        onward = ways.select(F.col("word_id").alias("to"), F.col("to").alias("next"))
        ways = saved(ways.join(onward, "to", "left").select("word_id", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "forms")
        if ways.filter("moved").isEmpty():
            break

    spelled = words.select("word_id", "word")
    forms = spelled.select(F.col("word_id").alias("form_id"), F.col("word").alias("form_word"))
    roots = spelled.select(F.col("word_id").alias("to"), F.col("word").alias("root"))
    return (near.join(spelled, "word_id").join(ways.drop("moved"), "word_id", "left")
            .join(forms, "form_id", "left").join(roots, "to", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
