"""How text filters interact: what each of them removes in every order in which they can be applied.

Documents shrink to cells first: one row per part of the corpus and set of filters that a document fails. A recursive
query then extends sequences of filters by each filter not yet used. It carries the filters applied so far as bits and
meets every set of failures, so that each level of the recursion states what its step does. No document is looked at twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.once import once
from quotelens.llm.tables import saved, text_or_empty

#: Letters of the filters, in the order of their bits.
FILTERS = "ABCDE"
_WORD = r"[^\x20\x09-\x0D]+"

#: Each level takes one more filter: 326 sequences times 32 sets of failures, whatever the size of the corpus.
_SEQUENCES = """
WITH RECURSIVE extended(sequence, applied, bit, mask) AS (
    SELECT '', 0, 0, CAST(id AS INT) FROM range({masks})
    UNION ALL
    SELECT concat(sequence, substring({letters}, place + 1, 1)), applied | bit, 1 << place, mask
    FROM (SELECT *, explode(sequence(0, length({letters}) - 1)) AS place FROM extended WHERE length(sequence) < length({letters}))
    WHERE (applied | bit) & (1 << place) = 0
)
SELECT sequence, applied, bit, mask FROM extended WHERE bit > 0
"""


def text_failures(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text with these words fails: short, repetitive, upper-case, holding symbols."""
    failures = (F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
                100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), text.rlike("[#$%&*|]"))
    return sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents per part and set of failures: part, mask, n, good, toxic.

    Filter E fails a document whose text a smaller id has too, in any part; of equal texts without an id, one passes. A null text is
    empty, a null part the empty string. Labels (``id_col``, quality, toxic) may be missing or repeat; any 1 counts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text_or_empty(text_col).alias("text"))
    rows = rows.select("*", once(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).alias("words"))
    rows = rows.select("id", "part", text_failures(F.col("text"), F.col("words")).alias("mask"), F.sha2("text", 256).alias("digest"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("int").alias(c) for c in ("quality", "toxic")])
    rows = rows.join(marks, "id", "left").fillna(0, ["quality", "toxic"])
    # Equal texts fail the same filters but for E, so copies meet already combined.
    copies = rows.groupBy("digest", "part", "mask", "quality", "toxic").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    holds_first = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "quality", "toxic")) == 1
    split = copies.select("*", holds_first.cast("int").alias("originals")).select("part", "quality", "toxic", F.explode(F.array(
        F.struct("mask", F.col("originals").cast("long").alias("n")), F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))).alias("c"))
    n = F.col("c.n")
    return split.filter(n > 0).groupBy("part", "c.mask").agg(
        F.sum(n).alias("n"), F.sum(n * F.col("quality")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def filter_orders(cells: DataFrame) -> DataFrame:
    """The effect of each step in each order of the filters, per part.

    ``cells`` has part, mask, n, good and toxic. Returns part, filter_order, step (from 1) and the documents kept after the step, removed by it, redundant
    (failing its filter but removed before), unique_fails (failing no other filter), good_lost and toxic_lost; shapley is
    what the step's filter removes in all orders together. Steps without effect are there with zeros; without cells there are no rows.
    """
    spark = cells.sparkSession
    sequences = spark.sql(_SEQUENCES.format(masks=1 << len(FILTERS), letters=f"'{FILTERS}'"))
    before, fails = F.col("mask").bitwiseAND(F.col("applied")) != 0, F.col("mask").bitwiseAND(F.col("bit")) != 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    effects = saved(cells.join(sequences, "mask").groupBy("part", "sequence").agg(
        total(~before & ~fails).alias("kept"), total(~before & fails).alias("removed"), total(before & fails).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"), total(~before & fails, "good").alias("good_lost"),
        total(~before & fails, "toxic").alias("toxic_lost")), "effects")

    # A sequence begins as many orders as the filters left can be arranged in.
    effects = effects.withColumns({"step": F.length("sequence"), "filter": F.right("sequence", F.lit(1))})
    orders = F.factorial(len(FILTERS) - F.col("step"))
    shapley = effects.groupBy("part", "filter").agg(F.sum(F.col("removed") * orders).alias("shapley"))
    steps = effects.filter(F.col("step") == len(FILTERS)).select("part", F.col("sequence").alias("filter_order"), F.explode(
        F.transform(F.sequence(F.lit(1), F.lit(len(FILTERS))), lambda i: F.left("sequence", i))).alias("sequence"))
    return steps.join(effects, ["part", "sequence"]).join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
