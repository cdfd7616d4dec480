"""Exact deduplication by sorting document contents.

Splitters sampled from the normalised texts cut them into ranges, one per partition; each
range is sorted externally, which puts equal texts next to each other, and neighbours are
compared in full. Only texts with so many copies that one range would outgrow the others
take another way: their copies are first combined where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import saved, shuffle_partitions, text_or_empty

#: A text is combined before the shuffle when its copies exceed this share of a partition's even share of rows.
HOT_SHARE = 0.25
HOT_LEAST = 500
#: Characters of a text that the ranges are cut by, besides its hash.
HEAD = 64
DECISIONS = ("keep_id", "group_size", "kept", "text_sha256")


def normalised(column: str) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(text_or_empty(column), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with what became of each row.

    Adds keep_id (the id of the row that stays for its text: most code points, then the
    smallest id), group_size, kept and text_sha256 (of the normalised text). Input columns of
    these names, in any case, are replaced. A null text is empty; a row without an id stays only if no equal text has
    one; of rows that agree in text length and id, exactly one stays.
    """
    return _decided(docs, id_col, text_col).select(*[F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in DECISIONS], *DECISIONS)


def _decided(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The decisions next to the input row, which is one struct so that its columns can't clash."""
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(id_col).alias("_id"),
                        normalised(text_col).alias("_text"), F.length(text_or_empty(text_col)).alias("_length"))
    # Ranges are cut by the beginning of the text and its hash: splitters are short, however long the texts.
    texts = texts.withColumns({"_head": F.left("_text", F.lit(HEAD)), "_hash": F.xxhash64("_text")})
    order = [F.desc("_length"), F.asc_nulls_last("_id")]

    ranges = shuffle_partitions(docs.sparkSession)
    census = docs.select(F.xxhash64(normalised(text_col)).alias("_hash"))
    least = max(HOT_LEAST, int(HOT_SHARE * docs.count() / ranges))
    # At most ranges / HOT_SHARE texts have that many copies.
    hot = [r[0] for r in census.groupBy("_hash").count().filter(F.col("count") >= least).select("_hash").collect()]

    same = Window.partitionBy("_head", "_hash", "_text")
    cold = (texts.filter(~F.col("_hash").isin(hot)) if hot else texts).repartitionByRange("_head", "_hash")
    ranked = cold.select(
        "_row", F.first("_id").over(same.orderBy(*order)).alias("keep_id"), F.count("*").over(same).alias("group_size"),
        (F.row_number().over(same.orderBy(*order)) == 1).alias("kept"), F.sha2("_text", 256).alias("text_sha256"))
    return ranked.unionByName(_combined(texts.filter(F.col("_hash").isin(hot)))) if hot else ranked


def _combined(texts: DataFrame) -> DataFrame:
    """The same decisions for texts with very many copies: one row per text and task meets in the shuffle."""
    # The number tells apart rows that agree in everything else. It is written, as rows may come in another order when they are computed again.
    rows = saved(texts.select("_row", "_id", "_length", F.monotonically_increasing_id().alias("_number"), F.sha2("_text", 256).alias("text_sha256")), "copies")
    first = F.struct((-F.col("_length")).alias("l"), F.col("_id").isNull().alias("n"), F.col("_id").alias("id"), F.col("_number").alias("r"))
    best = rows.groupBy("text_sha256").agg(F.min(first).alias("_best"), F.count("*").alias("group_size"))
    return rows.join(F.broadcast(best), "text_sha256").select(
        "_row", F.col("_best.id").alias("keep_id"), "group_size", (F.col("_number") == F.col("_best.r")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all columns of ``docs``."""
    return _decided(docs, id_col, text_col).filter("kept").select("_row.*")
