"""From raw documents to token ids: a corpus for training a language model in five stages.

Each stage takes (spark, documents, folder) and returns a table, which is written and read again before the next one
starts. All but the last return documents with their columns unchanged:

1. language: drop documents in no known language;
2. exact_duplicates: keep one of all documents whose texts agree but for white space;
3. near_duplicates: keep one of all documents linked by a Jaccard similarity of 0.8 on five-word shingles;
4. source_mix: take documents so that the sources come to their target weights, some of them repeatedly;
5. encode: token ids of every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.bpe import encoded_documents
from quotelens.llm.exact_dedup import drop_exact_duplicates
from quotelens.llm.language import UNDETERMINED, fit_language_model, identify_language
from quotelens.llm.mixing import mix_sources
from quotelens.llm.ngram_join import ngram_components
from quotelens.llm.queries import tokenizer_definition
from quotelens.llm.tables import documents, saved

#: A document stays if this share of its words' spelling occurs in labelled texts, whatever their languages.
LEAST_FAMILIAR = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in known languages, one or several; the model learns from the labelled ones. Without labels all lettered texts stay."""
    model = fit_language_model(docs, F.lit(True))
    # The columns of the prediction can't clash with those of the documents.
    row = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    found = identify_language(row, model)
    stays = (F.col("lang_pred") != UNDETERMINED) & (F.col("familiar") >= LEAST_FAMILIAR) if model.languages else F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.filter(stays).select("_row.*")


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts the longest original, then the smallest doc_id."""
    return drop_exact_duplicates(docs)


def keyed(docs: DataFrame) -> DataFrame:
    """Each document as one struct with a key made of all its columns, as ids may repeat. Keys are the same in every run."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.xxhash64(*columns).alias("_key"), F.struct(*columns).alias("_doc"))


def one_of_each(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """``rows`` with each key once; ``decisions`` has the number of rows of each key as n. Rows are moved only if a key repeats."""
    return rows if decisions.filter("n > 1").isEmpty() else rows.dropDuplicates(["_key"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of all that are linked."""
    rows = keyed(docs)
    found = saved(ngram_components(rows.select("_key", "_doc.text"), "_key").groupBy("_key").agg(F.min("component_id").alias("stays"), F.count("*").alias("n")), "near")
    return one_of_each(rows, found).join(found.filter("_key <> stays").select("_key"), "_key", "left_anti").select("_doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    rows = keyed(docs)
    taken = saved(mix_sources(rows.select("_key", "_doc.text", "_doc.source"), "_key").groupBy("_key").agg(F.sum("copies").alias("copies"), F.count("*").alias("n")), "taken")
    return one_of_each(rows, taken).join(taken.filter("copies > 0"), "_key").select(
        "_doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    return encoded_documents(docs, tokenizer_definition("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("exact_duplicates", without_exact_duplicates),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed_sources),
    ("encode", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
