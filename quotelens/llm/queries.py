"""Named corpus queries: each applies one operator to a whole table of a folder, mostly ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.once import once
from quotelens.llm.bpe import encoded_documents
from quotelens.llm.embeddings import near_duplicate_embeddings
from quotelens.llm.exact_dedup import exact_duplicates
from quotelens.llm.filter_audit import failure_cells, filter_orders
from quotelens.llm.interpolation import score_texts
from quotelens.llm.language import fit_language_model, identify_language
from quotelens.llm.licenses import find_licenses
from quotelens.llm.mixing import mix_sources
from quotelens.llm.ngram_join import ngram_components
from quotelens.llm.repetition import repetition_rules
from quotelens.llm.secrets import CANDIDATE, PATTERNS, find_secrets, labelled_samples, train_ratio
from quotelens.llm.tables import documents, table
from quotelens.llm.token_store import new_store_path, read_documents, write_token_store


def tokenizer_definition(name: str) -> str:
    """The JSON text of a tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document: number and place of the plain mentions, labels and a score."""
    found = find_licenses(documents(spark, folder).select("doc_id", "text")).select("doc_id", "n_words", "places")
    found = found.select("*", once(F.filter("places", lambda p: p["base"])).alias("mentions"))

    def labels(places: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"),
        F.array_min(F.transform("mentions", lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("mentions", lambda p: p["start"])).cast("long").alias("last_word"),
        labels("mentions").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component under a Jaccard similarity of 0.8 or more on five-word shingles."""
    return ngram_components(documents(spark, folder))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, ignoring white space."""
    return exact_duplicates(documents(spark, folder).select("doc_id", "text")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document, by fixed pattern and by character models trained on the same documents."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, train_ratio(labelled_samples(docs, "doc_id", "text"))).select("doc_id", "secrets")
    kinds = F.array(*[F.lit(p.kind) for p in (*PATTERNS, CANDIDATE)])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def of(kind: int):
        return F.filter("secrets", lambda s: s["kind"] == kind)

    return found.select(
        "doc_id", *[F.size(of(i)).cast("long").alias(f"n_{p.kind}") for i, p in enumerate(PATTERNS)],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read each back through its index."""
    docs, path = documents(spark, folder).select("doc_id", "text"), new_store_path(spark)
    write_token_store(docs, path, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return read_documents(docs.select("doc_id"), path)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    return encoded_documents(documents(spark, folder), tokenizer_definition("byte_bpe_50k.json"))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules on them."""
    return repetition_rules(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_sources(documents(spark, folder))


def id_remainder(divisor: int):
    """Splits documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs, held_out = documents(spark, folder), id_remainder(4) == 2
    model = fit_language_model(docs, ~held_out)
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a bigram model of those that are not held out."""
    return score_texts(documents(spark, folder), id_remainder(7) != 2)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near duplicates' number and the smallest id among all that hang together."""
    return near_duplicate_embeddings(table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per language, in every order in which they can be applied."""
    return filter_orders(failure_cells(documents(spark, folder), table(spark, folder, "labels")))
