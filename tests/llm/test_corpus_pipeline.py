"""The corpus pipeline and its stages on small tables. All texts are made up for the tests."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quotelens.llm import exact_dedup, licenses, ngram_join, secrets

SCHEMA = "doc_id long, text string, lang string, source string, kept string, _text string, Keep_ID int"
ENGLISH = "the quick brown fox jumps over lazy dogs while seven wise owls watch from an old oak tree near a river bank at night and many small boats drift slowly past them".split()
FRENCH = "le renard brun saute par dessus un chien paresseux pendant que sept hiboux sages regardent depuis vieux chêne près de la rivière où passent lentement beaucoup petits bateaux".split()


def prose(random, words, n=60):
    return " ".join(random.choice(words, n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, "k", "t", 5) for i, t, lang, source in rows], SCHEMA)


def test_pipeline_on_a_small_and_an_empty_table(spark, tmp_path):
    random = np.random.default_rng(1)
    rows = [(i, prose(random, (ENGLISH, FRENCH)[i % 2]), ("en", "fr")[i % 2], f"s{i % 3}") for i in range(60)]
    near = rows[4][1].split()
    near[-1] = "changed"
    rows += [(100, rows[2][1].replace(" ", "\n"), "en", "s0"), (101, " ".join(near), "en", "s1"), (102, "Ωμέγα άλφα βήτα γάμμα " * 20, None, "s1"), (103, None, "en", None), (104, "", "en", "s2")]
    table(spark, rows).write.parquet(str(tmp_path / "small/documents.parquet"))
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "small")).collect()}
    assert found and len(found & {2, 100}) <= 1 and len(found & {4, 101}) <= 1 and not found & {102, 103, 104}
    table(spark, []).write.parquet(str(tmp_path / "empty/documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0


def test_stages_return_the_columns_of_documents(spark):
    random = np.random.default_rng(2)
    docs = table(spark, [(i, prose(random, ENGLISH), "en", "s") for i in range(20)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").schema == docs.schema, name


def test_near_duplicates_are_decided_by_row(spark):
    """An unrelated document with the id of a near copy stays; of identical rows one stays."""
    random = np.random.default_rng(3)
    one, other = prose(random, ENGLISH), prose(random, FRENCH)
    docs = table(spark, [(1, one, "en", "s"), (2, one + " again", "en", "s"), (2, other, "fr", "s"), (1, other + " encore", "fr", "s"), (7, one, "en", "s"), (7, one, "en", "s"), (8, None, "en", "s")])
    left = [r.text for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    assert Counter((t or "")[:len("the")] and ("en" if t.startswith(one) else "fr") for t in left) == {"en": 1, "fr": 1, "": 1}


def test_repeated_ids_do_not_multiply_the_mix(spark):
    random = np.random.default_rng(4)
    rows = [(i % 7, prose(random, ENGLISH, int(random.integers(10, 90))), "en", f"s{i % 2}") for i in range(300)] + [(1, "one two three", "en", "s0")] * 40
    found = corpus_pipeline.mixed_sources(spark, table(spark, rows), "").groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()
    total = sum(len(r[1].split()) for r in rows)
    assert {r.source: abs(r.n - total * {"s0": 5, "s1": 2}[r.source] / 7) < 100 for r in found} == {"s0": True, "s1": True}


def test_exact_duplicates_keep_clashing_columns(spark):
    docs = table(spark, [(1, "a b", "en", "s"), (2, "ab", "en", "s")])
    assert exact_dedup.drop_exact_duplicates(docs).collect() == docs.filter("doc_id = 1").collect()
    assert exact_dedup.exact_duplicates(docs).filter("kept").select("doc_id", "_text", "keep_id").first() == (1, "t", 1)


def test_near_copies_are_found_in_many_fragments(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FRAGMENT_CHARACTERS", 1000)
    random = np.random.default_rng(5)
    texts = [prose(random, ENGLISH) for _ in range(20)]
    docs = table(spark, [(i, t, "en", "s") for i, t in enumerate([*texts, *[t + " once more" for t in texts]])])
    assert {r.doc_id: r.component_id for r in ngram_join.ngram_components(docs).collect()} == {i: i % 20 for i in range(40)}


def test_quoted_license_with_its_rarest_words_changed(spark):
    """Four of twenty words may differ, also those that no other document holds."""
    passage = next(p for p in licenses.LICENSE_TEXTS if p.words.startswith("permission is hereby"))
    words = passage.words.split()
    for changed in ((9, 10, 11, 12), (16, 17, 18, 19)):
        text = " ".join("x" if i in changed else w for i, w in enumerate(words[:20]))
        found = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), license_texts=(passage._replace(words=" ".join(words[:20])),)).first()
        assert [(p.start, p.label) for p in found.places] == [(0, "mit")]


def test_a_tiny_share_of_documents_still_gives_samples(spark):
    docs = spark.range(3_000_000).select(F.col("id").alias("doc_id"), F.lit("identifier").alias("text"))
    assert 0 < secrets.labelled_samples(docs, "doc_id", "text", bound=2).count() < 20
