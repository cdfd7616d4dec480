"""Bucketed ordered numbering equals a plain row_number on skewed random data."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelens.operators.numbering import sequence_within

rows = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 500),
                          st.text(alphabet="0123456789abcdef", min_size=1, max_size=3)),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1], r[2]))


@settings(max_examples=15, deadline=None)
@given(data=rows, width=st.sampled_from([1, 7, 50, 1000]))
def test_matches_row_number(spark, data, width):
    df = spark.createDataFrame(data, "k string, t long, i string")
    got = sequence_within(df, "k", F.floor(F.col("t") / width), [F.col("t"), F.col("i")])
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("t", "i")).cast("long"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
