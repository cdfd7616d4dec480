"""Schemas of the tick, post and broker records.

Counts (volume, pvolume, openInt, transactionNum) and ladder sizes are 64-bit:
32-bit fields would silently null any value past 2^31 when decoding JSON.
"""

from pyspark.sql import types as T

TICK_FIELDS = [
    ("_id", T.StringType()),
    ("time", T.LongType()),
    ("lastPrice", T.DoubleType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("lastClose", T.DoubleType()),
    ("amount", T.DoubleType()),
    ("volume", T.LongType()),
    ("pvolume", T.LongType()),
    ("stockStatus", T.IntegerType()),
    ("openInt", T.LongType()),
    ("lastSettlementPrice", T.DoubleType()),
    ("askPrice", T.ArrayType(T.DoubleType())),
    ("bidPrice", T.ArrayType(T.DoubleType())),
    ("askVol", T.ArrayType(T.LongType())),
    ("bidVol", T.ArrayType(T.LongType())),
    ("settlementPrice", T.DoubleType()),
    ("transactionNum", T.LongType()),
    ("stock_code", T.StringType()),
]

TICK_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TICK_FIELDS])
TICK_COLUMNS = [n for n, _ in TICK_FIELDS]
# A downloaded tick has every stored column except the record id.
LANDING_COLUMNS = [n for n in TICK_COLUMNS if n != "_id"]
FACTOR_COLUMNS = ["total_askVol", "total_bidVol", "OBI", "MicroPrice"]

BROKER_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([T.StructField("message", T.StringType())])

ENVELOPE_DATA = T.StructType([
    T.StructField("edit_history_tweet_ids", T.ArrayType(T.StringType())),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
])
RULE = T.StructType([T.StructField("id", T.StringType()), T.StructField("tag", T.StringType())])
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", ENVELOPE_DATA),
    T.StructField("matching_rules", T.ArrayType(RULE)),
])

DRAFT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("requested_n", T.IntegerType()),
    T.StructField("generated_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TRAINING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("label", T.StringType()),
])
