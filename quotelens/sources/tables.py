"""Batch sources and sinks.

Tables are Parquet folders or files; readers take explicit paths and, where the
layout allows, push filters to the scan (partition pruning on ``trade_date``,
row-group skipping on ``time``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens.config import table_path
from quotelens.schemas import ENVELOPE_SCHEMA, TRAINING_SCHEMA


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the data folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a header CSV (a leading UTF-8 byte-order mark is ignored).

    With no schema the types are inferred, which costs an extra pass; pass a schema
    in production. Large files are read by many tasks, for which no field may hold a line break;
    ``multiline=True`` allows line breaks in quoted fields and reads each file in one task.
    """
    reader = spark.read.option("header", "true").option("multiLine", str(multiline).lower()) \
        .option("escape", '"').option("encoding", "UTF-8")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    # Some writers leave the byte-order mark glued to the first header name.
    first = df.columns[0]
    if first.startswith("\ufeff"):
        df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df


def read_training_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a labelled training CSV with columns id, message, label (label kept as text)."""
    return read_csv(spark, path, TRAINING_SCHEMA, multiline)


def write_json_archive(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as UTF-8 JSON lines, non-ASCII characters unescaped and NULL fields kept."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_archive(spark: SparkSession, path: str, schema: T.StructType = ENVELOPE_SCHEMA,
                      multiline: bool = False) -> DataFrame:
    """Read a JSON archive with a fixed schema.

    ``multiline=True`` reads files that each hold one (indented) JSON array of records.
    """
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)


def equality_filter(df: DataFrame, query: dict | Column | None) -> DataFrame:
    """Keep rows equal to every ``{field: value}`` pair; a Column is applied as is.

    A NULL never matches a value; matching is exact (case and white space count).
    """
    if query is None:
        return df
    if isinstance(query, Column):
        return df.where(query)
    cond = F.lit(True)
    for field, value in query.items():
        cond = cond & (F.col(field) == F.lit(value))
    return df.where(cond)


def collection_scan(spark: SparkSession, path_or_options: str | dict, query: dict | Column | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Read a named collection (a Parquet path, or any connector via options) with an equality filter."""
    if isinstance(path_or_options, dict):
        df = spark.read.format(fmt).options(**path_or_options).load()
    else:
        df = spark.read.format(fmt).load(path_or_options)
    return equality_filter(df, query)


def collection_sink(df: DataFrame, path_or_options: str | dict, fmt: str = "parquet",
                    mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Append a DataFrame to a store (a Parquet path, or any connector via options)."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if isinstance(path_or_options, dict):
        writer.options(**path_or_options).save()
    else:
        writer.save(path_or_options)


def write_topic(df: DataFrame, topic: str, fmt: str = "kafka", path: str | None = None, options: dict[str, str] | None = None,
                mode: str = "errorifexists") -> None:
    """Publish the rows' ``value`` (and ``key``, if there is one) to a topic; any other format than Kafka writes all columns to ``path``."""
    if fmt == "kafka":
        df.select(*[c for c in ("key", "value") if c in df.columns]).write.format("kafka").options(**(options or {})).option("topic", topic).save()
    else:
        df.write.format(fmt).options(**(options or {})).mode(mode).save(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or return None when it does not exist yet (or holds no files)."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
