"""JSON codecs for the tick and post topics.

Decoding is ``from_json`` with a fixed schema: keys are case-sensitive, unknown keys
are ignored, a field of the wrong JSON type or out of 64-bit range is NULL, an array
with an unfit element is NULL, and bare ``NaN`` reads as NaN. A payload must be one
complete JSON object. Payload bytes are decoded as UTF-8 with invalid sequences
replaced by U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens.functions.once import once
from quotelens.schemas import MESSAGE_SCHEMA, TICK_COLUMNS, TICK_SCHEMA

# Closes the array that a payload is parsed in, see _parse.
_END = "_end_of_payload"
_STRINGS = [f.name for f in TICK_SCHEMA if isinstance(f.dataType, T.StringType)]
# A non-finite number in quotes, as the value of a number field or an element of a list.
_QUOTED_NUMBER = (r'(?<!"(?:' + "|".join(_STRINGS) + r')"\s{0,9}:\s{0,9})(?<=[:\[,]\s{0,9})'
                  r'"([+-]?(?:NaN|INF|Infinity))"')


def _holds_quoted_number(text: Column) -> Column:
    """A cheap test, true for few texts, before the regular expression for quoted numbers."""
    return F.contains(text, F.lit('NaN"')) | F.contains(text, F.lit('INF"')) | F.contains(text, F.lit('Infinity"'))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_once(parsed: Column) -> Column:
    """A parse result produced once per row, so later filters on its fields do not parse again."""
    return once(parsed)


def payload_text(value: str | Column = "value") -> Column:
    """Binary payload as a string, invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def _parse(text: Column, fields: list[T.StructField]) -> Column:
    """(values, mark): the payload parsed as the first of two array elements, and what the second one must hold.

    The JSON reader ignores what follows the first complete value. Inside an array, text
    after the object breaks the array or moves the second element, which ``_is_object`` sees. The
    mark is a hash of the payload, so that no payload can bring its own.
    String fields are read as variants, as the reader would turn any other value into text.
    """
    types = [T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in fields]
    schema = T.ArrayType(T.StructType([*types, T.StructField(_END, T.LongType())]))
    mark = F.xxhash64(text)
    values = F.from_json(F.concat(F.lit("["), text, F.lit(',{"' + _END + '":'), mark.cast("string"), F.lit("}]")), schema,
                         {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    return F.struct(values.alias("values"), mark.alias("mark"))


def _is_object(parsed: Column) -> Column:
    values = parsed["values"]
    return F.coalesce((F.size(values) == 2) & F.get(values, 0).isNotNull() & (F.get(values, 1)[_END] == parsed["mark"]), F.lit(False))


def _field(parsed: Column, field: T.StructField) -> Column:
    value = F.get(parsed["values"], 0)[field.name]
    if isinstance(field.dataType, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return value


def is_json_object(text: str | Column) -> Column:
    """True when the text is one complete JSON object."""
    return _is_object(_parse(_col(text), []))


def decode_ticks(df: DataFrame, value: str = "value", keep: list[str] | None = None,
                 with_object_flag: bool = False) -> DataFrame:
    """Decode tick payloads into the 20 tick columns (all NULL for a non-object payload).

    ``keep`` lists input columns to carry along (such as partition and offset).
    """
    keep = keep or []
    text = payload_text(value)
    # The reader takes a quoted NaN for a number; any other string in its place is unfit.
    text = F.when(_holds_quoted_number(text), F.regexp_replace(text, _QUOTED_NUMBER, '"not a number"')).otherwise(text)
    staged = df.select(*keep, parsed_once(_parse(text, TICK_SCHEMA.fields)).alias("_tick")).withColumn(
        "is_object", _is_object(F.col("_tick")))
    fields = [F.when(F.col("is_object"), _field(F.col("_tick"), f)).alias(f.name) for f in TICK_SCHEMA]
    return staged.select(*keep, *(["is_object"] if with_object_flag else []), *fields)


def encode_tick(cols: list[str] | None = None) -> Column:
    """One JSON object per tick with every field, NULLs written as null and NaN as a bare token."""
    cols = cols or TICK_COLUMNS
    text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.when(_holds_quoted_number(text), F.regexp_replace(text, _QUOTED_NUMBER, "$1")).otherwise(text)


def decode_message(text: str | Column) -> Column:
    """The struct ``{message}`` of a post payload string; NULL unless the payload is one complete object."""
    # The one-element array binds the parse to a name, so that it is evaluated once.
    parsed = F.array(_parse(_col(text), MESSAGE_SCHEMA.fields))
    return F.get(F.transform(parsed, lambda p: F.when(
        _is_object(p), F.struct(_field(p, MESSAGE_SCHEMA["message"]).alias("message")))), 0)


def message_text(value: str | Column = "value") -> Column:
    """Post text of a binary post-topic payload, or NULL."""
    return decode_message(payload_text(value))["message"]


def encode_message(message: str | Column) -> Column:
    """UTF-8 bytes of ``{"message": ...}`` with non-ASCII characters unescaped."""
    return F.encode(F.to_json(F.struct(_col(message).alias("message"))), "UTF-8")
