"""JSON codecs of payment messages, result messages and scoring requests.

Decoding is strict for topic messages (a field must already have its JSON type) and
lenient for service requests (numbers may arrive as text and whole floats as
integers), matching what each consumer accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions import time as tf
from txrisk.schemas import (
    DOUBLE_MESSAGE_FIELDS,
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    MODEL_FEATURES,
    RESULT_VALUE_SCHEMA,
)


def as_text(c) -> Column:
    """Message bytes (or text) as UTF-8 text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object (``{}`` included) and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = F.try_parse_json(text).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & strict, F.lit(False))


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def with_parsed_message(df: DataFrame, text: Column, name: str = "_msg") -> DataFrame:
    """Adds ``name``: the value parsed once into the typed message struct (null when the
    value is not a JSON object), and ``_is_object``.

    Parsing in its own projection keeps Spark from re-parsing the text for every field
    read from it.
    """
    return df.withColumn("_is_object", is_json_object(text)).withColumn(
        name, F.when(F.col("_is_object"), F.from_json(text, MESSAGE_SCHEMA))
    )


def message_fields(name: str = "_msg") -> list[Column]:
    """The 18 typed fields of a parsed payment message; absent, null or mistyped fields are null.

    Integers take JSON integers only, doubles JSON numbers only, and ``ts`` ISO-8601
    or ``yyyy-MM-dd HH:mm:ss`` text read as UTC.
    """
    j = F.col(name)
    out = []
    for f in MESSAGE_SCHEMA.fields:
        c = j[f.name]
        if f.name == "ts":
            c = tf.parse_message_time(c)
        elif f.name in DOUBLE_MESSAGE_FIELDS:
            c = _finite(c)
        out.append(c.alias(f.name))
    return out


def encode_message_value(ts_format=tf.format_message_time) -> Column:
    """A feature row's 18 message fields as a JSON object; ``ts`` as ISO text in UTC."""
    fields = []
    for name in MESSAGE_FIELDS:
        fields.append(ts_format("ts").alias("ts") if name == "ts" else F.col(name))
    return F.to_json(F.struct(*fields))


def encode_result_value(probability: str = "probability", vector_type: int = 1) -> Column:
    """A scored row as a result message: probability as ``{"type":1,"values":[1-p,p]}``."""
    p = F.col(probability)
    vector = F.struct(F.lit(vector_type).alias("type"), F.array(F.lit(1.0) - p, p).alias("values"))
    return F.to_json(
        F.struct(
            F.col("transaction_id"),
            tf.format_message_time("ts").alias("ts"),
            F.col("tx_fraud"),
            vector.alias("probability"),
            F.col("prediction").cast("double").alias("prediction"),
        )
    )


def with_parsed_result(df: DataFrame, text: Column, name: str = "_res") -> DataFrame:
    """Adds ``name``: a result message parsed once (null when not a JSON object)."""
    return df.withColumn(name, F.when(is_json_object(text), F.from_json(text, RESULT_VALUE_SCHEMA)))


def result_fields(name: str = "_res") -> list[Column]:
    j = F.col(name)
    return [
        j["transaction_id"].alias("transaction_id"),
        tf.parse_message_time(j["ts"]).alias("ts"),
        j["tx_fraud"].alias("tx_fraud"),
        j["probability"]["values"].alias("probability"),
        j["prediction"].alias("prediction"),
    ]


# Lenient request decoding: every field first as raw text.
_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in MESSAGE_FIELDS])


# Decimal notation, and the names of the values that are not finite numbers.
_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"
_NOT_FINITE = r"(?i)^\s*([-+]?inf(inity)?|[-+]?nan)\s*\z"


def _lenient_double(s: Column) -> Column:
    return F.when(s.rlike(_NUMBER) | s.rlike(_NOT_FINITE), F.trim(s).try_cast("double"))


def _is_whole(s: Column) -> Column:
    """Whether text is an integer or a whole float, of any size."""
    d = F.when(s.rlike(_NUMBER), F.trim(s).try_cast("double"))
    return s.rlike(r"^\s*[-+]?\d+\s*\z") | (_finite(d).isNotNull() & (d % 1 == 0))


def _lenient_integer(s: Column) -> Column:
    """Integers, whole floats and text of either as a long; null for others and beyond 64 bits."""
    exact = F.when(s.rlike(r"^\s*[-+]?\d+\s*\z"), F.trim(s).try_cast("long"))
    return F.coalesce(exact, F.when(_is_whole(s), F.trim(s).try_cast("double").try_cast("long")))


def with_checked_request(df: DataFrame, text: Column) -> DataFrame:
    """Adds ``_is_object``, the 18 converted fields (``f_`` + name) and ``_bad``, the sorted
    names of absent or unconvertible fields (``['body']`` when not a JSON object).

    The body is parsed once, in its own projection, as raw text per field.
    """
    parsed = df.withColumn("_is_object", is_json_object(text)).withColumn("_raw", F.from_json(text, _TEXT_SCHEMA))
    converted = {}
    for name in MESSAGE_FIELDS:
        s = F.col("_raw")[name]
        if name == "ts":
            v = tf.parse_request_time(s)
        elif name in DOUBLE_MESSAGE_FIELDS:
            v = _lenient_double(s)
        else:
            v = _lenient_integer(s)
            converted[f"_ok_{name}"] = _is_whole(s)
        converted[f"f_{name}"] = v
    checked = parsed.withColumns(converted)
    is_ok = lambda n: F.coalesce(F.col(f"_ok_{n}"), F.lit(False)) if f"_ok_{n}" in converted else F.col(f"f_{n}").isNotNull()
    bad = [F.when(~is_ok(n), F.lit(n)) for n in MESSAGE_FIELDS]
    bad_fields = F.when(F.col("_is_object"), F.array_sort(F.array_compact(F.array(*bad)))).otherwise(
        F.array(F.lit("body"))
    )
    return checked.withColumn("_bad", bad_fields).drop("_raw", *[c for c in converted if c.startswith("_ok_")])


def features_complete(columns=MODEL_FEATURES) -> Column:
    """All model inputs present and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond
