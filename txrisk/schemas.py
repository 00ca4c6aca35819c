"""Column names and schemas shared by every job.

The model feature names are generated from the window list as
``{key}_{measure}_{N}day_window``; they are also the wire format of payment
messages and scoring requests, so they must not change.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trailing window lengths, in days, for the customer and terminal features.
WINDOW_DAYS = (1, 7, 30)
# Labels become known only after this many days, so terminal risk skips them.
LABEL_DELAY_DAYS = 7
# Width of the terminal time bucket, in seconds.
TERMINAL_BUCKET_SECONDS = 3600

RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_time_seconds", T.LongType()),
        T.StructField("tx_time_days", T.IntegerType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("tx_fraud_scenario", T.IntegerType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def customer_feature_names(key: str = "customer_id", days=WINDOW_DAYS) -> list[str]:
    names = []
    for n in days:
        names += [f"{key}_nb_tx_{n}day_window", f"{key}_avg_amount_{n}day_window"]
    return names


def terminal_feature_names(key: str = "terminal_id", days=WINDOW_DAYS) -> list[str]:
    names = []
    for n in days:
        names += [f"{key}_nb_tx_{n}day_window", f"{key}_risk_{n}day_window"]
    return names


CUSTOMER_FEATURES = customer_feature_names()
TERMINAL_FEATURES = terminal_feature_names()

# The fifteen model inputs, in the order the model's vector holds them.
MODEL_FEATURES = ["tx_amount", "is_weekend", "is_night"] + CUSTOMER_FEATURES + TERMINAL_FEATURES

FEATURE_TABLE_COLUMNS = (
    RAW_COLUMNS
    + ["ts", "year", "month", "day", "is_weekend", "is_night"]
    + CUSTOMER_FEATURES
    + TERMINAL_FEATURES
)
PARTITION_COLUMNS = ["year", "month", "day"]


def _stored_type(name: str) -> T.DataType:
    if name in RAW_COLUMNS:
        return RAW_SCHEMA[name].dataType
    if name == "ts":
        return T.TimestampType()
    if "_nb_tx_" in name:
        return T.LongType()
    return T.DoubleType() if name.endswith("_window") else T.IntegerType()


FEATURE_TABLE_SCHEMA = T.StructType([T.StructField(c, _stored_type(c)) for c in FEATURE_TABLE_COLUMNS])

# The eighteen fields of a payment message or scoring request, in order.
MESSAGE_FIELDS = ["transaction_id", "ts"] + MODEL_FEATURES + ["tx_fraud"]


def _feature_type(name: str, count_type: T.DataType) -> T.DataType:
    if name in ("is_weekend", "is_night"):
        return T.IntegerType()
    if "_nb_tx_" in name:
        return count_type
    return T.DoubleType()


def message_schema(count_type: T.DataType = T.IntegerType()) -> T.StructType:
    """Typed schema of a payment message: counts are 32-bit on the wire."""
    fields = [T.StructField("transaction_id", T.LongType()), T.StructField("ts", T.StringType())]
    fields += [T.StructField(n, _feature_type(n, count_type)) for n in MODEL_FEATURES]
    fields += [T.StructField("tx_fraud", T.IntegerType())]
    return T.StructType(fields)


MESSAGE_SCHEMA = message_schema()
INTEGER_MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]
DOUBLE_MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

RESULT_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField(
            "probability",
            T.StructType(
                [T.StructField("type", T.IntegerType()), T.StructField("values", T.ArrayType(T.DoubleType()))]
            ),
        ),
        T.StructField("prediction", T.DoubleType()),
    ]
)

# Columns of a message topic as a broker source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
