"""Strict decoding of raw topic records and the quarantine of bad ones.

A record is the broker envelope (topic, partition, offset, timestamp, key,
value). Its value must be exactly one JSON object whose declared fields,
matched by exact name, are null or of the declared type: text for string
fields, an integer in range for event_ts and quantity, a finite number for
money and scores. Every record either decodes or is quarantined with the
first reason that applies, in this order:

  UNKNOWN_TOPIC, EMPTY_VALUE, MALFORMED_JSON, TYPE_MISMATCH, BAD_EVENT_TS

Each value is parsed once with Spark's JSON reader into VARIANT fields,
which keep the JSON type of every field, so the type checks and the typed
extraction are all built-in expressions: no Python runs per record, and the
same code serves a Kafka stream, a file stream or a batch table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from orderflow import config as C
from orderflow.schemas import CHECKOUT_FIELDS, PAYMENT_FIELDS

REASONS = ["UNKNOWN_TOPIC", "EMPTY_VALUE", "MALFORMED_JSON", "TYPE_MISMATCH", "BAD_EVENT_TS"]

# Declared fields per topic.
TOPIC_FIELDS = {C.CHECKOUT_TOPIC: CHECKOUT_FIELDS, C.PAYMENT_TOPIC: PAYMENT_FIELDS}

_ALL_FIELDS = []
for _fields in TOPIC_FIELDS.values():
    for _name, _type in _fields:
        if _name not in [n for n, _ in _ALL_FIELDS]:
            _ALL_FIELDS.append((_name, _type))

_END = "_end"
_PARSED = "_parsed"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _parse_schema() -> str:
    cols = [f"`{name}`: VARIANT" for name, _ in _ALL_FIELDS]
    return f"ARRAY<STRUCT<{', '.join(cols)}, `{_END}`: BIGINT>>"


def _only_object(read: Column, value: Column) -> Column:
    """The object read from a value, null unless the value is that object alone."""
    alone = (F.size(read) == 2) & (F.get(read, F.lit(1)).getField(_END) == F.length(value))
    return F.when(alone, F.get(read, F.lit(0)))


def _field(name: str) -> Column:
    return F.col(_PARSED).getField(name)


def _type_col(name: str) -> str:
    return f"_type_{name}"


def _field_ok(name: str, dtype) -> Column:
    """True when the field is absent, JSON null, or of its declared type.

    Reads the field's JSON type from its precomputed `_type_<name>` column.
    """
    t = F.col(_type_col(name))
    absent = t.isNull() | (t == "VOID")
    if isinstance(dtype, StringType):
        ok = t == "STRING"
    elif isinstance(dtype, LongType):
        ok = t.isin(_INTEGER_TYPES)
    elif isinstance(dtype, IntegerType):
        as_long = F.try_variant_get(_field(name), "$", "bigint")
        ok = t.isin(_INTEGER_TYPES) & as_long.between(_INT_MIN, _INT_MAX)
    elif isinstance(dtype, DoubleType):
        as_double = F.try_variant_get(_field(name), "$", "double")
        numeric = t.isin(_INTEGER_TYPES + ["FLOAT", "DOUBLE"]) | t.startswith("DECIMAL")
        ok = numeric & ~F.isnan(as_double) & (F.abs(as_double) != float("inf"))
    else:
        raise TypeError(f"unsupported field type {dtype}")
    return absent | F.coalesce(ok, F.lit(False))


def _is_absent_or_null(name: str) -> Column:
    v = _field(name)
    return v.isNull() | F.is_variant_null(v)


def _typed(name: str, dtype) -> Column:
    sql_type = {StringType: "string", LongType: "bigint", IntegerType: "int", DoubleType: "double"}[type(dtype)]
    return F.when(~_is_absent_or_null(name), F.try_variant_get(_field(name), "$", sql_type)).cast(dtype)


def _types_ok(fields) -> Column:
    ok = F.lit(True)
    for name, dtype in fields:
        ok = ok & _field_ok(name, dtype)
    return ok


def _event_ts_ok() -> Column:
    ts = F.try_variant_get(_field("event_ts"), "$", "bigint")
    return F.coalesce(ts.between(0, C.MAX_EVENT_TS), F.lit(False))


def classify(records: DataFrame) -> DataFrame:
    """Parse every record once and attach its quarantine reason (null if it decodes).

    Returns the input columns plus the parsed struct and `reason`.
    """
    value = F.col("record_value")
    # The parse runs inside a generator (one output row per record): a filter
    # on anything derived from it then stays above it, instead of being
    # pushed below the projection with the parse inlined and run twice.
    # The parser stops after the first object, so the value is read as the first
    # element of an array whose last one is a mark: text after the object then
    # breaks the array or adds to it.
    framed = F.concat(F.lit("["), value, F.lit(f',{{"{_END}":'), F.length(value), F.lit("}]"))
    parse = F.struct(F.from_json(framed, _parse_schema(), JSON_OPTIONS).alias("_read"))
    parsed = records.select("*", F.inline(F.array(parse)))
    parsed = parsed.withColumn(_PARSED, _only_object(F.col("_read"), value)).drop("_read")
    # The JSON type of every declared field, computed once per record, so the
    # reason and the filters on it only compare strings.
    parsed = parsed.select("*", *[F.schema_of_variant(_field(n)).alias(_type_col(n)) for n, _ in _ALL_FIELDS])
    topic = F.col("topic")
    known = topic.isin(list(TOPIC_FIELDS))
    types_ok = F.lit(False)
    for name, fields in TOPIC_FIELDS.items():
        types_ok = F.when(topic == name, _types_ok(fields)).otherwise(types_ok)
    reason = (
        F.when(~F.coalesce(known, F.lit(False)), REASONS[0])
        .when(value.isNull() | value.rlike(r"(?U)^\s*$"), REASONS[1])
        .when(F.col(_PARSED).isNull(), REASONS[2])
        .when(~types_ok, REASONS[3])
        .when(~_event_ts_ok(), REASONS[4])
    )
    return parsed.withColumn("reason", reason).drop(*[_type_col(n) for n, _ in _ALL_FIELDS])


def decoded(classified: DataFrame, topic: str) -> DataFrame:
    """Records of one topic that decode, as broker coordinates plus typed fields."""
    fields = TOPIC_FIELDS[topic]
    return classified.where((F.col("topic") == topic) & F.col("reason").isNull()).select(
        "kafka_partition", "kafka_offset", "record_ts", *[_typed(n, t).alias(n) for n, t in fields]
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Records that do not decode, as received, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "record_ts", "record_value", "reason"
    )


def decode_checkout_records(records: DataFrame) -> DataFrame:
    """Decodable checkout records with their broker coordinates."""
    return decoded(classify(records.where(F.col("topic") == C.CHECKOUT_TOPIC)), C.CHECKOUT_TOPIC)


def decode_payment_records(records: DataFrame) -> DataFrame:
    """Decodable payment records with their broker coordinates."""
    return decoded(classify(records.where(F.col("topic") == C.PAYMENT_TOPIC)), C.PAYMENT_TOPIC)


def quarantine_undecodable_records(records: DataFrame) -> DataFrame:
    """Every record of any topic that does not decode, with its reason."""
    return quarantined(classify(records))


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map a Kafka source's columns onto the record envelope used here."""
    return kafka_df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )
