"""Decoding topic messages into typed app events.

Messages are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps the JSON type of every field.  That lets the decoder tell an ``eventId``
sent as text from one sent as a number, accept timestamps sent as digit
strings, and read properties as their JSON text, all inside the JVM.

A message is identified by (topic, partition, offset).  The same message can be
read twice (identical rows), so the operators that need "each message once"
drop copies on that key.  Jobs drop copies *after* filtering and projecting,
so the shuffle only carries the few columns they need.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import record_id

MESSAGE_KEY = ["topic", "partition", "seq"]

DIGITS = r"^[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
JSON_OBJECT_START = r"^\s*\{"
#: What stands before the next number of a JSON text (strings are passed over whole), and the number.
NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*)'

REASONS = ("not_json", "no_event_type", "no_timestamp")

EVENT_COLUMNS = ["id", "topic", "partition", "seq", "append_time", "event_type", "ts_ms",
                 "device_id", "is_new", "latitude", "longitude", "os", "channel",
                 "device_type", "province", "city", "region", "properties"]


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(field: Column) -> Column:
    """JSON type of a variant value: STRING, BIGINT, DECIMAL(..), DOUBLE, OBJECT<..>, ..."""
    return F.schema_of_variant(field)


def _text(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def _integer(v: Column, name: str) -> Column:
    field = _field(v, name)
    kind = _kind(field)
    as_text = F.try_variant_get(field, "$", "string")
    return (F.when(kind == "BIGINT", F.try_variant_get(field, "$", "bigint"))
            .when((kind == "STRING") & as_text.rlike(DIGITS), as_text.try_cast("bigint")))


def _number(v: Column, name: str) -> Column:
    field = _field(v, name)
    kind = _kind(field)
    as_text = F.try_variant_get(field, "$", "string")
    numeric = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")
    return (F.when(numeric, F.try_variant_get(field, "$", "double"))
            .when((kind == "STRING") & as_text.rlike(NUMBER_TEXT), as_text.try_cast("double")))


def parse_messages(records: DataFrame) -> DataFrame:
    """Attach the parsed message and its rejection reason (null when accepted).

    Input columns: topic, partition, offset, append_time, value (binary or text).
    Output adds: id, seq, text, v (variant), event_type, ts_ms, reason.
    """
    # A JSON object may repeat a key (the last value wins); Spark's parser
    # refuses such objects unless this is set, so the decoder sets it itself.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value").cast("string")
    # The parse sits inside a one-element explode (a Generate node).  Filters
    # on decoded fields cannot be pushed below a Generate, so Catalyst does not
    # copy the parse into each pushed-down predicate: every message is parsed
    # exactly once, however many fields and filters use it.
    # The parser stops after the first value, so the text is parsed as the first
    # element of an array that must end after it: text after an object shows.
    alone = lambda a: ((F.try_variant_get(a, "$[1]", "int") == 0)
                       & F.try_variant_get(a, "$[2]", "variant").isNull())
    pair = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))
    parsed = records.select(
        record_id("topic", "partition", "offset").alias("id"),
        "topic", "partition", F.col("offset").alias("seq"), "append_time",
        text.alias("text"),
        F.explode(F.transform(pair, lambda a: F.when(alone(a), F.try_variant_get(a, "$[0]", "variant")))).alias("v"),
    )
    v = F.col("v")
    et_field = _field(v, "eventId")
    event_type = F.when(_kind(et_field) == "STRING", F.try_variant_get(et_field, "$", "string"))
    ts_ms = _integer(v, "timestamp")
    is_object = v.isNotNull() & F.col("text").rlike(JSON_OBJECT_START)
    reason = (F.when(~is_object | is_object.isNull(), F.lit("not_json"))
              .when(event_type.isNull() | (F.length(event_type) == 0), F.lit("no_event_type"))
              .when(ts_ms.isNull(), F.lit("no_timestamp")))
    return parsed.withColumn("event_type", event_type).withColumn("ts_ms", ts_ms) \
        .withColumn("reason", reason)


def _properties(v: Column, text: Column) -> Column:
    """The properties as JSON text; numbers keep the digits they were sent with.

    A parsed number forgets how it was written (``7.0`` becomes ``7``), so objects that hold a number
    other than a plain integer are read once more with all numbers quoted, which few messages need.
    """
    parsed = F.try_variant_get(v, "$.properties", "map<string,string>")
    kinds = F.schema_of_variant(_field(v, "properties"))
    quoted = F.regexp_replace(text, NEXT_NUMBER, '$1"$2"')
    sent = F.map_entries(F.from_json(quoted, "properties map<string,string>")["properties"])

    def as_sent(key: Column, value: Column) -> Column:
        # Of a repeated key the last value counts, as in the parsed object.
        own = F.try_element_at(F.filter(sent, lambda entry: entry["key"] == key), F.lit(-1))["value"]
        return F.when(own.rlike(NUMBER_TEXT), own).otherwise(value)

    return F.when(kinds.rlike("DECIMAL|DOUBLE|FLOAT"), F.transform_values(parsed, as_sent)).otherwise(parsed)


def event_columns(parsed: DataFrame, *more: Column) -> DataFrame:
    """Typed event columns of accepted rows of :func:`parse_messages`, and ``more`` of its columns."""
    v = F.col("v")
    return parsed.select(
        "id", "topic", "partition", "seq", "append_time", "event_type", "ts_ms",
        _text(v, "deviceId").alias("device_id"),
        _integer(v, "isNew").try_cast("int").alias("is_new"),
        _number(v, "latitude").alias("latitude"),
        _number(v, "longitude").alias("longitude"),
        _text(v, "osName").alias("os"),
        _text(v, "releaseChannel").alias("channel"),
        _text(v, "deviceType").alias("device_type"),
        _text(v, "province").alias("province"),
        _text(v, "city").alias("city"),
        _text(v, "region").alias("region"),
        _properties(v, F.col("text")).alias("properties"),
        *more,
    )


def may_hold_event(records: DataFrame, *event_types: str) -> DataFrame:
    """Messages that may be of one of ``event_types``, or of a type that begins with it.

    JSON text shows the characters of a string as they are unless it escapes some.  Looking for them
    is much cheaper than parsing, so a job that needs few kinds of events spares the parser the rest.
    """
    text = F.col("value").cast("string")
    return records.where(reduce(or_, [text.contains(shown) for shown in (*event_types, "\\")]))


def decode_all(records: DataFrame) -> DataFrame:
    """Accepted events, one row per message *read* (copies not yet dropped)."""
    parsed = parse_messages(records)
    return event_columns(parsed.where(F.col("reason").isNull()))


def distinct_messages(df: DataFrame) -> DataFrame:
    """Keep one row per message (topic, partition, seq); copies are identical."""
    return df.dropDuplicates(MESSAGE_KEY)


def decode_events(records: DataFrame) -> DataFrame:
    """Typed app events, one row per distinct accepted message."""
    return distinct_messages(decode_all(records))


def reject_malformed(records: DataFrame) -> DataFrame:
    """Messages the decoder refuses, one row per distinct message, with the reason."""
    parsed = parse_messages(records).where(F.col("reason").isNotNull())
    return distinct_messages(parsed.select(
        "id", "topic", "partition", "seq", "append_time",
        F.col("text").alias("value"), "reason"))


def reject_report(records: DataFrame) -> DataFrame:
    """Per topic, partition and outcome: distinct messages, reads and offset range.

    Copies of a message are identical, so the outcome is a function of the key.
    The first aggregation collapses copies (partial aggregation keeps the
    shuffle small); the second rolls the messages up per outcome.
    """
    parsed = parse_messages(records).select(
        "topic", "partition", "seq",
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason"))
    per_message = parsed.groupBy("topic", "partition", "seq", "reason").agg(F.count(F.lit(1)).alias("reads"))
    return per_message.groupBy("topic", "partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("reads").alias("reads"),
        F.min("seq").alias("min_offset"),
        F.max("seq").alias("max_offset"),
    )
