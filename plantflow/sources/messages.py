"""Topic messages: decode, classify, reject and publish.

A message has a key (a UTF-8 JSON string such as ``"05032025_101500"``,
ddMMyyyy_HHmmss) and a value (a UTF-8 JSON array of fact records). Decoding is
a narrow transformation: each message is parsed where it lies and exploded
into one row per record, with no shuffle.

Every message with a value is classified once. The first reason that applies
sets it aside: ``null_key``, ``bad_key`` (not a JSON string, or no real date
in its first 8 characters), ``bad_json`` (body not valid UTF-8 JSON),
``not_array`` (valid JSON but not an array of objects). A NULL value is
neither decoded nor rejected, and an empty array decodes to no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow import schemas
from plantflow.functions.parsing import key_date

# A complete JSON string literal (RFC 8259), optionally padded with whitespace.
_JSON_STRING = r'^[ \t\n\r]*"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"[ \t\n\r]*\z'
# Strict JSON: no single quotes, NaN or leading zeros.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
}

# A bare JSON number in a field that is read as text; quoting it keeps its spelling.
_BARE_NUMBER = (
    r'"(production_date|maintenance_time|maintenance_cost)"([ \t\n\r]*:[ \t\n\r]*)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\n\r]*[,}])"
)
_END = "_end_of_body"

REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "raw_key", "reason"]


def _text(binary: Column) -> Column:
    return binary.cast(T.StringType())


def _followed(body: Column) -> Column:
    """The body as the only element of an array, followed by a field that is lost if other text trails the body."""
    return F.concat(F.lit('{"body":['), body, F.lit(f'],"{_END}":1}}'))


def _closed(text: Column) -> Column:
    """False for text that only looks whole between brackets, such as ``[..]],"x":[[..]``.

    A single value also fits into an object; text with a bracket too many does
    not. Only text with an array before another name is parsed for this.
    """
    inside = F.from_json(F.concat(F.lit('{"body":'), text, F.lit(f',"{_END}":1}}')), T.StructType().add(_END, T.IntegerType()), _STRICT_JSON)
    return ~text.rlike(r'\][ \t\n\r]*,[ \t\n\r]*"') | F.coalesce(inside[_END] == 1, F.lit(False))


def classify(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per message: position, key text, unquoted key, key date, parsed body and reason.

    Message columns named in ``keep`` are carried along.
    ``reason`` is NULL for a message that can be landed and for a NULL value.
    ``body`` is set only for a valid array of objects. The body is parsed in
    a projection of its own and every later step refers to that one result,
    so each message is parsed once.
    """
    key_text = _text(F.col("key"))
    value_text = _text(F.col("value"))
    key_is_string = F.is_valid_utf8(key_text) & key_text.rlike(_JSON_STRING)
    parsed = messages.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp"),
        F.col("key").isNull().alias("_null_key"),
        F.col("value").isNull().alias("_null_value"),
        key_text.alias("raw_key"),
        F.when(key_is_string, F.get_json_object(key_text, "$")).alias("message_key"),
        value_text.alias("_value_text"),
        F.from_json(
            _followed(F.regexp_replace(value_text, _BARE_NUMBER, '"$1"$2"$3"')),
            T.StructType().add("body", T.ArrayType(schemas.WIRE_BODY_TEXT)).add(_END, T.IntegerType()),
            _STRICT_JSON,
        ).alias("_whole"),
        *keep,
    )
    parsed = parsed.withColumn("_parsed", F.when((F.col(f"_whole.{_END}") == 1) & (F.size("_whole.body") == 1), F.col("_whole.body")[0]))
    text = F.col("_value_text")
    is_array = (
        F.is_valid_utf8(text)
        & text.rlike(r"^[ \t\n\r]*\[")
        & text.rlike(r"\][ \t\n\r]*$")
        & F.col("_parsed").isNotNull()
        & ~F.exists("_parsed", lambda r: r.isNull())
        & _closed(text)
    )
    staged = parsed.select(
        "kafka_partition",
        "kafka_offset",
        "timestamp",
        "_null_key",
        "_null_value",
        "raw_key",
        "message_key",
        key_date(F.col("message_key")).alias("ingest_date"),
        F.when(is_array, F.col("_parsed")).alias("body"),
        "_value_text",
        *keep,
    )
    whole = F.try_parse_json(_followed(F.col("_value_text")))
    single = (F.try_variant_get(whole, f"$.{_END}", "int") == 1) & F.try_variant_get(whole, "$.body[1]", "variant").isNull()
    valid_json = F.is_valid_utf8(F.col("_value_text")) & F.coalesce(single & _closed(F.col("_value_text")), F.lit(False))
    reason = (
        F.when(F.col("_null_value"), F.lit(None).cast("string"))
        .when(F.col("_null_key"), F.lit("null_key"))
        .when(F.col("ingest_date").isNull(), F.lit("bad_key"))
        .when(F.col("body").isNotNull(), F.lit(None).cast("string"))
        .when(~valid_json, F.lit("bad_json"))
        .otherwise(F.lit("not_array"))
    )
    return staged.withColumn("reason", reason).drop("_null_key", "_null_value", "_value_text")


def _explode(classified: DataFrame, keep: Column) -> DataFrame:
    """One row per record of the bodies of messages where ``keep`` holds.

    Messages are selected by exploding a body that is NULL for the others,
    rather than by a filter, so the parse is not repeated in a filter below.
    """
    rows = classified.select(
        "message_key",
        "kafka_partition",
        "kafka_offset",
        "ingest_date",
        F.posexplode(F.when(keep, F.col("body"))).alias("record_index", "r"),
    )
    f = {name: F.col(f"r.{name}") for name in schemas.FACT_COLUMNS}
    return rows.select(
        "message_key",
        f["production_id"].alias("production_id"),
        f["machine_id"].alias("machine_id"),
        f["operator_id"].alias("operator_id"),
        f["production_date"].alias("production_date"),
        f["production_value"].try_cast(T.DoubleType()).alias("production_value"),
        f["production_status"].try_cast(T.LongType()).alias("production_status"),
        f["units_produced"].try_cast(T.LongType()).alias("units_produced"),
        f["maintenance"].try_cast(T.BooleanType()).alias("maintenance"),
        f["maintenance_time"].alias("maintenance_time"),
        f["maintenance_cost"].alias("maintenance_cost"),
        "kafka_partition",
        F.col("kafka_offset"),
        F.col("record_index").cast(T.IntegerType()),
        "ingest_date",
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Records of every message with a JSON-string key and an array-of-objects body.

    The key's date is not checked here; see ``landable_records``.
    """
    return _explode(classify(messages), F.col("message_key").isNotNull()).drop("ingest_date")


def landable_records(messages: DataFrame) -> DataFrame:
    """Records of valid messages whose key carries a real date, with ``ingest_date``."""
    return _explode(classify(messages), F.col("reason").isNull())


def message_rejects(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message that cannot be landed: position, raw key and reason.

    Columns of ``classify`` named in ``keep`` are carried along. As in
    ``_explode``, rows are selected without a filter: moved below the parse, a
    filter on the reason would parse each body many times.
    """
    reason = F.explode(F.when(F.col("reason").isNotNull(), F.array("reason")))
    return classify(messages).select(*REJECT_COLUMNS[:-1], *keep, reason.alias("reason"))


# -- publishing ------------------------------------------------------------------------

MAX_RECORDS_PER_MESSAGE = 100


def publish_batches(facts: DataFrame, max_records: int = MAX_RECORDS_PER_MESSAGE, sent_at: Column | None = None) -> DataFrame:
    """Pack fact rows into keyed JSON messages of at most ``max_records`` records.

    Rows are grouped with the partition they already sit in: the batch number
    is the row's position within its input partition divided by
    ``max_records`` (the low bits of ``monotonically_increasing_id``), so a
    message never spans two partitions and the grouping combines fully on the
    map side. The key is the send time as ``ddMMyyyy_HHmmss`` followed by the
    batch number, which keeps keys unique when many messages share a second.
    Dates travel as ``yyyy-MM-dd`` text and the two maintenance measures as
    quoted numbers; NULLs are explicit.
    """
    sent_at = sent_at if sent_at is not None else F.current_timestamp()
    rid = F.monotonically_increasing_id()
    batch = F.shiftright(rid, 33) * F.lit(1 << 33) + F.floor((rid % F.lit(1 << 33)) / max_records)
    record = F.struct(
        "production_id",
        "machine_id",
        "operator_id",
        F.date_format("production_date", "yyyy-MM-dd").alias("production_date"),
        "production_value",
        "production_status",
        "units_produced",
        "maintenance",
        F.col("maintenance_time").cast("string").alias("maintenance_time"),
        F.col("maintenance_cost").cast("string").alias("maintenance_cost"),
    )
    grouped = facts.select(batch.alias("batch"), record.alias("record")).groupBy("batch").agg(
        F.collect_list("record").alias("records")
    )
    key = F.concat(F.date_format(sent_at, "ddMMyyyy_HHmmss"), F.lit("_"), F.col("batch").cast("string"))
    return grouped.select(
        F.concat(F.lit('"'), key, F.lit('"')).cast(T.BinaryType()).alias("key"),
        F.to_json("records", {"ignoreNullFields": "false"}).cast(T.BinaryType()).alias("value"),
    )
