"""Spark schemas for every boundary of the pipeline.

Raw tables form a star: one fact table (``production_list``) and three
dimensions. Messages carry the fact fields as JSON; the landing zone keeps
them as sent, before typing.
"""

from pyspark.sql import types as T

PRODUCTION_LIST = T.StructType(
    [
        T.StructField("production_id", T.StringType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("operator_id", T.StringType()),
        T.StructField("production_date", T.DateType()),
        T.StructField("production_value", T.DoubleType()),
        T.StructField("production_status", T.IntegerType()),
        T.StructField("units_produced", T.IntegerType()),
        T.StructField("maintenance", T.BooleanType()),
        T.StructField("maintenance_time", T.IntegerType()),
        T.StructField("maintenance_cost", T.DoubleType()),
    ]
)

MACHINE_LIST = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("machine_name", T.StringType()),
        T.StructField("factory_branch", T.StringType()),
    ]
)

OPERATOR_LIST = T.StructType(
    [
        T.StructField("operator_id", T.StringType()),
        T.StructField("operator_name", T.StringType()),
        T.StructField("operator_cpf", T.StringType()),
        T.StructField("operator_phone", T.StringType()),
        T.StructField("operator_email", T.StringType()),
    ]
)

STATUS_TABLE = T.StructType(
    [
        T.StructField("status_id", T.IntegerType()),
        T.StructField("status_description", T.StringType()),
    ]
)

RAW_TABLES = {
    "production_list": PRODUCTION_LIST,
    "machine_list": MACHINE_LIST,
    "operator_list": OPERATOR_LIST,
    "status_table": STATUS_TABLE,
}

FACT_COLUMNS = PRODUCTION_LIST.fieldNames()

# The topic as a consumer sees it (the Kafka source's columns).
RAW_MESSAGES = T.StructType(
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

MACHINE_STATUS_LOG = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

# One record of a message body as sent. Every field is read as text first so
# that a mistyped value never nulls its whole message; typing happens later.
WIRE_RECORD_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in FACT_COLUMNS])
WIRE_BODY_TEXT = T.ArrayType(WIRE_RECORD_TEXT)

# Decoded record columns: the ten fact fields as the landing zone stores them.
DECODED_FIELDS = T.StructType(
    [
        T.StructField("production_id", T.StringType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("operator_id", T.StringType()),
        T.StructField("production_date", T.StringType()),
        T.StructField("production_value", T.DoubleType()),
        T.StructField("production_status", T.LongType()),
        T.StructField("units_produced", T.LongType()),
        T.StructField("maintenance", T.BooleanType()),
        T.StructField("maintenance_time", T.StringType()),
        T.StructField("maintenance_cost", T.StringType()),
    ]
)

LANDED_RECORDS = T.StructType(
    DECODED_FIELDS.fields
    + [
        T.StructField("message_key", T.StringType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
    ]
)

# Typed records with the first column that failed, NULL if none did.
CONFORMED_RECORDS = T.StructType(
    PRODUCTION_LIST.fields
    + [
        T.StructField("message_key", T.StringType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("bad_column", T.StringType()),
    ]
)

# Output of the consumer: decoded fields plus the message position.
DECODED_COLUMNS = (
    ["message_key"]
    + DECODED_FIELDS.fieldNames()
    + ["kafka_partition", "kafka_offset", "record_index"]
)

# Files of the landing zone written by the consumer (ingest_date is the folder).
LANDING_FILES = T.StructType(
    [T.StructField("message_key", T.StringType())]
    + DECODED_FIELDS.fields
    + [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
