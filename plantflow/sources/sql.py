"""Reference SQL (DuckDB dialect) for the message, landing and loading jobs.

Tests run these over the source tables registered as views under their own
names and compare with the Spark jobs. Jobs that pick a load date use the
latest landing date, as the SQL here does.
"""

from plantflow.plans import sql as model_sql

_FIELDS = [
    "production_id",
    "machine_id",
    "operator_id",
    "production_date",
    "production_value",
    "production_status",
    "units_produced",
    "maintenance",
    "maintenance_time",
    "maintenance_cost",
]

CLASSIFIED = """
WITH m0 AS (
  SELECT partition AS kafka_partition, "offset" AS kafka_offset, key, value, timestamp,
         try(decode(key)) AS key_text, try(decode(value)) AS value_text
  FROM raw_messages),
m1 AS (
  SELECT *,
    CASE WHEN coalesce(json_valid(key_text), false) THEN
      CASE WHEN json_type(key_text::JSON) = 'VARCHAR' THEN key_text::JSON ->> '$' END END AS message_key,
    coalesce(json_valid(value_text), false) AS valid_json,
    CASE WHEN coalesce(json_valid(value_text), false) THEN
      CASE WHEN json_type(value_text::JSON) = 'ARRAY'
           THEN coalesce(list_bool_and(list_transform(json_extract(value_text, '$[*]'),
                         lambda e: json_type(e) = 'OBJECT')), true)
           ELSE false END
      ELSE false END AS is_array
  FROM m0),
m AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(message_key, 1, 8), '[0-9]{8}')
         THEN try_strptime(substr(message_key, 1, 8), '%d%m%Y')::DATE END AS ingest_date
  FROM m1),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN NULL
         WHEN key IS NULL THEN 'null_key'
         WHEN ingest_date IS NULL THEN 'bad_key'
         WHEN is_array THEN NULL
         WHEN NOT valid_json THEN 'bad_json'
         ELSE 'not_array' END AS reason
  FROM m)
"""

_RECORD_COLUMNS = """
  message_key,
  json_extract_string(e, '$.production_id') AS production_id,
  json_extract_string(e, '$.machine_id') AS machine_id,
  json_extract_string(e, '$.operator_id') AS operator_id,
  json_extract_string(e, '$.production_date') AS production_date,
  TRY_CAST(json_extract_string(e, '$.production_value') AS DOUBLE) AS production_value,
  TRY_CAST(json_extract_string(e, '$.production_status') AS BIGINT) AS production_status,
  TRY_CAST(json_extract_string(e, '$.units_produced') AS BIGINT) AS units_produced,
  TRY_CAST(json_extract_string(e, '$.maintenance') AS BOOLEAN) AS maintenance,
  json_extract_string(e, '$.maintenance_time') AS maintenance_time,
  json_extract_string(e, '$.maintenance_cost') AS maintenance_cost,
  kafka_partition, kafka_offset, CAST(i AS INTEGER) AS record_index
"""


def _records(where: str, extra: str = "") -> str:
    return f"""
SELECT {_RECORD_COLUMNS} {extra}
FROM (SELECT *, unnest(json_extract(value_text, '$[*]')) AS e,
             unnest(range(CAST(json_array_length(value_text) AS BIGINT))) AS i
      FROM classified WHERE {where})
"""


DECODE_MESSAGES = CLASSIFIED + _records("value IS NOT NULL AND message_key IS NOT NULL AND is_array")

LAND_RECORDS = CLASSIFIED + _records("reason IS NULL AND value IS NOT NULL", ", ingest_date")

MESSAGE_REJECTS = CLASSIFIED + """
SELECT kafka_partition, kafka_offset, key_text AS raw_key, reason FROM classified WHERE reason IS NOT NULL
"""

_BASE_NAME = "regexp_extract(file_name, '[^/]*$')"

PENDING = f"SELECT * FROM landed_records WHERE NOT contains({_BASE_NAME}, 'processed')"

LATEST_PER_KEY = f"""
WITH p AS ({PENDING})
SELECT p.* FROM p
JOIN (SELECT message_key, max(kafka_offset) AS mo FROM p GROUP BY message_key) l
  ON p.message_key = l.message_key AND p.kafka_offset = l.mo
"""

AS_OF = "(SELECT max(ingest_date) FROM landed_records)"

SCAN_LOOKBACK = f"""
SELECT * FROM landed_records WHERE ingest_date BETWEEN {AS_OF} - 14 AND {AS_OF}
"""

LOAD_NEW_FILES = PENDING


def _conform(source: str, carry: str = "") -> str:
    return f"""
SELECT production_id, machine_id, operator_id, d AS production_date, CAST(production_value AS DOUBLE) AS production_value,
       s AS production_status, u AS units_produced, maintenance, t AS maintenance_time, c AS maintenance_cost,
       message_key, kafka_offset, {carry}
       CASE WHEN production_date IS NOT NULL AND d IS NULL THEN 'production_date'
            WHEN production_status IS NOT NULL AND s IS NULL THEN 'production_status'
            WHEN units_produced IS NOT NULL AND u IS NULL THEN 'units_produced'
            WHEN maintenance_time IS NOT NULL AND t IS NULL THEN 'maintenance_time'
            WHEN maintenance_cost IS NOT NULL AND c IS NULL THEN 'maintenance_cost' END AS bad_column
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(trim(production_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(trim(production_date), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN production_status BETWEEN -2147483648 AND 2147483647 THEN CAST(production_status AS INTEGER) END AS s,
    CASE WHEN units_produced BETWEEN -2147483648 AND 2147483647 THEN CAST(units_produced AS INTEGER) END AS u,
    CASE WHEN regexp_full_match(trim(maintenance_time), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(maintenance_time) AS INTEGER) END AS t,
    CASE WHEN regexp_full_match(trim(maintenance_cost), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(maintenance_cost) AS DOUBLE))
         THEN TRY_CAST(trim(maintenance_cost) AS DOUBLE) END AS c
  FROM {source})
"""


CONFORM_RECORDS = _conform("landed_records")

LOAD_REJECTS_REPORT = f"""
WITH t AS ({_conform("landed_records", carry="ingest_date,")})
SELECT ingest_date, bad_column, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT message_key) AS BIGINT) AS messages, min(production_id) AS sample_production_id
FROM t WHERE bad_column IS NOT NULL GROUP BY ingest_date, bad_column
"""

_FACTS = ", ".join(_FIELDS)

LOAD_TO_RAW = f"""
WITH w AS (SELECT * FROM landed_records WHERE ingest_date BETWEEN {AS_OF} - 14 AND {AS_OF}
           AND NOT contains({_BASE_NAME}, 'processed')),
l AS (SELECT w.* FROM w JOIN (SELECT message_key, max(kafka_offset) AS mo FROM w GROUP BY message_key) k
        ON w.message_key = k.message_key AND w.kafka_offset = k.mo),
t AS ({_conform('l')})
SELECT {_FACTS} FROM t WHERE bad_column IS NULL
"""

APPEND_FACTS = f"SELECT {_FACTS} FROM production_list UNION ALL SELECT * FROM ({LOAD_TO_RAW})"

BOOTSTRAP_TABLES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'seeded' AS action, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["production_list", "machine_list", "operator_list", "status_table"]
)

EXPORT_CSV = "SELECT * FROM operator_list"

READ_WITH_FALLBACK = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'primary' AS source, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["machine_list", "operator_list", "status_table"]
)

_REFRESHED = [
    "clean_production",
    "clean_machines",
    "clean_operators",
    "clean_status",
    "mart_production",
    "mart_produced_by_date",
    "mart_cost_maintenance_by_date",
    "mart_count_status",
    "mart_machine_cost",
    "mart_machine_count",
    "mart_avg_produced_by_day",
    "mart_produced_by_branch",
    "mart_produced_by_operator",
    "mart_production_efficiency",
    "mart_total_maintenance_by_machine",
    "mart_total_value_produced",
    "mart_units_produced_by_machine",
    "quality_report",
]

REFRESH_TABLES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM ({getattr(model_sql, t.upper())})) AS row_count"
    for t in _REFRESHED
)
