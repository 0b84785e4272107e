"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

Each statement describes what a job holds once the whole topic has been
consumed, over the source tables registered as views under their own names.
"""

from plantflow.plans import marts
from plantflow.plans import sql as model_sql
from plantflow.sources import sql as ingest_sql

READ_MESSAGES = """
SELECT key, value, topic, partition, "offset", timezone('UTC', timestamp) AS timestamp FROM raw_messages
"""

STREAM_INGEST = f"""
SELECT production_id, machine_id, operator_id, production_date, production_value, production_status,
       units_produced, maintenance, maintenance_time, maintenance_cost, message_key, kafka_partition,
       kafka_offset, record_index, ingest_date
FROM ({ingest_sql.LAND_RECORDS})
"""

STREAM_ARRIVALS_BY_DAY = ingest_sql.CLASSIFIED + """
SELECT ingest_date, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(CASE WHEN reason IS NULL AND is_array THEN json_array_length(value_text) ELSE 0 END) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE reason IN ('bad_json', 'not_array')) AS BIGINT) AS bad_bodies
FROM classified WHERE ingest_date IS NOT NULL
GROUP BY ingest_date
"""

STREAM_MACHINE_ACTIVITY = f"""
SELECT machine_id, CAST(count(*) AS BIGINT) AS records, CAST(sum(units_produced) AS BIGINT) AS units,
       CAST(sum(CAST(round(production_value * 100) AS HUGEINT)) AS DOUBLE) / 100 AS value,
       max(ingest_date) AS last_ingest_date
FROM ({ingest_sql.LAND_RECORDS})
GROUP BY machine_id
"""

STREAM_REJECT_COUNTS = ingest_sql.CLASSIFIED + """
SELECT reason, CAST(count(*) AS BIGINT) AS rejects, timezone('UTC', max(timestamp)) AS last_offset_time
FROM classified WHERE reason IS NOT NULL GROUP BY reason
"""

_FACTS = (
    "production_id, machine_id, operator_id, production_date, production_value, production_status, "
    "units_produced, maintenance, maintenance_time, maintenance_cost"
)

_LOADED = ingest_sql.CLASSIFIED + f""",
landed AS ({ingest_sql._records("reason IS NULL AND value IS NOT NULL", ", ingest_date")}),
as_of AS (SELECT max(ingest_date) AS d FROM classified),
w AS (SELECT * FROM landed WHERE ingest_date BETWEEN (SELECT d FROM as_of) - 14 AND (SELECT d FROM as_of)),
l AS (SELECT w.* FROM w JOIN (SELECT message_key, max(kafka_offset) AS mo FROM w GROUP BY message_key) k
        ON w.message_key = k.message_key AND w.kafka_offset = k.mo),
t AS ({ingest_sql._conform('l')}),
facts_after_load AS (SELECT {_FACTS} FROM production_list
                     UNION ALL SELECT {_FACTS} FROM t WHERE bad_column IS NULL)
"""

_DERIVED = ["clean_production", "clean_machines", "clean_operators", "clean_status"] + marts.MART_NAMES + [
    "quality_report"
]


def _count(name: str) -> str:
    body = getattr(model_sql, name.upper()).replace("FROM production_list", "FROM facts_after_load")
    return f"SELECT '{name}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM ({body})) AS row_count"


STREAM_REFRESH = _LOADED + "SELECT * FROM (" + " UNION ALL ".join(
    ["SELECT 'production_list' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM facts_after_load) AS row_count"]
    + [f"SELECT '{t}', (SELECT CAST(count(*) AS BIGINT) FROM {t})" for t in ["machine_list", "operator_list", "status_table"]]
    + [_count(n) for n in _DERIVED]
) + ")"
