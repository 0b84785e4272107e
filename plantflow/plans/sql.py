"""Reference SQL (DuckDB dialect) stating what each model returns.

Tests run these over the raw tables, registered as views under their own
names, and compare with the Spark results. They are a second, independent
statement of the rules: exact money is computed in integer cents here, while
the Spark code uses decimals.
"""


def title_case_sql(col: str) -> str:
    """Title-case in DuckDB: upper first character of each letter/digit run."""
    return (
        "array_to_string(list_transform(regexp_extract_all(trim({c}), '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
        "lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), '')"
    ).format(c=col)


def _cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS HUGEINT)"


def _round_ratio(num: str, den: str, places: int) -> str:
    """Non-negative num/den rounded half up to ``places``, as DOUBLE."""
    scale = 10**places
    return (
        f"CASE WHEN ({den}) IS NULL OR ({num}) IS NULL OR ({den}) = 0 THEN NULL "
        f"ELSE CAST(((2 * {scale} * ({num}) + ({den})) // (2 * ({den}))) AS DOUBLE) / {scale} END"
    )


def _money_sum_2(col: str) -> str:
    """Exact sum of a 2-decimal money column, as DOUBLE."""
    return f"CAST(sum({_cents(col)}) AS DOUBLE) / 100"


STAGE_PRODUCTION = "SELECT * FROM production_list"
STAGE_MACHINES = "SELECT * FROM machine_list"
STAGE_OPERATORS = "SELECT * FROM operator_list"
STAGE_STATUS = "SELECT * FROM status_table"

CLEAN_PRODUCTION = """
SELECT production_id, machine_id, operator_id, production_date, production_value,
       production_status, units_produced, maintenance,
       CASE WHEN maintenance = false THEN 0 ELSE maintenance_time END AS maintenance_time,
       CASE WHEN maintenance = false THEN 0.0 ELSE maintenance_cost END AS maintenance_cost,
       CAST(month(production_date) AS INTEGER) AS month,
       CAST(year(production_date) AS INTEGER) AS year
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY production_id
    ORDER BY machine_id ASC NULLS LAST, operator_id ASC NULLS LAST, production_date ASC NULLS LAST,
             production_value ASC NULLS LAST, production_status ASC NULLS LAST,
             units_produced ASC NULLS LAST, maintenance ASC NULLS LAST,
             maintenance_time ASC NULLS LAST, maintenance_cost ASC NULLS LAST) AS rn
  FROM production_list)
WHERE rn = 1
"""

CLEAN_MACHINES = f"""
SELECT machine_id, CAST(1 AS BIGINT) AS row_num,
       {title_case_sql('machine_name')} AS machine_name,
       {title_case_sql('factory_branch')} AS factory_branch
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY machine_id ORDER BY machine_name ASC NULLS LAST, factory_branch ASC NULLS LAST) AS rn
  FROM machine_list)
WHERE rn = 1
"""

CLEAN_OPERATORS = f"""
SELECT operator_id, CAST(1 AS BIGINT) AS row_num,
       {title_case_sql('operator_name')} AS operator_name,
       operator_cpf,
       regexp_replace(operator_phone, '[^0-9]', '', 'g') AS operator_phone,
       lower(trim(operator_email)) AS operator_email
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY operator_id
    ORDER BY operator_name ASC NULLS LAST, operator_cpf ASC NULLS LAST,
             operator_phone ASC NULLS LAST, operator_email ASC NULLS LAST) AS rn
  FROM operator_list WHERE operator_id IS NOT NULL)
WHERE rn = 1
"""

CLEAN_STATUS = f"""
SELECT status_id, CAST(1 AS BIGINT) AS row_num,
       {title_case_sql('status_description')} AS status_description
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY status_id ORDER BY status_description ASC NULLS LAST) AS rn
  FROM status_table)
WHERE rn = 1
"""

CLEANED = f"""
WITH clean_production AS ({CLEAN_PRODUCTION}),
     clean_machines AS ({CLEAN_MACHINES}),
     clean_operators AS ({CLEAN_OPERATORS}),
     clean_status AS ({CLEAN_STATUS}),
     pm AS (SELECT * FROM clean_production WHERE maintenance)
"""

MART_PRODUCTION = CLEANED + """
SELECT p.production_date, p.production_value, p.units_produced, p.maintenance,
       p.maintenance_time, p.maintenance_cost, p.operator_id, o.operator_name,
       m.machine_name, s.status_description
FROM clean_production p
LEFT JOIN clean_operators o ON p.operator_id = o.operator_id
LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
LEFT JOIN clean_status s ON p.production_status = s.status_id
"""

MART_PRODUCED_BY_DATE = CLEANED + """
SELECT production_date, units_produced AS total_units_produced FROM clean_production
"""

MART_COST_MAINTENANCE_BY_DATE = CLEANED + f"""
SELECT year, month, {_money_sum_2('maintenance_cost')} AS total_maintenance_cost
FROM pm GROUP BY year, month
"""

MART_COUNT_STATUS = CLEANED + """
SELECT s.status_description, CAST(count(*) AS BIGINT) AS count
FROM clean_production p LEFT JOIN clean_status s ON p.production_status = s.status_id
GROUP BY s.status_description
"""

MART_MACHINE_COST = CLEANED + f"""
SELECT m.machine_name, {_money_sum_2('p.maintenance_cost')} AS total_maintenance_cost
FROM pm p LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
GROUP BY m.machine_name
"""

MART_MACHINE_COUNT = CLEANED + """
SELECT m.machine_name, CAST(count(*) AS BIGINT) AS total_machines
FROM pm p LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
GROUP BY m.machine_name
"""

MART_AVG_PRODUCED_BY_DAY = CLEANED + f"""
SELECT production_date,
       {_round_ratio(f"sum({_cents('production_value')})", "100 * count(production_value)", 2)} AS avg_production
FROM clean_production GROUP BY production_date
"""

MART_PRODUCED_BY_BRANCH = CLEANED + f"""
SELECT m.factory_branch, {_money_sum_2('p.production_value')} AS produced_by_branch
FROM clean_production p LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
GROUP BY m.factory_branch
"""

MART_PRODUCED_BY_OPERATOR = CLEANED + f"""
SELECT o.operator_name, {_money_sum_2('p.production_value')} AS produced_by_operator
FROM clean_production p LEFT JOIN clean_operators o ON p.operator_id = o.operator_id
GROUP BY o.operator_name
ORDER BY produced_by_operator DESC NULLS LAST, operator_name ASC NULLS LAST
LIMIT 5
"""

MART_PRODUCTION_EFFICIENCY = CLEANED + f"""
SELECT {_round_ratio("100 * sum(units_produced)", f"sum({_cents('production_value')})", 3)} AS production_efficiency
FROM clean_production
"""

MART_TOTAL_MAINTENANCE_BY_MACHINE = CLEANED + """
SELECT m.machine_name, CAST(count(*) AS BIGINT) AS amount_maintenance
FROM pm p LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
GROUP BY m.machine_name
ORDER BY amount_maintenance DESC NULLS LAST, machine_name ASC NULLS LAST
LIMIT 5
"""

MART_TOTAL_VALUE_PRODUCED = CLEANED + f"""
SELECT production_date, {_money_sum_2('production_value')} AS total_value_produced
FROM clean_production GROUP BY production_date
"""

MART_UNITS_PRODUCED_BY_MACHINE = CLEANED + """
SELECT m.machine_name, CAST(sum(p.units_produced) AS BIGINT) AS units_produced_by_machine
FROM pm p LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
GROUP BY m.machine_name
"""

# -- checks -------------------------------------------------------------------------

CHECK_UNIQUE = """
SELECT CAST(operator_cpf AS VARCHAR) AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM operator_list WHERE operator_cpf IS NOT NULL
GROUP BY operator_cpf HAVING count(*) > 1
"""

CHECK_NOT_NULL = "SELECT * FROM production_list WHERE production_id IS NULL"

CHECK_ACCEPTED_VALUES = CLEANED + """
SELECT factory_branch AS value_field, CAST(count(*) AS BIGINT) AS n_records
FROM clean_machines
WHERE factory_branch IS NOT NULL AND factory_branch NOT IN ('Plant A', 'Plant B', 'Plant C')
GROUP BY factory_branch
"""

CHECK_PATTERN = CLEANED + """
SELECT * FROM clean_operators
WHERE operator_email IS NOT NULL
  AND NOT regexp_full_match(operator_email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}$')
"""

CHECK_SCOPED = CLEANED + """
SELECT * FROM clean_production WHERE units_produced > 0 AND units_produced IS NULL
"""


def _unique_sql(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'unique' AS check_name, "
        f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
        f"GROUP BY {col} HAVING count(*) > 1)) AS failures"
    )


def _not_null_sql(table: str, col: str, scope: str = "true") -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'not_null' AS check_name, "
        f"(SELECT count(*) FROM {table} WHERE {col} IS NULL AND coalesce({scope}, false)) AS failures"
    )


def _regex_sql(table: str, col: str, pattern: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'match_regex' AS check_name, "
        f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND NOT regexp_full_match({col}, '{pattern}')) AS failures"
    )


_CPF = r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}$"
_EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

QUALITY_REPORT = CLEANED + """,
checks AS (
""" + "\nUNION ALL ".join(
    [
        _unique_sql("clean_production", "production_id"),
        _not_null_sql("clean_production", "production_id"),
        _not_null_sql("clean_production", "units_produced", "units_produced > 0"),
        _unique_sql("clean_status", "status_id"),
        _not_null_sql("clean_status", "status_id"),
        _not_null_sql("clean_status", "status_description"),
        _unique_sql("clean_machines", "machine_id"),
        _not_null_sql("clean_machines", "machine_id"),
        "SELECT 'clean_machines', 'factory_branch', 'accepted_values', (SELECT count(DISTINCT factory_branch) "
        "FROM clean_machines WHERE factory_branch NOT IN ('Plant A', 'Plant B', 'Plant C'))",
        _unique_sql("clean_operators", "operator_id"),
        _not_null_sql("clean_operators", "operator_id"),
        _unique_sql("clean_operators", "operator_cpf"),
        _not_null_sql("clean_operators", "operator_cpf"),
        _regex_sql("clean_operators", "operator_cpf", _CPF),
        _unique_sql("clean_operators", "operator_phone"),
        _not_null_sql("clean_operators", "operator_phone"),
        _unique_sql("clean_operators", "operator_email"),
        _not_null_sql("clean_operators", "operator_email"),
        _regex_sql("clean_operators", "operator_email", _EMAIL),
    ]
) + """)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status
FROM checks
"""

# -- reports ---------------------------------------------------------------------------


def _orphan_sql(label: str, key: str, dim: str, dim_key: str) -> str:
    return f"""
SELECT '{label}' AS dimension,
       CAST(count(*) FILTER (WHERE p.{key} IS NULL) AS BIGINT) AS null_key_facts,
       CAST(count(*) FILTER (WHERE p.{key} IS NOT NULL AND d.{dim_key} IS NULL) AS BIGINT) AS orphan_facts,
       CAST(count(DISTINCT p.{key}) FILTER (WHERE p.{key} IS NOT NULL AND d.{dim_key} IS NULL) AS BIGINT) AS orphan_keys
FROM clean_production p LEFT JOIN (SELECT DISTINCT {dim_key} FROM {dim}) d ON p.{key} = d.{dim_key}
"""


ORPHAN_FACTS_REPORT = CLEANED + " UNION ALL ".join(
    [
        _orphan_sql("machine", "machine_id", "clean_machines", "machine_id"),
        _orphan_sql("operator", "operator_id", "clean_operators", "operator_id"),
        _orphan_sql("status", "production_status", "clean_status", "status_id"),
    ]
)

DUPLICATE_PRODUCTION_REPORT = """
WITH v AS (SELECT production_id, count(*) AS copies FROM production_list WHERE production_id IS NOT NULL
           GROUP BY ALL_COLUMNS)
SELECT production_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
       count(*) > 1 AS conflicting
FROM v GROUP BY production_id HAVING sum(copies) > 1
""".replace(
    "GROUP BY ALL_COLUMNS",
    "GROUP BY production_id, machine_id, operator_id, production_date, production_value, production_status, "
    "units_produced, maintenance, maintenance_time, maintenance_cost",
)


def _conflict_sql(table: str, key: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS id_value, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT {key}, count(*) AS copies FROM {table} WHERE {key} IS NOT NULL GROUP BY {cols})
GROUP BY {key} HAVING sum(copies) > 1
"""


DIMENSION_CONFLICTS = " UNION ALL ".join(
    [
        _conflict_sql("machine_list", "machine_id", "machine_id, machine_name, factory_branch"),
        _conflict_sql(
            "operator_list", "operator_id", "operator_id, operator_name, operator_cpf, operator_phone, operator_email"
        ),
        _conflict_sql("status_table", "status_id", "status_id, status_description"),
    ]
)

MACHINE_MONTHLY_SUMMARY = CLEANED + f"""
SELECT p.machine_id, p.year, p.month, any_value(m.machine_name) AS machine_name,
       any_value(m.factory_branch) AS factory_branch,
       CAST(count(*) AS BIGINT) AS facts, CAST(sum(p.units_produced) AS BIGINT) AS units,
       {_money_sum_2('p.production_value')} AS value,
       CAST(count(*) FILTER (WHERE p.maintenance) AS BIGINT) AS maintenance_events,
       CAST(sum({_cents('p.maintenance_cost')}) FILTER (WHERE p.maintenance) AS DOUBLE) / 100 AS maintenance_cost,
       CAST(sum(p.maintenance_time) FILTER (WHERE p.maintenance) AS BIGINT) AS maintenance_minutes
FROM clean_production p LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
GROUP BY p.machine_id, p.year, p.month
"""

BRANCH_DAILY_SUMMARY = CLEANED + f"""
SELECT m.factory_branch, p.production_date, CAST(count(*) AS BIGINT) AS facts,
       CAST(sum(p.units_produced) AS BIGINT) AS units, {_money_sum_2('p.production_value')} AS value
FROM clean_production p LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
GROUP BY m.factory_branch, p.production_date
"""

OPERATOR_OUTPUT = CLEANED + f"""
SELECT p.operator_id, any_value(o.operator_name) AS operator_name, CAST(count(*) AS BIGINT) AS facts,
       CAST(sum(p.units_produced) AS BIGINT) AS units, {_money_sum_2('p.production_value')} AS value
FROM clean_production p LEFT JOIN clean_operators o ON p.operator_id = o.operator_id
GROUP BY p.operator_id
"""

STATUS_BY_BRANCH = CLEANED + """
SELECT m.factory_branch, s.status_description, CAST(count(*) AS BIGINT) AS facts
FROM clean_production p
LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
LEFT JOIN clean_status s ON p.production_status = s.status_id
GROUP BY m.factory_branch, s.status_description
"""

MAINTENANCE_RATE_BY_MACHINE = CLEANED + f"""
SELECT machine_id, CAST(count(*) AS BIGINT) AS facts, CAST(count(maintenance) AS BIGINT) AS known,
       CAST(count(*) FILTER (WHERE maintenance) AS BIGINT) AS maintenance_events,
       {_round_ratio("count(*) FILTER (WHERE maintenance)", "count(maintenance)", 4)} AS maintenance_rate
FROM clean_production GROUP BY machine_id
"""

EFFICIENCY_BY_BRANCH = CLEANED + f"""
SELECT m.factory_branch,
       {_round_ratio("100 * sum(p.units_produced)", f"sum({_cents('p.production_value')})", 3)} AS production_efficiency
FROM clean_production p LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
GROUP BY m.factory_branch
"""

BRANCH_MONTHLY_MAINTENANCE = CLEANED + f"""
SELECT m.factory_branch, p.year, p.month, CAST(count(*) AS BIGINT) AS maintenance_events,
       {_money_sum_2('p.maintenance_cost')} AS maintenance_cost
FROM pm p LEFT JOIN clean_machines m ON p.machine_id = m.machine_id
GROUP BY m.factory_branch, p.year, p.month
"""

LATE_ARRIVALS_REPORT = """
WITH r AS (
  SELECT ingest_date,
         CASE WHEN regexp_full_match(trim(production_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(production_date), '%Y-%m-%d')::DATE END AS d
  FROM landed_records)
SELECT ingest_date, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS bad_dates,
       CAST(count(*) FILTER (WHERE ingest_date - d > 14) AS BIGINT) AS late_records,
       CAST(count(*) FILTER (WHERE ingest_date - d < 0) AS BIGINT) AS early_records,
       CAST(max(ingest_date - d) AS INTEGER) AS max_lag_days
FROM r GROUP BY ingest_date
"""

KEY_REPLACEMENTS = """
WITH l AS (
  SELECT message_key, kafka_offset, count(*) AS n,
         bool_or(contains(regexp_extract(file_name, '[^/]*$'), 'processed')) AS processed
  FROM landed_records GROUP BY message_key, kafka_offset),
k AS (
  SELECT message_key, count(*) AS landings, max(kafka_offset) AS latest_offset,
         arg_max(n, kafka_offset) AS latest_records, sum(n) AS all_records,
         arg_max(processed, kafka_offset) AS latest_processed
  FROM l GROUP BY message_key)
SELECT message_key, CAST(landings AS BIGINT) AS landings, latest_offset,
       CAST(latest_records AS BIGINT) AS latest_records,
       CAST(all_records - latest_records AS BIGINT) AS earlier_records, latest_processed
FROM k WHERE landings > 1
"""
