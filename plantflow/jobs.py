"""Runnable jobs: each takes a SparkSession and a folder of source tables.

A job reads the tables it needs from ``<source_dir>/<name>.parquet``, does its
work on Spark, writes what it produces into a fresh run folder below the
session's work root (see ``plantflow.session``), and returns its result as a
DataFrame. Nothing is collected to the Spark driver except small job reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.operators import checks
from plantflow.plans import availability, cleaning, marts, quality, reports, risk, tracing, upkeep, workers
from plantflow.plans.refresh import REPORT_TABLE as REFRESH_REPORT
from plantflow.plans.refresh import refresh_tables as refresh_all
from plantflow.session import new_run_dir
from plantflow.sources import fields, landing, messages, repairs, seeds
from plantflow.sources.tables import read_table
from plantflow.sources.warehouse import Warehouse
from plantflow.streaming import ingest, monitors, stops, topic


def _store(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


# -- staging: the raw tables as the models read them ----------------------------


def stage_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw fact table, unchanged."""
    return read_table(spark, source_dir, "production_list")


def stage_machines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw machine table, unchanged."""
    return read_table(spark, source_dir, "machine_list")


def stage_operators(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw worker table, unchanged."""
    return read_table(spark, source_dir, "operator_list")


def stage_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw status table, unchanged."""
    return read_table(spark, source_dir, "status_table")


# -- cleaned tables ---------------------------------------------------------------


def _cleaned(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four cleaned tables as lazy plans over the raw tables."""
    return {
        "clean_production": cleaning.clean_production(read_table(spark, source_dir, "production_list")),
        "clean_machines": cleaning.clean_machines(read_table(spark, source_dir, "machine_list")),
        "clean_operators": cleaning.clean_operators(read_table(spark, source_dir, "operator_list")),
        "clean_status": cleaning.clean_status(read_table(spark, source_dir, "status_table")),
    }


def _clean_job(name: str, raw: str, cleaner):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _store(spark, name).overwrite(name, cleaner(read_table(spark, source_dir, raw)))

    job.__name__ = name
    job.__doc__ = f"Store and return {name}: {cleaner.__doc__.splitlines()[0]}"
    return job


clean_production = _clean_job("clean_production", "production_list", cleaning.clean_production)
clean_machines = _clean_job("clean_machines", "machine_list", cleaning.clean_machines)
clean_operators = _clean_job("clean_operators", "operator_list", cleaning.clean_operators)
clean_status = _clean_job("clean_status", "status_table", cleaning.clean_status)


# -- marts ------------------------------------------------------------------------


# The cleaned dimensions each mart reads besides the cleaned facts, in argument order.
MART_DIMENSIONS = {
    "mart_production": ("clean_machines", "clean_operators", "clean_status"),
    "mart_produced_by_date": (),
    "mart_cost_maintenance_by_date": (),
    "mart_count_status": ("clean_status",),
    "mart_machine_cost": ("clean_machines",),
    "mart_machine_count": ("clean_machines",),
    "mart_avg_produced_by_day": (),
    "mart_produced_by_branch": ("clean_machines",),
    "mart_produced_by_operator": ("clean_operators",),
    "mart_production_efficiency": (),
    "mart_total_maintenance_by_machine": ("clean_machines",),
    "mart_total_value_produced": (),
    "mart_units_produced_by_machine": ("clean_machines",),
}


def _mart_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        c = _cleaned(spark, source_dir)
        mart = getattr(marts, name)(c["clean_production"], *[c[d] for d in MART_DIMENSIONS[name]])
        return _store(spark, name).overwrite(name, mart)

    job.__name__ = name
    job.__doc__ = f"Build, store and return {name}: {getattr(marts, name).__doc__.splitlines()[0]}"
    return job


mart_production = _mart_job("mart_production")
mart_produced_by_date = _mart_job("mart_produced_by_date")
mart_cost_maintenance_by_date = _mart_job("mart_cost_maintenance_by_date")
mart_count_status = _mart_job("mart_count_status")
mart_machine_cost = _mart_job("mart_machine_cost")
mart_machine_count = _mart_job("mart_machine_count")
mart_avg_produced_by_day = _mart_job("mart_avg_produced_by_day")
mart_produced_by_branch = _mart_job("mart_produced_by_branch")
mart_produced_by_operator = _mart_job("mart_produced_by_operator")
mart_production_efficiency = _mart_job("mart_production_efficiency")
mart_total_maintenance_by_machine = _mart_job("mart_total_maintenance_by_machine")
mart_total_value_produced = _mart_job("mart_total_value_produced")
mart_units_produced_by_machine = _mart_job("mart_units_produced_by_machine")


# -- data-quality checks -------------------------------------------------------------


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated tax IDs (CPF) in the raw worker table."""
    return checks.check_unique(read_table(spark, source_dir, "operator_list"), "operator_cpf")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw facts without a production id."""
    return checks.check_not_null(read_table(spark, source_dir, "production_list"), "production_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned factory branches outside Plant A, B and C."""
    machines = cleaning.clean_machines(read_table(spark, source_dir, "machine_list"))
    return checks.check_accepted_values(machines, "factory_branch", quality.ACCEPTED_BRANCHES)


def check_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned workers whose e-mail is not a well-formed address."""
    operators = cleaning.clean_operators(read_table(spark, source_dir, "operator_list"))
    return checks.check_pattern(operators, "operator_email", quality.EMAIL_PATTERN)


def check_scoped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null of units_produced on cleaned facts, only where units_produced > 0."""
    p = cleaning.clean_production(read_table(spark, source_dir, "production_list"))
    return checks.check_scoped(p, F.col("units_produced") > 0, checks.check_not_null, "units_produced")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cleaned tables, then run every declared check on them."""
    store = _store(spark, "quality_report")
    cleaned = {name: df for name, (df, _) in store.overwrite_all(_cleaned(spark, source_dir)).items()}
    return store.overwrite("quality_report", quality.quality_report(cleaned))


# -- reports ---------------------------------------------------------------------------


def orphan_facts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned facts whose machine, worker or status key is NULL or unknown."""
    c = _cleaned(spark, source_dir)
    return reports.orphan_facts_report(c["clean_production"], c["clean_machines"], c["clean_operators"], c["clean_status"])


def duplicate_production_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated production ids in the raw facts, and whether copies disagree."""
    return reports.duplicate_production_report(read_table(spark, source_dir, "production_list"))


def dimension_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated ids in the raw dimension tables with their distinct versions."""
    return reports.dimension_conflicts(
        read_table(spark, source_dir, "machine_list"),
        read_table(spark, source_dir, "operator_list"),
        read_table(spark, source_dir, "status_table"),
    )


def _facts_and(name: str, *dims: str):
    builder = getattr(reports, name)

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        c = _cleaned(spark, source_dir)
        return builder(c["clean_production"], *[c[d] for d in dims])

    job.__name__ = name
    job.__doc__ = builder.__doc__
    return job


machine_monthly_summary = _facts_and("machine_monthly_summary", "clean_machines")
branch_daily_summary = _facts_and("branch_daily_summary", "clean_machines")
operator_output = _facts_and("operator_output", "clean_operators")
operator_monthly_summary = _facts_and("operator_monthly_summary", "clean_operators")
status_by_branch = _facts_and("status_by_branch", "clean_machines", "clean_status")
maintenance_rate_by_machine = _facts_and("maintenance_rate_by_machine")
efficiency_by_branch = _facts_and("efficiency_by_branch", "clean_machines")
branch_monthly_maintenance = _facts_and("branch_monthly_maintenance", "clean_machines")
approx_distinct_operators_by_machine = _facts_and("approx_distinct_operators_by_machine")
approx_value_quantiles_by_branch = _facts_and("approx_value_quantiles_by_branch", "clean_machines")


def maintenance_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a maintenance classifier on cleaned facts and score every machine."""
    c = _cleaned(spark, source_dir)
    store = _store(spark, "maintenance_risk_scores")
    facts = store.overwrite("clean_production", c["clean_production"])
    return store.overwrite("maintenance_risk_scores", risk.maintenance_risk_scores(facts, c["clean_machines"]))


def approx_distinct_ids_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw facts per production date with an estimate of distinct production ids."""
    return reports.approx_distinct_ids_by_day(read_table(spark, source_dir, "production_list"))


def duplicate_operator_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worker ids that share a tax ID, phone or e-mail, as groups."""
    return workers.duplicate_operator_groups(cleaning.clean_operators(read_table(spark, source_dir, "operator_list")))


def machine_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes that each machine spent in each status, by day."""
    statuses = cleaning.clean_status(read_table(spark, source_dir, "status_table"))
    return availability.machine_availability(read_table(spark, source_dir, "machine_status_log"), statuses)


def maintenance_due(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running time of each machine since its last maintenance, and whether the next is due."""
    machines = cleaning.clean_machines(read_table(spark, source_dir, "machine_list"))
    return upkeep.maintenance_due(read_table(spark, source_dir, "machine_status_log"), machines)


def message_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field that producers send, with its types and when they were seen."""
    return fields.message_fields(read_table(spark, source_dir, "raw_messages"))


def trace_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every message of the topic."""
    return tracing.trace_messages(read_table(spark, source_dir, "raw_messages"))


def restated_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production dates whose figures change when the latest 15 days of landings are loaded."""
    facts = read_table(spark, source_dir, "production_list")
    landed = read_table(spark, source_dir, "landed_records")
    late = landing.load_to_raw(_store(spark, "restated_days"), landed, landing.latest_ingest_date(landed))
    return tracing.restated_days(cleaning.clean_production(facts), cleaning.clean_production(facts.unionByName(late)))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing date, records that arrived more than 14 days after production."""
    return reports.late_arrivals_report(read_table(spark, source_dir, "landed_records"))


def load_rejects_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing date and failing column, landed records that cannot be typed."""
    landed = read_table(spark, source_dir, "landed_records")
    return reports.load_rejects_report(landing.conform_records(landed, keep=("ingest_date",)))


def key_replacements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message keys landed more than once."""
    return reports.key_replacements(read_table(spark, source_dir, "landed_records"))



# -- messages and the landing zone --------------------------------------------------------


def decode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per record of every well-formed message of the topic."""
    return messages.decode_messages(read_table(spark, source_dir, "raw_messages"))


def message_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the messages that cannot be landed, with the reason."""
    rejects = messages.message_rejects(read_table(spark, source_dir, "raw_messages"))
    return _store(spark, "message_rejects").overwrite("message_rejects", rejects)


def conform_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records typed as raw facts, each marked with its first failing column."""
    return landing.conform_records(read_table(spark, source_dir, "landed_records"))


def land_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the topic's valid records by key date and return the landing zone."""
    path = _store(spark, "land_records").path("landing")
    landing.land_records(messages.landable_records(read_table(spark, source_dir, "raw_messages")), path)
    return landing.read_landing(spark, path).drop("file_name")


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending landed records of each key's latest landing."""
    return landing.latest_per_key(read_table(spark, source_dir, "landed_records"))


def scan_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records of the latest landing date and the 14 days before it."""
    landed = read_table(spark, source_dir, "landed_records")
    return landing.scan_lookback(landed, landing.latest_ingest_date(landed))


def load_new_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the landing zone: rows of files not loaded before.

    The rows are stored downstream first; only then are their files recorded,
    so a second run over the same files reads nothing.
    """
    store = _store(spark, "load_new_files")
    ledger = landing.FileLedger(store, "new_rows")
    rows = ledger.unloaded(read_table(spark, source_dir, "landed_records"))
    ledger.record(rows, "run-1")
    store.append_batch("new_rows", rows, "run-1")
    return store.read_batch("new_rows", "run-1", schemas.LANDED_RECORDS)


def _loaded_store(spark: SparkSession, source_dir: str, label: str):
    store = _store(spark, label)
    seeds.bootstrap_tables(spark, store, {n: read_table(spark, source_dir, n) for n in schemas.RAW_TABLES})
    landed = read_table(spark, source_dir, "landed_records")
    as_of = landing.latest_ingest_date(landed)
    appended = landing.load_to_raw(store, landed, as_of)
    return store, appended


def load_to_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows appended to the raw facts from the 15 days up to the latest landing."""
    return _loaded_store(spark, source_dir, "load_to_raw")[1]


def append_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw fact table after appending the latest 15 days of landings."""
    store, _ = _loaded_store(spark, source_dir, "append_facts")
    return store.read("production_list", schemas.PRODUCTION_LIST)


def repair_rejected_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected records of each key's latest landing, repaired where another spelling explains them."""
    store = _store(spark, "repair_rejected_records")
    store.replace_with_batch("production_list", read_table(spark, source_dir, "production_list"), "seed")
    return repairs.repair_rejected(store, read_table(spark, source_dir, "landed_records"))


def bootstrap_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed a new store's four raw tables from the given tables."""
    store = _store(spark, "bootstrap_tables")
    return seeds.bootstrap_tables(spark, store, {n: read_table(spark, source_dir, n) for n in schemas.RAW_TABLES})


def refresh_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed a new store from the given tables and rebuild every derived table."""
    store = _store(spark, "refresh_tables")
    seeds.bootstrap_tables(spark, store, {n: read_table(spark, source_dir, n) for n in schemas.RAW_TABLES})
    return refresh_all(spark, store)


def export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the worker table as CSV and return what the files hold."""
    path = _store(spark, "export_csv").path("operator_list_csv")
    seeds.export_csv(read_table(spark, source_dir, "operator_list"), path, "overwrite")
    return seeds.read_csv(spark, path, schemas.OPERATOR_LIST)


def read_with_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the dimensions from the source folder, else from CSV exports."""
    csv_dir = _store(spark, "read_with_fallback").path("csv")
    _, report = seeds.read_with_fallback(spark, lambda n: read_table(spark, source_dir, n), csv_dir)
    return report


def publish_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the raw facts into topic messages and store them as a topic-shaped table."""
    out = messages.publish_batches(read_table(spark, source_dir, "production_list"))
    return _store(spark, "publish_batches").overwrite("topic", out)


# -- streaming -------------------------------------------------------------------------------


def _archive(spark: SparkSession, source_dir: str, store: Warehouse) -> topic.TopicSource:
    """Replay the given topic messages through a topic archive of 400-message segments."""
    path = store.path("topic_archive")
    topic.archive_topic(read_table(spark, source_dir, "raw_messages"), path)
    return topic.TopicSource.archive(path)


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the topic in batches of at most 400 messages; return what was delivered."""
    store = _store(spark, "read_messages")
    source = _archive(spark, source_dir, store)
    out = store.path("messages")
    _await(ingest.read_messages(spark, source, out, store.path("_checkpoints/messages")))
    return spark.read.parquet(out).select(*ingest.RAW_COLUMNS)


STREAM_INGEST_COLUMNS = schemas.DECODED_FIELDS.fieldNames() + [
    "message_key", "kafka_partition", "kafka_offset", "record_index", "ingest_date",
]


def _ingest(spark: SparkSession, source_dir: str, store: Warehouse) -> str:
    source = _archive(spark, source_dir, store)
    landing_path = store.path("landing")
    _await(*ingest.stream_ingest(spark, source, landing_path, store.path("message_rejects"), store.path("_checkpoints/ingest")))
    return landing_path


def stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the topic as a stream and return the landed records."""
    store = _store(spark, "stream_ingest")
    landing_path = _ingest(spark, source_dir, store)
    return spark.read.schema(schemas.LANDING_FILES).parquet(landing_path).select(*STREAM_INGEST_COLUMNS)


def stream_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the topic, load it into the raw facts and rebuild every derived table.

    The load date is the latest valid key date in the topic. Returns the row
    count of the four raw tables and the eighteen derived tables.
    """
    store = _store(spark, "stream_refresh")
    seeds.bootstrap_tables(spark, store, {n: read_table(spark, source_dir, n) for n in schemas.RAW_TABLES})
    raw = read_table(spark, source_dir, "raw_messages")
    as_of = messages.classify(raw).agg(F.max("ingest_date")).first()[0]
    landing_path = _ingest(spark, source_dir, store)
    _await(ingest.load_landing_stream(spark, store, landing_path, store.path("_checkpoints/load"), as_of))
    raw_counts = spark.createDataFrame(
        [(n, store.read(n).count()) for n in schemas.RAW_TABLES], "table_name string, row_count bigint"
    )
    return raw_counts.unionByName(store.read(REFRESH_REPORT))


def _monitor(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        store = _store(spark, name)
        source = _archive(spark, source_dir, store)
        path = store.path(name)
        _await(monitors.run_monitor(spark, name, source, path, store.path(f"_checkpoints/{name}")))
        return monitors.current_totals(spark, name, path)

    job.__name__ = name
    job.__doc__ = f"Run the {name} monitor over the whole topic and return its latest totals."
    return job


stream_arrivals_by_day = _monitor("stream_arrivals_by_day")
stream_machine_activity = _monitor("stream_machine_activity")
stream_reject_counts = _monitor("stream_reject_counts")


def stream_machine_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow the status log, stored as files of at most 25,000 reports, and return every stop."""
    store = _store(spark, "stream_machine_stops")
    segments = store.path("status_log")
    read_table(spark, source_dir, "machine_status_log").write.option("maxRecordsPerFile", 25_000).parquet(segments)
    path = store.path("stops")
    _await(stops.follow_stops(stops.read_status_log(spark, segments), path, store.path("_checkpoints/stops")))
    return stops.current_stops(spark, path)
