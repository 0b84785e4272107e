"""plantflow: factory production analytics on Apache Spark.

Ingests batched JSON production records from a topic, lands them as
date-partitioned Parquet, loads them into a raw star schema, cleans and
deduplicates the records, builds reporting marts and runs data-quality
checks. Every step is a DataFrame transformation that Spark plans and runs
in parallel; only the small job reports reach the Spark driver.
"""

__version__ = "0.1.0"
