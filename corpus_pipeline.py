"""Turn raw documents into training tokens, stage by stage.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps,
with the same columns; the last returns tokens. Stages are written and read
again in between, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import language_id, mixing, near_dedup, pii, tokenizer
from plantflow.llm.common import cut_lineage, read_corpus, without
from plantflow.llm.queries import piece_model
from plantflow.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    rejected = language_id.identify_languages(docs).where("not identified").select("doc_id")
    return without(docs, "doc_id", cut_lineage(rejected.distinct()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    copies = near_dedup.near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return without(docs, "doc_id", cut_lineage(copies))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; n_chars follows the new text."""
    masked = pii.mask_personal_data(docs, pii.fit_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Even out the sources: every document stays, those of smaller sources come up to twice."""
    return mixing.repeated(docs, mixing.mix_sources(docs, budget_share=None, max_epochs=2.0))


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return tokenizer.tokenise(docs, piece_model())


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table of ``source_dir``."""
    docs, folder = read_corpus(spark, source_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
