"""Jobs that apply the corpus operators to whole tables; each takes a session and a folder of tables."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import (
    collocations, fingerprints, language_id, mixing, near_dedup, periodic_runs, pii, quality_classifier, token_files, tokenizer, toxicity, url_filter,
)
from plantflow.llm import quality_rules as rules
from plantflow.llm.common import read_corpus
from plantflow.session import new_run_dir

URL_RULES = (
    url_filter.UrlRule("com/", allow=True),
    url_filter.UrlRule("example.com/en/", allow=False),
    url_filter.UrlRule("www.example.com/en/", allow=True),
    url_filter.UrlRule("net/es/", allow=False),
    url_filter.UrlRule("net/fr/", allow=False),
)


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the base limits and the learned quality rules."""
    return rules.quality_rules(read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "labels"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from trusted good ones."""
    return quality_classifier.quality_scores(read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "labels"))


def judge_page_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Allow or block every page by URL rules, then by the list of blocked addresses."""
    return url_filter.judge_urls(pages, listed, URL_RULES)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from its text, declared language and source."""
    return language_id.identify_languages(read_corpus(spark, source_dir, "documents"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, from its markup, address suffix and host as well as its text."""
    pages = read_corpus(spark, source_dir, "pages").select(
        "page_id", F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]+)""", 1), F.lit("")).alias("lang"),
        F.nullif(url_filter.host_of(F.col("url")), F.lit("")).alias("host"),
    )
    return language_id.identify_languages(pages, "page_id", "text", "lang", "host")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_corpus(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a mix that evens out its sources, none repeated more than 1.25 times."""
    return mixing.mix_sources(read_corpus(spark, source_dir, "documents"), max_epochs=1.25)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity probabilities for every document."""
    return toxicity.toxicity(read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "labels"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenised_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    done = tokenizer.tokenise(read_corpus(spark, source_dir, "documents"), piece_model())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return done.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.compare_with_edits(read_corpus(spark, source_dir, "documents"))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches counted by kind, and all spans found."""
    docs = read_corpus(spark, source_dir, "documents")
    found = pii.personal_data(docs, pii.fit_field(docs))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(_written("certain"), 256).alias("base_sha256"), _written("spans").alias("spans"))


def word_run_digests(docs: DataFrame) -> DataFrame:
    """The repeating runs of words in every text: their number, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    # The longest run; of equally long ones that with the smallest start, then period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    written = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of every document to files, and tell from these where each document stands, its size and checksum."""
    path = new_run_dir(spark, "token-files")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_corpus(spark, source_dir, "documents"), path, model, end_id=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            at, raw = ids.offsets.to_pylist(), memoryview(ids.values.to_numpy().astype("<i4")).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([b - a for a, b in zip(at, at[1:])], pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, path).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_corpus(spark, source_dir, "documents"))
