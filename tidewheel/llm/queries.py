"""Reports that each run one corpus operator on a data directory, using standard settings.

The directory contains the ``documents`` table and, for some reports, ``labels``, ``benchmark`` or
``pages``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, crc32, inline, lit, struct

from tidewheel.llm.decontamination import find_contamination
from tidewheel.llm.languages import fit_languages, identify_languages
from tidewheel.llm.mixing import mix_sources, compute_repetition_rates
from tidewheel.llm.near_duplicates import find_near_duplicate_groups
from tidewheel.llm.quality import evaluate_quality
from tidewheel.llm.repeats import remove_repeats
from tidewheel.llm.sharding import assign_shards
from tidewheel.llm.toxicity import fit_toxicity, score_toxicity
from tidewheel.llm.urls import ALLOW, BLOCK, evaluate_urls

N_SHARDS = 16

# Select the documents whose labels are held out from training for model evaluation.
TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"
LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"

# Site-level crawl rules, as (host, path, verdict).
SITE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table with all its columns; each operator selects the ones it needs."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels that are not held out."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels").where(f"NOT ({TOXICITY_HOLDOUT_FILTER})")
    return score_toxicity(docs, fit_toxicity(docs, labels)).selectExpr(
        "doc_id", f"{TOXICITY_HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and flag low-similarity predictions as rejected."""
    docs = load(spark, data_dir, "documents")
    model = fit_languages(docs.where(f"NOT ({LANGUAGE_HOLDOUT_FILTER})"))
    held_out = f"{LANGUAGE_HOLDOUT_FILTER} AS held_out"
    return identify_languages(docs, model).selectExpr(
        "doc_id", held_out, "nearest AS lang_pred", "score", "rejected"
    )


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Evaluate every page against ``SITE_RULES``, using the URL blocklist if no rule matches."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in SITE_RULES))
    rules = (
        pages.sparkSession.range(1)
        .select(inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    return evaluate_urls(pages, rules, blocklist)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and filter results for every document, using ``source`` as the host."""
    return evaluate_quality(load(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "host_rate", "host_rejected"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate spans of 100+ bytes removed from each document, and hash the remainder."""
    return remove_repeats(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark item."""
    docs, benchmark = (
        load(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 16 shards balanced by bytes, co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves every
    shard boundary.
    """
    checksum = crc32(coalesce("text", lit("")))
    docs = load(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, N_SHARDS).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law"),
        *("shard", "slot", "int(NULL) AS grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    docs = load(spark, data_dir, "documents")
    return mix_sources(docs, compute_repetition_rates(docs), numbered=True)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=4
    )


# Reports whose only input is the data directory.
REPORTS = (
    benchmark_leaks,
    language_predictions,
    near_duplicate_components,
    quality_verdicts,
    repeated_bytes,
    shard_manifest,
    source_mixture,
    toxicity_scores,
)
