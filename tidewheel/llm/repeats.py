"""Deduplicate long repeated substrings across a corpus using prefix-free parsing.

The dictionary and the parse are sharded by trigger: a shard holds the phrases that end in its
triggers and the parse suffixes that begin with them. Suffixes with a common prefix of the repeat
length have the same first trigger, so they are adjacent in one shard's suffix order. A trigger
that occurs once cannot be part of a repeat, so its context is never sorted. Matching within a
shard compares exact bytes; trigger hashes only determine the partitioning.

See the ``prefix_free`` and ``suffix_order`` kernels for terminology.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
    zip_with,
)

from tidewheel.llm.frames import salted_join
from tidewheel.llm.kernels import prefix_free, suffix_order
from tidewheel.llm.kernels.prefix_free import HASHED_BYTES, PrefixFreeParser
from tidewheel.session import MIN_SPLIT_ROWS, checkpointed

MIN_LENGTH, MAX_LENGTH = 2 * HASHED_BYTES, 256
# Maximum number N of triggers to spread across shards. Any other has under 1/N of all contexts.
MAX_FREQUENT_TRIGGERS = 250_000
# Minimum number of occurrences in the sample for a trigger to count as frequent.
_SAMPLED_OCCURRENCES = 32

_OCCURRENCE_SCHEMA = "doc_id bigint, trigger bigint"
_CONTEXT_SCHEMA = "shard int, doc_id bigint, text_hash int, position int, lead int, tail int, context binary"
_RANGE_SCHEMA = "doc_id bigint, text_hash int, start bigint, end bigint"


def remove_repeats(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Substrings may overlap, never
    span documents, and are matched against the original input. Texts are processed as UTF-8 bytes
    without truncation, so a removed range may split a multi-byte character.

    Null text is treated as empty. Each input row produces one output row, and empty input produces
    none. Duplicate rows are treated as one document and get the same result; different texts with
    the same id are ordered by hash. Rows with a null id cannot be ordered, so they are left intact
    and cause no removals elsewhere. Other columns are ignored.

    Returns:
        ``doc_id``, ``n_bytes``, ``removed`` (sorted, merged ranges with ``start`` and exclusive
        ``end``) and ``kept`` (the remaining bytes).
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(
            f"length must be between {MIN_LENGTH} and {MAX_LENGTH}, not {length}"
        )
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    # All downstream steps reuse this join unfiltered, so the texts are shuffled only once.
    corpus = _join_by_document(texts, _find_exact_duplicates(texts, length)).select(
        "doc_id",
        "text",
        # This hash only needs to distinguish texts with the same id.
        F.hash("text").alias("text_hash"),
        expr("array_contains(copies, hash(text)) IS TRUE").alias("is_copy"),
    )
    originals = corpus.selectExpr(
        "doc_id", "text_hash", "IF(doc_id IS NULL OR is_copy, NULL, text) AS text"
    )
    parser = PrefixFreeParser(length)
    ranges = _find_repeated_ranges(
        originals, parser, _find_frequent_triggers(texts, parser)
    )

    n_bytes = F.length("text").cast("bigint")
    full_range = array(
        struct(lit(0).cast("bigint").alias("start"), n_bytes.alias("end"))
    )
    text_ranges = coalesce(col("runs")[col("text_hash")], array())
    annotated = _join_by_document(corpus, _merge_ranges(ranges)).withColumn(
        "removed", when(col("is_copy"), full_range).otherwise(text_ranges)
    )
    remaining = _remove_byte_ranges(col("text"), col("removed"))
    return annotated.select(
        "doc_id", n_bytes.alias("n_bytes"), "removed", remaining.alias("kept")
    )


def _join_by_document(texts: DataFrame, doc_metadata: DataFrame) -> DataFrame:
    """Left-join one small row per document, using a hash join to avoid sorting the texts."""
    return texts.join(doc_metadata.hint("shuffle_hash"), "doc_id", "left")


def _find_exact_duplicates(texts: DataFrame, length: int) -> DataFrame:
    """Return, per id, the hashes of texts also found under a smaller id. These skip parsing."""
    digests = checkpointed(
        texts.where(
            col("doc_id").isNotNull() & (F.length("text") >= length)
        ).selectExpr(
            "doc_id", "hash(text) AS text_hash", "unhex(sha2(text, 256)) AS digest"
        )
    )
    stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    matches = salted_join(digests, checkpointed(stats.where("n > 1")), "digest")
    duplicates = matches.where("doc_id > first")
    return duplicates.groupBy("doc_id").agg(collect_set("text_hash").alias("copies"))


def _find_frequent_triggers(texts: DataFrame, parser: PrefixFreeParser) -> np.ndarray:
    """Return the triggers that are too frequent for one shard, in ascending order.

    Sampling is sufficient because the result only affects load balancing.
    """
    max_per_shard = MIN_SPLIT_ROWS.get(texts.sparkSession) / 4
    sample = texts.sample(min(1.0, _SAMPLED_OCCURRENCES / max_per_shard), seed=0)
    frequent = (
        _find_trigger_occurrences(sample, parser, skip=np.zeros(0, np.int64))
        .groupBy("trigger")
        .count()
        .where(col("count") >= _SAMPLED_OCCURRENCES)
        .orderBy(desc("count"))
        .limit(MAX_FREQUENT_TRIGGERS)
    )
    return np.sort(frequent.toArrow()["trigger"].to_numpy())


def _find_trigger_occurrences(
    texts: DataFrame, parser: PrefixFreeParser, skip: np.ndarray
) -> DataFrame:
    find_occurrences = partial(
        prefix_free.trigger_occurrences, parser=parser, skip=skip
    )
    return texts.select("doc_id", "text").mapInArrow(
        find_occurrences, _OCCURRENCE_SCHEMA
    )


def _find_repeated_ranges(
    originals: DataFrame, parser: PrefixFreeParser, frequent: np.ndarray
) -> DataFrame:
    """Return possibly overlapping ranges whose union is exactly the bytes to remove."""
    shared_triggers = (
        _find_trigger_occurrences(originals, parser, skip=frequent)
        .withColumn("n", count("*").over(Window.partitionBy("trigger")))
        .where("n > 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("trigger").alias("shared"))
    )
    extract_contexts = partial(
        prefix_free.repeatable_contexts, parser=parser, frequent=frequent
    )
    return (
        _join_by_document(originals, shared_triggers)
        # Row order determines which duplicates a task resolves. Sort so retries are deterministic.
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(extract_contexts, _CONTEXT_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(suffix_order.repeated_ranges, parser=parser), _RANGE_SCHEMA)
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into ``runs``, a per-id map of text hash to ranges."""
    keys = ["doc_id", "text_hash"]
    window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def collect_at_run_starts(column: str) -> Column:
        return expr(f"sort_array(collect_list(IF(start <= reached, NULL, {column})))")

    return (
        ranges.repartition("doc_id")
        .withColumn("reached", F.max("end").over(window))
        .groupBy(*keys)
        .agg(
            collect_at_run_starts("start").alias("start"),
            array_append(collect_at_run_starts("reached"), F.max("end")).alias("end"),
        )
        .select(
            "doc_id", struct("text_hash", arrays_zip("start", "end")).alias("entry")
        )
        .groupBy("doc_id")
        .agg(map_from_entries(collect_list("entry")).alias("runs"))
    )


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Concatenate the bytes outside ``ranges``, via strings so that Spark takes linear time."""
    segments = zip_with(
        array_prepend(ranges["end"], lit(0).cast("bigint")),
        array_append(ranges["start"], F.length(data).cast("bigint")),
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")
