"""Document-level quality rules, and rejection of hosts with high failure rates.

Each host's failure rate is shrunk towards a beta prior fitted across all hosts. A small host is
therefore not rejected over a few bad pages, while a host with many failures is rejected entirely,
including its pages that pass the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
)

from tidewheel.llm.frames import let
from tidewheel.operators.joins import join_lookup_table
from tidewheel.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Length of the word n-grams that count as repetition when they occur more than once in a text.
PHRASE_WORDS = 3
# Bounds on the prior's weight (alpha + beta), expressed as a pseudo-count of documents per host.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Attributes:
        min_words: documents with fewer words are dropped.
        max_repeat_percent: documents with a higher percentage of words in repeated n-grams are
            dropped.
        max_symbol_percent: documents with a higher percentage of symbols among their word
            characters count as failures for their host.
        max_duplicate_line_percent: documents with a higher percentage of duplicate lines count as
            failures for their host.
        max_host_rate: hosts with a higher smoothed failure rate are rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_host_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on :func:`compute_document_metrics` output."""

        def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
            return 100 * F.col(count_col) > percent * F.col(total_col)

        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "symbol_heavy": exceeds_percent(
                "n_symbols", self.max_symbol_percent, "word_chars"
            ),
            "repeats_lines": exceeds_percent(
                "n_dup_lines", self.max_duplicate_line_percent, "n_lines"
            ),
        }


DEFAULT_RULES = QualityRules()


def compute_document_metrics(docs: DataFrame, *, host: str = "source") -> DataFrame:
    """Return each row's ``doc_id`` and ``host`` with the metrics used by the quality rules.

    The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (those duplicating an earlier line) and ``n_repeat_words``
    (words in an n-gram that occurs more than once). All are zero for a null text.
    """
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        "doc_id",
        expr(host).alias("host"),
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(col.cast("bigint").alias(name) for name, col in metrics.items()),
    )


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the output of :func:`compute_document_metrics` to one row per non-null host.

    Returns:
        ``host``, ``n_documents``, ``n_failed``, a failure count per rule, ``host_rate`` (the
        posterior mean failure rate) and ``host_rejected``.
    """
    failures = rules.failures()
    hosts = checkpointed(
        metrics.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            count_if(greatest(*failures.values())).alias("n_failed"),
            *(
                count_if(condition).alias(f"n_{name}")
                for name, condition in failures.items()
            ),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    return hosts.withColumns(
        {"host_rate": rate, "host_rejected": rate > rules.max_host_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit alpha and beta to per-host ``n_failed`` and ``n_documents`` by the method of moments.

    Only variance beyond sampling noise is attributed to differences between hosts. Hosts are
    weighted equally, so the largest one does not dominate the prior.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    moments = hosts.agg(avg(rate), var_pop(rate), avg(1 / F.col("n_documents"))).first()
    mean, variance, mean_inverse_count = (moment or 0.0 for moment in moments)
    sampling_variance = mean * (1 - mean) * mean_inverse_count
    weight = MAX_PRIOR_WEIGHT
    if variance > sampling_variance and mean_inverse_count < 1:
        weight = (mean * (1 - mean) - variance) / (variance - sampling_variance)
    weight = min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, *, host: str = "source"
) -> DataFrame:
    """Mark documents as kept unless they are too short, repetitive or from a rejected host.

    Texts are never truncated; null or empty texts are too short. Documents with a null host skip
    the host check. Values exactly at a threshold pass. Each input row is counted and produces one
    output row, even if its id is null or duplicated, and empty input produces empty output. Other
    columns are ignored.

    Args:
        host: a SQL expression for a document's domain.

    Returns:
        The columns of :func:`compute_document_metrics`, ``host_rate``, ``host_rejected``,
        ``base_failed`` (too short or repetitive) and ``kept``.
    """
    metrics = checkpointed(compute_document_metrics(docs, host=host))
    host_results = evaluate_hosts(metrics, rules).select(
        "host", "host_rate", "host_rejected"
    )
    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    rejected = coalesce("host_rejected", lit(False))
    return join_lookup_table(metrics, host_results, ["host"]).withColumns(
        {
            "host_rejected": rejected,
            "base_failed": base_failed,
            "kept": ~(base_failed | rejected),
        }
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so duplicates are adjacent."""
    n_ngrams = size(words) - PHRASE_WORDS + 1

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(PHRASE_WORDS))
        )
        return struct(ngram.alias("phrase"), start.alias("at"))

    def count_covered_words(ngrams: Column) -> Column:
        indices = sequence(lit(1), n_ngrams - 1)
        duplicate_indices = F.filter(
            indices, lambda i: ngrams[i]["phrase"] == ngrams[i - 1]["phrase"]
        )

        def get_word_positions(index: Column) -> Column:
            starts = (ngrams[index - 1]["at"], ngrams[index]["at"])
            return array(
                *(start + offset for start in starts for offset in range(PHRASE_WORDS))
            )

        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    sorted_ngrams = sort_array(transform(sequence(lit(0), n_ngrams - 1), build_ngram))
    return when(n_ngrams > 1, let(sorted_ngrams, count_covered_words)).otherwise(0)
