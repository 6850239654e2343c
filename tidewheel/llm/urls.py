"""Allow or block pages by URL, using site-level rules and a blocklist of individual URLs.

Rules and blocklisted URLs are keys in one lookup table, which may be of any size. Each page
generates a few candidate keys. A blocked Bloom filter discards most of them map-side, and only the
possible hits are shuffled into an exact hash join, which removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tidewheel.llm.bloom import BlockedBloomFilter
from tidewheel.llm.frames import salted_join
from tidewheel.session import checkpointed

ALLOW, BLOCK = "allow", "block"
# Maximum rule length. This bounds the number of candidate keys per page.
MAX_RULE_LENGTH = 2048
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|\z)"


def extract_host(url: Column) -> Column:
    """Return the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return _ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters, ``.``
    segments and redundant slashes, and sorts the query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?\z", ""
    )
    segments = F.filter(
        split(extract_path(url), "/"), lambda segment: ~segment.isin("", ".")
    )
    parameters = F.filter(
        split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    base_url = concat(host, lit("/"), array_join(segments, "/"))
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", base_url, query))


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Assign each page a verdict from its matching rule, falling back to the blocklist.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, and block rules win ties. A page with no matching rule is blocked
    if its canonical URL is blocklisted. A URL that is null or has no ``://`` has an empty host and
    path, and is allowed. URLs may be of any length.

    Each page row produces one output row, even if its id is null or duplicated. Rules with a null
    field or an empty host, and blocklisted URLs without a host, are ignored; duplicates count once.
    Any of the inputs may be empty, and their other columns are ignored.

    Args:
        pages: ``page_id`` and ``url``.
        rules: ``host``, ``path`` (empty or starting with ``/``) and ``verdict``.
        blocklist: the ``url`` of each individual page to block, not necessarily canonical.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (its host and path, or null), ``verdict``,
        ``listed`` and ``canonical_url``.

    Raises:
        ValueError: if a rule is longer than ``MAX_RULE_LENGTH`` or has an unknown verdict.
    """
    rules = rules.select(_ascii_lower(col("host")).alias("host"), "path", "verdict")
    rules = rules.dropna().where("host != ''")
    lookup = checkpointed(_build_verdict_lookup(rules, blocklist))
    url = col("url")
    parsed = pages.select(
        struct("page_id", "url").alias("page"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )

    keys = array_append(_candidate_rule_keys(rules), _url_key(col("canonical_url")))
    candidates = parsed.select("page", explode(keys).alias("key"))
    bloom_hits = checkpointed(
        BlockedBloomFilter.of(lookup, "key").possible_hits(candidates, "key")
    )
    is_rule = col("verdict").isNotNull()
    precedence = struct(F.length("key"), col("verdict") == BLOCK, "key", "verdict")
    matches = (
        salted_join(bloom_hits, lookup.hint("shuffle_hash"), "key")
        .groupBy("page")
        .agg(
            F.max(when(is_rule, precedence)).alias("best"),
            bool_or(~is_rule).alias("listed"),
        )
    )

    is_blocklisted = coalesce("listed", lit(False))
    return parsed.join(matches, "page", "left").select(
        "page.page_id",
        "host",
        "path",
        col("best.key").alias("rule"),
        coalesce("best.verdict", when(is_blocklisted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        is_blocklisted.alias("listed"),
        "canonical_url",
    )


def _build_verdict_lookup(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Build a lookup table of ``key`` and ``verdict``, with a null verdict for blocklisted URLs."""
    rule_entries = rules.select(concat("host", "path").alias("key"), "verdict")
    url_entries = blocklist.select(_url_key(canonical_url(col("url"))).alias("key"))
    return rule_entries.unionByName(url_entries, allowMissingColumns=True).distinct()


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Return a page's candidate rule keys for the host depths and path lengths in ``rules``."""
    is_valid = col("verdict").isin(ALLOW, BLOCK) & (
        F.length(concat("host", "path")) <= MAX_RULE_LENGTH
    )
    n_invalid, depths, path_lengths = rules.agg(
        count_if(~is_valid),
        collect_set(when(is_valid, size(split("host", r"\.")))),
        collect_set(when(is_valid, F.length("path"))),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules are too long, or neither {ALLOW} nor {BLOCK}"
        )

    def build_keys(depth: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -depth)
        prefix_lengths = lit(path_lengths).cast("array<int>")
        return transform(
            prefix_lengths, lambda length: concat(domain, left("path", length))
        )

    return array_distinct(
        flatten(transform(lit(depths).cast("array<int>"), build_keys))
    )


def _url_key(canonical: Column) -> Column:
    """Build a URL's lookup key. Hosts never start with a slash, so it cannot equal a rule key."""
    return concat(lit("//"), canonical)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
