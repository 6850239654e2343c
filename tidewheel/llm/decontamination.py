"""Detect benchmark items in documents, even with numbers, names or units substituted.

Both sides are split into sliding token windows (n-grams), in verbatim and template form, and
matched with a hash join. A Bloom filter of the benchmark's windows drops nearly all non-matching
windows before the shuffle. Matches that place an item at about the same document offset form an
*alignment*, which is scored on item coverage and on whether its slot substitutions are consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    length,
    lit,
    lower,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tidewheel.llm.bloom import BlockedBloomFilter
from tidewheel.llm.frames import (
    document_key,
    materialize_with_metrics,
    salted_join,
    get_unused_column_names,
)
from tidewheel.llm.templates import NAME, is_slot, build_template, tokenize
from tidewheel.operators.joins import join_lookup_table, estimate_size_bytes
from tidewheel.operators.rows import split_by
from tidewheel.session import checkpointed

VERBATIM = "verbatim"
REPARAMETERISED = "reparameterised"
# Minimum number of non-placeholder words for a template window to be informative.
MIN_FIXED_WORDS = 2
# Maximum offset gap, in inserted or deleted tokens, between windows of the same alignment.
MAX_SHIFT = 4
# An alignment that covers this fraction of an item needs only this many exact token matches.
WHOLE_ITEM_SHARE, WHOLE_ITEM_TOKENS = 0.9, 4
# Windows shared by more items are boilerplate: an instruction, or a passage with many questions.
MAX_ITEMS_PER_WINDOW = 16
# Boilerplate of at least this multiple of ``min_tokens`` counts as a passage, not an instruction.
PASSAGE_FACTOR = 2
# Minimum total token characters for an item shorter than a window, to exclude common phrases.
MIN_ITEM_CHARACTERS = 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 6, min_tokens: int = 12
) -> DataFrame:
    """Flag each document that contains a benchmark item or a passage from one.

    Case and punctuation are ignored. There are two match types. An alignment is ``verbatim`` if
    unchanged windows cover ``min_tokens`` of the item, or all of it. It is ``reparameterised`` if
    ``min_tokens`` tokens are equal or the item is nearly covered, and its slot substitutions are
    consistent: a repeated value always has the same replacement, and distinct names stay distinct.
    Boilerplate (text shared by many items) matches on its own if it spans twice ``min_tokens`` or
    nearly covers the item. Shorter boilerplate counts only alongside an item-specific match.

    In scripts without spaces, such as Chinese, each letter is a token. An item with fewer than
    ``window`` tokens is matched whole, provided its tokens total at least ``MIN_ITEM_CHARACTERS``.

    Texts are never truncated. A null document or item matches nothing. Each document row produces
    one output row, even if its id is null or duplicated. Items are deduplicated by text, keeping
    the smallest id. Either input may be empty, and extra columns are ignored.

    Args:
        benchmark: a DataFrame with the columns ``item_id`` and ``text``.

    Returns:
        ``doc_id``, ``contaminated`` and ``n_items``. For the item with the highest coverage (ties
        broken by smallest id): ``item_id``, ``match``, ``coverage`` (the fraction of its tokens
        covered) and ``n_changed_slots``. These four are null for a clean document.
    """
    matches = _find_matches(docs, benchmark, window, min_tokens)
    return (
        docs.select(document_key().alias("key"))
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            isnotnull("n_items").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            *(
                f"best.{name}"
                for name in ("item_id", "match", "coverage", "n_changed_slots")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 6, min_tokens: int = 12
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags, preserving all columns."""
    (key_col,) = get_unused_column_names(docs, "key")
    matched_keys = (
        _find_matches(docs, benchmark, window, min_tokens).select("key").toDF(key_col)
    )
    matched_keys, (n_bytes,) = materialize_with_metrics(
        matched_keys, checkpointed, estimate_size_bytes([key_col])
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    return join_lookup_table(
        keyed_docs, matched_keys, [key_col], "left_anti", n_bytes=n_bytes
    ).drop(key_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Return ``key``, ``n_items`` and the ``best`` match for each contaminated document."""
    if not MIN_FIXED_WORDS <= window <= min_tokens:
        raise ValueError(
            f"window must be between {MIN_FIXED_WORDS} and min_tokens, not {window}"
        )
    index, (n_rows,) = materialize_with_metrics(
        _build_item_windows(benchmark, window), checkpointed, count("*")
    )
    index, (item_widths, n_boilerplate) = materialize_with_metrics(
        _flag_boilerplate(index, n_rows),
        checkpointed,
        collect_set(size("wanted")),
        count_if("is_boilerplate"),
    )
    bloom = BlockedBloomFilter.of(index, "fingerprint", bits_per_key=64, n_rows=n_rows)
    widths = {window, *item_widths}
    candidates = bloom.possible_hits(
        _fingerprint_windows(docs, lit(sorted(widths)), window), "fingerprint"
    )
    candidates = candidates.select(
        "key", "fingerprint", "at", _slice_window("words").alias("found")
    )
    windows = checkpointed(candidates)

    boilerplate, item_specific = split_by(index, "is_boilerplate")
    hits = salted_join(windows, item_specific.hint("shuffle_hash"), "fingerprint")
    if not n_boilerplate:
        return _find_item_matches(hits, min_tokens)

    # Join boilerplate per item only for document-item pairs that already share another window.
    # Otherwise a common phrase would produce the cross product of its documents and items.
    seen_pairs = checkpointed(hits.select("key", "item").distinct())
    pair_boilerplate = salted_join(seen_pairs, boilerplate, "item")
    hits = hits.unionByName(pair_boilerplate.join(windows, ["key", "fingerprint"]))
    return (
        _find_item_matches(hits, min_tokens)
        .unionByName(
            _find_passage_matches(windows, boilerplate, seen_pairs, window, min_tokens)
        )
        .groupBy("key")
        .agg(F.sum("n_items").alias("n_items"), F.min("best").alias("best"))
    )


def _find_item_matches(hits: DataFrame, min_tokens: int) -> DataFrame:
    """Aggregate document-item window hits into ``n_items`` and ``best`` for each ``key``."""
    matches = _select_best_alignments(_build_alignments(hits), min_tokens)
    return matches.groupBy("key").agg(
        count("*").alias("n_items"), F.min("best").alias("best")
    )


def _find_passage_matches(
    windows: DataFrame,
    boilerplate: DataFrame,
    seen_pairs: DataFrame,
    window: int,
    min_tokens: int,
) -> DataFrame:
    """Return ``key``, ``n_items`` and ``best`` for items that match on boilerplate alone.

    Items with identical boilerplate are aligned as one *passage*, and documents with identical
    excerpts of it as one *quote*. The (``key``, ``item``) pairs in ``seen_pairs`` are excluded.
    """
    coverage_threshold = ceil(col("item.n_tokens") * WHOLE_ITEM_SHARE)
    required_tokens = least(lit(PASSAGE_FACTOR * min_tokens), coverage_threshold)
    items, passages = _group_by_window_pattern(
        boilerplate, "item", "item_at", "passage", window
    )
    items = items.withColumn("needed", required_tokens).where("n_spanned >= needed")
    passage_thresholds = items.groupBy("passage").agg(F.min("needed").alias("needed"))
    passages = checkpointed(
        passages.drop("n_spanned").join(passage_thresholds, "passage")
    )

    matched_windows = salted_join(
        windows, passages.select("fingerprint").distinct(), "fingerprint"
    )
    docs, quotes = _group_by_window_pattern(
        matched_windows, "key", "at", "quote", window
    )
    hits = salted_join(checkpointed(quotes), passages, "fingerprint").where(
        "n_spanned >= needed"
    )
    alignments = _build_alignments(
        hits.withColumnsRenamed({"quote": "key", "passage": "item"})
    )
    alignments = checkpointed(alignments.withColumnRenamed("item", "passage"))
    eligible = salted_join(alignments, items, "passage").where("n_covered >= needed")
    return _exclude_seen_items(
        docs,
        _select_best_alignments(eligible, min_tokens).withColumnRenamed("key", "quote"),
        seen_pairs,
    )


def _group_by_window_pattern(
    windows: DataFrame, id_col: str, offset_col: str, group_col: str, window: int
) -> tuple[DataFrame, DataFrame]:
    """Group the documents or items that have identical windows at the same relative offsets.

    Returns:
        The mapping from ``id_col`` to ``group_col``, and each group's windows. Both include
        ``n_spanned``, the number of tokens those windows cover.
    """
    by_id = Window.partitionBy(id_col)
    content_cols = windows.drop(id_col).columns
    gap = col(offset_col) - lag(offset_col).over(by_id.orderBy(offset_col))
    with_groups = checkpointed(
        windows.distinct()
        .withColumn(offset_col, col(offset_col) - F.min(offset_col).over(by_id))
        .withColumn("n_new", least(gap, lit(window)))
        .withColumn("n_spanned", F.sum("n_new").over(by_id))
        .withColumn(group_col, bit_xor(xxhash64(*content_cols)).over(by_id))
        .drop("n_new")
    )
    return (
        with_groups.select(id_col, group_col, "n_spanned").distinct(),
        with_groups.drop(id_col).distinct(),
    )


def _exclude_seen_items(
    docs: DataFrame, matches: DataFrame, seen_pairs: DataFrame
) -> DataFrame:
    """Return the match count and best match for each document's quote, excluding ``seen_pairs``.

    Matches are ranked once per quote to avoid joining each document to all of them.
    """
    by_quote = Window.partitionBy("quote")
    rank = row_number().over(by_quote.orderBy("best", "item"))
    ranked = checkpointed(
        matches.withColumns({"rank": rank, "n_items": count("*").over(by_quote)})
    )
    seen_ranks = (
        join_lookup_table(
            seen_pairs.join(docs, "key"), ranked, ["quote", "item"], "inner"
        )
        .groupBy("key")
        .agg(collect_list("rank").alias("taken"))
    )
    excluded = coalesce("taken", array())
    best_rank = array_min(array_except(sequence(lit(1), size(excluded) + 1), excluded))
    docs_with_rank = docs.join(seen_ranks, "key", "left").withColumn("rank", best_rank)
    return join_lookup_table(docs_with_rank, ranked, ["quote", "rank"], "inner").select(
        "key", (col("n_items") - size(excluded)).alias("n_items"), "best"
    )


def _select_best_alignments(alignments: DataFrame, min_tokens: int) -> DataFrame:
    """Return the ``best`` alignment for each matching (``key``, ``item``) pair."""
    coverage = col("n_covered") / col("item.n_tokens")
    is_verbatim = col("n_verbatim") >= least(lit(min_tokens), "item.n_tokens")
    required_tokens = when(coverage >= WHOLE_ITEM_SHARE, WHOLE_ITEM_TOKENS).otherwise(
        min_tokens
    )
    meets_threshold = col("n_equal") >= required_tokens
    is_reparameterised = (
        meets_threshold & col("is_consistent") & (col("n_changed_slots") > 0)
    )
    match_type = when(is_reparameterised, REPARAMETERISED).when(is_verbatim, VERBATIM)
    sort_key = struct(
        -coverage,
        "item.item_id",
        "n_changed_slots",
        "match",
        coverage.alias("coverage"),
    )
    return (
        alignments.withColumn("match", match_type)
        .where("match IS NOT NULL")
        .groupBy("key", "item")
        .agg(F.min(sort_key).alias("best"))
    )


def _fingerprint_windows(docs: DataFrame, widths: Column, window: int) -> DataFrame:
    """Return a verbatim and a template ``fingerprint`` row for each ``width`` and offset ``at``.

    Args:
        widths: an array of window sizes up to ``window``. It may reference the ``words`` column.
    """
    tokens = col("tokens")
    words = col("words")
    offset = col("at")
    width = col("width")
    n_windows = size(words) - width + 1
    verbatim_hash, template_hash = (
        xxhash64(*(when(width > i, col(column)[offset + i]) for i in range(window)))
        for column in ("words", "template")
    )
    return (
        docs.select(document_key().alias("key"), tokenize(col("text")).alias("tokens"))
        .withColumn("words", transform(tokens, lower))
        .select("key", "words", build_template(tokens, words).alias("template"))
        .withColumn("width", explode(widths))
        .withColumn("at", explode(when(n_windows > 0, sequence(lit(0), n_windows - 1))))
        .withColumn("fingerprint", explode(array(verbatim_hash, template_hash)))
        .withColumn("is_as_written", col("fingerprint") == verbatim_hash)
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the windows of the deduplicated items, dropping templates with too few fixed words."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("doc_id"))
    item = struct(
        col("key.doc_id").alias("item_id"),
        "key.text_hash",
        size("words").alias("n_tokens"),
    )
    width = least(size("words"), lit(window))
    has_min_length = (width == window) | (
        length(array_join("words", "")) >= MIN_ITEM_CHARACTERS
    )
    n_slots = size(F.filter("kind", is_slot))
    return (
        _fingerprint_windows(items, when(has_min_length, array(width)), window)
        .select(
            "fingerprint",
            "is_as_written",
            item.alias("item"),
            col("at").alias("item_at"),
            _slice_window("words").alias("wanted"),
            _slice_window("template").alias("kind"),
        )
        .where(col("is_as_written") | (n_slots <= size("kind") - MIN_FIXED_WORDS))
        .distinct()
    )


def _flag_boilerplate(index: DataFrame, n_rows: int) -> DataFrame:
    """Flag windows shared by many items, except each item's rarest verbatim and template ones."""
    item_counts = index.groupBy("fingerprint").agg(count_distinct("item").alias("n"))
    min_count = F.min("n").over(Window.partitionBy("item", "is_as_written"))
    with_counts = salted_join(index, item_counts, "fingerprint", most_rows=n_rows)
    is_boilerplate = col("n") > greatest(min_count, lit(MAX_ITEMS_PER_WINDOW))
    return with_counts.withColumn("is_boilerplate", is_boilerplate).drop("n")


def _build_alignments(hits: DataFrame) -> DataFrame:
    """Group matching windows into alignments, with token counts and slot consistency for each."""
    by_shift = Window.partitionBy("key", "item").orderBy("shift")
    tokens = (
        hits.repartition("key")
        .withColumn("shift", col("at") - col("item_at"))
        .withColumn(
            "starts_anew", col("shift") - lag("shift").over(by_shift) > MAX_SHIFT
        )
        .withColumn("alignment", count_if("starts_anew").over(by_shift))
        .select(
            "*",
            posexplode(arrays_zip("kind", "wanted", "found")).alias("step", "token"),
        )
        .groupBy(
            "key",
            "item",
            "alignment",
            expr("item_at + step"),
            "token.kind",
            "token.wanted",
        )
        # Windows on either side of a multi-word name match different words of it, so use the last.
        .agg(
            expr("max_by(token.found, shift) AS found"),
            expr("any(is_as_written) AS is_kept"),
        )
    )

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return size(collect_set(when(condition, struct(*columns))))

    is_equal = col("wanted") == col("found")
    in_slot = is_slot(col("kind"))
    in_name = col("kind") == NAME
    slots_consistent = count_distinct_if(
        in_slot, "wanted", "found"
    ) == count_distinct_if(in_slot, "wanted")
    names_distinct = count_distinct_if(in_name, "wanted", "found") == count_distinct_if(
        in_name, "found"
    )
    return tokens.groupBy("key", "item", "alignment").agg(
        count("*").alias("n_covered"),
        count_if("is_kept").alias("n_verbatim"),
        count_if(is_equal).alias("n_equal"),
        count_if(~is_equal).alias("n_changed_slots"),
        (slots_consistent & names_distinct).alias("is_consistent"),
    )


def _slice_window(tokens_col: str) -> Column:
    return F.slice(tokens_col, col("at") + 1, col("width"))
