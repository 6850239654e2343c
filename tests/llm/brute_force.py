"""Brute-force reference implementations of the operators in pure Python."""

import re
import string
from collections import Counter
from itertools import combinations, groupby

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_secret_spans(text, rules):
    spans = [
        (match.start(span_group), rule_index, match.end(span_group))
        for rule_index, rule in enumerate(rules)
        for span_group in [0 if rule.whole_match else rule.group]
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


def compute_quality_counts(text):
    """Return n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def without_repeats(texts, window_size):
    """Deduplicate byte windows in order, returning (removed spans, remaining bytes) per text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                is_removed[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", is_removed)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(data, is_removed) if not removed),
            )
        )
    return results


def shingles(text, n_words):
    words = WORD.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - n_words + 1, 1 if words else 0))
    return {tuple(words[start : start + n_words]) for start in starts}


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicates(texts_by_id, n_words):
    """Map each id to its shingle count and the minimum id in its component (Jaccard >= 0.8)."""
    sets = {doc_id: shingles(text, n_words) for doc_id, text in texts_by_id.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    labels = label_connected_components(sets, edges)
    return {
        doc_id: (len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in sets.items()
    }


def find_min_capacity(sizes, n_partitions):
    """Linearly search for the minimum capacity that fits ``sizes``, in order, in ``n_partitions``."""
    capacity = max(*sizes, -(-sum(sizes) // n_partitions))
    while True:
        loads = [0]
        for size in sizes:
            if loads[-1] + size > capacity:
                loads.append(0)
            loads[-1] += size
        if len(loads) <= n_partitions:
            return capacity
        capacity += 1


def has_contiguous_slots(assignments):
    """Return whether the (shard, slot) pairs number each shard's rows consecutively from 0."""
    shards = (
        list(group)
        for _, group in groupby(sorted(assignments), key=lambda pair: pair[0])
    )
    return all(
        [slot for _, slot in group] == list(range(len(group))) for group in shards
    )
