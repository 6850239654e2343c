import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, create_documents, generate_text
from tests.support.results import rows
from tidewheel.llm.kernels.arrays import flatten_bytes, rebatch_by_key
from tidewheel.llm.kernels.prefix_free import Contexts, PrefixFreeParser
from tidewheel.llm.kernels.suffix_order import sort_corpus_suffixes
from tidewheel.llm.repeats import remove_repeats


def assert_equals_brute_force(spark, texts, length):
    actual = collect_by_id(
        remove_repeats(create_documents(spark, texts), length=length), "removed", "kept"
    )
    for i, expected in enumerate(brute_force.without_repeats(texts, length)):
        assert (list(map(tuple, actual[i][0])), actual[i][1]) == expected, i


def test_deduplicates_shared_passages_exact_copies_and_periodic_text(session):
    passage = generate_text(0, 60, "de")
    line = generate_text(1, 30)[:99]
    texts = [
        f"{generate_text(i, i % 7)} {passage[i % 40 :]} {generate_text(-i, i % 5)}"
        for i in range(2, 150)
    ]
    texts += [f"{i % 9}{line}{i % 7}" for i in range(70)]
    texts += [generate_text(500, 40)] * 60 + [line, line, "", None]
    texts += ["a" * 100, "a" * 99, "a" * 5000, "ab" * 51, "\0" * 101, "é😀" * 300]
    texts += [passage[:60], passage[60:120]]
    assert_equals_brute_force(session, texts, 100)


@pytest.mark.parametrize("length", [16, 21])
def test_matches_brute_force_on_small_alphabet(session, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("\0a", [4, 1], k=rng.randrange(120))) for _ in range(150)
    ]
    assert_equals_brute_force(session, texts, length)


def test_finds_repeats_across_slice_boundaries(spark):
    long_text = generate_text(1, 170_000)
    boundary_text = long_text[1024**2 - 60 : 1024**2 + 60]
    assert_equals_brute_force(
        spark, [boundary_text, long_text + long_text[500:800], long_text[-100:]], 100
    )


def test_handles_null_and_duplicate_ids(session):
    text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    docs = [
        (None, text),
        (5, text),
        (5, text),
        (6, text),
        (-7, f"x{other_text}"),
        (-7, f"y{other_text}"),
    ]
    actual = rows(
        remove_repeats(documents(session, docs)).selectExpr("doc_id", "length(kept)")
    )
    text_len = len(text)
    assert actual == [
        (None, text_len),
        (-7, 1),
        (-7, len(other_text) + 1),
        (5, text_len),
        (5, text_len),
        (6, 0),
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.one_of(
        st.binary(min_size=16, max_size=120), st.text("ab", min_size=16).map(str.encode)
    )
)
def test_every_string_of_repeat_length_contains_trigger(data):
    starts, _ = PrefixFreeParser(len(data)).triggers(*flatten_bytes(pa.array([data])))
    assert len(starts) > 0


def test_prefix_free_parse_yields_sorted_suffixes():
    parser = PrefixFreeParser(20)
    text = bytes(random.Random(0).choices(b"ab", [5, 1], k=3000))
    data, offsets = flatten_bytes(pa.array([text]))
    starts, _ = parser.triggers(data, offsets)
    lead = np.diff(starts, prepend=-1) - 1
    tail = np.minimum(len(text) - starts, parser.length)
    frames = parser.frames(data, starts, lead, tail)

    all_positions = []
    for distance, order, is_new in sort_corpus_suffixes(
        Contexts(parser, starts, lead, tail, frames)
    ):
        all_positions += (positions := starts[order] - distance).tolist()
        suffixes = [text[start : start + parser.length] for start in positions]
        assert suffixes == sorted(suffixes)
        assert is_new.tolist() == [a != b for a, b in zip([None, *suffixes], suffixes)]
    assert sorted(all_positions) == list(range(len(text) - parser.length + 1))


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3], [3, 4])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert rebatched_keys == [[1, 1, 1], [2, 2], [3, 3], [4]]
