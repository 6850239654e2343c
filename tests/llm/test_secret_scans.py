"""All credentials in this module are fake test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.corpora import collect_by_id, generate_text
from tests.support.results import rows
from tidewheel.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query

HEX = "0123456789abcdef"
TEXTS = [
    f'é😀 API_KEY = "{HEX}" and ApiKey:abcdefghijkl',
    "token=secret = abcdefghijklmnop",
    "password: elevenchars",
    "to\u212aen = abcdefghijklmnop",
    "AKIA" + "A" * 13 + " AKIA" + "B" * 14,
    f"{HEX[1:]} {HEX.upper()} {HEX}",
    "ghp_" + "x" * 36 + " xoxb-0000000000 sk_live_" + "y" * 16 + " AIza" + "z" * 35,
    "eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz Authorization: Bearer " + "t" * 20,
    "db://admin:notreal@host -----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END",
    "ends with tok",
    "en=abcdefghijklmnop",
    generate_text(1, 200_000) + " passwd='abcdefghijkl'",
    "",
    None,
]


def matches_query(query, data):
    if isinstance(query, bytes):
        return query in data
    return (all if isinstance(query, AllOf) else any)(
        matches_query(q, data) for q in query.parts
    )


def collect_spans_by_id(df):
    return {
        doc_id: list(map(tuple, spans))
        for doc_id, spans in collect_by_id(df, "spans").items()
    }


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("AKIA[A-Z]+", AllOf(frozenset([b"aki", b"kia"]))),
        ("abc|xyz", AnyOf(frozenset([b"abc", b"xyz"]))),
        ("abc.*xyz", AllOf(frozenset([b"abc", b"xyz"]))),
        ("(abc)+d*", b"abc"),
        ("abc|x", MATCH_ALL),
        ("(abc)?", MATCH_ALL),
        ("[0-9a-f]{16,}", MATCH_ALL),
        ("(?iu:key)", MATCH_ALL),
    ],
)
def test_trigram_query_contains_required_trigrams(pattern, expected):
    assert build_trigram_query(pattern) == expected


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "é", "aba", "[ab]", "[^a]", ".", r"\b", "(?!b)"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?i:{}){}".format,
            inner,
            st.sampled_from(["", "?", "{2}", "{0,2}", "{4,5}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(PATTERNS, st.lists(st.text("aAbBé ", max_size=10), min_size=10, max_size=10))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    matching_texts = (text for text in texts if re.search(pattern, text, re.ASCII))
    assert all(matches_query(query, text.encode().lower()) for text in matching_texts)
