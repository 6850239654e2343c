import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import table
from tests.support.results import rows
from tidewheel.llm.bloom import BlockedBloomFilter
from tidewheel.llm.queries import url_verdicts
from tidewheel.llm.urls import canonical_url, evaluate_urls

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
LONG_PATH = "/en/" + "x" * 500_000
# Input URL, followed by the expected host, path, matched rule and verdict.
CASES = [
    (
        "https://A.Example.COM/en/1?x#y",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://a.net/es/b://c.com/", "a.net", "/es/b://c.com/", "net/es/", "block"),
    ("http://internet/fr/", "internet", "/fr/", None, "allow"),
    ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
    (
        "HTTPS://WWW.Bad.org:443/a/?utm_source=x#top",
        "www.bad.org:443",
        "/a/",
        None,
        "block",
    ),
    ("http://bad.org/a?page=2", "bad.org", "/a", None, "allow"),
    ("http://bad.com/a", "bad.com", "/a", "com/", "allow"),
    (
        f"http://example.com{LONG_PATH}",
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages(spark, urls):
    return table(spark, PAGES, list(enumerate(urls)))


def test_longest_matching_rule_takes_precedence_over_blocklist(session):
    blocklist = create_pages(
        session, ["http://bad.org/a", "http://bad.org/a", "http://bad.com/a", "", None]
    )
    verdicts_df = url_verdicts(
        create_pages(session, [case[0] for case in CASES]), blocklist
    )
    actual = rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [(i, *case[1:]) for i, case in enumerate(CASES)]


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(session):
    pages = create_pages(
        session, [f"http://{'hot' if i % 3 else i}.org/{i}" for i in range(3000)]
    )
    rules = table(session, RULES, [("hot.org", "/1", "allow")])
    verdicts_df = evaluate_urls(pages, rules, pages.where("page_id % 2 = 0"))
    expected = [(i,) for i in range(0, 3000, 2) if i % 3 == 0 or str(i)[0] != "1"]
    assert rows(verdicts_df.where("verdict = 'block'"), "page_id") == expected


def test_handles_incomplete_rules_tied_rules_and_duplicate_pages(spark):
    incomplete_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a.org", None, "block"),
        ("a.org", "/", None),
    ]
    tied_rules = [
        ("A.org", "/b", "allow"),
        ("org", "/bcd", "block"),
        ("org", "/bcd", "block"),
    ]
    pages = [
        (None, "x://a.org/bcd"),
        (None, "x://a.org/b"),
        (1, "x://a.org/"),
        (1, "x://a.org/"),
    ]
    rules = table(spark, RULES, incomplete_rules + tied_rules)
    verdicts_df = evaluate_urls(
        table(spark, PAGES, pages), rules, create_pages(spark, [])
    )
    assert rows(verdicts_df, "page_id", "rule", "verdict") == [
        (None, "a.org/b", "allow"),
        (None, "org/bcd", "block"),
        (1, None, "allow"),
        (1, None, "allow"),
    ]


def test_handles_empty_tables_and_column_name_collisions(spark):
    empty_rules = table(spark, RULES, [])
    empty_pages = create_pages(spark, [])
    colliding_columns = dict.fromkeys(
        ["host", "path", "key", "verdict", "_block"], lit("other")
    )
    pages = create_pages(spark, ["x://a.org/"]).withColumns(colliding_columns)
    assert rows(evaluate_urls(pages, empty_rules, empty_pages), "host", "verdict") == [
        ("a.org", "allow")
    ]
    assert rows(evaluate_urls(empty_pages, empty_rules, pages)) == []


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="1 rules"):
        evaluate_urls(
            create_pages(spark, []),
            table(spark, RULES, [("org", "/", "maybe")]),
            create_pages(spark, []),
        )


def test_url_variants_normalize_to_same_canonical_url(spark):
    url_variants = [
        "http://a.org/x/y?a=1&b=2",
        "HTTPS://me@WWW.A.org.:443//x/./y/?b=2&&utm_medium=m&a=1&gclid=7#?c=3",
    ]
    assert rows(
        create_pages(spark, url_variants).select(canonical_url(col("url")))
    ) == [("a.org/x/y?a=1&b=2",)] * len(url_variants)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(10_000), "id")
    candidates_df = bloom.possible_hits(spark.range(110_000), "id")
    assert candidates_df.where("id < 10000").count() == 10_000
    assert 0 < candidates_df.where("id >= 10000").count() < 300
