"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from tests.llm.corpora import (
    collect_by_id,
    documents,
    create_documents,
    generate_text,
    table,
    words,
)
from tests.support.results import rows
from tidewheel.llm.decontamination import drop_contaminated, find_contamination

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and then carries the basket {m} {unit} to the house of {b}."
    " If {b} walks back with {last}, how many {unit} do they walk in all?"
)


def make_question(a="Tom", b="Anna", n="3", m="5", unit="miles", last=None):
    return QUESTION_TEMPLATE.format(a=a, b=b, n=n, m=m, unit=unit, last=last or a)


PASSAGE = words(1000, 40, "de")
BENCHMARK_ITEMS = [
    (1, make_question()),
    (2, " ".join(PASSAGE)),
    (3, " ".join(PASSAGE)),
    (4, "Divide 84 apples evenly among 7 baskets."),
    (5, "Too short to tell"),
    (6, "10 20 30 40 50 60 70 80"),
    (7, None),
]
# Each case pairs a text with its expected (item_id, match type), or None for no match.
CASES = [
    (make_question(), (1, "verbatim")),
    (make_question().upper().replace(" ", "!! "), (1, "verbatim")),
    (make_question().title().replace(" ", " | "), (1, "verbatim")),
    (make_question("Priya", "Omar", "1,250.5", "twelve", "km"), (1, "reparameterised")),
    (make_question("Mary Ann", "Omar", "8", "9"), (1, "reparameterised")),
    (make_question("Priya", "Omar", "8", "9", "km", last="Chen"), None),
    (make_question("Omar", "Omar", "8", "9", "km"), None),
    (" ".join(PASSAGE).upper(), (2, "verbatim")),
    (" ".join(PASSAGE[5:17]), (2, "verbatim")),
    (" ".join(PASSAGE[5:16]), None),
    (" ".join([*PASSAGE[:8], *words(1, 50), *PASSAGE[8:16]]), None),
    ("Divide 90 apples evenly among 6 baskets.", (4, "reparameterised")),
    ("Divide 90 pears evenly among 6 baskets.", None),
    ("Too short to tell", None),
    ("10 20 30 40 50 60 70 80", (6, "verbatim")),
    ("11 22 33 44 55 66 77 88", None),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id bigint, text string", items)


def test_detects_verbatim_and_consistently_reparameterised_items(session):
    texts = [
        f"{generate_text(i, 9)} {text} {generate_text(100 + i, 9)}"
        for i, (text, _) in enumerate(CASES)
    ]
    docs = create_documents(session, texts)
    actual = collect_by_id(
        find_contamination(docs, benchmark(session)), "contaminated", "item_id", "match"
    )
    expected = {
        i: (bool(match), *(match or (None, None))) for i, (_, match) in enumerate(CASES)
    }
    assert actual == expected


def test_drops_widespread_leaks_and_leak_at_end_of_long_document(session):
    texts = [
        f"{generate_text(i, 5)} {make_question(n=i)}" if i % 3 else generate_text(i, 50)
        for i in range(150)
    ]
    docs = create_documents(
        session, [*texts, f"{generate_text(1, 100_000)} {make_question()}", None, ""]
    )
    clean_ids = rows(drop_contaminated(docs, benchmark(session)), "doc_id")
    assert clean_ids == [(i,) for i in [*range(0, 150, 3), 151, 152]]


def test_reports_item_with_highest_coverage(spark):
    text = f"{' '.join(PASSAGE[:20])}. {make_question(n='4')}"
    report = find_contamination(create_documents(spark, [text]), benchmark(spark))
    assert rows(report) == [(0, True, 2, 1, "reparameterised", 1.0, 1)]


def test_handles_null_ids_duplicate_ids_and_empty_benchmark(spark):
    leak = make_question()
    docs = documents(
        spark, [(None, leak), (None, "clean"), (1, leak), (1, leak), (1, "clean")]
    )
    report = find_contamination(docs, benchmark(spark, [(None, leak)]))
    expected = [(None, False), (None, True), (1, False), (1, True), (1, True)]
    assert rows(report, "doc_id", "contaminated") == expected
    assert rows(drop_contaminated(docs, benchmark(spark, []))) == rows(docs)


def test_shared_instruction_matches_only_with_question(session):
    instruction = generate_text(2000, 15)
    items = [(i, f"{instruction} {generate_text(2001 + i, 4)}") for i in range(30)]
    templated_items = [(100 + i, make_question(n=i)) for i in range(30)]
    texts = [
        f"{instruction} {generate_text(1, 20)}",
        items[7][1],
        make_question("Priya", "Omar", "99", "98"),
    ]
    report = find_contamination(
        create_documents(session, texts), benchmark(session, items + templated_items)
    )
    assert collect_by_id(report, "item_id", "coverage") == {
        0: (None, None),
        1: (7, 1.0),
        2: (100, 1.0),
    }


def test_shared_passage_matches_without_question(session):
    passage = words(3000, 60)
    stem = generate_text(3001, 18)
    passage_text = " ".join(passage)
    items = [
        *(
            (
                i,
                f"{generate_text(3100 + i, i % 3)} {passage_text} {generate_text(3200 + i, 60 - i)}",
            )
            for i in range(17)
        ),
        *((100 + i, f"{stem} {generate_text(3300 + i, 2)}") for i in range(20)),
        *(
            (
                200 + i,
                f"{make_question()} {generate_text(3400 + i, 9).title()} q{'x' * i}",
            )
            for i in range(20)
        ),
        (-1, f"{' '.join(passage[20:30])} {generate_text(3500, 10)}"),
    ]
    cases = [
        (passage_text, (17, 15, "verbatim", 60 / 105)),
        (passage_text, (17, 15, "verbatim", 60 / 105)),
        (" ".join(passage[10:34]), (17, 15, "verbatim", 24 / 105)),
        (" ".join(passage[10:33]), (0, None, None, None)),
        (items[15][1], (17, 15, "verbatim", 1.0)),
        (stem, (20, 100, "verbatim", 0.9)),
        (f"{stem} {items[3][1]}", (37, 3, "verbatim", 1.0)),
    ]
    reparameterised = [
        make_question("Priya", "Omar", "8", "9"),
        make_question("Omar", "Omar", "8", "9", "km"),
    ]
    texts = [*(text for text, _ in cases), *reparameterised]
    docs = create_documents(
        session, [f"{generate_text(i, i)} {text}" for i, text in enumerate(texts)]
    )
    report = find_contamination(docs, benchmark(session, items))
    actual = collect_by_id(report, "n_items", "item_id", "match", "coverage")
    assert [actual[i] for i in range(len(cases))] == [expected for _, expected in cases]
    assert (actual[7][:3], actual[8][:3]) == (
        (20, 200, "reparameterised"),
        (0, None, None),
    )


def test_excludes_item_when_question_conflicts_with_reparameterised_shared_stem(spark):
    def make_item(i, stem_name, question_name):
        stem = " ".join(
            f"{stem_name} {generate_text(3600 + part, 4)}" for part in range(6)
        )
        return f"{stem} {generate_text(3700 + i, 3)} {question_name} {generate_text(3800 + i, 2)}"

    items = [(i, make_item(i, "Tom", "Tom")) for i in range(17)]
    report = find_contamination(
        create_documents(spark, [make_item(0, "Omar", "Chen")]), benchmark(spark, items)
    )
    assert rows(report) == [(0, True, 16, 1, "reparameterised", 30 / 36, 6)]


def test_detects_items_without_spaces_or_with_few_long_words(session):
    items = [
        (1, "植物在阳光下进行光合作用，会释放哪一种气体？"),
        (2, "サーバーが応答しないとき、最初に調べるのはどのルーター"),
        (3, "แม่น้ำสายใดยาวที่สุดในประเทศไทย"),
        (4, "篮子里有12个苹果，吃掉5个，还剩几个？"),
        (5, "Define oxidative phosphorylation."),
        (6, "Donaudampfschifffahrtsgesellschaft?"),
        (7, "Factorise 391 into distinct primes."),
        (8, "None of the above"),
        (9, "正确"),
    ]
    cases = [
        ("老师问植物在阳光下进行光合作用会释放哪一种气体大家都知道", (1, "verbatim")),
        (f"質問{items[1][1]}ABCですか", (2, "verbatim")),
        (f"ครูถามว่า{items[2][1]}นักเรียนตอบ", (3, "verbatim")),
        ("如果篮子里有30个苹果，吃掉8个，还剩几个呢", (4, "reparameterised")),
        ("植物在阳光下长得很快，这是正确的。", (None, None)),
        ("define OXIDATIVE phosphorylation", (5, "verbatim")),
        (f"{generate_text(1, 9)} {items[5][1]} {generate_text(2, 9)}", (6, "verbatim")),
        (
            f"{generate_text(3, 9)} Factorise 221 into distinct primes.",
            (7, "reparameterised"),
        ),
        (
            f"{generate_text(4, 9)} Explain oxidative phosphorylation. None of the above",
            (None, None),
        ),
    ]
    docs = create_documents(session, [text for text, _ in cases])
    actual = collect_by_id(
        find_contamination(docs, benchmark(session, items)), "item_id", "match"
    )
    assert actual == {i: expected for i, (_, expected) in enumerate(cases)}
