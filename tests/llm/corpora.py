"""Helpers for building small synthetic text corpora."""

import random

import pyarrow as pa

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly".split(),
    "de": "sch ung keit ch ein ber lich ge pf tz ä ö ü ß".split(),
    "es": "ción ado mente ll rr ñ ue ie os as que ja ez".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ся".split(),
}


def words(seed, n_words, language="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words, language="en"):
    return " ".join(words(seed, n_words, language))


def table(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "double": pa.float64(),
    }
    arrow_schema = pa.schema(
        (name, types[dtype]) for name, dtype in map(str.split, schema.split(", "))
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark, rows):
    return table(spark, "doc_id bigint, text string, lang string, source string", rows)


def create_documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return documents(spark, list(enumerate(texts)))


def collect_by_id(df, *columns):
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
