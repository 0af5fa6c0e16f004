"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from itertools import product

from tests.support.tables import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiou", "lmnrs", "aeiou")
]
# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = """
    size digest count label target weight toxic file row key block band draw copy part start end value spans score
    _metadata a.b
""".split()


def generate_text(seed, num_words=60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def documents(spark, texts):
    return make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts)],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n", "a"),
        (4, generate_text("long", 200_000), "b"),
        (5, generate_text(5), "b"),
        (5, generate_text(5), "b"),
        (6, generate_text(6), None),
        (6, generate_text(7), "a"),
        (None, generate_text(8), "a"),
        (None, None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: df[df.columns[0]].cast("string") for name in CONFLICTING_COLUMNS}
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, make_edge_case_rows())
    )


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
