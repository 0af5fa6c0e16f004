"""The malformed JSON documents in these tests are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, lit, size, unix_date, unix_millis

from millrace.operators.json_fields import (
    diff_json_fields,
    is_json_object,
    with_json_fields,
    unquote_json_column,
)
from tests.support.tables import at, make_dataframe, collect_tuples

# Suffixes that close the JSON array the input is wrapped in for parsing.
INJECTION_PAYLOADS = [
    '],"x":[1',
    '],"documents":[{}',
    ',{"end_of_document":true}],"x":[1',
    ',{"end_of_document":true}]}',
    "]}",
]


def collect_extracted_fields(spark, texts, fields, unquote=False):
    df = make_dataframe(spark, "place int, text string", enumerate(texts))
    parsed_df = with_json_fields(
        unquote_json_column(df, "text") if unquote else df, col("text"), fields
    )
    assert parsed_df.filter(is_json_object(col("text")) != col("well_formed")).isEmpty()
    return [
        row[1:] for row in collect_tuples(parsed_df, "place", "well_formed", *fields)
    ]


def test_input_other_than_single_json_object_is_malformed(spark):
    texts = [
        None,
        "",
        "null",
        "7",
        '"a"',
        '[{"a":"x"}]',
        '{"a":"x"',
        '{"a":"x","b":',
        '{"a":"x"} junk',
        '{"a":"x"}}',
    ]
    texts += [
        '{"a":"x"}{"a":"y"}',
        "{'a':'x'}",
        '{"a":"x","b":NaN}',
        '{"a":"x","b":{"c":tru}}',
        '{"a":"x",}',
    ]
    texts += [
        '{"a":"x"},"b":1',
        '{"a":"x"}]',
        '{"a":"x"},{"a":"y"}',
        '{"a":"x","b":{"c":1}',
    ]
    texts += ['{"a":"x"}' + payload for payload in INJECTION_PAYLOADS]
    assert set(
        collect_extracted_fields(
            spark, texts, {"a": ("a", "string"), "c": ("b.c", "int")}
        )
    ) == {(False, None, None)}


def test_valid_edge_case_objects_preserve_other_fields(spark):
    texts = [
        ' {"a":"x"}\n',
        '{"b":3,"a":"x"}',
        '{"b":[{"c":1}],"a":"x"}',
        '{"b":"","a":"x"}',
        '{"b":null,"a":"x"}',
    ]
    texts += [
        '{"a":"old","a":"x"}',
        '{"a":"\\u0078","B":{"c":1}}',
        '{"b":{"C":1},"a":"x"}',
    ]
    assert set(
        collect_extracted_fields(
            spark, texts, {"a": ("a", "string"), "c": ("b.c", "int")}
        )
    ) == {(True, "x", None)}


def test_json_type_must_match_column_type(spark):
    fields = {
        sql_type: ("v", sql_type)
        for sql_type in ("string", "int", "bigint", "double", "boolean")
    }
    cases = {
        '"7"': ("7", None, None, None, None),
        '""': ("", None, None, None, None),
        '"true"': ("true", None, None, None, None),
        "7": (None, 7, 7, 7.0, None),
        "7.5": (None, None, None, 7.5, None),
        "7.0": (None, None, None, 7.0, None),
        "5000000000": (None, None, 5_000_000_000, 5e9, None),
        "true": (None, None, None, None, True),
        "null": (None,) * 5,
        "[7]": (None,) * 5,
        "{}": (None,) * 5,
    }
    texts = [f'{{"v":{value}}}' for value in cases]
    columns = (
        [value for _, value in collect_extracted_fields(spark, texts, {"v": field})]
        for field in fields.values()
    )
    assert list(zip(*columns)) == list(cases.values())
    with pytest.raises(ValueError, match="only one column"):
        collect_extracted_fields(spark, texts, fields)


def test_casts_epoch_values_and_decimals_unless_out_of_range(spark):
    fields = {"t": ("t", "timestamp"), "d": ("d", "date"), "m": ("m", "decimal(3,2)")}
    texts = [
        '{"t":1740960000250,"d":-1,"m":4.25}',
        '{"t":9000000000000000000,"d":9000000000,"m":12}',
    ]
    texts += ['{"t":"0","d":"1","m":"4.25"}']
    assert collect_extracted_fields(spark, texts, fields) == [
        (True, at(0.25), date(1969, 12, 31), Decimal("4.25")),
        (True, None, None, None),
        (True, None, None, None),
    ]


def test_preserves_dates_and_timestamps_outside_four_digit_years(spark):
    text = lit('{"t":-9000000000000000,"d":2000000000}')
    parsed_df = with_json_fields(
        spark.range(1), text, {"t": ("t", "timestamp"), "d": ("d", "date")}
    )
    assert collect_tuples(parsed_df.select(unix_millis("t"), unix_date("d"))) == [
        (-9 * 10**15, 2 * 10**9)
    ]


def test_fields_are_compared_by_value(spark):
    left = '{"a":1.0,"b":"\\u0041","c":null,"d":"7","e":9007199254740993,"f":{"x":1,"y":[2]},"g":true,"h":1e2,"I":"x"}'
    right = '{"h":100,"a":1,"b":"A","d":7,"e":9007199254740992,"f":{"y":[2.0],"x":1},"g":"true","i":"x"}'
    assert spark.range(1).select(diff_json_fields(lit(left), lit(right))).first()[
        0
    ] == ["I", "d", "e", "g", "i"]


def test_numbers_are_compared_with_arbitrary_precision(spark):
    large_prefix = "12345678901234567890123"
    tiny_prefix = "0." + "0" * 30
    equal_pairs = [
        (f"{large_prefix}40", f"{large_prefix}.4e2"),
        ("-0.0", "0"),
        (f"{tiny_prefix}1", "1E-31"),
        ("1e400", "10e399"),
    ]
    unequal_pairs = [
        (f"{large_prefix}4", f"{large_prefix}5"),
        (f"{tiny_prefix}1", f"{tiny_prefix}2"),
        (f"1{tiny_prefix}1", "10"),
        ("-5", "5"),
        ("1e400", "1e401"),
    ]
    pairs_df = make_dataframe(spark, "a string, b string", equal_pairs + unequal_pairs)
    left, right = (concat(lit('{"n":'), column, lit("}")) for column in "ab")
    assert collect_tuples(
        pairs_df.filter(size(diff_json_fields(left, right)) > 0)
    ) == sorted(unequal_pairs)


def test_parses_double_encoded_json(spark):
    quoted = '"{\\"a\\":\\"x\\"}"'
    texts = [
        quoted,
        f" {quoted}",
        '{"a":"x"}',
        quoted[:-1],
        f"{quoted} junk",
        '"{\\"a\\":\\"x"',
        quoted + INJECTION_PAYLOADS[0],
    ]
    assert (
        collect_extracted_fields(spark, texts, {"a": ("a", "string")}, unquote=True)
        == [(True, "x")] * 3 + [(False, None)] * 4
    )


def test_parsing_matches_stdlib_json_on_fuzzed_documents(spark):
    rng = random.Random(0)
    tokens = [
        '"',
        "\\",
        " ",
        "u0022",
        "7",
        "é",
        "😀",
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        "\n",
        "true",
        ".",
    ]

    def generate_value(depth=0):
        if depth < 2 and rng.random() < 0.4:
            return rng.choice(
                [{name: generate_value(depth + 1) for name in rng.sample("abc", 2)}] * 3
                + [[generate_value(2)]]
            )
        return rng.choice(
            ["".join(rng.choices(tokens, k=rng.randrange(5)))] * 3
            + [7, -2.5, True, None]
        )

    def mutate(text):
        pos = rng.randrange(len(text))
        mutated = (
            text[:pos] + rng.choice(["", *tokens]) + text[pos + rng.randrange(2) :]
        )
        return rng.choice([text, mutated]) + rng.choice([""] * 50 + INJECTION_PAYLOADS)

    def parse_with_stdlib(text):
        try:
            document = json.loads(text)
        except ValueError:
            return False, None, None, None
        nested = document.get("b") if isinstance(document.get("b"), dict) else {}
        values_and_types = (
            (document.get("a"), str),
            (nested.get("a"), str),
            (nested.get("c"), int),
        )
        return True, *(
            value if type(value) is expected_type else None
            for value, expected_type in values_and_types
        )

    documents = (
        {name: generate_value() for name in rng.sample("abc", 3)} for _ in range(20_000)
    )
    texts = [mutate(json.dumps(document, ensure_ascii=False)) for document in documents]
    actual = collect_extracted_fields(
        spark,
        texts,
        {"a": ("a", "string"), "inner": ("b.a", "string"), "c": ("b.c", "int")},
    )
    assert [
        (text, row)
        for text, row in zip(texts, actual)
        if row != parse_with_stdlib(text)
    ][:3] == []
