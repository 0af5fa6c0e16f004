"""All addresses, numbers and identifiers in this module are synthetic test data."""

import hashlib
import math
import random
import re

from millrace.llm import queries
from millrace.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import make_dataframe, records, collect_tuples


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_FORMATS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def collect_learned_spans(pii_df):
    return {
        (row["text"][span["start"] : span["end"]], span["kind"], span["generation"])
        for row in records(pii_df)
        for span in row["spans"]
        if span["priority"] == len(REFERENCE_FORMATS)
    }


def test_well_formed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.co",
        *"+@.- 1😀éx",
        "255",
        "256",
        "10.0.0.007",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "\n", "(", ")", "_", "%"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    for row in records(
        find_personal_data(
            documents(spark, texts), search=BootstrapConfig(generations=0)
        )
    ):
        actual = [
            (span["start"], span["priority"], span["end"], span["kind"])
            for span in row["spans"]
        ]
        assert actual == reference_spans(row["text"]), row["text"]


def test_bootstrapped_patterns_find_unseen_identifiers_over_two_generations(
    spark, no_broadcasts
):
    texts = [
        f"{generate_text(n, 3)} call me at +1 555 010 {n:04d} {generate_text(-n, 3)}"
        for n in range(200)
    ]
    texts += [f"{generate_text(n, 3)} call me at 555-{n:04d}" for n in range(30)]
    texts += [f"desk line 555-{n:04d}" for n in range(31)]
    texts += [
        f"{generate_text(n, 3)} order X{n:06d} {generate_text(-n, 3)}"
        for n in range(600)
    ]
    expected = {(f"555-{n:04d}", "phone", 1) for n in range(30)} | {
        ("555-0030", "phone", 2)
    }
    assert (
        collect_learned_spans(find_personal_data(documents(spark, texts))) == expected
    )


def test_detects_short_identifier_with_expected_confidence(spark):
    texts = (
        [f"call +1 555 010 {n:04d}" for n in range(40)]
        + ["call 55501", "call 7"]
        + [f"X{n}" for n in range(156)]
    )
    pii_df = find_personal_data(documents(spark, texts))
    assert collect_learned_spans(pii_df) == {("55501", "phone", 1), ("7", "phone", 1)}
    precision = 40 / (42 + BootstrapConfig.doubt)
    base_rate = 40 / (198 + BootstrapConfig.doubt)
    (span,) = pii_df.where("text = 'call 7'").first()["spans"]
    assert math.isclose(span["confidence"], (precision - base_rate) / (1 - base_rate))


def test_does_not_learn_patterns_from_common_words_or_duplicates(spark):
    texts = [f"the user{n}@example.org" for n in range(100)] + ["the X100200"]
    texts += ["write to one@example.org"] * 100 + ["write to Y100200"]
    assert collect_learned_spans(find_personal_data(documents(spark, texts))) == set()


def test_learns_new_pii_kind_from_custom_seeds(spark):
    texts = [f"patient number P-{n:05d}" for n in range(22)] + [
        f"{generate_text(n, 2)} X{n:06d}" for n in range(200)
    ]
    seeds_df = make_dataframe(
        spark,
        "value string, kind string",
        [(f"p-{n:05d}", "patient") for n in range(20)] + [(None, None)],
    )
    expected = {(f"P-{n:05d}", "patient", int(n >= 20)) for n in range(22)}
    assert (
        collect_learned_spans(find_personal_data(documents(spark, texts), seeds_df))
        == expected
    )


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [None, "", "😀 a@b.org, 10.0.0.1.", "root@10.0.0.1 here"]
    redacted = collect_tuples(
        redact_personal_data(
            documents(spark, texts), search=BootstrapConfig(generations=0)
        ),
        "doc_id",
        "text",
    )
    assert [text for _, text in redacted] == [
        None,
        "",
        "😀 [EMAIL], [IP].",
        "[EMAIL] here",
    ]


def test_scans_long_runs_and_many_matches_without_truncation(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "a@b.co " * 30_000,
    ]
    counts = collect_tuples(
        find_personal_data(documents(spark, texts)).selectExpr(
            "doc_id", "size(spans) AS n"
        )
    )
    assert [count for _, count in counts] == [0, 0, 0, 1, 30_000]


def test_preserves_edge_case_rows_without_python_udfs(spark, capsys):
    docs_df = make_edge_case_documents(spark)
    pii_df = find_personal_data(docs_df)
    assert pii_df.columns == docs_df.columns
    assert collect_tuples(pii_df, "spans") == [([],)] * docs_df.count()
    assert not re.search("Python|Pandas|ArrowEval", get_physical_plan(pii_df, capsys))
    assert find_personal_data(docs_df.limit(0)).isEmpty()


def test_sample_report_matches_reference_spans(spark, sample):
    texts = dict(collect_tuples(sample.table("documents"), "doc_id", "text"))
    report = records(queries.personal_data(spark, sample.path))
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row["doc_id"]])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[3] == kind for span in spans)
            for kind in REFERENCE_FORMATS
        )
