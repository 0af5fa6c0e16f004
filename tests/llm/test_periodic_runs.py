import random
import re
import tracemalloc
from hashlib import sha256
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from millrace.llm import periodic_runs
from millrace.llm.periodic_runs import PeriodicRuns
from millrace.llm.queries import run_report
from millrace.llm.suffix_index import BitVector, SuffixArray, WaveletTree
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import make_dataframe, records, collect_tuples


def reference_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_runs(words, min_words=12):
    """Find periodic runs by brute force, comparing the text with itself shifted by each candidate period."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        spans = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2)
        for start, end in spans[
            spans[:, 1] - spans[:, 0] >= max(min_words - period, period)
        ].tolist():
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def reference_report(words):
    runs = reference_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), reference_collapse_runs(
        words, runs
    )
    longest_run_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        len(runs),
        *longest_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng):
    words = rng.choices("ab", k=rng.randrange(5))
    for _ in range(rng.randrange(8)):
        repeated_suffix = words[rng.randint(0, len(words)) :] * rng.randint(1, 5)
        words += (
            repeated_suffix[: rng.randrange(70)]
            if rng.random() < 0.7
            else rng.choices("abc", k=4)
        )
    return words


@pytest.mark.parametrize("min_words", [2, 5, 12, 13, 30])
def test_batched_run_detection_matches_brute_force(min_words):
    rng = random.Random(min_words)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[pos.bit_count() % 2] for pos in range(512)]
    edge_cases = [
        fibonacci[-1],
        thue_morse,
        "ab" * 40 + "a" + "ab" * 40,
        ("a" * 30 + "b") * 3,
        "a" * 99,
        "a" * 99,
    ]
    texts = [list(words) for words in edge_cases] + [
        generate_nested_repeats(rng) for _ in range(300)
    ]
    results = (
        PeriodicRuns(min_words)
        .examine(pa.array([" ".join(words) for words in texts]))
        .to_pylist()
    )
    for words, result in zip(texts, results, strict=True):
        runs = reference_runs(words, min_words)
        assert [tuple(run.values()) for run in result["runs"]] == runs
        assert result["collapsed"] == reference_collapse_runs(words, runs)


def test_detects_minimal_tandem_repeat_at_every_period_and_offset():
    cases = [(offset, period) for period in range(6, 70) for offset in range(33)]
    texts = [
        " ".join(map(str, [*range(-offset, 0), *range(period), *range(period)]))
        for offset, period in cases
    ]
    actual = PeriodicRuns().examine(pa.array(texts)).field("runs").to_pylist()
    assert actual == [
        [{"start": offset, "length": 2 * period, "period": period}]
        for offset, period in cases
    ]
    truncated_texts = [text.rpartition(" ")[0] for text in texts]
    assert not any(
        PeriodicRuns().examine(pa.array(truncated_texts)).field("runs").to_pylist()
    )


@given(st.lists(st.integers(2, 4), max_size=60))
def test_suffixes_are_sorted(inner_symbols):
    symbols = [0, *inner_symbols, 1]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


def test_common_prefix_and_suffix_lengths_are_exact_between_stored_levels():
    symbols = [0, *[2, 3] * 150, 4, *[2, 3] * 20, 1]
    suffix_array = SuffixArray(np.array(symbols))
    pairs = list(combinations(range(0, len(symbols), 3), 2))
    prefix_lengths = [
        len(commonprefix([symbols[left:], symbols[right:]])) for left, right in pairs
    ]
    suffix_lengths = [
        len(commonprefix([symbols[:left][::-1], symbols[:right][::-1]]))
        for left, right in pairs
    ]
    assert suffix_array.common_after(*np.array(pairs).T).tolist() == prefix_lengths
    assert suffix_array.common_before(*np.array(pairs).T).tolist() == suffix_lengths


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1024])
def test_bit_vector_rank_matches_prefix_sums(size):
    bits = np.random.default_rng(size).random(size) < 0.9
    assert BitVector(bits).count_before(np.arange(size + 1)).tolist() == [
        0,
        *np.cumsum(bits),
    ]


def test_finds_all_runs_when_skipping_blocks_inside_known_runs(monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCKS_AT_ONCE", 3)
    texts = [generate_nested_repeats(random.Random(seed)) for seed in range(30)]
    texts += [
        list(("a" * 70 + "b") * 3),
        list("ab" * 50 + "a" + "ab" * 50),
        list("a" * 90 + "ab" * 45),
    ]
    actual = (
        PeriodicRuns()
        .examine(pa.array([" ".join(words) for words in texts]))
        .field("runs")
        .to_pylist()
    )
    assert [[tuple(run.values()) for run in runs] for runs in actual] == [
        reference_runs(words) for words in texts
    ]


@pytest.mark.parametrize("period", [1, 100_000])
def test_long_run_peak_memory_is_under_100_bytes_per_word(period):
    num_words = 400_000
    texts = pa.array([f"{generate_text(1, period)} " * (num_words // period)])
    tracemalloc.start()
    try:
        result, (_, peak_bytes) = (
            PeriodicRuns().examine(texts),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert result.field("runs").to_pylist() == [
        [{"start": 0, "length": num_words, "period": period}]
    ]
    assert peak_bytes < 100 * num_words


@pytest.mark.parametrize("size", [1, 15, 16, 17])
def test_range_successor_matches_brute_force(size):
    values = np.random.default_rng(size).permutation(size)
    spans = [(start, end) for end in range(size + 1) for start in range(end + 1)]
    queries = [
        (*span, lower_bound) for span in spans for lower_bound in range(2 * size + 2)
    ]
    expected = [
        min([size, *(value for value in values[start:end] if value >= lower_bound)])
        for start, end, lower_bound in queries
    ]
    assert WaveletTree(values).successor(*np.array(queries).T).tolist() == expected


def test_detects_long_periods_and_long_runs_without_shuffle(spark, capsys):
    texts = [
        f"start {generate_text(1, 50_000)} {generate_text(1, 50_000)} end",
        "again " * 100_000,
    ]
    runs_df = PeriodicRuns().detect(documents(spark, texts))
    assert "Exchange" not in get_physical_plan(runs_df, capsys)
    assert collect_tuples(runs_df.select(inline("runs"), "collapsed")) == [
        (0, 100_000, 1, "again"),
        (1, 100_000, 50_000, f"start {generate_text(1, 50_000)} end"),
    ]


def test_report_breaks_ties_by_start_and_splits_only_on_ascii_whitespace(spark):
    texts = [
        "x " + "a b " * 6 + "y " + "c " * 12,
        "a\tA\n" * 6,
        " é\xa0é\x0b\x0c\r" * 12,
        "a " * 11,
        "",
        None,
    ]
    expected = [
        (doc_id, *reference_report(reference_words(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_tuples(run_report(documents(spark, texts))) == expected
    assert expected[0][1:6] == (2, 1, 12, 2, 6000)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["runs", "collapsed", "longest"], lit(1))
    )
    rows = records(PeriodicRuns().detect(docs_df))
    assert (
        len(rows) == docs_df.count() == run_report(docs_df).count()
        and list(rows[0]) == docs_df.columns
    )
    assert all(
        (row["runs"], row["collapsed"]) == ([], " ".join(reference_words(row["text"])))
        for row in rows
    )
    assert run_report(docs_df.limit(0)).isEmpty()


def reference_remove_repeats(text, min_words=12):
    *spaced_words, trailing_whitespace = re.split(r"(?<=[^ \t-\r])(?![^ \t-\r])", text)
    runs = reference_runs(reference_words(text), min_words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        "".join(word for pos, word in enumerate(spaced_words) if pos not in dropped)
        + trailing_whitespace
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "é\n", "a\r\n\t", " ", "b", "\xa0"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_repeat_removal_matches_brute_force_exactly(texts):
    cleaned = PeriodicRuns(3).without_loops(
        pa.array(["skipped", *texts], pa.large_string())[1:]
    )
    assert cleaned.to_pylist() == [reference_remove_repeats(text, 3) for text in texts]


def test_repeat_removal_preserves_whitespace_nulls_and_other_columns(spark):
    expected_by_text = {
        None: None,
        "": "",
        " a\n\tb ": " a\n\tb ",
        "Title\n\n" + "  go on\n" * 50_000: "Title\n\n  go on\n",
    }
    docs_df = make_dataframe(
        spark, "runs long, text string", [*enumerate(expected_by_text)] * 2
    )
    assert collect_tuples(PeriodicRuns().cut_loops(docs_df)) == [
        row for row in enumerate(expected_by_text.values()) for _ in range(2)
    ]
    assert PeriodicRuns().cut_loops(docs_df.limit(0)).isEmpty()
