import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count_if, lit

from millrace.llm import quality, queries, sql
from millrace.llm.quality import HostQualityFilter, QualityRule, extract_domain
from millrace.llm.text_measures import compute_text_metrics
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    records,
    collect_tuples,
)

# Synthetic spam: meets the minimum length but only repeats a single phrase.
SPAM = "buy cheap pills now " * 20


def reference_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def make_host_documents(spark, page_counts):
    """Build a documents DataFrame from a mapping of host to (good page count, spam page count)."""
    pages = [
        (host, page < num_good)
        for host, (num_good, num_spam) in page_counts.items()
        for page in range(num_good + num_spam)
    ]
    return make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [
            (n, generate_text(n) if is_good else SPAM, host)
            for n, (host, is_good) in enumerate(pages)
        ],
    )


@pytest.fixture(scope="module")
def mixed_web(spark):
    typical_hosts = {f"ordinary {n}": (20 - n % 4, n % 4) for n in range(40)}
    return make_host_documents(
        spark, {**typical_hosts, "farm": (15, 45), "unlucky": (1, 2), None: (1, 30)}
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<x>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x0c",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        None,
        "",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\nx\n \n \nx\r\n",
    ]
    # Use enough trigrams to cause collisions in the half of the hash used by the first sort.
    texts.append(generate_text("long", 300_000))
    actual = collect_tuples(
        documents(spark, texts).select("doc_id", compute_text_metrics(col("text")))
    )
    assert [metrics for _, metrics in actual] == [
        reference_metrics(text) for text in texts
    ]


def test_sample_results_match_reference_sql_and_labels(spark, sample, corpus_sql):
    result_df = queries.quality_verdicts(spark, sample.path)
    expected = corpus_sql(sql.TEXT_MEASURES)
    assert_same_rows(result_df.select(*expected.schema.names), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()
    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample.path}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        collect_tuples(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_rejects_entire_spam_host_but_not_host_with_few_documents(mixed_web):
    result_df = HostQualityFilter().judge(mixed_web)
    pass_counts = dict(collect_tuples(result_df.groupBy("host").agg(count_if("kept"))))
    assert (
        pass_counts["farm"],
        pass_counts["unlucky"],
        pass_counts[None],
        pass_counts["ordinary 3"],
    ) == (0, 1, 1, 17)
    assert collect_tuples(
        result_df.filter("host = 'farm'").select("host_rejected_for").distinct()
    ) == [(["repetitive"],)]
    assert collect_tuples(
        HostQualityFilter().keep_good(mixed_web), "doc_id"
    ) == collect_tuples(result_df.filter("kept"), "doc_id")


def test_host_failure_rates_are_posterior_means(mixed_web):
    hosts_df = HostQualityFilter().hosts(mixed_web)
    prior = HostQualityFilter().priors(hosts_df)["repetitive"]
    assert 0.075 < prior.mean < 107 / 863 and 2 < prior.documents < 20
    for host in records(hosts_df):
        alpha = prior.mean * prior.documents + host["failures"]["repetitive"]
        assert host["rates"]["repetitive"] == pytest.approx(
            alpha / (prior.documents + host["documents"])
        )


@pytest.mark.parametrize("alpha, beta", [(2, 8), (30, 10)])
def test_prior_recovers_beta_distribution_despite_large_outlier_host(
    spark, alpha, beta
):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 100, 20_000)
    failures = rng.binomial(sizes, rng.beta(alpha, beta, len(sizes)))
    hosts_df = make_dataframe(
        spark,
        "documents long, n long",
        [*zip(sizes.tolist(), failures.tolist()), (10**6, 10**6)],
    )
    counts_df = hosts_df.selectExpr(
        "documents", "(n AS too_short, n AS any_rule) AS failures"
    )
    prior = HostQualityFilter([quality.TOO_SHORT]).priors(counts_df)["too_short"]
    assert (prior.mean, prior.documents) == pytest.approx(
        (alpha / (alpha + beta), alpha + beta), rel=0.05
    )


@pytest.mark.parametrize(
    "hosts, kept",
    [
        ({"a": (5, 5), "b": (5, 5)}, 10),
        ({"a": (1, 9)}, 0),
        ({"a": (1, 0), "b": (0, 1)}, 1),
    ],
)
def test_handles_hosts_at_threshold_or_with_insufficient_data_for_prior(
    spark, hosts, kept
):
    assert (
        HostQualityFilter()
        .judge(make_host_documents(spark, hosts))
        .filter("kept")
        .count()
        == kept
    )


def test_counts_at_threshold_pass(spark):
    words = [f"word{n}" for n in range(60)]
    texts = [words[:49], words[:50], words[:45] + words[:15], words[:44] + words[:15]]
    result_df = HostQualityFilter().judge(documents(spark, map(" ".join, texts)))
    assert [
        rules for _, rules in collect_tuples(result_df, "doc_id", "failed_rules")
    ] == [["too_short"], [], [], ["repetitive"]]


def test_results_are_unchanged_when_small_hosts_use_shuffle_join(
    mixed_web, no_broadcasts, monkeypatch, capsys
):
    expected = collect_tuples(HostQualityFilter().judge(mixed_web))
    monkeypatch.setattr(quality, "MAX_HEAVY_HOSTS", 20)
    result_df = HostQualityFilter().judge(mixed_web)
    plan = get_physical_plan(result_df, capsys)
    assert (
        "SortMergeJoin" in plan and "BroadcastHashJoin" in plan and "Python" not in plan
    )
    assert collect_tuples(result_df) == expected
    assert collect_tuples(
        HostQualityFilter().keep_good(mixed_web), "doc_id"
    ) == collect_tuples(result_df.filter("kept"), "doc_id")


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["host", "measures", "kept", "documents"], lit(1))
    )
    expected_ids = [(None,), (4,), (5,), (5,), (6,), (6,)]
    result_df = HostQualityFilter().judge(docs_df)
    filtered_df = HostQualityFilter().keep_good(docs_df)
    assert (
        result_df.count() == docs_df.count()
        and collect_tuples(result_df.filter("kept"), "doc_id") == expected_ids
    )
    assert (
        filtered_df.columns == docs_df.columns
        and collect_tuples(filtered_df, "doc_id") == expected_ids
    )
    assert (
        HostQualityFilter().judge(docs_df.limit(0)).isEmpty()
        and HostQualityFilter().keep_good(docs_df.limit(0)).isEmpty()
    )


def test_extracts_domain_from_url(spark):
    domains = {
        "https://WWW.Example.org/a?b=//c": "example.org",
        "http://me:pass@shop.example.org.:8080#x@y": "shop.example.org",
        "//[2001:db8::1]:80/a b": "[2001:db8::1]",
        "no address": None,
        None: None,
    }
    urls_df = make_dataframe(spark, "url string", [(url,) for url in domains])
    assert dict(collect_tuples(urls_df.select("url", extract_domain("url")))) == domains


def test_rejects_empty_rule_list_and_duplicate_or_reserved_names():
    for rules in (
        [],
        [quality.TOO_SHORT] * 2,
        [QualityRule(quality.ANY_RULE, quality.TOO_SHORT.fails)],
    ):
        with pytest.raises(ValueError):
            HostQualityFilter(rules)
