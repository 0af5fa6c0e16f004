import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from millrace.llm import queries
from millrace.llm.mixing import MixConfig, allocate_copies, mix
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    get_physical_plan,
)
from tests.support.tables import make_dataframe, records, collect_tuples


def reference_targets(sizes, weights, budget, max_epochs):
    targets, remaining = {}, budget * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        capped = {
            name: max_epochs * sizes[name]
            for name in shares
            if shares[name] > max_epochs * sizes[name]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def index_by_source(allocations_df):
    totals = F.sum("size").alias("size"), F.sum(col("size") * col("copies")).alias(
        "taken"
    )
    sources_df = allocations_df.groupBy("source", "source_size", "target").agg(
        *totals, F.max("size").alias("largest")
    )
    return {row["source"]: row for row in records(sources_df)}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "a", "B", "é", None], [60, 20, 2, 10, 8], k=30_000)
    return make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "w " * rng.randrange(20), source) for n, source in enumerate(sources)],
    )


def test_redistributes_excess_over_cap_and_meets_targets_within_half_a_document(
    corpus, no_broadcasts
):
    sources = index_by_source(allocate_copies(corpus, queries.MIX_CONFIG))
    sizes = {source: row["size"] for source, row in sources.items()}
    targets = reference_targets(
        sizes, {"B": 5, "a": 2, "hot": 1, "é": 5, None: 2}, 1.5, 2
    )
    for source, row in sources.items():
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(
            targets[source]
        )
        assert abs(row["taken"] - row["target"]) <= row["largest"] / 2


def test_histogram_sampling_matches_sorting_by_hash(corpus):
    hash_col = shiftrightunsigned(
        xxhash64(lit(queries.MIX_CONFIG.seed), "doc_id", "text"), 4
    )
    hashes = dict(collect_tuples(corpus.select("doc_id", hash_col)))
    remaining_by_source = {}
    for row in sorted(
        records(allocate_copies(corpus, queries.MIX_CONFIG).where("size > 0")),
        key=lambda row: hashes[row["doc_id"]],
    ):
        epochs, partial_epoch_size = divmod(row["target"], row["source_size"])
        remaining = remaining_by_source.get(row["source"], partial_epoch_size)
        assert row["copies"] == epochs + (2 * remaining >= row["size"])
        remaining_by_source[row["source"]] = remaining - row["size"]


def test_larger_budget_selects_superset_regardless_of_partitioning(corpus):
    weights = {"hot": 3, None: 1}
    small_mix = collect_tuples(
        mix(corpus, MixConfig(weights, budget=0.1)), "doc_id", "source"
    )
    large_mix = collect_tuples(
        mix(corpus.repartition(7), MixConfig(weights, budget=0.2)), "doc_id", "source"
    )
    assert set(small_mix) < set(large_mix) and {
        source for _, source in large_mix
    } == set(weights)


def test_copies_equal_max_epochs_when_budget_exceeds_all_caps(corpus):
    assert set(
        collect_tuples(
            allocate_copies(corpus, MixConfig([1, 9], budget=5, max_epochs=3)), "copies"
        )
    ) == {(3,)}


def test_replicates_edge_case_rows_as_allocated_without_python_udfs(spark, capsys):
    docs_df = make_edge_case_documents(spark)
    mixed_df = mix(docs_df, queries.MIX_CONFIG)
    allocations = collect_tuples(
        allocate_copies(docs_df, queries.MIX_CONFIG), "doc_id", "size", "copies"
    )
    assert [size for _, size, _ in allocations] == [
        0,
        60,
        0,
        0,
        0,
        200_000,
        60,
        60,
        60,
        60,
    ]
    assert Counter(collect_tuples(mixed_df, "doc_id")) == Counter(
        (n,) for n, _, copies in allocations for _ in range(copies)
    )
    assert set(collect_tuples(mixed_df)) <= set(collect_tuples(docs_df))
    assert not re.search(
        "Python|Pandas|ArrowEval|Sort", get_physical_plan(mixed_df, capsys)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    assert mix(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows), queries.MIX_CONFIG
    ).isEmpty()


def test_sample_mix_meets_budget(spark, sample):
    sources = index_by_source(queries.source_mix(spark, sample.path)).values()
    assert sum(row["target"] for row in sources) == pytest.approx(
        1.5 * sum(row["size"] for row in sources)
    )
    assert all(
        abs(row["taken"] - row["target"]) <= row["largest"] / 2 for row in sources
    )
