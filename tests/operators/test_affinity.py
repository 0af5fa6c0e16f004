import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from millrace.operators.set_similarity import find_similar_sets
from tests.support.tables import make_dataframe, collect_tuples

MATRIX_SCHEMA = "source int, via int, weight long"


def generate_counts(seed, num_events=400):
    rng = random.Random(seed)
    return Counter(
        (rng.randrange(40), rng.choice([0, 0, 1, rng.randrange(30)]))
        for _ in range(num_events)
    )


def make_matrix(spark, counts):
    return make_dataframe(
        spark, MATRIX_SCHEMA, [(*cell, weight) for cell, weight in counts.items()]
    )


def products(counts):
    totals = defaultdict(lambda: (0, 0))
    for (source, via), weight in counts.items():
        for (target, other_via), other_weight in counts.items():
            if via == other_via and source != target:
                score, shared_count = totals[source, target]
                totals[source, target] = score + weight * other_weight, shared_count + 1
    return totals


def reference_top_k(counts, count):
    candidates_by_source = defaultdict(list)
    for (source, target), (score, shared_count) in products(counts).items():
        candidates_by_source[source].append((-score, target, shared_count))
    return sorted(
        (source, rank, target, -neg_score, shared_count)
        for source, candidates in candidates_by_source.items()
        for rank, (neg_score, target, shared_count) in enumerate(
            sorted(candidates)[:count], start=1
        )
    )


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_find_similar_sets_matches_brute_force_jaccard(spark, small_slices, threshold):
    sets = defaultdict(set)
    for source, via in generate_counts(5):
        sets[source].add(via)
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(source for source in sets if len(sets[source]) >= 3), 2
        )
    )
    expected = [pair for pair in scored_pairs if pair[3] >= threshold]
    members_df = make_matrix(spark, generate_counts(5)).drop("weight")
    assert (
        expected
        and collect_tuples(
            find_similar_sets(members_df, threshold, min_size=3, tile_side=5)
        )
        == expected
    )
