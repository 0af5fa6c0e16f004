import math

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.neighbours import IndexSettings, PermutationIndex, Pivots, Segment
from millrace.llm.pivot_cells import PivotCells
from tests.llm.support import with_conflicting_columns
from tests.support.tables import make_dataframe, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(matrix, query_ids, count):
    scores = matrix[query_ids] @ matrix.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row, kind="stable")[:count]
    }


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 8))
    pivots = Pivots.choose(vectors, 30)
    permutations = pivots.nearest(vectors, 5)
    query = pivots.nearest(vectors[:1], 9)[0]

    def get_pivot_ranks(permutation):
        return np.array(
            [
                list(permutation).index(pivot) if pivot in permutation else 9
                for pivot in range(30)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(permutation) - get_pivot_ranks(query)).sum()
        for permutation in permutations
    ]
    assert Segment(vectors, permutations, pivots).footrule(query).tolist() == expected


def test_sample_search_has_high_recall_and_exact_scores(spark, sample):
    matrix = np.array(
        sample.table("embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    actual = collect_tuples(queries.nearest_neighbours(spark, sample.path))
    ground_truth = find_exact_neighbours(matrix, np.arange(0, len(matrix), 20), 20)
    assert [row[:2] for row in actual] == [
        (n, rank + 1) for n in range(0, len(matrix), 20) for rank in range(20)
    ]
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(ground_truth)
    assert all(
        math.isclose(score, matrix[query_id] @ matrix[vec_id])
        for query_id, _, vec_id, score in actual
    )


def test_high_recall_across_segments_for_uncentred_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(6000, 32)) + 0.5) * rng.lognormal(0, 0.4, (6000, 1))
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    index = PermutationIndex.build(
        vectors_df, IndexSettings(sample_rows=2000, segment_rows=2000, block_rows=100)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    ground_truth = find_exact_neighbours(matrix, np.arange(0, 6000, 20), 20)
    assert (
        set(collect_tuples(index.exact_search(queries_df, 20), "query_id", "vec_id"))
        == ground_truth
    )
    assert index.recall(queries_df, 20) >= 0.9
    assert index.rerank_share < 0.5


def test_search_on_clustered_data_probes_few_segments_with_high_recall(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 24))[rng.integers(40, size=8000)] + rng.normal(
        0, 0.2, (8000, 24)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    index = PermutationIndex.build(
        vectors_df, IndexSettings(sample_rows=3000, segment_rows=400)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    ground_truth = find_exact_neighbours(matrix, np.arange(0, 8000, 20), 20)
    assert index.entries.select("segment").distinct().count() == 20
    assert index.visits(queries_df, 20).count() < 3 * 400
    assert len(
        ground_truth
        & set(collect_tuples(index.search(queries_df, 20), "query_id", "vec_id"))
    ) >= 0.9 * len(ground_truth)


def test_splits_skewed_duplicates_and_breaks_ties_across_segments(spark):
    matrix = np.random.default_rng(3).normal(size=(3000, 13))
    matrix[::3] = 10 * matrix[0]
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    index = PermutationIndex.build(
        vectors_df, IndexSettings(segment_rows=200, block_rows=20)
    )
    sizes = [
        size for _, size in collect_tuples(index.entries.groupBy("segment").count())
    ]
    assert sum(sizes) == 3000 and max(sizes) < 260
    neighbours_df = index.search(vectors_df.filter("vec_id % 60 = 0"), 5)
    expected = [
        (query_id, rank, 3 * (rank - (query_id > 0)))
        for query_id in range(0, 3000, 60)
        for rank in range(1, 6)
    ]
    assert collect_tuples(neighbours_df, "query_id", "rank", "vec_id") == expected


def test_routing_skips_empty_cells_and_probes_until_min_vectors_reached():
    angles = np.radians([0, 90, 10, 100])
    cells = PivotCells.lay_out(
        np.array([10, 25, 0, 5]), np.column_stack([np.cos(angles), np.sin(angles)]), 10
    )
    probe_order = np.array([2, 0, 3, 1])
    probed_segments = [
        cells.segments_near(probe_order, 1, min_vectors).tolist()
        for min_vectors in (10, 11, 16, 99)
    ]
    assert probed_segments == [[0], [0, 3], [0, 1, 2, 3], [0, 1, 2, 3]]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (0, [1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [0.0, 1.0]),
        (1, [0.5, 1.0]),
    ]
    vectors_df = with_conflicting_columns(make_dataframe(spark, VECTOR_SCHEMA, rows))
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT BETWEEN 1 AND 4"), 20
    )
    assert collect_tuples(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, 0.5),
        (0, 4, 4, -1.0),
    ]


def test_query_with_uncommon_dimension_matches_vectors_of_same_dimension(spark):
    rows = [
        (0, [1.0, 1.0, 1.0]),
        (1, [1.0, 2.0, 3.0]),
        (2, [5.0]),
        *((n, [float(n), 1.0]) for n in range(3, 7)),
    ]
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, rows)
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IN (0, 2, 3)"), 2
    )
    assert collect_tuples(neighbours_df) == [
        (0, 1, 1, 6.0),
        (3, 1, 6, 19.0),
        (3, 2, 5, 16.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_is_empty_without_other_vectors(spark, rows):
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, rows)
    assert PermutationIndex.build(vectors_df).search(vectors_df, 5).isEmpty()
