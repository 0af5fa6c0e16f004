import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries, sql
from millrace.llm.batches import to_list_array
from millrace.llm.bitmap_tiles import SignatureTile, compute_signatures
from millrace.llm.hashing import compute_shingle_sets
from millrace.llm.jaccard import DOCUMENT_WEIGHT, JaccardJoin
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support.tables import assert_same_rows, collect_tuples


def reference_shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_similar_pairs(texts, join):
    sets = [reference_shingles(text, join.width) for text in texts]
    counts = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in counts
        if overlap and 100 * overlap >= join.percent * union
    ]


def reference_clusters(texts, join):
    labels = list(range(len(texts)))
    for a, b, _ in reference_similar_pairs(texts, join):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(reference_shingles(text, join.width)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def generate_near_duplicates(seed):
    """Generate edited and truncated copies above and below the similarity threshold, many sharing a common passage."""
    rng, texts = random.Random(seed), []
    for group_id in range(25):
        words = generate_text(
            f"{seed} {group_id}", rng.choice([1, 4, 5, 8, 12, 40, 150])
        ).split()
        words += generate_text("passage", 50).split() * (group_id % 2)
        for _ in range(90 if group_id == 1 else rng.randint(1, 10)):
            variant = words[
                : max(1, round(len(words) * rng.choice([1, 1, 0.9, 0.75, 0.6])))
            ]
            for _ in range(rng.randrange(3)):
                variant[rng.randrange(len(variant))] = str(rng.randrange(20))
            texts.append(" ".join(variant))
    return rng.sample(texts, len(texts))


def test_hashed_shingle_overlap_matches_reference():
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "É",
        "é",
        " ",
        "\t",
        "\xa0",
        "\x00",
        "\x1f",
        "abcdefgh",
        "abcdefghi",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(400)]
    hashed = list(
        map(
            set,
            to_list_array(
                *compute_shingle_sets(pa.array(texts, pa.large_string()), 2)
            ).to_pylist(),
        )
    )
    reference = [reference_shingles(text, 2) for text in texts]
    assert all(
        len(hashed[a] & hashed[b]) == len(reference[a] & reference[b])
        for a in range(400)
        for b in range(a + 1)
    )


def test_bitmap_filter_prunes_dissimilar_sets_of_similar_size():
    texts = [generate_text(0, 95), *(generate_text(seed, 85) for seed in range(200))]
    shingles, offsets = compute_shingle_sets(pa.array(texts, pa.large_string()), 5)
    tile = SignatureTile(
        pa.table(
            {"size": np.diff(offsets), "bitmap": compute_signatures(shingles, offsets)}
        ),
        75,
    )
    assert np.flatnonzero(tile.has_candidate()).tolist() == [0, 1]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(tile_shingles=1500, common_shingles=5),
        JaccardJoin(2, 50, tile_shingles=4000),
    ],
    ids=["whole bands", "tiny tiles", "other threshold"],
)
def test_clusters_match_brute_force_reference(spark, join):
    texts = generate_near_duplicates(join.tile_shingles)
    assert collect_tuples(join.classes(documents(spark, texts))) == reference_clusters(
        texts, join
    )


def test_templated_pages_shuffle_only_bitmaps_across_grid_cells(spark, monkeypatch):
    rng = random.Random(0)
    join = JaccardJoin(tile_shingles=20_000)
    replication_counts = []
    snippets = [generate_text(f"snippet {i}", 20) for i in range(60)]
    texts = [
        " ".join([generate_text("template", 300), *rng.sample(snippets, 6)])
        for _ in range(500)
    ]
    original_method = JaccardJoin._tiles_across_cells

    def spy_on_tiles(self, docs, tile_assignments):
        replication_counts.append(
            tile_assignments.selectExpr("sum(size(tiles))").first()[0]
        )
        return original_method(self, docs, tile_assignments)

    monkeypatch.setattr(JaccardJoin, "_tiles_across_cells", spy_on_tiles)
    assert collect_tuples(join.classes(documents(spark, texts))) == reference_clusters(
        texts, join
    )
    num_cells = len(texts) * (420 + DOCUMENT_WEIGHT) / join.tile_shingles
    assert 0 < replication_counts[0] < 2 * num_cells * len(texts) / 3


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark, no_broadcasts):
    join = JaccardJoin(tile_shingles=5000)
    texts = list(
        {
            reference_shingles(text): text for text in generate_near_duplicates(1)
        }.values()
    )
    duplicate_pair = (0, len(texts), 1.0)
    assert collect_tuples(
        join.pairs(documents(spark, [*texts, texts[0].upper()]))
    ) == sorted([*reference_similar_pairs(texts, join), duplicate_pair])


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    assert collect_tuples(
        JaccardJoin().keep_one_of_each(documents(spark, texts)), "doc_id"
    ) == [(0,), (2,)]


def test_edge_case_rows_have_no_matches_and_are_all_retained(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (doc_id, len(reference_shingles(text)), doc_id)
        for doc_id, text in collect_tuples(docs, "doc_id", "text")
    ]
    assert collect_tuples(JaccardJoin().classes(docs)) == expected
    assert collect_tuples(JaccardJoin().keep_one_of_each(docs)) == collect_tuples(docs)


def test_empty_input_returns_empty_result(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, sample, corpus_sql):
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample.path),
        corpus_sql(sql.NEAR_DUPLICATE_CLASSES),
    )
