"""Approximate maximum inner product search with a permutation index.

A vector is represented by its nearest pivots, in order, and added to each pivot's posting list
(Amato and Savino, Metric Inverted Files, 2008). A query scans the posting lists of its nearest pivots,
ranks the vectors by Spearman's footrule between the permutations, and reranks the top candidates exactly.

The index is partitioned by nearest pivot into segments of bounded size, each with its own posting
lists, so skew from a hot pivot or a heavily duplicated vector never overloads a task. A query is routed
only to the segments of its own pivots, and each segment returns only its top results. A segment is
shuffled once, and again only for each additional query block, which by default is as large as a segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    asc,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from millrace.llm.batches import to_list_array, lengths_to_offsets, distribute_library
from millrace.llm.frames import broadcast_if_small, hash_sample
from millrace.llm.pivot_cells import PivotCells
from millrace.operators.keyed import top_by_key
from millrace.session import get_shuffle_partitions
from millrace.workspace import materialize

# Number of vectors compared against all pivots per matrix multiplication.
MATMUL_BATCH_ROWS = 256
TUNING_QUERIES, TUNING_NEIGHBOURS = 200, 20
MIN_CANDIDATES_PER_RESULT = 4
ROUTE_SCHEMA = (
    "permutation array<int>, usual double, limit double, segments array<long>"
)
SEGMENT_KEYS = ["length", "segment"]


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. A vector is indexed under its `depth` nearest pivots, and a query probes `query_depth` pivots.

    The pivot count is at least `pivots` and grows with the square root of the row count, up to half the sample.
    The pivots, the number of cells to probe for `routing_recall`, and the fraction of vectors to rerank for
    `recall` are all fitted on at most `sample_rows` distinct vectors. Every vector is indexed.
    """

    pivots: int = 1024
    depth: int = 32
    query_depth: int = 64
    recall: float = 0.97
    routing_recall: float = 0.99
    sample_rows: int = 8192
    segment_rows: int = 16_384
    block_rows: int = 16_384


@dataclass(frozen=True)
class Pivots:
    """Unit reference vectors used to compare a vector's direction from `centre`."""

    directions: np.ndarray
    centre: np.ndarray

    @classmethod
    def choose(cls, sample: np.ndarray, count: int) -> Pivots:
        """Use the first `count` sampled vectors as pivots, padding with means of random pairs if there are too few."""
        centre = sample.mean(axis=0)
        pairs = np.random.default_rng(0).integers(
            len(sample), size=(max(count - len(sample), 0), 2)
        )
        centred = np.concatenate([sample[:count], sample[pairs].mean(axis=1)]) - centre
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        return cls(centred / np.where(norms > 0, norms, 1), centre)

    def nearest(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return the indices of each vector's top `depth` pivots, by descending inner product."""
        permutations = []
        for start in range(0, len(vectors), MATMUL_BATCH_ROWS):
            distances = -(
                vectors[start : start + MATMUL_BATCH_ROWS] @ self.directions.T
            )
            top_k = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
            permutations.append(
                np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
                )
            )
        return np.concatenate(permutations).astype(np.int32)


class Segment:
    """An inverted index that maps each pivot to the vectors that list it and its rank in their permutations."""

    def __init__(
        self, vectors: np.ndarray, permutations: np.ndarray, pivots: Pivots
    ) -> None:
        self._depth = permutations.shape[1]
        self._lengths = np.linalg.norm(vectors - pivots.centre, axis=1)
        self._sizes = np.bincount(
            permutations.ravel(), minlength=len(pivots.directions)
        )
        offsets = lengths_to_offsets(self._sizes)[1:-1]
        postings, ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._depth
        )
        self._members = np.split(postings, offsets)
        self._places = np.split(ranks.astype(np.int16), offsets)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to a query permutation. Missing pivots rank just after the longer list."""
        missing_rank = max(len(permutation), self._depth)
        pivots = permutation.tolist()
        max_distance = (missing_rank - np.arange(len(permutation))).sum() + (
            missing_rank - np.arange(self._depth)
        ).sum()
        postings = np.concatenate([self._members[pivot] for pivot in pivots])
        query_ranks = np.arange(len(permutation), dtype=np.int16).repeat(
            self._sizes[permutation]
        )
        max_ranks = np.maximum(
            np.concatenate([self._places[pivot] for pivot in pivots]), query_ranks
        )
        # A pivot in both lists contributes its rank difference instead of both distances to the missing rank.
        return max_distance - 2 * np.bincount(
            postings, missing_rank - max_ranks, len(self._lengths)
        )

    def remoteness(self, distances: np.ndarray, mean_distance: float) -> np.ndarray:
        """Centre footrule distances on the query's mean and scale them by vector norm, to rank the candidates."""
        return (distances - mean_distance) * self._lengths

    def shortlist(
        self,
        permutation: np.ndarray,
        mean_distance: float,
        threshold: float,
        min_candidates: int,
    ) -> np.ndarray:
        """Return the indices with scaled distance within `threshold`, or the `min_candidates` nearest if too few qualify."""
        scaled_distances = self.remoteness(self.footrule(permutation), mean_distance)
        candidates = np.flatnonzero(scaled_distances <= threshold)
        return (
            candidates
            if len(candidates) >= min_candidates
            else _smallest_k_indices(scaled_distances, min_candidates)
        )


@dataclass(frozen=True)
class Router:
    """Selects the segments to probe and the reranking threshold for each query.

    A query probes the cells of its `reach` nearest pivots. Its threshold is the `rerank_share` quantile of
    its scaled distances to the sample, so nearby segments yield many candidates and distant ones few.
    """

    pivots: Pivots
    cells: PivotCells
    sample: Segment
    query_depth: int
    reach: int
    rerank_share: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        pivots: Pivots,
        cells: PivotCells,
        settings: IndexSettings,
    ) -> Router:
        """Tune the probe count and rerank fraction on the pivot and footrule ranks of the sample's brute-force neighbours."""
        permutations = pivots.nearest(sample - pivots.centre, settings.depth)
        num_pivots = len(pivots.directions)
        segment = Segment(sample, permutations, pivots)
        footrule_ranks = []
        pivot_ranks = []
        # Tune on the last vectors: the first ones are pivots and would overestimate recall.
        query_rows = np.arange(len(sample))[-TUNING_QUERIES:]
        for row, pivot_order in zip(
            query_rows, pivots.nearest(sample[query_rows], num_pivots)
        ):
            distances = segment.footrule(pivot_order[: settings.query_depth])
            scaled_distances = segment.remoteness(distances, distances.mean())
            neighbours = np.setdiff1d(
                np.argsort(-(sample @ sample[row]))[: TUNING_NEIGHBOURS + 1], row
            )
            footrule_ranks.extend(
                np.searchsorted(
                    np.sort(scaled_distances),
                    scaled_distances[neighbours],
                    side="right",
                )
            )
            pivot_ranks.extend(
                np.argsort(pivot_order)[
                    permutations[neighbours[neighbours >= num_pivots], 0]
                ]
                + 1
            )
        num_probes = (
            math.ceil(np.quantile(pivot_ranks, settings.routing_recall))
            if len(pivot_ranks) >= TUNING_QUERIES
            else num_pivots
        )
        rerank_share = (
            float(np.quantile(footrule_ranks, settings.recall)) / len(sample)
            if footrule_ranks
            else 1.0
        )
        return cls(
            pivots, cells, segment, settings.query_depth, num_probes, rerank_share
        )

    def routes(self, queries: np.ndarray, min_candidates: int) -> pa.Array:
        """Return a `ROUTE_SCHEMA` struct per query, covering at least `min_candidates` vectors if that many exist."""
        routes = []
        for query in queries:
            pivot_order = np.argsort(-(self.pivots.directions @ query))
            permutation = pivot_order[: self.query_depth].astype(np.int32)
            distances = self.sample.footrule(permutation)
            mean_distance = distances.mean()
            threshold = np.quantile(
                self.sample.remoteness(distances, mean_distance),
                self.rerank_share,
                method="higher",
            )
            routes.append(
                (
                    permutation,
                    mean_distance,
                    threshold,
                    self.cells.segments_near(pivot_order, self.reach, min_candidates),
                )
            )
        return pa.array(routes, _ROUTE_ARROW_TYPE)


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized entries `(vec_id, embedding, length, permutation, segment)` with their router and settings.

    A vector is excluded from queries and results if it or its id is null, or if it is empty, all zeros,
    or has a null or non-finite component. A query matches only vectors of the same dimension. Pivots use
    the most common dimension, and other dimensions are searched by brute force. Results are deduplicated
    by id, keeping the highest score. Other columns are ignored.
    """

    entries: DataFrame
    router: Router
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> PermutationIndex:
        """Index `(vec_id, embedding)` rows. Searching an empty index returns no results."""
        dim_counts = _filter_valid_vectors(vectors).groupBy("length").count()
        dim, num_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        indexable = _filter_valid_vectors(vectors).filter(col("length") == dim)
        sample_table = hash_sample(
            indexable, xxhash64("vec_id", "embedding"), settings.sample_rows, num_rows
        ).toArrow()
        sample = _to_matrix(sample_table["embedding"]) if num_rows else np.ones((1, 1))
        sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        pivots = Pivots.choose(
            sample, max(settings.pivots, min(math.isqrt(num_rows), len(sample) // 2))
        )
        indexed = materialize(
            indexable.withColumn(
                "permutation", _pivot_permutation(indexable, pivots, settings.depth)
            )
        )
        cells = PivotCells.count(indexed, pivots.directions, settings.segment_rows)

        other_dims = (
            _filter_valid_vectors(vectors)
            .join(dim_counts, "length")
            .filter(col("length") != dim)
        )
        segment = pmod(xxhash64("vec_id"), ceil(col("count") / settings.segment_rows))
        other_dims = materialize(
            other_dims.withColumn("segment", segment).drop("count")
        )
        entries = cells.place(indexed).unionByName(other_dims, allowMissingColumns=True)
        return cls(entries, Router.fit(sample, pivots, cells, settings), settings)

    @property
    def rerank_share(self) -> float:
        """The fraction of all vectors that a query reranks, provided it probes their segments."""
        return self.router.rerank_share

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        """Return the top `count` matches found per `(vec_id, embedding)` query as `(query_id, rank, vec_id, score)`.

        Scores are exact inner products in double precision, ties are broken by ascending id, and the query's
        own id is excluded. If there are fewer than `count` vectors, all are returned.
        """
        return self._rerank(self.visits(queries, count), count)

    def exact_search(self, queries: DataFrame, count: int) -> DataFrame:
        """Run a brute-force search with the same output schema as `search`."""
        return self._rerank(self._everywhere(_filter_valid_vectors(queries)), count)

    def visits(self, queries: DataFrame, count: int) -> DataFrame:
        """Return one row per query and `segment` that `search` probes. The row count measures the search cost."""
        router = self.router
        valid_queries = _filter_valid_vectors(queries)

        def compute_routes(embeddings: pa.Array) -> pa.Array:
            return router.routes(_to_matrix(embeddings), _min_candidates(count))

        has_pivot_dim = col("length") == len(router.pivots.centre)
        routed = materialize(
            valid_queries.filter(has_pivot_dim).withColumn(
                "route", arrow_udf(compute_routes, ROUTE_SCHEMA)("embedding")
            )
        )
        ranking_cols = ("route.permutation", "route.usual", "route.limit")
        probes = routed.select(
            *valid_queries.columns,
            *ranking_cols,
            explode("route.segments").alias("segment"),
        )
        return probes.unionByName(
            self._everywhere(valid_queries.filter(~has_pivot_dim)),
            allowMissingColumns=True,
        )

    def recall(self, queries: DataFrame, count: int) -> float:
        """Return the fraction of brute-force results that `search` finds, or 1 if there are none."""
        retrieved = self.search(queries, count).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        ground_truth = self.exact_search(queries, count).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            coalesce(try_divide(F.count("found"), F.count("*")), lit(1.0))
        ).first()[0]

    def _everywhere(self, queries: DataFrame) -> DataFrame:
        """Route each query to every segment of its dimension, with a null `limit` to force a full scan."""
        segments = self.entries.groupBy("length").agg(F.max("segment").alias("last"))
        all_segments = explode(sequence(lit(0), "last")).alias("segment")
        return queries.join(segments, "length").select(
            *queries.columns, all_segments, lit(None).cast("double").alias("limit")
        )

    def _rerank(self, probes: DataFrame, count: int) -> DataFrame:
        """Cogroup each segment with its query blocks, rerank the candidates, and merge the per-segment top results."""
        pivots = self.router.pivots

        def select_candidates(
            queries: pa.Table, entries: pa.Table, vectors: np.ndarray
        ) -> Iterable[np.ndarray]:
            if queries["limit"].null_count:
                return [np.arange(len(vectors))] * len(queries)
            segment = Segment(
                vectors, _to_matrix(entries["permutation"], np.int32), pivots
            )
            routes = zip(
                _to_matrix(queries["permutation"], np.int32),
                queries["usual"].to_numpy(),
                queries["limit"].to_numpy(),
            )
            return (
                segment.shortlist(*route, _min_candidates(count)) for route in routes
            )

        def rerank(queries: pa.Table, entries: pa.Table) -> pa.Table:
            results = []
            if len(queries) and len(entries):
                entries = entries.sort_by("vec_id")
                ids = entries["vec_id"].to_numpy()
                vectors = _to_matrix(entries["embedding"])
                candidates = select_candidates(queries, entries, vectors)
                query_candidates = zip(
                    queries["vec_id"].to_pylist(),
                    _to_matrix(queries["embedding"]),
                    candidates,
                )
                results = [
                    _rerank_candidates(
                        query_id, query, ids[rows], vectors.take(rows, 0), count
                    )
                    for query_id, query, rows in query_candidates
                ]
            return pa.Table.from_pylist(results, _RESULT_ARROW_SCHEMA)

        block_counts = probes.groupBy(*SEGMENT_KEYS).agg(
            ceil(F.count("*") / self.settings.block_rows).alias("blocks")
        )
        block_counts = broadcast_if_small(materialize(block_counts))
        query_block = pmod(xxhash64("vec_id"), "blocks")
        all_blocks = explode(sequence(lit(0), col("blocks") - 1))
        tiles = _group_by_tile(probes, block_counts, query_block).cogroup(
            _group_by_tile(self.entries, block_counts, all_blocks)
        )
        matches = tiles.applyInArrow(
            rerank, "query_id long, vec_id array<long>, score array<double>"
        )
        matches = matches.select(
            "query_id", inline(arrays_zip("vec_id", "score"))
        ).repartition("query_id")
        matches = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_by_key(
            matches, ["query_id"], [desc("score"), asc("vec_id")], count
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


_ROUTE_ARROW_TYPE = pa.struct(
    {
        "permutation": pa.list_(pa.int32()),
        "usual": "double",
        "limit": "double",
        "segments": pa.list_(pa.int64()),
    }
)
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    df = vectors.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("length")
    )
    return df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy().astype(dtype).reshape(len(rows), -1)


def _pivot_permutation(vectors: DataFrame, pivots: Pivots, depth: int) -> Column:
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        permutations = pivots.nearest(_to_matrix(embeddings) - pivots.centre, depth)
        return to_list_array(
            permutations.ravel(), np.arange(0, permutations.size + 1, depth)
        )

    distribute_library(vectors.sparkSession)
    return arrow_udf(find_nearest_pivots, "array<int>")("embedding")


def _group_by_tile(
    df: DataFrame, block_counts: DataFrame, block_id: Column
) -> GroupedData:
    """Group by segment and block. Tiles are small but compute-heavy, so a fixed partition count prevents AQE coalescing."""
    tiled = df.join(block_counts, SEGMENT_KEYS).select(
        *df.columns, block_id.alias("block")
    )
    tile_keys = [*SEGMENT_KEYS, "block"]
    return (
        tiled.toDF(*tiled.columns)
        .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def _min_candidates(count: int) -> int:
    return MIN_CANDIDATES_PER_RESULT * count + 1


def _smallest_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` smallest values, including ties, in ascending index order."""
    return np.flatnonzero(
        ~(
            values
            > np.partition(values, min(count, len(values)) - 1)[
                min(count, len(values)) - 1
            ]
        )
    )


def _rerank_candidates(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int
) -> dict:
    """Return the top `count` candidates; `ids` must be sorted. Row-wise summation gives equal vectors equal scores."""
    scores = np.einsum("ij,j->i", vectors, query)
    is_new_id = np.append(True, ids[1:] != ids[:-1])
    if not is_new_id.all():
        ids = ids[is_new_id]
        scores = np.maximum.reduceat(scores, np.flatnonzero(is_new_id))
    top_k = _smallest_k_indices(-scores, count + 1)
    top_k = top_k[np.argsort(-scores[top_k], kind="stable")]
    top_k = top_k[ids[top_k] != query_id][:count]
    return {"query_id": query_id, "vec_id": ids[top_k], "score": scores[top_k]}
