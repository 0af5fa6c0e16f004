"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Deduplication: documents with identical sets are linked to the smallest id, and only that one is compared.
2. Prefix filtering: similar sets share one of their rarest shingles (Chaudhuri et al., 2006). Documents
   sharing such a shingle are assigned to one block, keyed by their smallest id.
3. Partitioning: each block is split into size bands, and each band into memory-bounded tiles.
4. Verification: each tile is first filtered on bitmap signatures alone. Sorted shingle arrays are then
   loaded for documents that still have a candidate, and intersected for pairs that pass the bitmap filter.

Steps 2 to 4 only prune pairs that cannot reach the threshold, so there are no false negatives and
no candidate limits. Shingles are compared by 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.batches import to_list_array, map_texts, lengths_to_offsets
from millrace.llm.bitmap_tiles import SignatureTile, Tile, compute_signatures
from millrace.llm.frames import broadcast_if_small, join_lookup_table
from millrace.llm.hashing import compute_shingle_sets
from millrace.operators.graphs import connected_components
from millrace.operators.keyed import null_safe_join
from millrace.workspace import Scratch, materialize

BAND_KEYS = ["block", "band"]
# A shingle is common if it occurs in at least this many documents of one chunk.
MIN_COMMON_SHINGLE_COUNT = 3
PROFILE_CHUNK_BYTES = 4 << 20
PROFILE_SCHEMA = "size long, digest binary, bitmap binary, common array<struct<shingle: long, count: long>>"
# Prefixes are extended by 3 shingles plus 1 per 32, so matching documents share that many prefix shingles.
EXTRA_SHINGLES, EXTRA_ONE_IN = 3, 32
# Fixed overhead added to each document's shingle count, which bounds the number of documents per tile.
DOCUMENT_WEIGHT = 512
# Bitmaps are much smaller than shingle sets, so this many cells are filtered together.
CELLS_PER_STRIP = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `width` words
    forms a single shingle. A null or blank text has an empty set and matches nothing. Texts are never
    truncated. Rows that share a `doc_id` are treated as one document with the union of their matches,
    and a row with a null id matches nothing. Other columns are ignored, and empty input gives empty output.

    The last two fields affect only performance: `tile_shingles` sets the tile size, and
    `common_shingles` limits the broadcast list of frequent shingles that rank last in prefix selection.
    """

    width: int = 5
    percent: int = 75
    tile_shingles: int = 1 << 19
    common_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, n_shingles, component_id)` per row, identifying each connected component by its smallest id.

        Documents that are already connected are not compared again, so the cost of a large
        near-duplicate cluster is roughly linear in its size rather than quadratic.
        """
        with Scratch(docs.sparkSession) as scratch:
            profiles, duplicates, members = self._prepare(docs, scratch)
            edges = duplicates.select(
                col("doc_id").alias("a"), col("original").alias("b")
            )
            candidates = scratch.keep(self._screened(members, profiles))
            components = connected_components(
                edges.unionByName(self._links_within_cells(docs, candidates))
            )
            unresolved = scratch.keep(
                self._with_strays(members.filter(col("cells") > 1), components)
            )
            if not unresolved.isEmpty():
                tiles = self._tiles_across_cells(
                    docs, scratch.keep(self._meetings(unresolved, profiles))
                )
                edges = scratch.keep(self._run(tiles, Tile.connect, Tile.LINKS))
                if not edges.isEmpty():
                    components = connected_components(
                        components.toDF("a", "b").unionByName(edges)
                    )
            labelled = _with_component_labels(
                profiles.select("doc_id", "size"), components
            )
            return materialize(labelled.toDF("doc_id", "n_shingles", "component_id"))

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all matches `(a, b, similarity)` with `a < b`. A duplicate set is paired only with that set's smallest id."""
        with Scratch(docs.sparkSession) as scratch:
            profiles, duplicates, members = self._prepare(docs, scratch)
            singletons = members.selectExpr(
                "*", "doc_id AS label", "true AS stray", "cells AS stray_cells"
            )
            tiles = self._tiles_across_cells(
                docs, scratch.keep(self._meetings(singletons, profiles))
            )
            matches = self._run(tiles, Tile.pairs, Tile.PAIRS)
            matches = matches.union(duplicates.select("original", "doc_id", lit(1.0)))
            return materialize(
                matches.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
            )

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping rows whose id is null or the smallest in its component, with all columns."""
        duplicate_ids = (
            self.classes(docs)
            .filter(col("doc_id") != col("component_id"))
            .select("doc_id")
        )
        joined, match_col = join_lookup_table(
            docs, duplicate_ids, {"doc_id": col("doc_id")}
        )
        return joined.filter(col(match_col).isNull()).drop(match_col)

    def _prepare(
        self, docs: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's set profile, the exact duplicates `(doc_id, digest, original)`, and the band members."""
        profile_col = map_texts(
            "text", self._profile, PROFILE_SCHEMA, PROFILE_CHUNK_BYTES
        )
        profiles = scratch.keep(
            _select_texts(docs)
            .select("doc_id", profile_col.alias("set"))
            .select("doc_id", "set.*")
        )
        valid_profiles = profiles.filter((col("size") > 0) & col("doc_id").isNotNull())
        originals = valid_profiles.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
        )
        duplicates = null_safe_join(
            valid_profiles, originals.filter(col("original") < col("last")), ["digest"]
        )
        duplicates = scratch.keep(
            duplicates.filter(col("doc_id") > col("original")).select(
                "doc_id", "digest", "original"
            )
        )
        blocks = scratch.keep(
            self._blocks(
                self._prefixes(
                    docs, self._commonest(valid_profiles, scratch), duplicates
                )
            )
        )
        return profiles, duplicates, scratch.keep(self._bands(blocks))

    def _profile(self, texts: pa.Array) -> pa.Array:
        """Compute each set's size, digest and bitmap. Each common shingle is listed on the chunk's first text containing it."""
        shingles, offsets = compute_shingle_sets(texts, self.width)
        ordered = np.sort(shingles)
        lag = MIN_COMMON_SHINGLE_COUNT - 1
        common, excess_counts = np.unique(
            ordered[lag:][ordered[lag:] == ordered[:-lag]], return_counts=True
        )
        common_indices = _find_sorted_indices(common, shingles)
        positions = np.flatnonzero(common_indices >= 0)
        first_seen = np.sort(
            positions[np.unique(common_indices[positions], return_index=True)[1]]
        )
        entries = pa.StructArray.from_arrays(
            [shingles[first_seen], excess_counts[common_indices[first_seen]] + lag],
            ["shingle", "count"],
        )
        fields = [
            np.diff(offsets),
            _hash_shingle_sets(shingles, offsets),
            compute_signatures(shingles, offsets),
        ]
        fields.append(to_list_array(entries, np.searchsorted(first_seen, offsets)))
        return pa.StructArray.from_arrays(
            fields, ["size", "digest", "bitmap", "common"]
        )

    def _commonest(self, profiles: DataFrame, scratch: Scratch) -> pa.Table:
        """Return `(shingle, count, block)`, sorted by shingle, for the top log2 count buckets that fit `common_shingles`."""
        counts = profiles.select("doc_id", inline("common")).groupBy("shingle")
        counts = scratch.keep(
            counts.agg(F.sum("count").alias("count"), F.min("doc_id").alias("block"))
        )
        bucket = floor(log2("count"))
        histogram = sorted(
            counts.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
        )
        running_totals = accumulate(num_shingles for _, num_shingles in histogram)
        top_buckets = [
            row[0]
            for row, total in zip(histogram, running_totals)
            if total <= self.common_shingles
        ]
        return counts.filter(bucket.isin(top_buckets)).toArrow().sort_by("shingle")

    def _prefixes(
        self, docs: DataFrame, common_table: pa.Table, duplicates: DataFrame
    ) -> DataFrame:
        """Return each distinct set's rarest shingles: `rare` hashes, then the block ids of any in `common_table`."""
        common_broadcast = docs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in common_table.columns]
        )

        def compute_prefixes(texts: pa.Array) -> pa.Array:
            common, counts, blocks = common_broadcast.value
            shingles, offsets = compute_shingle_sets(texts, self.width)
            common_indices = _find_sorted_indices(common, shingles)
            sizes = np.diff(offsets)
            frequencies = np.append(counts, 0)[common_indices]
            lengths = np.minimum(
                sizes,
                sizes * (100 - self.percent) // 100
                + EXTRA_SHINGLES
                + sizes // EXTRA_ONE_IN,
            )
            prefix_indices = np.concatenate(
                [
                    start + np.argsort(frequencies[start:end], kind="stable")[:length]
                    for (start, end), length in zip(
                        pairwise(offsets.tolist()), lengths.tolist()
                    )
                ]
            )
            is_rare = common_indices[prefix_indices] < 0
            key_offsets = lengths_to_offsets(lengths)
            keys = np.where(
                is_rare,
                shingles[prefix_indices],
                np.append(blocks, 0)[common_indices[prefix_indices]],
            )
            fields = [
                sizes,
                _hash_shingle_sets(shingles, offsets),
                np.diff(lengths_to_offsets(is_rare)[key_offsets]),
                to_list_array(keys, key_offsets),
            ]
            return pa.StructArray.from_arrays(
                fields, ["size", "digest", "rare", "keys"]
            )

        prefix_col = map_texts(
            "text",
            compute_prefixes,
            "size long, digest binary, rare long, keys array<long>",
        )
        prefixes = (
            _select_texts(docs)
            .filter(col("doc_id").isNotNull())
            .select("doc_id", prefix_col.alias("prefix"))
        )
        return prefixes.select("doc_id", "prefix.*").join(
            broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
        )

    def _blocks(self, prefixes: DataFrame) -> DataFrame:
        """Return `(block, doc_id, size, reach)`, where `reach` is the largest set size the document can match."""
        size, position = col("size"), col("position")
        postings = prefixes.select(
            "doc_id", "size", "rare", posexplode("keys").alias("position", "key")
        )
        # Common shingles already have a block id, so salt them with the document id to avoid partition skew.
        postings = postings.withColumn(
            "apart", when(position >= col("rare"), col("doc_id"))
        ).drop("rare")
        key_window = Window.partitionBy("key", "apart")
        id_ranges = postings.withColumns(
            {
                "low": F.min("doc_id").over(key_window),
                "high": F.max("doc_id").over(key_window),
            }
        )
        block = when(col("apart").isNotNull(), col("key")).when(
            col("low") < col("high"), col("low")
        )
        shared = id_ranges.select(
            "doc_id", "size", "position", block.alias("block")
        ).filter(col("block").isNotNull())

        by_block = shared.groupBy("doc_id", "size", "block")
        entries = by_block.agg(
            F.min(position).alias("position"), F.count("*").alias("n")
        )
        doc_window = Window.partitionBy("doc_id", "size")
        min_match_size = self._smallest_partner()
        min_overlap = least(
            min_match_size, EXTRA_SHINGLES + floor(min_match_size / EXTRA_ONE_IN)
        )
        # A matching pair still shares a block if each drops under half of this overlap, so prune incidental blocks.
        is_needed = 2 * F.sum("n").over(doc_window.orderBy("n", "block")) >= min_overlap
        can_match = F.sum("n").over(doc_window) >= min_overlap
        # Positional filter: no shingle before the first shared one can be in the overlap.
        max_match_size = (
            floor(
                (size - F.min(position).over(doc_window))
                * (100 + self.percent)
                / self.percent
            )
            - size
        )
        entries = entries.withColumns(
            {"reach": max_match_size, "stays": is_needed & can_match}
        )
        return entries.filter(col("stays") & (col("reach") >= min_match_size)).select(
            "block", "doc_id", "size", "reach"
        )

    def _bands(self, blocks: DataFrame) -> DataFrame:
        """Return `(block, band, doc_id, size, cells)`. Matches are at most a band apart, so rows are replicated one band down."""
        size = col("size")
        is_primary = col("step") == 0
        primary_band = floor(log(size) / math.log(100.01 / self.percent))
        replicated = blocks.withColumn("step", explode(lit([0, 1]))).withColumn(
            "band", primary_band - col("step")
        )
        band_stats = replicated.groupBy(*BAND_KEYS).agg(
            F.count("*").alias("members"),
            F.min(size).alias("smallest"),
            F.max(when(is_primary, size)).alias("largest_at_home"),
            self._cells().alias("cells"),
        )
        members = null_safe_join(
            replicated, band_stats.filter(col("members") > 1), BAND_KEYS
        )
        has_candidate = (col("reach") >= col("smallest")) & (
            self._smallest_partner() <= col("largest_at_home")
        )
        return members.filter(has_candidate).select(
            *BAND_KEYS, "doc_id", "size", "cells"
        )

    def _screened(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return each member's `tiles`: its own cells in which a candidate passes the bitmap filter.

        Members of a split band are hashed to two cells, which connects clusters that span cells.
        """

        def filter_candidates(table: pa.Table) -> pa.Table:
            return table.drop_columns("bitmap").filter(
                SignatureTile(table, self.percent).has_candidate()
            )

        member_cols = [*BAND_KEYS, "doc_id", "size"]
        cell = explode(
            array_distinct(array(_hash_bucket("cells", 0), _hash_bucket("cells", 1)))
        )
        entries = _join_signatures(members, profiles).select(
            *member_cols, cell.alias("tile"), "bitmap"
        )
        candidates = entries.groupBy(*BAND_KEYS, "tile").applyInArrow(
            filter_candidates, entries.drop("bitmap").schema
        )
        return candidates.groupBy(*member_cols).agg(collect_set("tile").alias("tiles"))

    def _links_within_cells(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        tile_cols = {
            "tile": explode("tiles"),
            "label": col("doc_id"),
            "probes": lit(True),
            "is_probed": lit(True),
        }
        return self._run(
            self._with_shingles(docs, candidates).withColumns(tile_cols),
            Tile.connect,
            Tile.LINKS,
        )

    def _with_strays(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of bands with multiple components. `stray` flags those outside the band's largest one."""
        members = _with_component_labels(members, components)
        component_sizes = members.groupBy(*BAND_KEYS, "label").count()
        largest = component_sizes.groupBy(*BAND_KEYS).agg(
            max_by("label", struct("count", "label")).alias("largest")
        )
        members = null_safe_join(members, largest, BAND_KEYS).withColumn(
            "stray", col("label") != col("largest")
        )
        return null_safe_join(
            members,
            members.filter("stray")
            .groupBy(*BAND_KEYS)
            .agg(self._cells().alias("stray_cells")),
            BAND_KEYS,
        )

    def _meetings(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return each member's `tiles` in which a candidate from another component passes the bitmap filter.

        Each band's tiles form a grid: the cross product of the cells of `stray` members and the cells of all members.
        """

        def find_candidate_tiles(table: pa.Table) -> pa.Table:
            labels, is_probe, cells = (
                table[name].to_numpy() for name in ("label", "probes", "cell")
            )
            indices, other_cells = SignatureTile(table, self.percent).meetings(
                labels, is_probe, cells
            )
            tiles = np.where(
                is_probe[indices],
                cells[indices] << 32 | other_cells,
                other_cells << 32 | cells[indices],
            )
            return (
                table.select([*member_cols, "probes"])
                .take(indices)
                .append_column("tile", pa.array(tiles))
            )

        def build_entries(
            own_count_col: str, other_count_col: str, is_probe: bool
        ) -> Column:
            def build_entry(other_strip: Column) -> Column:
                row, column = (strip, other_strip) if is_probe else (other_strip, strip)
                tile = shiftleft(row, 32) + column
                return struct(
                    lit(is_probe).alias("probes"),
                    tile.alias("tile"),
                    _hash_bucket(own_count_col, 0).alias("cell"),
                )

            strip = floor(_hash_bucket(own_count_col, 0) / CELLS_PER_STRIP)
            return transform(
                sequence(lit(0), floor((col(other_count_col) - 1) / CELLS_PER_STRIP)),
                build_entry,
            )

        member_cols = [*BAND_KEYS, "doc_id", "size", "label"]
        probe_side = build_entries("stray_cells", "cells", True)
        build_side = build_entries("cells", "stray_cells", False)
        entries = when(col("stray"), concat(probe_side, build_side)).otherwise(
            build_side
        )
        grid = _join_signatures(members, profiles).select(
            *member_cols, inline(entries), "bitmap"
        )
        candidates = grid.groupBy(*BAND_KEYS, "tile").applyInArrow(
            find_candidate_tiles, grid.drop("cell", "bitmap").schema
        )
        return candidates.groupBy(*member_cols).agg(
            collect_set(struct("tile", "probes")).alias("tiles")
        )

    def _tiles_across_cells(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        tiled = self._with_shingles(docs, candidates).select("*", inline("tiles"))
        return tiled.withColumn("is_probed", ~col("probes"))

    def _with_shingles(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        def shingle_texts(texts: pa.Array) -> pa.Array:
            shingles, offsets = compute_shingle_sets(texts, self.width)
            fields = [
                compute_signatures(shingles, offsets),
                to_list_array(shingles, offsets),
            ]
            return pa.StructArray.from_arrays(fields, ["bitmap", "shingles"])

        texts = _select_texts(docs).join(broadcast_if_small(members), "doc_id")
        shingled = texts.withColumn(
            "set",
            map_texts("text", shingle_texts, "bitmap binary, shingles array<long>"),
        )
        return shingled.select(*members.columns, "set.*").filter(
            F.size("shingles") == col("size")
        )

    def _run(
        self, entries: DataFrame, tile_fn: Callable[[Tile], pa.Table], schema: str
    ) -> DataFrame:
        def process_tile(table: pa.Table) -> pa.Table:
            return tile_fn(Tile(table, self.percent))

        return (
            entries.select(*BAND_KEYS, "tile", *Tile.COLUMNS)
            .groupBy(*BAND_KEYS, "tile")
            .applyInArrow(process_tile, schema)
        )

    def _smallest_partner(self) -> Column:
        return ceil(col("size") * self.percent / 100)

    def _cells(self) -> Column:
        total_weight = F.sum(col("size") + DOCUMENT_WEIGHT)
        return least(ceil(total_weight / self.tile_shingles), ceil(F.count("*") / 2))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long").alias("doc_id"), "text")


def _join_signatures(members: DataFrame, profiles: DataFrame) -> DataFrame:
    return members.join(profiles.select("doc_id", "size", "bitmap"), ["doc_id", "size"])


def _hash_bucket(count: str, seed: int) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), col(count))


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, col("doc_id") == col("node"), "left")
    return joined.select(*df.columns, coalesce("component", "doc_id").alias("label"))


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_array`, or -1 if it is absent."""
    indices = np.searchsorted(sorted_array, values)
    return np.where(
        (np.append(sorted_array, 0)[indices] == values) & (indices < len(sorted_array)),
        indices,
        -1,
    )


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    spans = pairwise(offsets.tolist())
    return pa.array(
        [hashlib.sha256(shingles[start:end]).digest()[:16] for start, end in spans],
        pa.binary(),
    )
