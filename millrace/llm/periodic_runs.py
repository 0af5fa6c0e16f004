"""Detection of periodic runs (consecutively repeated word sequences) by internal pattern matching.

A run with period q contains an aligned block of 2 ** k words, roughly q / 4 to q / 2, that recurs q
words later. Each such block is therefore searched for in the windows just after it (Kociumaka et
al., 2015). A block's occurrences form one suffix array interval, and a range successor query finds the
first in a window. Within a window no longer than the block they form an arithmetic progression, so the
first two determine the rest. Each distance is a candidate period, and the match is extended both ways to a run.

Words are compared exactly, never by hash. All texts in a chunk share one index, which uses
under 100 bytes per word, even for a text that is a single long run.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from millrace.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)
from millrace.llm.suffix_index import INDEX, Blocks, SuffixArray, WaveletTree

RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
INDEXED_BYTES = 1 << 19
# Query blocks in batches of this size, so a long text's candidates are never all in memory at once.
BLOCKS_AT_ONCE = 4096


@dataclass(frozen=True)
class PeriodicRuns:
    """Detects runs: maximal word spans with smallest period q and a length of at least 2q and `min_words`.

    Words are split on ASCII whitespace and are case-sensitive. Runs may overlap or be nested, and all
    are reported, regardless of period or text length. A null or blank text has no runs and collapses
    to an empty string. Rows are processed independently, so duplicates get identical results and empty
    input yields no rows. Only `text` is read, and existing columns with the output names are overwritten.
    """

    min_words: int = 12

    def __post_init__(self) -> None:
        if self.min_words < 2:
            raise ValueError("a run has at least two words")

    def detect(self, docs: DataFrame) -> DataFrame:
        """Add the `runs` and `collapsed` columns.

        `runs` lists `(start, length, period)` in words, zero-based and sorted by start, then period. `collapsed`
        drops the words in each run after its first period and joins the rest with single spaces.
        """
        df = docs.withColumn(
            "runs", map_texts("text", self.examine, RESULT_SCHEMA, INDEXED_BYTES)
        )
        return df.withColumns(
            {name: df["runs"][name] for name in ("runs", "collapsed")}
        )

    def cut_loops(self, docs: DataFrame) -> DataFrame:
        """Remove from `text` the repeated words that `collapsed` omits, along with their leading whitespace.

        All other bytes are preserved, including newlines and indentation. Null texts and texts without runs are unchanged.
        """
        cleaned_text = map_texts("text", self.without_loops, "string", INDEXED_BYTES)
        return docs.withColumn("text", when(col("text").isNotNull(), cleaned_text))

    def without_loops(self, texts: pa.Array) -> pa.Array:
        """Remove repeats as described in `cut_loops`. Expects a large string array without nulls."""
        words, word_offsets = _words(texts)
        keep_mask = _compute_keep_mask(
            *self._runs(_encode_words(words, word_offsets)), word_offsets
        )
        data, byte_offsets = to_utf8_buffers(texts)
        # A text's first word is always kept, so a removal never extends into the previous text.
        sizes = np.diff(
            _find_word_ends(data, byte_offsets), prepend=0, append=len(data)
        )
        filtered_data = data[np.repeat(np.append(keep_mask, True), sizes)]
        return from_utf8_buffers(
            filtered_data,
            byte_offsets - lengths_to_offsets(sizes[:-1] * ~keep_mask)[word_offsets],
        )

    def examine(self, texts: pa.Array) -> pa.Array:
        """Return the runs and collapsed form of each text. Expects a string array without nulls."""
        words, word_offsets = _words(texts)
        starts, ends, periods = self._runs(_encode_words(words, word_offsets))

        separators = word_offsets + np.arange(len(word_offsets))
        keep_mask = _compute_keep_mask(starts, ends, periods, word_offsets)
        collapsed = pc.binary_join(
            to_list_array(
                words.filter(keep_mask), lengths_to_offsets(keep_mask)[word_offsets]
            ),
            " ",
        )
        relative_starts = (
            starts - separators[np.searchsorted(separators, starts) - 1] - 1
        )
        runs = pa.StructArray.from_arrays(
            [relative_starts, ends - starts, periods], ["start", "length", "period"]
        )
        runs = to_list_array(runs, np.searchsorted(starts, separators))
        return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])

    def _runs(self, token_ids: np.ndarray) -> np.ndarray:
        """Return all runs as an array with rows start, end and period, sorted by start and period.

        A run shifted by its period q matches itself on at least q words and half of `min_words`, and any
        2b - 1 consecutive words contain an aligned block of size b. Blocks of size b therefore cover
        periods 2b to 4b - 1, and the smallest blocks also cover all shorter periods.
        """
        min_level = ((self.min_words + 3) // 4).bit_length() - 1
        suffixes = SuffixArray(token_ids, min_level)
        tree = WaveletTree(suffixes.order)
        run_batches = [np.empty((3, 0), np.int64)]
        for level, repeated in suffixes.repeated.items():
            size, batch_start = 1 << level, 0
            distances = np.arange(1 if level == min_level else 2 * size, 4 * size, size)
            while batch_start < len(repeated.starts):
                blocks = repeated.chosen(
                    slice(batch_start, batch_start + BLOCKS_AT_ONCE)
                )
                run_batches.append(
                    self._extended(
                        suffixes,
                        *_find_recurrences(suffixes, tree, blocks, size, distances)
                    )
                )
                # Skip blocks that span a run's period and whose windows lie inside it: they would only find it again.
                _, ends, periods = run_batches[-1]
                skip_until = INDEX(
                    max(ends[periods <= size].max(initial=0) - 5 * size, 0)
                )
                batch_start = max(
                    batch_start + BLOCKS_AT_ONCE,
                    np.searchsorted(repeated.starts, skip_until),
                )
        return _deduplicate_runs(np.hstack(run_batches))

    def _extended(
        self, suffixes: SuffixArray, positions: np.ndarray, matches: np.ndarray
    ) -> np.ndarray:
        """Extend matching block pairs both ways, using their distance as the period, and keep spans long enough to be runs."""
        starts = positions - suffixes.common_before(positions, matches)
        ends = matches + suffixes.common_after(positions, matches)
        periods = matches - positions
        return _deduplicate_runs(
            np.stack([starts, ends, periods])[
                :, ends - starts >= np.maximum(2 * periods, self.min_words)
            ]
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat word array and return it with each text's start offset, plus the final end offset."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(np.asarray(is_word))[tokens.offsets.to_numpy()],
    )


def _find_word_ends(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Return the exclusive end byte offset of every word in a buffer of concatenated texts."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.append(is_space, True)
    is_boundary[byte_offsets] = True
    return np.flatnonzero(~is_space & is_boundary[1:]) + 1


def _compute_keep_mask(
    starts: np.ndarray, ends: np.ndarray, periods: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for words in a run after its first period. Positions index the `_encode_words` output."""
    separators = word_offsets + np.arange(len(word_offsets))
    length = separators[-1] + 1
    coverage_deltas = np.bincount(starts + periods, minlength=length) - np.bincount(
        ends, minlength=length
    )
    return np.delete(np.cumsum(coverage_deltas) == 0, separators)


def _encode_words(words: pa.Array, word_offsets: np.ndarray) -> np.ndarray:
    """Encode words as integer ids that are disjoint across texts, with unique separators around each text."""
    token_ids = np.repeat(np.arange(1, len(word_offsets)) << 32, np.diff(word_offsets))
    token_ids |= words.dictionary_encode().indices.to_numpy()
    return np.insert(token_ids, word_offsets, np.arange(len(word_offsets)))


def _find_recurrences(
    suffixes: SuffixArray,
    tree: WaveletTree,
    blocks: Blocks,
    size: int,
    distances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired block and match positions for blocks of `size` words that recur in the windows at `distances`."""
    nearest = tree.successor(blocks.firsts, blocks.ends, blocks.starts + distances[0])
    blocks = blocks.chosen((nearest < tree.size) & (nearest - blocks.starts < 4 * size))

    window_starts = (blocks.starts[:, None] + distances).ravel()
    blocks = blocks.chosen(np.arange(len(window_starts)) // len(distances))
    first_matches = tree.successor(blocks.firsts, blocks.ends, window_starts)
    window_ends = np.minimum(window_starts + size, tree.size)
    has_match = first_matches < window_ends
    (starts, range_starts, range_ends), first_matches, window_ends = (
        blocks.chosen(has_match),
        first_matches[has_match],
        window_ends[has_match],
    )
    steps = tree.successor(range_starts, range_ends, first_matches + 1) - first_matches
    counts = (window_ends - first_matches + steps - 1) // steps
    # If the block's own period extends to a progression of matches, they all yield the same run, so keep only the first.
    counts[
        suffixes.common_after(starts, starts + steps) >= first_matches - starts + size
    ] = 1
    matches = np.repeat(first_matches, counts) + np.repeat(steps, counts) * ranges(
        np.zeros_like(counts), counts
    )
    return np.repeat(starts, counts), matches


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per `(start, end)`, sorted by start and period. The other periods are multiples of it."""
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    return runs[:, np.sort(np.unique(runs[0] << 32 | runs[1], return_index=True)[1])]
