"""Main text extraction from web pages with a recurrent block classifier.

A page is parsed into a sequence of leaf blocks. Each block is encoded as tag path features and hashed
word features, and a bidirectional LSTM labels it using the whole page as context (Leonhardt, Anand and
Khosla, BoilerNet, 2020). Pages are independent, so extraction is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from millrace.llm.batches import map_texts, lengths_to_offsets
from millrace.llm.bilstm import BiLstm
from millrace.llm.frames import hash_sample
from millrace.llm.hashing import hash_words
from millrace.llm.html_blocks import (
    FEATURE_BITS,
    BOILERPLATE_MASK,
    CONTENT_MASK,
    HASHED_BITS,
    PATH_BITS,
    ROLES,
    Block,
    parse_blocks,
)
from millrace.llm.html_layouts import SyntheticPageGenerator

WORD_BUCKETS, MEASURES = 256, 13
# Backpropagation is truncated to this many blocks, so longer training pages are split into several sequences.
UNROLLED_BLOCKS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The training set is a hash sample of at most `sample_pages` whole pages, plus
    `composed_pages` synthetic pages that reuse their sentences in other layouts."""

    sample_pages: int = 200
    composed_pages: int = 3000
    hidden: int = 24
    steps: int = 800
    seed: int = 0


@dataclass(frozen=True)
class BlockLabeller:
    """Classifies blocks as main text or boilerplate. The trained model takes tens of kilobytes."""

    network: BiLstm

    @classmethod
    def fit(
        cls, pages: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> BlockLabeller:
        """Train on a sample of the `html` column. Labels are optional.

        A block inherits its label from the nearest `data-main-text="1"` or `"0"` attribute. Otherwise the
        label is inferred from the markup where it is unambiguous, and the remaining blocks stay unlabelled.
        If `pages` is empty, training uses only synthetic pages.
        """
        sample_df = hash_sample(
            pages.select("html").dropna(),
            xxhash64("html"),
            config.sample_pages,
            pages.count(),
        )
        return cls.of_sample([html for (html,) in sample_df.collect()], config)

    @classmethod
    def of_sample(
        cls, htmls: Sequence[str], config: TrainingConfig = TrainingConfig()
    ) -> BlockLabeller:
        """Train like `fit`, on pages that have already been sampled."""
        sample = [parse_blocks(html) for html in htmls]
        generator = SyntheticPageGenerator(
            [block.text for block in chain(*sample) if block.link_share < 0.5],
            config.seed,
        )
        synthetic_pages = (
            parse_blocks(generator.page()) for _ in range(config.composed_pages)
        )
        examples = [
            example
            for blocks in chain(sample, synthetic_pages)
            for example in _iter_training_examples(blocks)
        ]
        return cls(BiLstm.fit(examples, config.hidden, config.steps, config.seed))

    def extract(self, htmls: pa.Array) -> pa.Array:
        """Return the blocks classified as main text for each page, joined by newlines."""
        pages = [parse_blocks(html) for html in htmls.to_pylist()]
        blocks = list(chain(*pages))
        lengths = np.array(list(map(len, pages)))
        is_main = (
            self.network.margins(_build_feature_vectors(pages), lengths) > 0
        ).tolist()
        spans = pairwise(lengths_to_offsets(lengths).tolist())
        main_blocks = (
            compress(blocks[start:end], is_main[start:end]) for start, end in spans
        )
        return pa.array(
            ["\n".join(block.text for block in page) for page in main_blocks],
            pa.string(),
        )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add or replace `text` with the article in the full `html`, without menus, adverts, comments or markup.

    HTML entities are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    by a newline. Null or empty pages and pages without an article yield an empty string. Malformed HTML is
    tolerated. All rows and other columns are preserved, including duplicates. Empty input yields no rows.
    """
    return pages.withColumn("text", map_texts("html", labeller.extract, "string"))


def _build_feature_vectors(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build one vector per block: tag path bits, hashed word frequencies, block metrics and a bias term."""
    blocks = list(chain(*pages))
    hashes, offsets = hash_words(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    counts = np.diff(offsets)
    word_freqs = np.zeros((len(blocks), WORD_BUCKETS), np.float32)
    flat_indices = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, counts) + (
        hashes % WORD_BUCKETS
    ).astype(np.int64)
    np.add.at(
        word_freqs.reshape(-1),
        flat_indices,
        np.repeat(1 / (counts + np.float32(1)), counts).astype(np.float32),
    )
    features = (
        _unpack_bitmasks([block.path for block in blocks]),
        _unpack_bitmasks([block.inner for block in blocks])[:, : len(ROLES)],
        _unpack_bitmasks([block.leaf for block in blocks])[:, :-HASHED_BITS],
        word_freqs,
        np.minimum(np.log1p(counts[:, None]) / 5, 1),
        np.reshape(
            [row for page in pages for row in _iter_block_metrics(page)], (-1, MEASURES)
        ),
    )
    return np.concatenate(features, axis=1, dtype=np.float32)


def _iter_block_metrics(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's text features, DOM distance from the previous block, and `marks` relative to the page."""
    content_blocks = [block for block in page if block.path & CONTENT_MASK]
    min_marks = min((block.marks for block in content_blocks or page), default=0)
    non_link_chars = [len(block.text) * (1 - block.link_share) for block in page]
    unmarked_ratio = sum(
        compress(non_link_chars, (block.marks < min_marks for block in page))
    ) / (sum(non_link_chars) + 1)
    for block in page:
        text = block.text
        extra_marks = block.marks - min_marks
        dom_features = (
            block.closed > 1,
            block.closed > 2,
            block.opened > 1,
            block.opened > 2,
        )
        page_features = (
            extra_marks > 0,
            extra_marks >= 1,
            extra_marks < 0,
            unmarked_ratio,
            bool(content_blocks),
        )
        yield block.link_share, text[-1] in ".!?", text[
            0
        ].isdigit(), *dom_features, *page_features, 1


def _unpack_bitmasks(masks: Sequence[int]) -> np.ndarray:
    num_bytes = (PATH_BITS + 7) // 8
    packed = np.frombuffer(
        b"".join(mask.to_bytes(num_bytes, "little") for mask in masks), np.uint8
    )
    return np.unpackbits(
        packed.reshape(-1, num_bytes), axis=1, count=PATH_BITS, bitorder="little"
    )


def _iter_training_examples(
    blocks: Sequence[Block],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    content_paths = [
        block.path for block in blocks if not block.path & BOILERPLATE_MASK
    ]
    container_bit = next(
        (
            FEATURE_BITS[role]
            for role in ("article", "main")
            if any(path & FEATURE_BITS[role] for path in content_paths)
        ),
        None,
    )

    def infer_label(block: Block) -> float:
        if block.label is not None:
            return block.label
        if container_bit is None or (
            block.path & container_bit and block.path & BOILERPLATE_MASK
        ):
            return np.nan
        return bool(block.path & container_bit)

    features = _build_feature_vectors([blocks]).astype(np.float16)
    labels = np.array(list(map(infer_label, blocks)), np.float32)
    for start in range(0, len(blocks), UNROLLED_BLOCKS):
        yield features[start : start + UNROLLED_BLOCKS], labels[
            start : start + UNROLLED_BLOCKS
        ]
