"""Byte-level BPE encoding and decoding with an existing vocabulary.

Each task processes a few megabytes of text at a time, pre-tokenizes it into words and encodes each
distinct word once. The symbols of all words are stored in one flat array. Each iteration merges the
lowest-ranked pair of every word, looking up ranks by binary search over the sorted pair keys.

Words are also split between adjacent bytes that no merge rule joins. This does not change the tokens,
and lets the segments of a very long word merge in parallel instead of one rank at a time.
"""

from __future__ import annotations

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from millrace.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    ranges,
    distribute_library,
    to_utf8_buffers,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
OTHER, LETTER, NUMBER, SPACE = range(4)
NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ByteBpe:
    """Array-backed byte-level BPE tokenizer. Its size depends on the tokenizer file, not on the corpus."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable_bytes: np.ndarray
    special_ids: dict[bytes, int]
    character_classes: np.ndarray

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> ByteBpe:
        """Load a byte-level BPE file in `tokenizers` format from `folder` (default: `$TOKENIZER_DIR`)."""
        config = json.loads(
            Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
                encoding="utf-8"
            )
        )
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_token = {token_id: token for token, token_id in special_ids.items()}
        id_to_token |= {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocab.items()
            if i not in id_to_token
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        # Append a sentinel larger than any pair key so binary search results are always in bounds.
        keys = np.array(
            [
                *(vocab[left] << 32 | vocab[right] for left, right in merges),
                np.iinfo(np.int64).max,
            ]
        )
        joinable_bytes = np.zeros((256, 256), bool)
        for left, right in merges:
            joinable_bytes[byte_decoder[ord(left[-1])], byte_decoder[ord(right[0])]] = (
                True
            )
        return cls(
            tokens=pa.array(
                [
                    id_to_token.get(token_id, b"")
                    for token_id in range(max(id_to_token) + 2)
                ],
                pa.binary(),
            ),
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            joinable_bytes=joinable_bytes,
            special_ids=special_ids,
            character_classes=_build_character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. `texts` must be a `large_string` array without nulls."""
        data, offsets = to_utf8_buffers(texts)
        word_offsets = self._word_offsets(data, offsets)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids, id_offsets = self._merge(words.dictionary)
        word_indices = words.indices.to_numpy()
        counts = np.diff(id_offsets)[word_indices]
        return to_list_array(
            ids[ranges(id_offsets[word_indices], counts)],
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self.tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self.tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(token_bytes, lengths_to_offsets(lengths)), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word start offsets plus the final end offset. A special token is one word and a text boundary."""
        special_spans = self._special_spans(data, offsets)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[offsets] = boundaries[special_spans.ravel()] = True
        word_starts = _find_word_starts(data, boundaries, self.character_classes)
        word_starts[
            ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(word_starts)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        content, spans = data.tobytes(), []
        present_tokens = sorted(
            (token for token in self.special_ids if token in content),
            key=len,
            reverse=True,
        )
        if present_tokens:
            pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
            text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
            spans = [
                match.span()
                for start, end in text_spans
                for match in pattern.finditer(content, start, end)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to distinct words and return the flattened token ids with per-word offsets."""
        data, offsets = to_utf8_buffers(words)
        is_segment_start = ~self.joinable_bytes[np.roll(data, 1), data]
        is_segment_start[offsets[:-1]] = True
        symbols, segment_ids = self.byte_ids[data], np.cumsum(
            is_segment_start, dtype=np.int32
        )
        ranks = self._ranks(symbols, segment_ids, np.arange(len(symbols)))
        # Store each token at the position of its first byte, so segments can finish in any order.
        positions, result = np.arange(len(symbols)), np.full(len(symbols), -1, np.int32)
        while len(symbols):
            starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(segment_ids)),
            )
            finished = min_ranks == NO_MERGE
            result[positions[finished]] = symbols[finished]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & ~finished)
            )
            symbols[pair_starts] = self.merged_ids[ranks[pair_starts]]
            active, changed = ~finished, np.zeros(len(symbols), bool)
            active[pair_starts + 1], changed[pair_starts] = False, True
            symbols, segment_ids, ranks, positions, changed = (
                arr[active] for arr in (symbols, segment_ids, ranks, positions, changed)
            )
            stale = np.flatnonzero(changed | np.roll(changed, -1))
            ranks[stale] = self._ranks(symbols, segment_ids, stale)

        for token, token_id in self.special_ids.items():
            if (word_index := words.index(token).as_py()) >= 0:
                result[offsets[word_index] : offsets[word_index + 1]] = [token_id] + [
                    -1
                ] * (len(token) - 1)
        return result[result >= 0], lengths_to_offsets(result >= 0)[offsets]

    def _ranks(
        self, symbols: np.ndarray, segment_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair at each `left_idx`, or `NO_MERGE` if it spans segments or has no rule."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        key_idx = np.searchsorted(self.pair_keys, keys)
        is_mergeable = (
            (self.pair_keys[key_idx] == keys)
            & (segment_ids[left_idx] == segment_ids[right_idx])
            & (left_idx < right_idx)
        )
        return np.where(is_mergeable, self.pair_ranks[key_idx], NO_MERGE)


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, decode_again: bool = False
) -> DataFrame:
    """Tokenize the full `text` into `token_ids`. With `decode_again`, also add the round-tripped text as `decoded`.

    Ids match the `tokenizers` library with `add_special_tokens=False`; a special token that appears in
    the text is encoded as its id. Null or empty text yields no ids and decodes to an empty string.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are overwritten.
    """
    if not decode_again:
        return docs.withColumn("token_ids", map_texts("text", bpe.encode, "array<int>"))

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = bpe.encode(texts)
        return pa.StructArray.from_arrays([ids, bpe.decode(ids)], ["ids", "text"])

    encoded_df = docs.withColumn(
        "token_ids", map_texts("text", round_trip, "ids array<int>, text string")
    )
    return encoded_df.withColumns(
        {
            "token_ids": encoded_df["token_ids.ids"],
            "decoded": encoded_df["token_ids.text"],
        }
    )


def decode_documents(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add or replace `decoded` by applying `ByteBpe.decode` to `token_ids`. A null list gives an empty string."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return bpe.decode(id_lists)

    distribute_library(df.sparkSession)
    return df.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Resolve overlapping occurrences of a pair, as in "aaaa", by keeping every other one from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


def _find_word_starts(
    data: np.ndarray, boundaries: np.ndarray, character_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes where the byte-level pre-tokenizer starts a word, given a mask of text `boundaries`.

    A word is a run of letters, numbers, other characters or whitespace. The last whitespace character
    before non-whitespace is a separate word, unless it is a space, which attaches to the next word. An
    English contraction is a separate word if its apostrophe is at a word start.
    """
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    classes = character_classes[code_points]
    at_boundary = boundaries[char_offsets]
    is_last_space = (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~at_boundary[1:]
    is_first_char = at_boundary.copy()
    is_first_char[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_first_char[:-1] |= is_last_space
    word_starts = boundaries.copy()
    word_starts[char_offsets[is_first_char]] = True

    apostrophes = char_offsets[is_first_char & (code_points == ord("'"))]
    for contraction in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(contraction) <= len(data)]
        for offset, byte in enumerate(contraction[1:], 1):
            matches = matches[
                (data[matches + offset] == byte) & ~boundaries[matches + offset]
            ]
        word_starts[matches + 1], word_starts[matches + len(contraction)] = False, True
    return word_starts


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of the `tokenizers` library rather than Python's."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        filter_chars = normalizers.Replace(Regex(pattern), "").normalize_str
        members = "".join(
            filter_chars(all_chars[start : start + 4096])
            for start in range(0, len(all_chars), 4096)
        )
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = char_class
    return classes


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character. Visible bytes map to themselves, the rest to U+0100 and up."""
    invisible = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte)) if byte in invisible else chr(byte)
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
