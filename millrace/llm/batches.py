"""Arrow UDF helpers for running NumPy code over a text column in bounded-size chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import millrace
from millrace.storage import StoragePath
from millrace.workspace import new_temp_path

CHUNK_BYTES = 1 << 19
# Spark's default limit is 64 MB, and the JVM and the Python worker each hold several off-heap copies of a batch.
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BYTES = 4 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers, whether or not it is installed there."""
    package_dir = Path(millrace.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = StoragePath(spark, f"{new_temp_path(spark, 'library')}.zip")
    zip_path.create(zip_buffer.getvalue())
    zip_path.delete_on_exit()
    spark.sparkContext.addPyFile(str(zip_path))
    _contexts_with_library.add(spark.sparkContext)


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column in chunks. Texts are never split, and nulls become empty strings.

    Sets the session's Arrow batch limit to a few megabytes unless a byte limit is already configured.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch, chunk_bytes))

    return _apply_arrow_udf(map_batches, return_type, text_col)


def map_texts_with_column(
    text_col: Column | str,
    extra_col: Column | str,
    func: Callable[[pa.Array, pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Like `map_texts`, but also pass `func` the corresponding rows of a second column."""

    def map_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, extra_values in batches:
            for chunk in iter_text_chunks(texts, CHUNK_BYTES):
                yield func(chunk, extra_values[: len(chunk)])
                extra_values = extra_values[len(chunk) :]

    return _apply_arrow_udf(map_batches, return_type, text_col, extra_col)


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices, each exceeding `chunk_bytes` by at most the size of its last text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    byte_offsets = to_utf8_buffers(texts)[1][:-1]
    chunk_starts = np.flatnonzero(
        np.diff(byte_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:end]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a `large_string` array and its offsets, including the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an array of the string type Spark expects from bytes and offsets. Inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(
        pa.string()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split flat values into one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _apply_arrow_udf(
    func: Callable[..., Iterator[pa.Array]], return_type: str, *columns: Column | str
) -> Column:
    spark = SparkSession.active()
    distribute_library(spark)
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, ARROW_BYTES)
    # Marked nondeterministic only to stop the optimizer from inlining the UDF into every filter and field that uses it.
    return arrow_udf(func, return_type).asNondeterministic()(*columns)
