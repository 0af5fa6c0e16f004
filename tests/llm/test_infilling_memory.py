import random
import tracemalloc

import pyarrow as pa
import pytest

from millrace.llm import infilling
from millrace.llm.infilling import FillInMiddle


def run_round_trip(texts, random_values, **settings):
    results = FillInMiddle(**settings).scatter(
        texts, pa.array(random_values, pa.list_(pa.int64()))
    )
    outputs = results.field("output").cast(pa.large_string())
    return results, FillInMiddle(**settings).gather(outputs, results.field("form"))


@pytest.mark.parametrize("part_bytes", [1, 2, 7, 64])
def test_offset_carries_across_chunks_that_split_segments_and_characters(
    monkeypatch, part_bytes
):
    monkeypatch.setattr(infilling, "BYTES_AT_ONCE", part_bytes)
    rng = random.Random(part_bytes)
    texts = ["".join(rng.choices("aé€😀\n", k=rng.randrange(9))) for _ in range(200)]
    split_points = [sorted(rng.choices(range(len(text) + 1), k=2)) for text in texts]
    random_values = [[low, high, 0, 99] for low, high in split_points]
    results, restored = run_round_trip(
        pa.array(texts, pa.large_string()), random_values, unit="character"
    )
    for text, (low, high), result in zip(
        texts, split_points, results.to_pylist(), strict=True
    ):
        expected = (
            low,
            high - low,
            f"<P>{text[:low]}<S>{text[high:]}<M>{text[low:high]}",
        )
        assert tuple(result.values())[2:] == (expected if text else (None, None, ""))
    assert restored.to_pylist() == texts


def test_peak_memory_for_long_text_is_under_three_times_input_size():
    texts = pa.array(
        ["a line of text with a € in it, and then some more words\n" * 150_000],
        pa.large_string(),
    )
    run_round_trip(
        pa.array(["loads what Arrow imports late"], pa.large_string()), [[0, 0, 0, 0]]
    )
    tracemalloc.start()
    try:
        (_, restored), (_, peak_bytes) = (
            run_round_trip(texts, [[10, 90_000, 0, 0]]),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert restored.equals(texts.cast(pa.string())) and peak_bytes < 3 * texts.nbytes
