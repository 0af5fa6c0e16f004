"""Shared helpers for validating anomaly detector scores."""

from collections import defaultdict

import numpy as np


def with_value_history(
    scores: list[dict], keys: list[str], order_by: list[str], value_column: str
):
    """Yield each scored row with an array of the preceding values in its series."""
    history_by_key = defaultdict(list)
    for row in sorted(scores, key=lambda row: [row[name] for name in order_by]):
        history = history_by_key[tuple(row[name] for name in keys)]
        yield row, np.array(history, dtype=float)
        history.append(row[value_column])


def assert_detection_quality(
    scores,
    value_column: str,
    min_history: int,
    most_flagged: float,
    least_caught: float,
):
    """Assert a low flag rate and high recall on values over six standard deviations from their historical mean."""
    flags, outlier_flags = [], []
    for row, history in scores:
        assert row["earlier_count"] == len(history)
        if len(history) < min_history:
            assert (row["lower_bound"], row["upper_bound"], row["is_anomaly"]) == (
                None,
                None,
                None,
            )
            continue
        assert row["is_anomaly"] != (
            row["lower_bound"] <= row[value_column] <= row["upper_bound"]
        )
        flags.append(row["is_anomaly"])
        if abs(row[value_column] - history.mean()) > 6 * history.std(ddof=1) + 1e-9:
            outlier_flags.append(row["is_anomaly"])
    assert len(flags) >= 500 and np.mean(flags) <= most_flagged
    assert outlier_flags and np.mean(outlier_flags) >= least_caught
