from millrace.storage import CommitLog
from millrace.streaming import heavy_keys
from millrace.streaming.heavy_keys import MIN_EPOCH_MICROS, SkewedKeys


def test_key_is_resharded_only_when_required_shard_count_doubles():
    skewed_keys = (
        SkewedKeys()
        .widened({"a": 4, "b": 4, "c": 4})
        .widened({"a": 7, "b": 8, "c": 2, "d": 2}, since=50)
    )
    assert skewed_keys.steps == {
        "a": [[MIN_EPOCH_MICROS, 4]],
        "b": [[MIN_EPOCH_MICROS, 4], [50, 8]],
        "c": [[MIN_EPOCH_MICROS, 4]],
        "d": [[50, 2]],
    }


def test_key_limit_prioritizes_most_skewed_keys_and_allows_resharding_existing_keys(
    monkeypatch,
):
    monkeypatch.setattr(heavy_keys, "MAX_SPLIT_KEYS", 2)
    skewed_keys = (
        SkewedKeys().widened({"a": 2}).widened({"b": 5, "c": 9, "a": 4}, since=1)
    )
    assert skewed_keys.steps == {"a": [[MIN_EPOCH_MICROS, 2], [1, 4]], "c": [[1, 9]]}


def test_restores_shard_counts_without_history_and_commits_only_changes(
    spark, tmp_path
):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.add(0, {"a": 4})
    for _ in range(2):
        skewed_keys = SkewedKeys.stored(
            spark, str(tmp_path), lambda current: current.widened({"a": 8}, since=5)
        )
    assert (skewed_keys.steps, commit_log.last_number()) == (
        {"a": [[MIN_EPOCH_MICROS, 4], [5, 8]]},
        1,
    )
