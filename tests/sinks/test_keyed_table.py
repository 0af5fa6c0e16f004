from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, timestamp_seconds, unix_seconds

from millrace.sinks import keyed_table, probes
from millrace.sinks.keyed_table import KeyedTable
from millrace.sinks.meter import MetricsCollector
from tests.support.tables import at, make_dataframe, stored_rows, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"])


def rows(table, *values):
    return make_dataframe(table.spark, "key string, value long", values)


def test_upsert_keeps_row_with_highest_ordering_value_per_key(table):
    table.upsert(rows(table, ("a", 1), ("b", 5), (None, 1), ("c", 1)), ["value"])
    table.upsert(rows(table, ("a", 2), ("b", 4), (None, 2), ("a ", 0)), ["value"])
    assert collect_tuples(table.read()) == [
        (None, 2),
        ("a", 2),
        ("a ", 0),
        ("b", 5),
        ("c", 1),
    ]


def test_integer_keys_match_at_range_boundaries_and_when_null(table):
    for keys in ([None, -5, 0, 2**40], [None], [-5, 2**40], []):
        table.add(
            make_dataframe(
                table.spark, "key long, value long", [(key, 1) for key in keys]
            )
        )
    assert collect_tuples(table.read()) == [(None, 2), (-5, 2), (0, 1), (2**40, 2)]


def test_insert_absent_does_not_update_existing_keys(table):
    table.insert_absent(rows(table, ("a", 3), ("a", 2)), ["value"])
    table.insert_absent(rows(table, ("a", 1), ("b", 1)), ["value"])
    assert collect_tuples(table.read()) == [("a", 2), ("b", 1)]


def test_replace_deletes_keys_without_replacement_rows(table):
    table.add(rows(table, ("a", 1), ("b", 1), ("c", 1)))
    table.replace(rows(table, ("a", 0), ("b", 0)), rows(table, ("b", 2)))
    assert collect_tuples(table.read()) == [("b", 2), ("c", 1)]


def test_batches_are_idempotent_and_previous_version_stays_readable(table):
    for batch_id in (0, 1, 1, 0):
        table.add(rows(table, ("a", 10)), batch_id)
    assert collect_tuples(table.read()) == [("a", 20)]
    assert collect_tuples(table.read(before=1)) == [("a", 10)]
    assert not table.exists(before=0)


def test_failed_merge_leaves_table_unchanged(table):
    table.add(rows(table, ("a", 1)))
    with pytest.raises(PySparkException):
        table.merge(
            rows(table, ("a", 1)),
            lambda combined_df: combined_df.filter(raise_error("lost").isNull()),
        )
    assert collect_tuples(table.read()) == [("a", 1)]


def test_sparse_updates_to_large_table_write_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SMALL_TABLE_BYTES", 0)
    full_df = spark.range(1_000_000).selectExpr("string(id) AS key", "1L AS value")
    updates_df = full_df.filter("key LIKE '%0007'")
    for batch_df in (full_df, updates_df, updates_df, updates_df):
        KeyedTable(spark, str(tmp_path), ["key"]).add(batch_df)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert stored_rows(tmp_path) == 1_000_000 + 3 * 99
    assert collect_tuples(table.lookup(updates_df), "value") == [(4,)] * 99
    assert collect_tuples(table.read().groupBy("value").count()) == [
        (1, 1_000_000 - 99),
        (4, 99),
    ]


def test_sparse_upsert_avoids_full_table_scan(spark, table):
    table.put(spark.range(2_000_000).selectExpr("string(id) AS key", "1L AS value"))
    updates_df = spark.range(7, 2_000_000, 20_000).selectExpr(
        "string(id) AS key", "2L AS value"
    )
    with MetricsCollector(table.path) as upsert_metrics:
        table.upsert(updates_df, ["value"])
    assert (
        100 <= upsert_metrics.rows_read < 40_000 and upsert_metrics.rows_written == 100
    )
    assert collect_tuples(table.lookup(updates_df), "value") == [(2,)] * 100
    with MetricsCollector(table.path) as missing_key_metrics:
        assert collect_tuples(table.lookup(rows(table, ("nobody", 0), ("-1", 0)))) == []
    with MetricsCollector(table.path) as full_scan_metrics:
        table.read().count()
    assert (missing_key_metrics.rows_read, full_scan_metrics.rows_read) == (
        0,
        2_000_100,
    )


@pytest.mark.parametrize("max_probes", [1000, 5])
def test_lookup_is_exact_across_multiple_scans_and_above_probe_limit(
    table, always_probe, monkeypatch, max_probes
):
    monkeypatch.setattr(probes, "COMPARISONS_PER_SCAN", 40)
    monkeypatch.setattr(keyed_table, "MAX_PROBES", max_probes)
    expected = {key: 0 for key in (None, *range(3000))}
    table.put(make_dataframe(table.spark, "key long, value long", expected.items()))
    updates_df = make_dataframe(
        table.spark, "key long, value long", [(key, 1) for key in range(0, 3000, 2)]
    )
    table.replace(updates_df, updates_df.filter("key % 4 = 0"))
    expected = {
        key: int(key is not None and key % 4 == 0)
        for key in expected
        if key is None or key % 4 != 2
    }
    lookup_keys = [None, *range(-50, 3100, 31)]
    result_df = table.lookup(
        make_dataframe(table.spark, "key int", [(key,) for key in lookup_keys * 2])
    )
    assert collect_tuples(result_df) == [
        (key, expected[key]) for key in lookup_keys if key in expected
    ]


def test_lookup_by_leading_key_pushes_down_hash_and_time_filters(
    spark, tmp_path, always_probe, capsys
):
    table = KeyedTable(spark, str(tmp_path), ["key", "time"], time_column="time")
    table.put(
        make_dataframe(
            spark,
            "key string, time timestamp",
            [(key, at(n)) for key in (None, "a") for n in (0, 1000)],
        )
    )
    result_df = table.lookup_between(rows(table, (None, 0)), lit(at(500)))
    assert collect_tuples(result_df) == [(None, at(1000))]
    result_df.explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters")[2].splitlines()[0]
    )
    assert (
        "GreaterThanOrEqual(time" in pushed_filters
        and "EqualTo(_hash" in pushed_filters
    )


def test_lookup_applies_per_key_time_ranges_and_prunes_hot_key_reads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key", "time"], time_column="time")
    table.put(
        spark.range(600_000).selectExpr(
            "if(id % 3 = 0, -1, id % 1000) AS key", "timestamp_seconds(id) AS time"
        )
    )
    ranges_df = make_dataframe(
        spark,
        "key long, low long, high long",
        [(-1, 300, 306), (1, 500_000, 503_001), (2, 0, 1)],
    )
    with MetricsCollector(table.path) as metrics:
        result_df = table.lookup_between(
            ranges_df, timestamp_seconds("low"), timestamp_seconds("high")
        )
        assert collect_tuples(result_df.select(unix_seconds("time"))) == [
            (300,),
            (303,),
            (306,),
            (501_001,),
            (502_001,),
        ]
    assert metrics.rows_read < 6000


def test_replace_does_not_rewrite_unchanged_rows(table, tmp_path):
    table.put(rows(table, ("a", 1), ("b", 1)))
    table.replace(
        rows(table, ("a", 0), ("b", 0), ("c", 0)), rows(table, ("a", 1), ("b", 2))
    )
    assert stored_rows(tmp_path) == 3


def test_compaction_merges_only_small_folders_and_preserves_deletes(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 3)
    table.put(spark.range(20_000).selectExpr("string(id) AS key", "id AS value"))
    large_files = set(table.read().inputFiles())
    table.replace(rows(table, ("7", 0)), rows(table))
    for key in "abcd":
        table.add(rows(table, (key, 1)))
    assert len(set(table.read().inputFiles()) - large_files) == 2 and large_files < set(
        table.read().inputFiles()
    )
    assert (table.read().count(), table.read(before=5).count()) == (20_003, 20_002)


def test_failed_compaction_does_not_lose_batches_or_skip_corrupt_files(
    table, tmp_path, monkeypatch, skipping_corrupt_files
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 2)
    table.put(rows(table, ("a", 1)))
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("*.parquet")
    }
    for file, content in original_contents.items():
        file.write_bytes(b"damaged for the test".ljust(len(content)))
    for key in "bc":
        table.put(rows(table, (key, 1)))
    assert table.last_batch() == 2
    for file, content in original_contents.items():
        file.write_bytes(content)
    table.put(rows(table, ("d", 1)))
    assert (
        collect_tuples(table.read()) == [(key, 1) for key in "abcd"]
        and len(table.read().inputFiles()) == 2
    )


def test_merges_preserve_columns_missing_from_some_batches(
    spark, table, monkeypatch, always_probe
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 2)
    table.upsert(rows(table, ("a", 1), ("b", 1)), ["value"])
    table.upsert(
        make_dataframe(
            spark,
            "note string, key string, value long",
            [("new", "b", 2), ("old", "a", 0)],
        ),
        ["value"],
    )
    table.insert_absent(rows(table, ("b", 0), ("c", 3)), ["value"])
    table.upsert(rows(table, ("d", 4)), ["value"])
    expected = [("a", 1, None), ("b", 2, "new"), ("c", 3, None), ("d", 4, None)]
    assert collect_tuples(table.read(), "key", "value", "note") == expected


def test_accepts_narrower_leading_key_type_and_rejects_wider_or_missing_key(
    spark, tmp_path, always_probe
):
    table = KeyedTable(spark, str(tmp_path), ["key", "part"])
    for key_type in ("int", "short"):
        table.add(
            make_dataframe(spark, f"key {key_type}, part int, value long", [(7, 0, 1)])
        )
    with pytest.raises(TypeError, match="as int, but the batch has it as bigint"):
        table.add(make_dataframe(spark, "key long, part int, value long", [(8, 0, 1)]))
    with pytest.raises(ValueError, match="lack the keys"):
        table.add(make_dataframe(spark, "key int, value long", [(7, 1)]))
    assert collect_tuples(table.read()) == [(7, 0, 2)]


def test_run_deletes_only_its_own_superseded_files(
    spark, table, tmp_path, monkeypatch, new_run
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 2)
    table.add(rows(table, ("a", 1)))
    first_run_files = set(Path(tmp_path).rglob("*.parquet"))
    new_run()
    second_run_table = KeyedTable(spark, str(tmp_path), ["key"])
    for _ in range(6):
        second_run_table.add(rows(table, ("a", 1)))
    remaining_files = set(Path(tmp_path).rglob("*.parquet"))
    assert first_run_files < remaining_files and len(remaining_files) == 5
    assert collect_tuples(second_run_table.read(before=6)) == [("a", 6)]
