from collections import defaultdict
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.llm import queries, sql
from millrace.llm.exact_dedup import StreamingDeduplicator, drop_exact_duplicates
from millrace.storage import StoragePath
from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_documents, generate_text
from tests.support.feeds import JobHarness
from tests.support.tables import make_arrow_table, assert_same_rows, collect_tuples


@pytest.fixture
def inbox(spark, tmp_path):
    """Provide a function that writes `(doc_id, text)` input rows and returns a new job using the same directories."""
    harness = JobHarness(tmp_path)

    def write_batch(rows, **options):
        harness.deliver(
            documents=make_arrow_table(DOCUMENT_SCHEMA, [(*row, None) for row in rows])
        )
        return StreamingDeduplicator(
            spark,
            f"{harness.locations.input}/documents.parquet",
            str(tmp_path),
            **options,
        )

    return write_batch


def collect_decisions(job):
    return collect_tuples(job.decisions(), "doc_id", "keep_id", "group_size", "kept")


def test_sample_matches_reference_sql(spark, sample, corpus_sql):
    assert_same_rows(
        queries.exact_copies(spark, sample.path), corpus_sql(sql.EXACT_COPIES)
    )


def test_state_persists_across_restarts_and_failed_batch(spark, inbox, tmp_path):
    assert [
        row[1:3]
        for row in collect_decisions(inbox([(1, "a"), (5, "b"), (2, None)]).catch_up())
    ] == [(1, 1), (2, 1), (5, 1)]
    job = inbox([(7, "a"), (3, "b"), (4, ""), (6, "A")])
    with patch.object(StoragePath, "publish_as", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up()
    assert [row[1:3] for row in collect_decisions(job.catch_up())] == [
        (7, 2),
        (4, 2),
        (5, 2),
        (4, 2),
        (5, 2),
        (6, 1),
        (7, 2),
    ]
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "1").read_text()
    assert spark.read.load(str(tmp_path / "progress"), "statestore").count() == 4


def test_hash_collisions_are_resolved_by_byte_comparison(inbox, no_broadcasts):
    rows = [(doc_id, generate_text(doc_id % 150, 3)) for doc_id in range(260)]
    inbox(rows[:100], digest_bytes=1).catch_up()
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    expected = sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in ids_by_text.values()
        for doc_id in ids
    )
    assert collect_decisions(inbox(rows[100:], digest_bytes=1).catch_up()) == expected


def test_all_hash_matches_are_verified_when_max_listed_files_is_exceeded(
    inbox, monkeypatch
):
    monkeypatch.setattr("millrace.llm.exact_dedup.MAX_LISTED_FILES", 1)
    jobs = [inbox([(doc_id, "a")]) for doc_id in range(3)]
    assert collect_decisions(jobs[-1].catch_up()) == [
        (0, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
    ]


def test_unverifiable_hash_match_fails_job(inbox, tmp_path):
    inbox([(1, "a")]).catch_up()
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []),
        tmp_path / "input" / "documents.parquet" / "00000.parquet",
    )
    with pytest.raises(StreamingQueryException, match="cannot be verified"):
        inbox([(2, "a")]).catch_up()


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "file") == [
        (None, None),
        *((n, str(n)) for n in (2, 3, 4, 5, 6, 6)),
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_exact_duplicates(make_edge_case_documents(spark).limit(0)).isEmpty()
