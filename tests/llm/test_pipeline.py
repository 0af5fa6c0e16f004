"""The toxic text in this module is synthetic test data."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millrace.workspace import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import make_arrow_table, make_dataframe, collect_tuples

CLEAN, TOXIC = range(100, 200), range(200, 215)


@pytest.fixture
def data_dir(tmp_path):
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels), tmp_path / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_passes_through_edge_cases(
    spark, data_dir
):
    rows = [(doc_id, generate_text(doc_id), "abc"[doc_id % 3]) for doc_id in CLEAN]
    rows += [
        (doc_id, f"{generate_text(doc_id)} you pathetic idiot", "a") for doc_id in TOXIC
    ]
    rows += [
        (300, generate_text(100), "a"),
        (301, generate_text(101) + " more", "a"),
        *make_edge_case_rows(),
    ]
    results = [with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_tuples(result, "doc_id")} for result in results
    ]

    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ] == [set(TOXIC), {1, 100}, {301}]
    assert all(result.columns == results[0].columns for result in results[:-1])
    assert (
        set(collect_tuples(results[4])) <= set(collect_tuples(results[3]))
        and results[4].count() > results[3].count()
    )
    assert collect_tuples(results[5], "doc_id", "decoded_sha256") == collect_tuples(
        results[4].selectExpr("doc_id", "sha2(coalesce(text, ''), 256)")
    )


def test_empty_corpus_produces_no_tokens(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
