import json
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from millrace import cli
from millrace.plans.retail import sql
from millrace.plans.retail.expiry import (
    ExpiredRowPurger,
    InteractionLakeJob,
    with_expiry,
)
from millrace.sinks.maintained_table import MaintainedTable
from millrace.sources.schemas import INTERACTION_DOCS
from millrace.sources.tables import read_table
from millrace.workspace import unique_name
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    stored_rows,
    collect_tuples,
)

VALID_TTL_DOCS = ['{"ttl":{"N":"10"}}', json.dumps('{"ttl":{"N":"020"}}')]
# One of these documents is deliberately truncated.
INVALID_TTL_DOCS = [
    None,
    '{"ttl":{"N":"10"}',
    '{"ttl":{"N":10}}',
    '{"TTL":{"N":"10"}}',
    '{"ttl":{"S":"10"}}',
]
INVALID_TTL_DOCS.append('{"ttl":{"N":"-1"}}')


def from_epoch_seconds(seconds):
    return datetime.fromtimestamp(seconds, UTC)


@pytest.fixture
def load(spark, feed):
    documents = [
        {"msg_offset": offset, "document_json": doc}
        for offset, doc in enumerate(VALID_TTL_DOCS + INVALID_TTL_DOCS)
    ]
    feed.deliver(interaction_docs=make_arrow_table(INTERACTION_DOCS, documents))
    return InteractionLakeJob(
        spark, feed.locations, unique_name("documents")
    ).catch_up()


def test_expiry_times_match_reference_sql(spark, awkward):
    actual = with_expiry(read_table(spark, awkward.path, "interaction_docs"))
    assert_same_rows(
        actual.select("msg_offset", "expires_at"), awkward.sql(sql.DOCUMENT_EXPIRY)
    )


def test_purge_logs_each_row_once_recovers_from_failure_and_leaves_no_stale_copies(
    load, tmp_path
):
    purger = ExpiredRowPurger(load.lake, str(tmp_path / "log"))
    assert purger.purge(from_epoch_seconds(10)) == [] and load.result().count() == 8
    with patch.object(
        MaintainedTable, "_switch_to", side_effect=OSError
    ), pytest.raises(OSError):
        purger.purge(from_epoch_seconds(20))
    assert load.result().count() == 8
    for cutoff in (20, 21):
        assert purger.purge(from_epoch_seconds(cutoff)) == []
    files = set(tmp_path.rglob("*"))
    purger.purge(from_epoch_seconds(21))
    assert set(tmp_path.rglob("*")) == files and stored_rows(load.path("lake")) == len(
        INVALID_TTL_DOCS
    )
    retained_rows = [
        (offset, None, None, doc) for offset, doc in enumerate(INVALID_TTL_DOCS, 2)
    ]
    assert collect_tuples(purger.fates()) == [
        (0, from_epoch_seconds(10), 2, None),
        (1, from_epoch_seconds(20), 3, None),
        *retained_rows,
    ]


def test_cli_fails_and_reports_stale_copies_from_another_run(
    spark, load, new_run, tmp_path
):
    (data_dir,) = Path(load.path("lake")).glob("rows-*")
    new_run()
    with pytest.raises(SystemExit, match=data_dir.name):
        cli.main(
            [
                "purge-expired",
                load.path("lake"),
                load.lake.name,
                "--log",
                str(tmp_path / "log"),
            ],
            spark,
        )
    assert data_dir.exists() and load.result().count() == len(INVALID_TTL_DOCS)
