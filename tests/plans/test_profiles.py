import pytest

from millrace.plans.profiles import changes, jobs, queries, sql
from millrace.sources.schemas import PROFILE_CHANGES
from millrace.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    at,
    by_function_name,
    make_dataframe,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.profile_after_images, sql.AFTER_IMAGES),
        (queries.profile_current_state, sql.CURRENT_PROFILES),
        (queries.profile_version_history, sql.PROFILE_VERSIONS),
        (queries.profile_insert_if_absent, sql.REGISTRATIONS),
        (queries.payments_against_profile, sql.CHECKED_PAYMENTS),
    ],
    ids=by_function_name,
)
def test_query_matches_reference_sql(spark, inputs, query, statement):
    assert_same_rows(query(spark, inputs.path), inputs.sql(statement))


def test_delete_leaves_validity_gap_and_replayed_change_is_ignored(spark):
    cdc_events = [
        ("c", 3, "new", 30),
        ("r", None, "old", 10),
        ("d", 2, None, 20),
        ("r", None, "old", 40),
    ]
    rows = [
        {
            "msg_offset": offset,
            "user_id": "u",
            "op": op,
            "source_info": {"lsn": lsn},
            "rowtime": at(seconds),
        }
        | {"after_row": device_id and {"device_id": device_id}}
        for offset, (op, lsn, device_id, seconds) in enumerate(cdc_events)
    ]
    changes_df = make_dataframe(spark, PROFILE_CHANGES, rows)
    assert collect_tuples(
        changes.get_current_profiles(changes_df), "lsn", "device_id"
    ) == [(3, "new")]
    assert collect_tuples(
        changes.build_profile_versions(changes_df),
        "version_no",
        "valid_from",
        "valid_to",
        "device_id",
    ) == [
        (1, at(10), at(20), "old"),
        (2, at(30), None, "new"),
    ]


def test_load_registrations_is_idempotent(spark, sample, tmp_path):
    for _ in range(2):
        registrations_df = jobs.load_registrations(
            read_table(spark, sample.path, "profile_changes"), str(tmp_path)
        )
        assert_same_rows(registrations_df, sample.sql(sql.REGISTRATIONS))
