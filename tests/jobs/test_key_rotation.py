import json
from base64 import b64encode
from pathlib import Path
from secrets import token_bytes
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from millrace import cli
from millrace.plans.profiles.jobs import ProfileProtectionJob
from millrace.plans.profiles.rotation import KeyRotation
from millrace.sources.schemas import PROFILE_CHANGES
from millrace.sources.tables import read_table
from tests.support.tables import make_arrow_table, stored_rows, collect_tuples

OLD_KEYS = {"NORTH": token_bytes(16)}
NEW_KEYS = {"NORTH": token_bytes(32), "WEST": token_bytes(32)}
# The tax IDs are synthetic.
IMAGES = [
    ("NORTH", "made-up-1"),
    ("NORTH", ""),
    ("WEST", "made-up-2"),
    ("ISLES", "made-up-3"),
    ("ISLES", None),
]
EXPECTED_AUDIT_ROWS = [
    (0, "rotated", "made-up-1", False),
    (1, "rotated", "", False),
    (2, "replayed", "made-up-2", False),
    (3, "dead_letter", None, False),
    (4, "unchanged", None, False),
]


def changes(images, first_offset=0):
    after_rows = (
        {"home_region": region, "ssn_or_tax_id": tax_id} for region, tax_id in images
    )
    rows = [
        {"msg_offset": offset, "after_row": image}
        for offset, image in enumerate(after_rows, first_offset)
    ]
    return make_arrow_table(PROFILE_CHANGES, rows)


def collect_audit_rows(rotation, old_keys=OLD_KEYS, new_keys=NEW_KEYS):
    return collect_tuples(
        rotation.audit(old_keys, new_keys),
        "msg_offset",
        "status",
        "after_tax_id",
        "opens_with_old_key",
    )


@pytest.fixture
def outputs(spark, feed):
    feed.deliver(profile_changes=changes(IMAGES))
    job = ProfileProtectionJob(spark, feed.locations, OLD_KEYS).catch_up()
    return job.path("profile_changes"), job.path("dead_letters")


@pytest.mark.parametrize("failing", ["feed", "dead_letters"])
def test_rotation_recovers_from_failure_and_is_idempotent(
    spark, feed, outputs, failing
):
    rotation = KeyRotation(spark, *outputs)
    source = read_table(spark, feed.locations.input, "profile_changes")
    with patch.object(
        getattr(rotation, failing), "rewrite", side_effect=OSError
    ), pytest.raises(OSError):
        rotation.rotate(source, OLD_KEYS, NEW_KEYS)
    assert rotation.rotate(source, OLD_KEYS, NEW_KEYS) == []
    files = set(Path(feed.locations.output).rglob("*"))
    rotation.rotate(source, OLD_KEYS, NEW_KEYS)
    assert (
        collect_audit_rows(rotation) == EXPECTED_AUDIT_ROWS
        and set(Path(feed.locations.output).rglob("*")) == files
    )
    assert list(map(stored_rows, outputs)) == [4, 1]
    stored_bytes = b"".join(file.read_bytes() for file in files if file.is_file())
    assert not any(
        secret in stored_bytes
        for secret in (b"made-up", *OLD_KEYS.values(), *NEW_KEYS.values())
    )


def test_wrong_old_key_leaves_feed_unchanged(spark, feed, outputs):
    rotation = KeyRotation(spark, *outputs)
    source = read_table(spark, feed.locations.input, "profile_changes")
    original_rows = collect_tuples(rotation.feed.read())
    with pytest.raises(PySparkException, match="no old key that opens it"):
        rotation.rotate(source, {"NORTH": token_bytes(16)}, NEW_KEYS)
    assert collect_tuples(rotation.feed.read()) == original_rows
    assert collect_audit_rows(rotation)[0] == (0, "not_rotated", None, True)


def test_cli_reports_files_from_another_run_and_job_resumes_after_rotation(
    spark, feed, outputs, new_run, tmp_path
):
    command = [
        "rotate-keys",
        "--input",
        feed.locations.input,
        "--feed",
        outputs[0],
        "--dead-letters",
        outputs[1],
    ]
    for name, secrets in {"old": OLD_KEYS, "new": NEW_KEYS}.items():
        (tmp_path / name).write_text(
            json.dumps(
                {region: b64encode(key).decode() for region, key in secrets.items()}
            )
        )
        command += [f"--{name}-keys", str(tmp_path / name)]
    new_run()
    with pytest.raises(SystemExit, match="version-00000000"):
        cli.main(command, spark)
    feed.deliver(profile_changes=changes([("WEST", "made-up-4")], 5))
    ProfileProtectionJob(spark, feed.locations, NEW_KEYS).catch_up()
    assert collect_audit_rows(KeyRotation(spark, *outputs)) == [
        *EXPECTED_AUDIT_ROWS,
        (5, "rotated", "made-up-4", False),
    ]
