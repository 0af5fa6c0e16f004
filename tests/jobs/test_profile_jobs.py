from base64 import b64encode
from functools import partial
from secrets import token_bytes

from millrace.plans.profiles.jobs import ProfileDecryptionJob, ProfileProtectionJob
from millrace.streaming.job import JobLocations
from tests.support.feeds import split_in_order
from tests.support.tables import assert_same_rows, records


def get_changes_within_regions(inputs, *regions):
    images = ("before_row", "after_row")
    predicates = (
        f"({image}.ssn_or_tax_id IS NULL OR {image}.home_region IN {regions})"
        for image in images
    )
    return inputs.sql(f"FROM profile_changes WHERE {' AND '.join(predicates)}")


def test_changes_are_encrypted_exactly_once_and_decrypted_with_matching_keys(
    spark, awkward, feed, tmp_path
):
    keys = {region: token_bytes(32) for region in ("NORTH", "EAST", "WEST")}
    changelog = awkward.table("profile_changes")
    job = feed.replay(
        partial(ProfileProtectionJob, spark, secrets=keys),
        profile_changes=split_in_order(changelog),
    )
    published = records(job.changes.read())
    dead_letters = records(job.dead_letters.read())
    assert len(published) == get_changes_within_regions(awkward, *keys).num_rows
    assert dead_letters and all(
        row["reason"].startswith("no key for") for row in dead_letters
    )
    assert sorted(row["msg_offset"] for row in records(job.result())) == sorted(
        changelog["msg_offset"].to_pylist()
    )
    assert "TX-" not in repr(published + dead_letters)
    stored_bytes = b"".join(
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert not any(
        encoded in stored_bytes
        for key in keys.values()
        for encoded in (key, b64encode(key), key.hex().encode())
    )

    locations = JobLocations.fresh(spark, job.locations.output)
    decryption_job = ProfileDecryptionJob(
        spark, locations, keys | {"WEST": token_bytes(32)}
    ).catch_up()
    assert_same_rows(
        decryption_job.changes.read(),
        get_changes_within_regions(awkward, "NORTH", "EAST"),
    )
    still_encrypted = job.changes.read().join(
        decryption_job.changes.read(), "msg_offset", "anti"
    )
    assert_same_rows(decryption_job.dead_letters.read().drop("reason"), still_encrypted)
