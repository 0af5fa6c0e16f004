"""The encryption keys and tax IDs in these tests are synthetic."""

import pytest
from pyspark.sql.functions import col, reverse
from pyspark.sql.types import ArrayType, StructType

from millrace.operators.encryption import (
    decrypt_tagged,
    encrypt_tagged,
    get_tagged_paths,
)
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    records,
    collect_tuples,
)

KEYS = {"NORTH": b"north-key-16byte", "WEST": b"west-key-16bytes"}
PERSON_SCHEMA = (
    StructType()
    .add("region", "string")
    .add("tax_id", "string", metadata={"tags": ["PII"]})
)
CHANGE_SCHEMA = (
    StructType()
    .add("id", "integer")
    .add("old", PERSON_SCHEMA)
    .add("new", PERSON_SCHEMA)
)


@pytest.fixture
def changes(spark):
    rows = [
        (1, ("NORTH", "TX-1"), ("WEST", "TX-2 é" * 40)),
        (2, None, ("NORTH", "")),
        (3, ("ISLES", None), None),
        (4, ("NORTH", "TX-4"), ("ISLES", "TX-5")),
        (5, (None, "TX-6"), None),
    ]
    return make_dataframe(spark, CHANGE_SCHEMA, rows)


def test_round_trip_preserves_values_nulls_and_empty_strings(changes):
    encrypted_df = encrypt_tagged(changes, KEYS, "region").accepted
    decrypted_df, rejected_df = decrypt_tagged(encrypted_df, KEYS, "region")
    assert_same_rows(decrypted_df, changes.filter("id <= 3"))
    assert rejected_df.isEmpty()


def test_accepted_and_rejected_rows_contain_no_plaintext_pii(changes):
    accepted_df, rejected_df = encrypt_tagged(changes, KEYS, "region")
    assert "TX-" not in repr(records(accepted_df) + records(rejected_df))
    assert collect_tuples(rejected_df, "id", "reason") == [
        (4, "no key for new.tax_id"),
        (5, "no key for old.tax_id"),
    ]


def test_rejects_wrong_keys_and_tampered_ciphertext(changes):
    encrypted_df = encrypt_tagged(changes, KEYS, "region").accepted
    wrong_key_result = decrypt_tagged(
        encrypted_df, {**KEYS, "WEST": KEYS["NORTH"]}, "region"
    )
    assert collect_tuples(wrong_key_result.rejected, "id", "reason") == [
        (1, "cannot decrypt new.tax_id")
    ]
    assert "TX-" not in repr(records(wrong_key_result.rejected))
    tampered_df = encrypted_df.withColumn(
        "new", col("new").withField("tax_id", reverse("new.tax_id"))
    )
    tagged_df = make_dataframe(
        changes.sparkSession, CHANGE_SCHEMA, records(tampered_df)
    )
    assert collect_tuples(decrypt_tagged(tagged_df, KEYS, "region").rejected, "id") == [
        (1,),
        (2,),
    ]


def test_query_plan_does_not_leak_keys(changes, capsys):
    encrypt_tagged(changes, KEYS, "region").accepted.explain(extended=True)
    plan = capsys.readouterr().out.lower()
    assert not any(key.hex() in plan or key.decode() in plan for key in KEYS.values())


def test_raises_on_invalid_key_length_or_unsupported_schema(changes):
    with pytest.raises(ValueError, match="16, 24 or 32 bytes"):
        encrypt_tagged(changes, {"NORTH": b"short"}, "region")
    with pytest.raises(ValueError, match="no field is tagged"):
        get_tagged_paths(StructType().add("tax_id", "string"))
    with pytest.raises(ValueError, match="inside the collection"):
        get_tagged_paths(StructType().add("people", ArrayType(PERSON_SCHEMA)))
    with pytest.raises(ValueError, match="not text"):
        get_tagged_paths(StructType().add("age", "integer", metadata={"tags": ["PII"]}))
