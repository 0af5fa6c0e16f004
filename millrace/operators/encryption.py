"""AES-GCM encryption for fields tagged as sensitive in the schema.

Fields are tagged through their metadata, `{"tags": ["PII"]}`, and may be nested in structs. A
sibling field, such as the record's region, selects the encryption key for each one.
Keys are sent to tasks as a broadcast table, never as literals, so they do not leak into query
plans or logs that include those plans.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aes_encrypt,
    array,
    array_join,
    base64,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    try_aes_decrypt,
    try_to_binary,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from millrace.operators.validation import ValidationResult, validate

PII_TAG = "PII"
AES_KEY_BYTES = (16, 24, 32)
MAX_SECRETS = 100_000

FieldPath = tuple[str, ...]


def encrypt_tagged(
    df: DataFrame, secrets: Mapping[str, bytes], key_id_field: str, tag: str = PII_TAG
) -> ValidationResult:
    """Replace every tagged value with its Base64-encoded ciphertext, preserving nulls.

    A row with a tagged value that has no key is rejected with a `reason`, and all its tagged
    values are set to null, so neither output exposes them in plaintext.
    """
    paths = get_tagged_paths(df.schema, tag)
    keyed_df, keys = _with_secrets(df, paths, secrets, key_id_field)
    ciphertexts = {
        path: base64(aes_encrypt(_field_column(path), key))
        for path, key in keys.items()
    }
    accepted_df, rejected_df = _split_rejected(keyed_df, keys, "no key for")
    null_values = dict.fromkeys(paths, lit(None).cast("string"))
    return ValidationResult(
        _replace_fields(accepted_df, ciphertexts).select(*df.columns),
        _replace_fields(rejected_df, null_values).select(*df.columns, "reason"),
    )


def decrypt_tagged(
    df: DataFrame, secrets: Mapping[str, bytes], key_id_field: str, tag: str = PII_TAG
) -> ValidationResult:
    """Decrypt every tagged value.

    If a value cannot be decrypted, because its key is missing or wrong or the ciphertext was
    modified, the row is rejected unchanged with a `reason`.
    """
    paths = get_tagged_paths(df.schema, tag)
    keyed_df, keys = _with_secrets(df, paths, secrets, key_id_field)
    decrypt_exprs = (_try_decrypt(path, key) for path, key in keys.items())
    # Exploding a single-element array stops the optimizer from repeating the decryption in the filter.
    decrypted_df = keyed_df.withColumn("_clear", explode(array(array(*decrypt_exprs))))
    plaintexts = {
        path: col("_clear")[index].cast("string") for index, path in enumerate(paths)
    }
    accepted_df, rejected_df = _split_rejected(
        decrypted_df, plaintexts, "cannot decrypt"
    )
    return ValidationResult(
        _replace_fields(accepted_df, plaintexts).select(*df.columns),
        rejected_df.select(*df.columns, "reason"),
    )


def reencrypt_tagged(
    df: DataFrame,
    old_secrets: Mapping[str, bytes],
    new_secrets: Mapping[str, bytes],
    key_id_field: str,
    tag: str = PII_TAG,
) -> DataFrame:
    """Rotate every tagged value from its old key to its new key, skipping values that already use the new key.

    Plaintext exists only within a single expression. A value that cannot be re-encrypted raises an error
    at execution time, since passing it through would leave it encrypted with a key about to be retired.
    """
    paths = get_tagged_paths(df.schema, tag)
    keyed_df, old_keys = _with_secrets(df, paths, old_secrets, key_id_field)
    keyed_df, new_keys = _with_secrets(keyed_df, paths, new_secrets, key_id_field)

    def reencrypt_field(path: FieldPath) -> Column:
        ciphertext = base64(
            aes_encrypt(_try_decrypt(path, old_keys[path]), new_keys[path])
        )
        rotation_error = raise_error(
            f"a value of {'.'.join(path)} has no old key that opens it, or no new key"
        )
        skip_rotation = (
            _field_column(path).isNull()
            | _try_decrypt(path, new_keys[path]).isNotNull()
        )
        return when(skip_rotation, _field_column(path)).otherwise(
            coalesce(ciphertext, rotation_error)
        )

    return _replace_fields(
        keyed_df, {path: reencrypt_field(path) for path in paths}
    ).select(*df.columns)


def with_decryptable_flag(
    df: DataFrame,
    secrets: Mapping[str, bytes],
    key_id_field: str,
    output_column: str,
    tag: str = PII_TAG,
) -> DataFrame:
    """Add a boolean column indicating whether `secrets` can decrypt any tagged value in the row."""
    keyed_df, keys = _with_secrets(
        df, get_tagged_paths(df.schema, tag), secrets, key_id_field
    )
    is_decryptable = coalesce(
        *(_try_decrypt(path, key) for path, key in keys.items())
    ).isNotNull()
    return keyed_df.select(*df.columns, is_decryptable.alias(output_column))


def get_tagged_paths(schema: StructType, tag: str = PII_TAG) -> list[FieldPath]:
    """Return the paths of all tagged fields. Raise if there are none, as the tags were likely lost."""
    paths = list(_find_tagged(schema, tag, ()))
    if not paths:
        raise ValueError(f"no field is tagged {tag}")
    return paths


def _find_tagged(
    data_type: DataType, tag: str, parent_path: FieldPath
) -> Iterator[FieldPath]:
    if isinstance(data_type, (ArrayType, MapType)):
        element_type = (
            data_type.elementType
            if isinstance(data_type, ArrayType)
            else data_type.valueType
        )
        if any(_find_tagged(element_type, tag, parent_path)):
            raise ValueError(
                f"cannot protect tagged fields inside the collection {'.'.join(parent_path)}"
            )
    elif isinstance(data_type, StructType):
        for field in data_type.fields:
            path = (*parent_path, field.name)
            if tag not in field.metadata.get("tags", ()):
                yield from _find_tagged(field.dataType, tag, path)
            elif isinstance(field.dataType, StringType):
                yield path
            else:
                raise ValueError(f"the tagged field {'.'.join(path)} is not text")


def _field_column(path: FieldPath) -> Column:
    return col(".".join(path))


def _try_decrypt(path: FieldPath, key: Column) -> Column:
    return try_aes_decrypt(try_to_binary(_field_column(path), lit("base64")), key)


def _with_secrets(
    df: DataFrame,
    paths: list[FieldPath],
    secrets: Mapping[str, bytes],
    key_id_field: str,
) -> tuple[DataFrame, dict[FieldPath, Column]]:
    """Add an encryption key column for each tagged field, null where no key matches."""
    keys_df = broadcast(_build_key_table(df, secrets))
    keys = {}
    for index, path in enumerate(paths, len(df.columns)):
        key_id_column = f"_owner_{index}"
        secret_column = f"_secret_{index}"
        df = df.join(
            keys_df.toDF(key_id_column, secret_column),
            _field_column((*path[:-1], key_id_field)) == col(key_id_column),
            "left",
        )
        keys[path] = col(secret_column)
    return df, keys


def _split_rejected(
    df: DataFrame, required_values: Mapping[FieldPath, Column], reason_prefix: str
) -> ValidationResult:
    """Reject rows where a tagged field is non-null but its entry in `required_values` is null."""
    rules = {
        ".".join(path): _field_column(path).isNull() | value.isNotNull()
        for path, value in required_values.items()
    }
    accepted_df, rejected_df = validate(df, rules)
    reason = concat(lit(f"{reason_prefix} "), array_join("failed_rules", ", "))
    return ValidationResult(accepted_df, rejected_df.withColumn("reason", reason))


def _build_key_table(df: DataFrame, secrets: Mapping[str, bytes]) -> DataFrame:
    if len(secrets) > MAX_SECRETS:
        raise ValueError(f"at most {MAX_SECRETS} secrets can be sent to every task")
    for key_id, secret in secrets.items():
        if len(secret) not in AES_KEY_BYTES:
            raise ValueError(f"the secret for {key_id} must be 16, 24 or 32 bytes long")
    key_ids = pa.array(list(secrets), pa.string())
    keys = pa.array(list(secrets.values()), pa.binary())
    return df.sparkSession.createDataFrame(
        pa.table({"_owner": key_ids, "_secret": keys})
    )


def _replace_fields(
    df: DataFrame, replacements: Mapping[FieldPath, Column]
) -> DataFrame:
    """Replace field values, preserving their tags so downstream readers can still find them."""
    for (name, *nested_path), value in replacements.items():
        field = df.schema[name]
        updated_column = (
            col(name).withField(".".join(nested_path), value) if nested_path else value
        )
        tagged_column = updated_column.cast(
            field.dataType.toNullable() if nested_path else field.dataType
        )
        df = df.withColumn(name, tagged_column).withMetadata(name, field.metadata)
    return df
