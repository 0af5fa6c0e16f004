"""Schema resolution for topics whose producers write different schema versions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    forall,
    from_json,
    length,
    lit,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.avro.functions import from_avro
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from millrace.sources.avro import to_spark_schema
from millrace.sources.framed_json import (
    HEADER_BYTES,
    MAGIC_BYTE,
    strip_header,
    schema_id,
    try_decode_payload,
)
from millrace.storage import StoragePath

READER_SCHEMA_FILE = "reader.avsc"
# Writer-to-reader type promotions allowed by the Avro specification.
TYPE_PROMOTIONS = {
    "int": ("bigint", "float", "double"),
    "bigint": ("float", "double"),
    "float": ("double",),
    "string": ("binary",),
    "binary": ("string",),
}


@dataclass(frozen=True)
class RegisteredSchemas:
    """A topic's Avro writer schemas, keyed by schema ID in `writers`, and its `reader` schema.

    Each message is decoded only with the writer schema identified in its header. Fields, including
    nested ones, are then matched by name or by the reader's `aliases`, regardless of order. A field
    missing from the writer schema gets its `default`, and one missing from the reader schema is dropped.
    An incompatible writer schema fails when the job is planned, not when its first message arrives.

    Bodies are JSON objects by default. With `encoding="avro"` they are Avro binary records, which
    requires Spark's Avro package.
    """

    writers: Mapping[int, str]
    reader: str
    encoding: Literal["json", "avro"] = "json"

    def __post_init__(self) -> None:
        if not self.writers or self.encoding not in ("json", "avro"):
            raise ValueError(
                "give at least one writer's schema, and 'json' or 'avro' as the encoding"
            )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoding: Literal["json", "avro"] = "json"
    ) -> RegisteredSchemas:
        """Load schemas from a directory containing `reader.avsc` and one `<id>.avsc` per writer schema."""
        schema_dir = StoragePath(spark, path)
        writer_files = (
            name
            for name in schema_dir.children()
            if name.endswith(".avsc") and name != READER_SCHEMA_FILE
        )
        writers = {
            int(name.removesuffix(".avsc")): (schema_dir / name).read_text()
            for name in writer_files
        }
        return cls(writers, (schema_dir / READER_SCHEMA_FILE).read_text(), encoding)

    def id_of(self, payload: Column) -> Column:
        """Return the schema ID from the message header, or null if there is no header."""
        has_header = (length(payload) >= HEADER_BYTES) & (
            substring(payload, 1, 1) == lit(MAGIC_BYTE)
        )
        return when(has_header, schema_id(payload))

    def decode(self, payload: Column) -> Column:
        """Decode a message into the reader schema. Return null for an unknown schema ID or an invalid body."""
        reader_schema = to_spark_schema(self.reader)
        decoded_versions = []
        for writer_id, schema_json in sorted(self.writers.items()):
            try:
                decoded_versions.append(
                    when(
                        self.id_of(payload) == writer_id,
                        self._read(payload, schema_json, reader_schema),
                    )
                )
            except TypeError as error:
                raise TypeError(f"schema {writer_id} cannot be read: {error}") from None
        return coalesce(*decoded_versions)

    def failure(self, payload: Column) -> Column:
        """Return the reason a message failed to decode: `unknown_schema` or `undecodable`."""
        return when(
            ~self.id_of(payload).isin(list(self.writers)), "unknown_schema"
        ).otherwise("undecodable")

    def _read(
        self, payload: Column, writer_schema_json: str, reader_schema: StructType
    ) -> Column:
        writer_schema = to_spark_schema(writer_schema_json)
        if self.encoding == "json":
            record = try_decode_payload(payload, writer_schema.toNullable())
        else:
            # PERMISSIVE mode returns a record with all fields null for malformed input.
            record = from_avro(
                strip_header(payload), writer_schema_json, {"mode": "PERMISSIVE"}
            )
            record = _evaluate_once(
                record,
                lambda value: when(
                    to_json(value, {"ignoreNullFields": "true"}) != "{}", value
                ),
            )
        return _evaluate_once(
            record,
            lambda value: when(
                _has_required_fields(value, writer_schema),
                _resolve_value(value, writer_schema, reader_schema),
            ),
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func` to it, to avoid reparsing on every field access."""
    return transform(array(value), func)[0]


def _has_required_fields(
    value: Column, writer_type: DataType, nullable: bool = False
) -> Column:
    """Check that a value has every field required by its writer schema."""
    is_complete = value.isNotNull()
    if isinstance(writer_type, StructType):
        for field in writer_type:
            is_complete &= _has_required_fields(
                value[field.name], field.dataType, field.nullable
            )
    elif isinstance(writer_type, ArrayType):
        is_complete &= forall(
            value,
            lambda element: _has_required_fields(
                element, writer_type.elementType, writer_type.containsNull
            ),
        )
    return value.isNull() | is_complete if nullable else is_complete


def _resolve_value(
    value: Column, writer_type: DataType, reader_type: DataType
) -> Column:
    if isinstance(writer_type, StructType) and isinstance(reader_type, StructType):
        return when(
            value.isNotNull(),
            struct(
                *(
                    _resolve_field(value, writer_type, field).alias(field.name)
                    for field in reader_type
                )
            ),
        )
    if isinstance(writer_type, ArrayType) and isinstance(reader_type, ArrayType):
        return transform(
            value,
            lambda element: _resolve_value(
                element, writer_type.elementType, reader_type.elementType
            ),
        )
    if isinstance(writer_type, MapType) and isinstance(reader_type, MapType):
        return transform_values(
            value,
            lambda key, map_value: _resolve_value(
                map_value, writer_type.valueType, reader_type.valueType
            ),
        )
    if (
        writer_type != reader_type
        and reader_type.simpleString()
        not in TYPE_PROMOTIONS.get(writer_type.simpleString(), ())
    ):
        raise TypeError(
            f"{writer_type.simpleString()} does not widen to {reader_type.simpleString()}"
        )
    return value.cast(reader_type)


def _resolve_field(
    record: Column, writer_schema: StructType, reader_field: StructField
) -> Column:
    for name in (reader_field.name, *reader_field.metadata.get("aliases", ())):
        if name in writer_schema.names:
            return _resolve_value(
                record[name], writer_schema[name].dataType, reader_field.dataType
            )
    if "default" not in reader_field.metadata:
        raise TypeError(f"it lacks {reader_field.name}, which has no default")
    return _default_to_literal(reader_field.metadata["default"], reader_field.dataType)


def _default_to_literal(default: Any, data_type: DataType) -> Column:
    return from_json(lit(json.dumps([default])), ArrayType(data_type).simpleString())[0]
