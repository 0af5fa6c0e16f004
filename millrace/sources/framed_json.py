"""Encode and decode the schema registry wire format: a magic byte, a four-byte schema ID, then the body."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    from_json,
    lit,
    shiftleft,
    shiftright,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.records import as_json
from millrace.operators.json_fields import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    with_json_fields,
)
from millrace.operators.validation import failed_rules, passes_all_rules

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def schema_id(payload: Column) -> Column:
    """Extract the schema ID, a signed big-endian integer, from the header."""
    unsigned_id = conv(F.hex(substring(payload, 2, 4)), 16, 10).cast("long")
    return shiftright(shiftleft(unsigned_id, 32), 32).cast("int")


def strip_header(payload: Column) -> Column:
    """Return the payload bytes after the header."""
    return substr(payload, lit(HEADER_BYTES + 1))


def encode_payload(columns: Iterable[str], writer_schema_id: int) -> Column:
    """Serialize columns as JSON and prepend the wire format header."""
    header = MAGIC_BYTE + writer_schema_id.to_bytes(4, "big", signed=True)
    return concat(lit(header), as_json(columns).cast("binary"))


def decode_payload(payload: Column, schema: StructType | str) -> Column:
    """Deserialize a payload from a trusted producer. This is the inverse of `encode_payload`."""
    return from_json(strip_header(payload).cast("string"), schema)


def try_decode_payload(payload: Column, schema: StructType) -> Column:
    """Like `decode_payload`, but return null unless the body is one valid UTF-8 JSON object matching the schema."""
    json_text = try_validate_utf8(strip_header(payload).cast("string"))
    parsed = array(
        from_json(json_text, f"{schema.toDDL()}, unread string", STRICT_JSON_OPTIONS)
    )
    validated = transform(
        parsed, lambda value: when(value["unread"].isNull(), value.dropFields("unread"))
    )
    return when(is_json_object(json_text), validated[0])


def validate_messages(
    messages: DataFrame, required_fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Decode each `payload` into the columns in `required_fields`, given as `name: (dotted path, SQL type)`.

    Adds `failed_rules`, which is null for a valid message. Otherwise it is `['json']` if the body is
    not one well-formed UTF-8 JSON object, or else the paths that are missing, null or of the wrong type.
    """
    json_text = try_validate_utf8(strip_header(col("payload")).cast("string"))
    rules = {path: col(name).isNotNull() for name, (path, _) in required_fields.items()}
    failures = when(~col("well_formed"), array(lit("json"))).when(
        ~passes_all_rules(rules), failed_rules(rules)
    )
    return (
        with_json_fields(messages, json_text, required_fields)
        .withColumn("failed_rules", failures)
        .drop("well_formed")
    )
