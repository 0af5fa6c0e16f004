"""Read and write Avro files, and convert between Avro and Spark schemas."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

# The fully qualified class name works even without the optional module that registers the short name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "bigint": "long",
    "float": "float",
    "double": "double",
    "string": "string",
    "binary": "bytes",
    "date": {"type": "int", "logicalType": "date"},
    "timestamp": {"type": "long", "logicalType": "timestamp-micros"},
}
# SQL types for Avro logical types, and for Avro types that have a different name in SQL.
SQL_TYPES = {
    "bytes": "binary",
    "fixed": "binary",
    "enum": "string",
    "date": "date",
    "timestamp-millis": "timestamp",
    "timestamp-micros": "timestamp",
}


def to_avro_schema(schema: StructType, name: str) -> str:
    """Convert a Spark schema to an Avro record schema. Nullable types become unions with null."""
    return json.dumps(_to_avro_type(schema, name, nullable=False))


def to_spark_schema(schema: str) -> StructType:
    """Convert an Avro record schema to a Spark schema, keeping each field's `aliases` and `default` as metadata."""
    return _to_spark_type(json.loads(schema), named={})[0]


def read_avro(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load Avro files, resolving their writer schemas against the reader schema `schema`."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema).load(path)


def write_avro(df: DataFrame, path: str, schema: str) -> None:
    """Write a DataFrame to a new folder as Avro files with the given schema."""
    df.write.format(AVRO_FORMAT).option("avroSchema", schema).save(path)


def _to_avro_type(data_type: DataType, name: str, nullable: bool) -> Any:
    if isinstance(data_type, StructType):
        fields = [
            {
                "name": field.name,
                "type": _to_avro_type(
                    field.dataType, f"{name}_{field.name}", field.nullable
                ),
                **({"default": None} if field.nullable else {}),
            }
            for field in data_type.fields
        ]
        avro_type = {"type": "record", "name": name, "fields": fields}
    elif isinstance(data_type, ArrayType):
        avro_type = {
            "type": "array",
            "items": _to_avro_type(data_type.elementType, name, data_type.containsNull),
        }
    else:
        avro_type = AVRO_TYPES[data_type.simpleString()]
    return ["null", avro_type] if nullable else avro_type


def _to_spark_type(avro_type: Any, named: dict[str, DataType]) -> tuple[DataType, bool]:
    """Return the Spark type and its nullability. `named` collects the named types that later fields may reference."""
    if isinstance(avro_type, list):
        branches = [branch for branch in avro_type if branch != "null"]
        if len(branches) != 1:
            raise TypeError(
                f"only unions of one type with null are supported, not {avro_type}"
            )
        return _to_spark_type(branches[0], named)[0], "null" in avro_type
    type_def = {"type": avro_type} if isinstance(avro_type, str) else avro_type
    type_name = type_def["type"].rpartition(".")[2]
    logical_type = type_def.get("logicalType")
    if type_name == "record":
        data_type = StructType(
            [_to_spark_field(field, named) for field in type_def["fields"]]
        )
    elif type_name == "array":
        data_type = ArrayType(*_to_spark_type(type_def["items"], named))
    elif type_name == "map":
        data_type = MapType(
            DataType.fromDDL("string"), *_to_spark_type(type_def["values"], named)
        )
    elif logical_type == "decimal":
        data_type = DecimalType(type_def["precision"], type_def.get("scale", 0))
    else:
        data_type = named.get(type_name) or DataType.fromDDL(
            SQL_TYPES.get(logical_type) or SQL_TYPES.get(type_name, type_name)
        )
    if "name" in type_def:
        named[type_def["name"].rpartition(".")[2]] = data_type
    return data_type, False


def _to_spark_field(field: dict[str, Any], named: dict[str, DataType]) -> StructField:
    metadata = {key: field[key] for key in ("aliases", "default") if key in field}
    return StructField(field["name"], *_to_spark_type(field["type"], named), metadata)
