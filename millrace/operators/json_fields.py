"""Strict extraction of typed columns from JSON text.

`from_json` alone is too permissive for validated feeds: it coerces any value into a string column,
returns partial results for malformed documents and ignores content after the closing brace. Here a
document must be exactly one well-formed object, and a value of the wrong JSON type becomes null.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    length,
    lit,
    ltrim,
    map_filter,
    map_keys,
    map_zip_with,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)

# The input is parsed as the first element of an array, followed by a sentinel object with this field. Input that
# closes the array early loses the sentinel, and cannot forge it because its own keys are prefixed with a space.
SENTINEL_FIELD = "end_of_document"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
JSON_STRING_PATTERN = r'\A[ \t\r\n]*+"(?:[^"\\]++|\\.)*+"[ \t\r\n]*+\z'
NUMBER_PATTERN = r"\A(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"[^"]*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Largest epoch milliseconds value that fits in a timestamp, which is stored as 64-bit microseconds.
MAX_MILLIS = (2**63 - 1) // 1000

# SQL types that need post-processing, mapped to (type to parse as, conversion expression).
CONVERSIONS = {
    "string": ("string", "if(startswith({0}, ' '), substr({0}, 2), NULL)"),
    "date": ("int", "date_from_unix_date({0})"),
    "timestamp": (
        "bigint",
        f"if({{0}} BETWEEN -{MAX_MILLIS} AND {MAX_MILLIS}, timestamp_millis({{0}}), NULL)",
    ),
}


def with_json_fields(
    df: DataFrame, json_text: Column, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add `well_formed` and one column for each `name: (dotted path, SQL type)` entry in `fields`.

    Paths are case-sensitive. A `timestamp` is read from epoch milliseconds and a `date` from days
    since 1970-01-01. A field is null if it is missing, has the wrong type or is in a malformed document.
    """
    if len({path for path, _ in fields.values()}) < len(fields):
        raise ValueError("a path can be read into only one column")
    leaf_fields = [([SENTINEL_FIELD], "boolean")]
    select_exprs = []
    for name, (path, sql_type) in fields.items():
        parsed_type, conversion = CONVERSIONS.get(sql_type, (sql_type, "{0}"))
        prefixed_path = [f"` {part}`" for part in path.split(".")]
        value_expr = conversion.format(".".join(["_document", *prefixed_path]))
        leaf_fields.append((prefixed_path, parsed_type))
        select_exprs.append(f"if(well_formed, {value_expr}, NULL) AS `{name}`")

    # A type mismatch also marks a record as corrupt. Reparse those few records without any data
    # fields to distinguish type mismatches from malformed JSON.
    reparsed = from_json(
        "_parsed.unread",
        _envelope_schema(f"struct<{SENTINEL_FIELD}: boolean>"),
        STRICT_JSON_OPTIONS,
    )
    well_formed_expr = f"if(_parsed.unread IS NULL, {_is_well_formed_sql('_parsed')}, {_is_well_formed_sql('_reparsed')})"
    # Single-row generators (explode, inline) stop the optimizer from repeating the parse in every downstream filter.
    return (
        df.withColumn(
            "_parsed",
            explode(
                array(
                    _parse_with_envelope(
                        _prefix_json_strings(json_text),
                        _build_nested_schema(leaf_fields),
                    )
                )
            ),
        )
        .withColumn("_reparsed", reparsed)
        .selectExpr(
            *df.columns,
            f"{well_formed_expr} AS well_formed",
            "get(_parsed.documents, 0) AS _document",
        )
        .selectExpr(
            *df.columns,
            f"inline(array(struct(well_formed, {', '.join(select_exprs)})))",
        )
    )


def unquote_json_column(df: DataFrame, column: str) -> DataFrame:
    """Decode JSON string literals in `column`. Malformed literals become null and unquoted text is unchanged."""
    text = col(column)
    is_quoted = ltrim(text, lit(" \t\r\n")).startswith('"')
    decoded = get(from_json(concat(lit("["), text, lit("]")), "array<string>"), 0)
    return df.withColumn(
        column, when(~is_quoted, text).when(text.rlike(JSON_STRING_PATTERN), decoded)
    )


def is_json_object(json_text: Column) -> Column:
    """Check whether `json_text` is exactly one well-formed JSON object."""
    parsed = array(
        _parse_with_envelope(
            _prefix_json_strings(json_text), f"struct<{SENTINEL_FIELD}: boolean>"
        )
    )
    expected = array(
        struct(lit(None).cast("boolean").alias(SENTINEL_FIELD)),
        struct(lit(True).alias(SENTINEL_FIELD)),
    )
    return exists(
        parsed,
        lambda envelope: envelope["unread"].isNull()
        & envelope["documents"].eqNullSafe(expected),
    )


def diff_json_fields(left: Column, right: Column) -> Column:
    """Return the sorted names of the top-level fields that differ between two well-formed JSON objects.

    Strings are compared after unescaping and numbers by value. A missing field equals null.
    """

    def values_equal(left_field: Column, right_field: Column) -> Column:
        left_value = left_field["value"]
        right_value = right_field["value"]
        is_string = left_value.startswith(" ") | right_value.startswith(" ")
        json_equal = to_json(try_parse_json(left_value)) == to_json(
            try_parse_json(right_value)
        )
        numbers_equal = _normalize_number(left_field["literal"]) == _normalize_number(
            right_field["literal"]
        )
        return coalesce(
            numbers_equal,
            left_value.eqNullSafe(right_value) | (~is_string & json_equal),
            lit(False),
        )

    def parse_fields(json_text: Column) -> Column:
        # The parser rounds fractional numbers, so parse again with numbers quoted to preserve the exact literals.
        json_texts = _prefix_json_strings(json_text), regexp_replace(
            _prefix_json_strings(json_text), NEXT_NUMBER_PATTERN, '$1"$2"'
        )
        field_maps = (from_json(text, "map<string, string>") for text in json_texts)
        return map_zip_with(
            *field_maps,
            lambda name, value, literal: struct(
                value.alias("value"), literal.alias("literal")
            ),
        )

    def fields_equal(name: Column, left_field: Column, right_field: Column) -> Column:
        return left_field.eqNullSafe(right_field) | values_equal(
            left_field, right_field
        )

    equality_by_field = map_zip_with(
        parse_fields(left), parse_fields(right), fields_equal
    )
    prefixed_names = map_keys(
        map_filter(equality_by_field, lambda name, is_equal: ~is_equal)
    )
    return sort_array(transform(prefixed_names, lambda name: substr(name, lit(2))))


def _normalize_number(text: Column) -> Column:
    """Normalize a JSON number of any length to sign, significant digits and magnitude. Return null for non-numbers."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    exponent_value = when(exponent == "", 0).otherwise(
        exponent.try_cast("decimal(30,0)")
    )
    magnitude = (exponent_value + length(digits) - length(fraction)).cast("string")
    normalized = concat(sign, rtrim(digits, lit("0")), lit("e"), magnitude)
    return when(
        text.rlike(NUMBER_PATTERN), when(digits == "", "0").otherwise(normalized)
    )


def _prefix_json_strings(json_text: Column) -> Column:
    """Prefix every JSON string, including keys, with a space so that "7" and 7 remain distinct after parsing.

    Once escaped quotes are rewritten as Unicode escapes, every remaining quote opens or closes a string,
    and whitespace after a closing quote is ignored. This is much faster than parsing to VARIANT.
    """
    for escaped_char in ("\\", '"'):
        json_text = replace(
            json_text, lit("\\" + escaped_char), lit(rf"\u{ord(escaped_char):04x}")
        )
    return replace(json_text, lit('"'), lit('" '))


def _parse_with_envelope(json_text: Column, document_schema: str) -> Column:
    wrapped_json = concat(
        lit('{"documents":['), json_text, lit(f',{{"{SENTINEL_FIELD}":true}}]}}')
    )
    return from_json(
        wrapped_json, _envelope_schema(document_schema), STRICT_JSON_OPTIONS
    )


def _envelope_schema(document_schema: str) -> str:
    return f"documents array<{document_schema}>, unread string"


def _is_well_formed_sql(envelope: str) -> str:
    return (
        f"{envelope}.unread IS NULL AND get({envelope}.documents, 1).{SENTINEL_FIELD} IS NOT NULL "
        f"AND get({envelope}.documents, 0) IS NOT NULL AND array_size({envelope}.documents) = 2"
    )


def _build_nested_schema(leaf_fields: Iterable[tuple[list[str], str]]) -> str:
    """Build the DDL string for a nested struct from `(path, SQL type)` pairs."""
    children: dict[str, list[tuple[list[str], str]]] = {}
    for path, sql_type in leaf_fields:
        if not path:
            return sql_type
        children.setdefault(path[0], []).append((path[1:], sql_type))
    return (
        "struct<"
        + ", ".join(
            f"{name}: {_build_nested_schema(subfields)}"
            for name, subfields in children.items()
        )
        + ">"
    )
