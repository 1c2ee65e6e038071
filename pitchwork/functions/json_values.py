"""Strictly typed JSON parsing using Spark's variant type.

``from_json`` coerces between types and can drop the siblings of an invalid value. Here a value that is missing,
null or of the wrong JSON type is read as null without affecting other fields.

A *schema* declares what to read: one of the scalar types below, ``[schema]`` for an array, or a dict for an object.
"""

from pitchwork.functions.sql import struct_of

JsonSchema = str | list | dict

INTEGER = "bigint"
NUMBER = "double"
TEXT = "string"
BOOLEAN = "boolean"

# Variant types accepted for each scalar type.
_VARIANT_TYPES = {
    INTEGER: "BIGINT",
    NUMBER: "BIGINT|DECIMAL|DOUBLE",
    TEXT: "STRING",
    BOOLEAN: "BOOLEAN",
}


def try_parse_strict(text: str) -> str:
    """Parse text as a variant, returning null unless it is exactly one complete JSON value.

    The variant parser ignores trailing content. To detect it, the text is also wrapped in a JSON array with its
    hash as a sentinel second element, which can be read back only if nothing follows the first value.
    """
    sentinel = f"string(xxhash64({text}))"
    return f"if(get_json_object('[' || {text} || ',' || {sentinel} || ']', '$[1]') = {sentinel}, try_parse_json({text}), NULL)"


def is_object(document: str, path: str = "$") -> str:
    return f"(try_variant_get({document}, '{path}', 'struct<probe: int>') IS NOT NULL)"


def is_json_integer(document: str, path: str) -> str:
    """Check for a JSON integer, including one that overflows 64 bits and is stored in the variant as a decimal."""
    variant_type = f"schema_of_variant(variant_get({document}, '{path}'))"
    return rf"(({variant_type} RLIKE r'^(BIGINT|DECIMAL\((19|[23]\d),0\))$') IS TRUE)"


def list_size(document: str, path: str) -> str:
    """Return the length of the array at ``path`` regardless of element type, or null if it is not an array."""
    return f"array_size(try_variant_get({document}, '{path}', 'array<struct<probe: int>>'))"


def get_typed_value(document: str, path: str, schema: JsonSchema) -> str:
    """Extract the value at ``path`` from a variant as the Spark type described by ``schema``."""
    if isinstance(schema, dict):
        fields = struct_of(
            **{
                key: get_typed_value(document, f"{path}.{key}", field_schema)
                for key, field_schema in schema.items()
            }
        )
        return f"if({is_object(document, path)}, {fields}, NULL)"
    if isinstance(schema, list):
        items = f"try_variant_get({document}, '{path}', 'array<variant>')"
        return f"transform({items}, item -> {get_typed_value('item', '$', schema[0])})"
    type_matches = f"schema_of_variant(variant_get({document}, '{path}')) RLIKE '^({_VARIANT_TYPES[schema]})'"
    return (
        f"if({type_matches}, try_variant_get({document}, '{path}', '{schema}'), NULL)"
    )
