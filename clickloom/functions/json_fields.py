"""Typed extraction of top-level fields from JSON text. A type mismatch yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from clickloom.functions.text import matches


def parse_document(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one complete JSON value.

    Spark's parser stops after the first value and ignores trailing content. To reject such input,
    the text must also parse when wrapped in an array and when wrapped in an object.
    """
    in_array = try_parse_json(concat(lit("["), text, lit("]")))
    in_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(in_array.isNotNull() & in_object.isNotNull(), try_parse_json(text))


def _cast_if_type(value: Column, type_pattern: str, data_type: str) -> Column:
    return when(
        matches(schema_of_variant(value), type_pattern), value.try_cast(data_type)
    )


def _get_field(document: Column, name: str, data_type: str = "variant") -> Column:
    return try_variant_get(document, f"$.{name}", data_type)


def number_field(document: Column, name: str) -> Column:
    return _cast_if_type(
        _get_field(document, name), "BIGINT|DOUBLE|DECIMAL.*", "double"
    )


def string_field(document: Column, name: str) -> Column:
    return _cast_if_type(_get_field(document, name), "STRING", "string")


def integer_list_field(document: Column, name: str) -> Column:
    elements = transform(
        _get_field(document, name, "array<variant>"),
        lambda x: _cast_if_type(x, "BIGINT", "int"),
    )
    return when(forall(elements, lambda x: x.isNotNull()), elements)
