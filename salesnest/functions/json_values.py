"""Strict JSON parsing and type validation using Spark's variant type.

``from_json`` coerces values where it can, such as numbers to strings, so it cannot validate a
document against its declared types. A variant preserves every value's JSON type.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant if it is exactly one JSON object within the parser's limits.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, and accepted only if the second element matches.
    """
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return when(
        text.rlike(r"\A[ \t\r\n]*\{"),
        _let(
            parsed_array,
            lambda pair: when(
                try_variant_get(pair, "$[1]", "long") == sentinel,
                try_variant_get(pair, "$[0]", "variant"),
            ),
        ),
    )


def may_hold_inexact_number(text: Column) -> Column:
    """Check for numbers Spark might read as doubles: those with an exponent or very many digits."""
    return text.rlike("[0-9][eE][-+0-9]|[0-9.]{30}")


def is_missing(value: Column) -> Column:
    """Check whether a variant is SQL null or JSON null."""
    return value.isNull() | is_variant_null(value)


def matches_type(value: Column, data_type: DataType) -> Column:
    """Recursively check that a variant is missing or has the JSON type for ``data_type``.

    Fields not declared in ``data_type`` are ignored. A matching value is safe to cast.
    """
    return is_missing(value) | coalesce(_has_type(value, data_type), lit(False))


def _has_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        variant_schema = StructType(
            [StructField(name, VariantType()) for name in data_type.names]
        )
        return _let(
            value.try_cast(variant_schema),
            lambda struct: reduce(
                and_,
                (
                    matches_type(struct[field.name], field.dataType)
                    for field in data_type
                ),
                struct.isNotNull(),
            ),
        )
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return forall(
            elements, lambda element: matches_type(element, data_type.elementType)
        )
    return (
        _matches_scalar_json_type(value, data_type)
        & value.try_cast(data_type).isNotNull()
    )


def _matches_scalar_json_type(value: Column, data_type: DataType) -> Column:
    variant_type = schema_of_variant(value)
    if isinstance(data_type, IntegralType):
        return variant_type == "BIGINT"
    if isinstance(data_type, FractionalType):
        return substring_index(variant_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")
    if isinstance(data_type, BooleanType):
        return variant_type == "BOOLEAN"
    if isinstance(data_type, StringType):
        return variant_type == "STRING"
    if isinstance(data_type, DateType):
        return (variant_type == "STRING") & value.cast("string").rlike(ISO_DATE_PATTERN)
    raise TypeError(f"{data_type.simpleString()} has no JSON form.")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
