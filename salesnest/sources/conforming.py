"""Recursively conform source data to a declared schema, preserving undeclared fields."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from salesnest.functions.names import quoted
from salesnest.sources.schemas import MONEY


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename fields to their declared names and cast floating-point money fields to decimal."""
    conformed = _conform_type(df.schema, schema)
    if conformed.simpleString() == df.schema.simpleString():
        return df
    columns = [
        quoted(name).cast(field.dataType) for name, field in zip(df.columns, conformed)
    ]
    return df.select(columns).toDF(*conformed.names)


def with_declared_types(inferred: DataType, declared: DataType) -> DataType:
    """Build a text file's read schema from its inferred fields, preferring declared types."""
    if (
        isinstance(inferred, StructType)
        and isinstance(declared, StructType)
        and inferred.fields
    ):
        fields = StructType()
        for field in inferred:
            match = _find_declared_field(field, declared)
            fields.add(field.name, with_declared_types(field.dataType, match.dataType))
        return fields
    if isinstance(inferred, ArrayType) and isinstance(declared, ArrayType):
        return ArrayType(
            with_declared_types(inferred.elementType, declared.elementType)
        )
    return declared


def _conform_type(actual: DataType, declared: DataType) -> DataType:
    if isinstance(actual, StructType) and isinstance(declared, StructType):
        fields = StructType()
        for field in actual:
            match = _find_declared_field(field, declared)
            fields.add(match.name, _conform_type(field.dataType, match.dataType))
        return fields
    if isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        return ArrayType(_conform_type(actual.elementType, declared.elementType))
    return (
        MONEY
        if declared == MONEY and isinstance(actual, FloatType | DoubleType)
        else actual
    )


def _find_declared_field(field: StructField, schema: StructType) -> StructField:
    """Look up ``field`` in ``schema``, ignoring case and underscores; default to ``field``."""

    def normalize(name: str) -> str:
        return name.replace("_", "").lower()

    if field.name in schema.names:
        return schema[field.name]
    return next(
        (f for f in schema if normalize(f.name) == normalize(field.name)), field
    )
