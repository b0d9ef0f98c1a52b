r"""A delimited text format that round-trips values losslessly.

The dialect is CSV with a header and doubled quotes. As in database dumps, ``\N`` represents null,
and backslashes and line breaks in strings are escaped. Every record is therefore a single line,
so Spark can split a large file across tasks, which it cannot do with multi-line CSV.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    inline,
    lit,
    raise_error,
    replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from salesnest.functions.names import quoted
from salesnest.sources.conforming import with_declared_types

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
BACKSLASH = "\\"
ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}


def write_dump(
    df: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a flat table to a new directory."""
    writer = df.select(*map(_serialise_field, df.schema)).write.partitionBy(
        *partition_by
    )
    writer.options(**{**CSV_OPTIONS, **(options or {})}).csv(path)


def read_dump(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a dump using the types in ``schema``; undeclared columns remain strings.

    The job fails on a record with too few or too many fields, or on a value that cannot be cast
    losslessly. Spark's own CSV type conversion would silently parse ``12,50`` as 1250 and round
    ``0.125``.
    """
    read_options = {
        **CSV_OPTIONS,
        **(options or {}),
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }
    raw_df = spark.read.options(**read_options).csv(path)
    record = struct(*map(_parse_field, with_declared_types(raw_df.schema, schema)))
    # Unpack with a generator so that predicate pushdown and column pruning cannot skip validation.
    return raw_df.select(inline(array(record)))


def _serialise_field(field: StructField) -> Column:
    if not isinstance(field.dataType, AtomicType) or isinstance(
        field.dataType, BinaryType
    ):
        raise TypeError(f"A text dump cannot hold {field.simpleString()}.")
    text = quoted(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        for char, escaped in {BACKSLASH: BACKSLASH * 2, **ESCAPES}.items():
            text = replace(text, lit(char), lit(escaped))
    return text.alias(field.name)


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    segments = transform(split(text, r"\\\\"), unescape_segment)
    unescaped = array_join(segments, BACKSLASH)
    return when(text.contains(BACKSLASH), unescaped).otherwise(text)


def _parse_field(field: StructField) -> Column:
    text = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return _unescape(text).alias(field.name)
    value = text.try_cast(field.dataType)
    if pattern := _lossless_cast_pattern(field.dataType):
        value = when(text.rlike(pattern), value)
    message = concat(
        lit(f"{field.name} is not a {field.dataType.simpleString()}: "), text
    )
    return when(text.isNotNull(), coalesce(value, raise_error(message))).alias(
        field.name
    )


def _lossless_cast_pattern(data_type: DataType) -> str | None:
    """Return a regex for strings that cast losslessly, or None if the type needs no such check."""
    if isinstance(data_type, DecimalType):
        return rf"\A[+-]?[0-9]*(\.[0-9]{{0,{data_type.scale}}}0*)?\z"
    if isinstance(data_type, DateType):
        return r"\A[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}\z"
    return None
