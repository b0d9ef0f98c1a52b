"""Schema discovery for schemaless JSON collections."""

from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesnest.functions.exact_json import Integer, ObjectParser, replace_surrogates
from salesnest.plans.sizing import ensure_min_parallelism

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    Integer: "number",
    Decimal: "number",
    str: "string",
    list: "array",
    dict: "object",
}
_COUNTS_SCHEMA = (
    "field_path string, json_type string, value_count long, document_count long"
)


def profile_json_fields(df: DataFrame, column: str = "body") -> DataFrame:
    """Count values and documents for each field path and JSON type in ``column``.

    Paths have the form ``payments[].amount``. Rows that are not a single strictly valid JSON object
    are skipped.

    Spark's built-in functions cannot traverse arbitrary nesting in one pass, so documents are
    traversed in Python. Map-side aggregation shuffles one row per field rather than one per value.
    """

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def iter_fields(document: dict) -> Iterator[tuple[str, str]]:
        stack = list(document.items())
        while stack:
            path, value = stack.pop()
            yield path, JSON_TYPES[type(value)]
            if isinstance(value, dict):
                stack.extend(
                    (f"{path}.{name}", member) for name, member in value.items()
                )
            elif isinstance(value, list):
                stack.extend((f"{path}[]", element) for element in value)

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = ObjectParser()
        for batch in batches:
            value_counts, document_counts = Counter(), Counter()
            for text in batch.column(0).to_pylist():
                fields = list(iter_fields(parser.parse(text) or {}))
                value_counts.update(fields)
                document_counts.update(set(fields))
            paths = [replace_surrogates(path) for path, _ in value_counts]
            if paths:
                yield pa.record_batch(
                    {
                        "field_path": paths,
                        "json_type": [json_type for _, json_type in value_counts],
                        "value_count": list(value_counts.values()),
                        "document_count": [
                            document_counts[field] for field in value_counts
                        ],
                    }
                )

    return (
        ensure_min_parallelism(df.select(column).dropna())
        .mapInArrow(count_fields, _COUNTS_SCHEMA)
        .groupBy("field_path", "json_type")
        .agg(*(F.sum(name).alias(name) for name in ("value_count", "document_count")))
    )
