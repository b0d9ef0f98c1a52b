"""Content hashing for document comparison."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import sha2, sort_array, struct, to_json, unhex
from pyspark.sql.types import ArrayType, StructField

from salesnest.functions.names import quoted


def content_digest(
    fields: Iterable[StructField], list_order_counts: bool = True
) -> Column:
    """Return the SHA-256 digest of a row's ``fields``, including nulls."""
    json_options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    columns = [
        (
            sort_array(quoted(field.name))
            if isinstance(field.dataType, ArrayType) and not list_order_counts
            else quoted(field.name)
        )
        for field in fields
    ]
    return unhex(sha2(to_json(struct(*columns), json_options), 256))
