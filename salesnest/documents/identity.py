"""Ids and load numbers that distinguish duplicate documents and identify the latest one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from salesnest.operators.ordering import with_row_number
from salesnest.sources.collection import Collection

DOCUMENT_ID = "document_id"
# Per-collection load sequence number, starting at 2. Documents from the initial load have none.
LOAD_NUMBER = "load_number"
GENERATED_COLUMNS = (LOAD_NUMBER, DOCUMENT_ID, "line_id")
_ID_LIMIT = 1 << 63


def recency_key(documents: DataFrame) -> Column:
    """Return a sort key that is higher for more recently written documents."""
    key_columns = [name for name in GENERATED_COLUMNS if name in documents.columns]
    return struct(*key_columns or [lit(0)])


def with_next_load_number(documents: DataFrame, collection: Collection) -> DataFrame:
    """Add the next load number before an append, so repeated loads can be deduplicated."""
    if not collection.exists():
        return documents
    last_load_number = None
    if LOAD_NUMBER in collection.schema().names:
        last_load_number = collection.read().agg(F.max(LOAD_NUMBER)).first()[0]
    return documents.withColumn(LOAD_NUMBER, lit((last_load_number or 1) + 1))


def with_new_ids(orders: DataFrame, collection: Collection) -> DataFrame:
    """Assign new orders consecutive ids after the current maximum, if the collection has ids.

    If that would overflow a signed 64-bit integer, use the range just below the current minimum.
    """
    if DOCUMENT_ID not in collection.schema().names:
        return orders
    min_id, max_id = (
        collection.read().agg(F.min(DOCUMENT_ID), F.max(DOCUMENT_ID)).first()
    )
    numbered = with_row_number(orders, [col("order_number")], DOCUMENT_ID)
    count, offset = numbered.count(), max_id or 0
    if offset + count >= _ID_LIMIT:
        offset = min_id - count - 1
    if offset < -_ID_LIMIT:
        raise ValueError(f"The ids in {collection.path} leave no room at either end.")
    return numbered.withColumn(DOCUMENT_ID, col(DOCUMENT_ID) + offset)
