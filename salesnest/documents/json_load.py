"""Load exported JSON orders against the declared schema and quarantine invalid records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from salesnest.documents.identity import with_next_load_number
from salesnest.functions import orders as figures
from salesnest.functions.exact_json import ObjectParser, coerce_to_type
from salesnest.functions.json_values import (
    matches_type,
    is_missing,
    may_hold_inexact_number,
    parse_object,
)
from salesnest.plans.lineage import cached
from salesnest.plans.sizing import ensure_min_parallelism
from salesnest.sources.collection import Collection
from salesnest.sources.schemas import ORDER_DOCUMENT

ACCEPTED = "ok"


def parse_orders(raw_df: DataFrame) -> DataFrame:
    """Parse each ``body``, adding a ``verdict`` and, if it is ``ok``, the typed ``document``.

    Failures are checked in this order: ``malformed`` (not exactly one JSON object), ``no_key``
    (no order number) and ``bad_type`` (a declared field at any depth has the wrong type).

    Spark's parser handles nearly all records. It has depth and length limits and reads some numbers
    as doubles, so records that it rejects or might round fall back to an exact parser.
    """
    body = col("body")
    parsed = col("_parsed")
    exact = col("_exact")
    verdict = (
        when(exact.isNotNull(), exact["verdict"])
        .when(parsed.isNull(), "malformed")
        .when(
            is_missing(try_variant_get(parsed, "$.order_number", "variant")), "no_key"
        )
        .when(~matches_type(parsed, ORDER_DOCUMENT), "bad_type")
        .otherwise(ACCEPTED)
    )
    document = when(exact.isNotNull(), exact["document"]).when(
        col("verdict") == ACCEPTED, parsed.cast(ORDER_DOCUMENT)
    )
    fallback_body = when(
        parsed.isNull() | may_hold_inexact_number(body), make_valid_utf8(body)
    )
    return (
        ensure_min_parallelism(raw_df)
        .withColumn("_parsed", parse_object(body))
        .withColumn("_exact", _parse_exact(fallback_body))
        .withColumn("verdict", verdict)
        .withColumn("document", document)
        .drop("_parsed", "_exact")
    )


def load_orders(
    raw_df: DataFrame, orders: Collection, quarantine: Collection, mode: str = "error"
) -> DataFrame:
    """Write valid documents and quarantine the rest; return one row per stored ``line_id``."""
    orders.check_writable(mode)
    quarantine.check_writable(mode)
    is_valid = col("verdict") == ACCEPTED
    parsed_df = parse_orders(raw_df).withColumn("body", when(~is_valid, col("body")))
    with cached(parsed_df):
        valid_df = parsed_df.where(is_valid).select("line_id", "document.*")
        orders.write(
            with_next_load_number(valid_df, orders) if mode == "append" else valid_df,
            mode,
        )
        quarantine.write(
            parsed_df.where(~is_valid).select("line_id", "body", "verdict"), mode
        )
    loaded_df = orders.read().select(
        "line_id",
        lit(ACCEPTED).alias("verdict"),
        "order_number",
        "customer_number",
        "order_date",
        "comments",
        figures.line_count(),
        figures.payment_count(),
        figures.order_value(),
    )
    rejected_df = quarantine.read().select("line_id", "verdict")
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def _parse_exact(text: Column) -> Column:
    """Return the exact parser's ``verdict`` and ``document`` as a struct, or null for null text."""
    result_schema = (
        StructType().add("verdict", "string").add("document", ORDER_DOCUMENT)
    )
    arrow_type = to_arrow_type(result_schema)

    def validate_order(order: dict | None) -> tuple[str, dict | None]:
        if order is None or order.get("order_number") is None:
            return "malformed" if order is None else "no_key", None
        try:
            return ACCEPTED, coerce_to_type(order, ORDER_DOCUMENT)
        except ValueError:
            return "bad_type", None

    def parse_batch(batch: pa.Array) -> pa.Array:
        parser = ObjectParser()
        results = [
            None if body is None else validate_order(parser.parse(body))
            for body in batch.to_pylist()
        ]
        return pa.array(results, arrow_type)

    # Mark the UDF nondeterministic so Spark does not inline it into every expression that uses it.
    return arrow_udf(parse_batch, result_schema).asNondeterministic()(text)
