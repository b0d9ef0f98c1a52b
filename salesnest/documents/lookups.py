"""Join documents to other collections and explode their arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    sequence,
)

from salesnest.functions.arrays import list_length
from salesnest.model import SalesDocuments
from salesnest.operators.joins import semi_join, anti_join
from salesnest.operators.nesting import (
    embed_by_key_list,
    embed_many,
    embed_one,
    paginate_lists,
    collect_sorted_list,
    unwind,
)
from salesnest.operators.skew import skew_join
from salesnest.plans.memo import once_per_frame
from salesnest.plans.sizing import get_shuffle_partitions

PRODUCT_SUMMARY_COLUMNS = ("product_code", "product_name", "product_line", "buy_price")
LINE_SUMMARY_COLUMNS = ("line.product_code", "line.quantity_ordered", "line.price_each")
CUSTOMERS_PER_PAGE = 100
# Maximum number of lines, and of payments, in one tile of a document's cross product.
TILE_SIZE = 256


def embedded_lines(
    orders: DataFrame, fields: Sequence[str], *order_columns: str
) -> DataFrame:
    """Return one row per line with ``order_columns``, ``product_code`` and the line's ``fields``.

    Zipping individual fields allows nested column pruning, which exploding the whole array does not.
    """
    field_arrays = [
        col("order_details")[name].alias(name) for name in ("product_code", *fields)
    ]
    return orders.select(*order_columns, inline(arrays_zip(*field_arrays)))


def with_product(
    lines: DataFrame, documents: SalesDocuments, *columns: str
) -> DataFrame:
    """Join product columns to exploded lines, dropping lines with no matching product."""
    products = documents.products.select("product_code", *columns)
    join_keys = _select_line_join_keys(documents.orders)
    return skew_join(lines, products, "product_code", keys_from=join_keys)


def with_customer(
    df: DataFrame, documents: SalesDocuments, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join customer columns to exploded lines or to orders with embedded lines.

    Skew is measured by line count, so a hot key can come from a few huge orders or many small ones.
    """
    customers = documents.customers.select("customer_number", *columns)
    join_keys = _select_line_join_keys(documents.orders)
    return skew_join(df, customers, "customer_number", how, keys_from=join_keys)


def product_codes() -> Column:
    """Return the array of product codes from an order's lines."""
    return col("order_details.product_code")


def collect_rep_customers(employees: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each employee with an array of the customers they serve.

    Each array is a single value and must fit in one task's memory. For reps with more customers,
    use :func:`paginate_rep_customers`.
    """
    reps = employees.select("employee_number", "first_name", "last_name")
    enriched_reps = embed_many(
        reps, _select_rep_customers(customers), "employee_number", "served"
    )
    return enriched_reps.withColumn("served_count", list_length("served"))


def paginate_rep_customers(
    employees: DataFrame, customers: DataFrame, page_size: int = CUSTOMERS_PER_PAGE
) -> DataFrame:
    """Split any number of customers per rep into sorted, numbered pages of ``page_size``."""
    rep_customers = _select_rep_customers(customers)
    matched_df = semi_join(rep_customers, employees, "employee_number")
    return paginate_lists(
        matched_df, "employee_number", "served", page_size, rep_customers
    )


def enrich_orders_with_products(documents: SalesDocuments) -> DataFrame:
    """Return each order document with the distinct products that match its lines."""
    orders = documents.orders.select(
        "document_id", "order_number", product_codes().alias("codes")
    )
    products = documents.products.select(*PRODUCT_SUMMARY_COLUMNS)
    return embed_by_key_list(
        orders,
        "document_id",
        col("codes"),
        products,
        "product_code",
        "matched_products",
    ).drop("codes")


def join_customer_order_lines(documents: SalesDocuments) -> DataFrame:
    """Join customers to order lines, keeping customers without orders and orders without lines.

    Documents are joined before exploding, so customer columns are shuffled once per document.
    Customers without orders are unioned in separately, because the outer join that would keep
    them could not split a hot customer key across tasks.
    """
    orders = documents.orders.select(
        "customer_number", "document_id", "order_number", "order_details"
    )
    enriched_orders = with_customer(orders, documents, "country")
    lines = unwind(
        enriched_orders, "order_details", "line", "line_position", keep_empty=True
    ).select(
        "customer_number",
        "country",
        "document_id",
        "order_number",
        "line_position",
        *LINE_SUMMARY_COLUMNS,
    )
    customers = documents.customers.select("customer_number", "country")
    customers_without_orders = anti_join(
        customers, orders, "customer_number", unique=True
    )
    return lines.unionByName(customers_without_orders, allowMissingColumns=True)


def enrich_lines_with_product_document(documents: SalesDocuments) -> DataFrame:
    """Return one row per line with its product as a struct, dropping unmatched lines."""
    lines = unwind(documents.orders, "order_details", "line", "line_position").select(
        "document_id",
        "order_number",
        "customer_number",
        "line_position",
        *LINE_SUMMARY_COLUMNS,
    )
    products = documents.products.select(*PRODUCT_SUMMARY_COLUMNS)
    join_keys = _select_line_join_keys(documents.orders)
    enriched_lines = embed_one(
        lines, products, "product_code", "product", "inner", keys_from=join_keys
    )
    return enriched_lines.drop("product_code")


def explode_lines_and_payments(
    orders: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Outer-explode both arrays, returning one row per line and payment pair in each document.

    Documents with a long array are first split into tiles, which are repartitioned across tasks.
    """
    arrays = {"line": col("order_details"), "payment": col("payments.amount")}
    documents = orders.withColumns(arrays).select(
        "document_id", "order_number", *arrays
    )
    is_large = greatest(*map(list_length, arrays)) > tile_size
    tiles = documents.filter(is_large)
    for name in arrays:
        last_index = greatest(array_size(name) - 1, lit(0))
        offset = explode(sequence(lit(0), last_index, lit(tile_size)))
        array_slice = F.slice(name, col(f"first_{name}") + 1, tile_size)
        tiles = tiles.withColumn(f"first_{name}", offset).withColumn(name, array_slice)
    zero_offsets = {f"first_{name}": lit(0) for name in arrays}
    tiles = tiles.repartition(
        get_shuffle_partitions(orders.sparkSession), "document_id", *zero_offsets
    )
    df = documents.filter(~is_large).withColumns(zero_offsets).unionByName(tiles)
    for name in arrays:
        df = unwind(df, name, name, "place", keep_empty=True)
        position = col(f"first_{name}") + col("place")
        df = df.withColumn(f"{name}_position", position).drop("place")
    positions = ("line_position", "payment_position")
    amount = col("payment").alias("amount")
    return df.select(
        "document_id", "order_number", *positions, *LINE_SUMMARY_COLUMNS, amount
    )


def collect_countries_by_product(documents: SalesDocuments) -> DataFrame:
    """Return each sold product with the distinct countries it was sold to.

    Pairs are deduplicated before aggregation, so even a best seller's array is bounded by
    the number of countries.
    """
    orders = documents.orders.select("customer_number", product_codes().alias("codes"))
    return (
        with_customer(orders, documents, "country", how="left")
        .select(explode("codes").alias("product_code"), "country")
        .distinct()
        .groupBy("product_code")
        .agg(
            collect_sorted_list("country").alias("countries"),
            count("country").alias("country_count"),
        )
        .join(documents.products.select("product_code"), "product_code")
    )


@once_per_frame
def _select_line_join_keys(orders: DataFrame) -> DataFrame:
    """Select each line's customer and product keys, shared by all joins for hot key detection."""
    return orders.select(
        "customer_number", explode_outer(product_codes()).alias("product_code")
    )


def _select_rep_customers(customers: DataFrame) -> DataFrame:
    rep_number = col("sales_rep_employee_number").alias("employee_number")
    return customers.select(rep_number, "customer_number", "customer_name", "country")
