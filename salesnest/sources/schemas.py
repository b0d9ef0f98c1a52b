"""Declared schemas of the sales tables. Jobs pass through any additional source columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
MONEY = DecimalType(12, 2)
TIMESTAMP_NTZ = TimestampNTZType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ORDER_FIELDS = {
    "customer_number": LONG,
    "order_date": DATE,
    "required_date": DATE,
    "shipped_date": DATE,
    "status": TEXT,
    "comments": TEXT,
}
_LINE_FIELDS = {
    "product_code": TEXT,
    "quantity_ordered": INT,
    "price_each": MONEY,
    "order_line_number": INT,
}
_PAYMENT_FIELDS = {"amount": MONEY, "check_number": TEXT, "payment_date": DATE}
_EMBEDDED_LISTS = {
    "order_details": ArrayType(_record(**_LINE_FIELDS)),
    "payments": ArrayType(_record(**_PAYMENT_FIELDS)),
}

# All order columns except order_number.
ORDER_COLUMNS = tuple(_ORDER_FIELDS)
ORDER_DOCUMENT = _record(order_number=LONG, **_ORDER_FIELDS, **_EMBEDDED_LISTS)

SCHEMAS = {
    "offices": _record(office_code=TEXT, city=TEXT, country=TEXT, territory=TEXT),
    "employees": _record(
        employee_number=LONG,
        last_name=TEXT,
        first_name=TEXT,
        extension=TEXT,
        email=TEXT,
        reports_to=LONG,
        job_title=TEXT,
        office_code=TEXT,
    ),
    "customers": _record(
        customer_number=LONG,
        customer_name=TEXT,
        country=TEXT,
        sales_rep_employee_number=LONG,
        city=TEXT,
        credit_limit=MONEY,
    ),
    "products": _record(
        product_code=TEXT,
        product_name=TEXT,
        product_line=TEXT,
        buy_price=MONEY,
        product_scale=TEXT,
        product_description=TEXT,
    ),
    "customer_orders": _record(order_number=LONG, **_ORDER_FIELDS),
    "order_details": _record(order_number=LONG, **_LINE_FIELDS),
    "payments": _record(customer_number=LONG, **_PAYMENT_FIELDS),
    "order_changes": _record(
        change_id=LONG,
        order_number=LONG,
        change_kind=TEXT,
        changed_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        **_ORDER_FIELDS,
    ),
    "order_docs": _record(
        document_id=LONG, order_number=LONG, **_ORDER_FIELDS, **_EMBEDDED_LISTS
    ),
    "order_json": _record(line_id=LONG, body=TEXT),
}

# Primary and foreign key columns of the seven flat tables.
KEY_COLUMNS = {
    "offices": ("office_code",),
    "employees": ("employee_number", "office_code"),
    "customers": ("customer_number",),
    "products": ("product_code",),
    "customer_orders": ("order_number", "customer_number"),
    "order_details": ("order_number", "product_code"),
    "payments": ("customer_number",),
}
FLAT_TABLES = tuple(KEY_COLUMNS)

DOCUMENT_SCHEMAS = {
    "products": SCHEMAS["products"],
    "customers": SCHEMAS["customers"],
    "orders": SCHEMAS["order_docs"],
    "employees": StructType(
        [*SCHEMAS["employees"], StructField("office", SCHEMAS["offices"])]
    ),
}
COLLECTIONS = tuple(DOCUMENT_SCHEMAS)
DOCUMENT_KEYS = {
    "products": "product_code",
    "customers": "customer_number",
    "orders": "order_number",
    "employees": "employee_number",
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnError` if ``df`` is missing any of ``columns``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{table} has no column {', '.join(missing)}; it has {', '.join(df.columns)}."
        )
