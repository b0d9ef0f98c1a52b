"""Small sales tables for tests. All names, addresses and cheque numbers are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from salesnest.sources.schemas import SCHEMAS

# Small enough to verify every report by hand.
SHOP_ROWS = {
    "offices": [
        ("1", "Paris", "France"),
        ("2", "Boston", "USA"),
        ("3", "Tokyo", "Japan"),
    ],
    "employees": [
        (10, "Aro", "Ina", "x10", "ina@shop.invalid", None, "Director", "1"),
        (11, "Bel", "Oto", "x11", "oto@shop.invalid", 10, "Agent", "1"),
        (12, "Cay", "Uma", "x12", "uma@shop.invalid", 10, "Agent", "2"),
        (13, "Dov", "Eli", "x13", "eli@shop.invalid", 12, "Agent", None),
    ],
    "customers": [
        (100, "Petit Train", "France", 10),
        (101, "Mini Motor", "Spain", 10),
        (102, "Tiny Wings", "USA", 12),
        (103, "Nowhere Toys", None, 12),
        (104, "Model Barn", "USA", None),
        (105, "Escala", "Spain", 13),
    ],
    "products": [
        ("P1", "Roadster", "Classic Cars", 10),
        ("P2", "Tourer", "Vintage Cars", 20),
        ("P3", "Glider", "Planes", 5),
        ("P4", "Coupe", "Classic Cars", 7),
    ],
    "customer_orders": [
        (1, 100, "2022-01-05"),
        (2, 100, "2022-02-10"),
        (3, 101, "2022-02-28"),
        (4, 103, None),
    ],
    "order_details": [
        (1, "P1", 2, 15, 1),
        (1, "P2", 1, 18, 2),
        (2, "P1", 3, 9, 1),
        (2, "P2", 1, 18, 2),
        (3, "P3", 4, 6, 1),
        (99, "P3", 1, 4, 1),
    ],
    "payments": [(100, 40), (100, 30), (102, 25), (103, 5)],
}

MAX_ID = 2**63 - 1
MAX_INT = 2**31 - 1
MAX_PRICE = "9999999999.99"
# Strings chosen to exercise quoting, escaping, whitespace and Unicode handling.
EDGE_CASE_STRINGS = (
    "",
    " padded ",
    r"\N",
    "\\",
    r"\\n",
    'say "when", please',
    '"',
    '""',
    "one\r\ntwo\rthree\nfour\n",
    "\ttab\x00nul\u2028\x85",
    "\ufeff#🚂 é e\u0301",
    "null",
)
_LINE = ("A", 2, "9.99", 1)
_PAYMENT = ("5.00", "K-1", "2024-02-01")

# Nulls, duplicates, orphans, cycles, ties and boundary values, wherever a table allows them.
EDGE_CASE_ROWS = {
    "offices": [
        ("1", "Lyon", "France", "EU"),
        ("2", "Lyon", "France", "NA"),
        ("3", None, None, None),
        ("10", "Oslo", "Norway", None),
    ],
    "employees": [
        (1, "Top", None, None, None, None, None, "1"),
        (2, "Second", "B", None, None, 1, "Agent", "3"),
        (3, None, None, None, None, 2, "Agent", "03"),
        (4, "Self", None, None, None, 4, None, None),
        (5, "Loop", None, None, None, 6, None, "1"),
        (6, "Loop", None, None, None, 7, None, "1"),
        (7, "Loop", None, None, None, 5, None, "2"),
        (8, "Tail", None, None, None, 7, None, "1"),
        (9, "Lost", None, None, None, 404, None, "1"),
        (-1, "Under self", None, None, None, 4, None, "1"),
    ],
    "customers": [
        (1, "Same", "France", 1, "Lyon", 100),
        (2, "Same", "france", 1, "Lyon", None),
        (3, None, None, 2, None, 100),
        (4, "Quoted", "None", 2, "Oslo", 0),
        (5, "Empty", "", 3),
        (6, "No rep", "France", None),
        (7, "Unknown rep", "Côte", 404),
        (8, "Deposit", "Co\u0302te", 8),
        (9, "Idle", None, 1),
        (MAX_ID, "Large", None, 4),
    ],
    "products": [
        ("A", "Twin", "Classic Cars", 10, "1:18", "long\ntext"),
        ("a", "Twin", "classic cars", 10),
        ("B", None, "Vintage Cars", None),
        ("C", "Free", None, 0),
        ("D", "Unsold", "Airships", 3),
        ("E", "Orphaned", "Trams", 3),
        ("F", "Uncounted", "Vintage Cars", 3),
        ("～", "Tie", "Trams", 1),
        ("🚂", "Tie", "Trams", 1),
    ],
    "customer_orders": [
        (1, 1, "2022-03-01", "2022-03-05", "2022-03-09", "shipped"),
        (2, 1, "2022-03-01", "2022-03-08", "2022-03-02", "held"),
        (3, 1, None, None, None, None),
        (4, 2, "2023-01-01", "2022-12-30", None, "held "),
        (5, 3, "2023-12-31", "2024-01-09", "2024-01-09", "Shipped"),
        (6, 4, "2021-01-31", None, "2021-01-01", "open"),
        (7, None, "2023-06-01", "2023-06-02", "2023-06-03"),
        (8, 404, "2023-06-01", "2023-06-09"),
        (9, 5, "2022-12-31"),
        (10, 6, "2022-12-31"),
        (MAX_ID, MAX_ID, "1500-02-28", "9999-12-31"),
        *(
            (number, 7, "2022-05-05", None, None, text, text)
            for number, text in enumerate(EDGE_CASE_STRINGS, 100)
        ),
    ],
    "order_details": [
        (1, *_LINE),
        (1, *_LINE),
        (1, "B", 1, 5, 2),
        (1, "a", 1, 10, 3),
        (2, "A", -30, 12, 1),
        (2, "B", 0, 0, None),
        (3, "A", 1, None, 1),
        (3, "B", 4, "0.01", 1),
        (3, "A ", 1, 1, 2),
        (4, "C", 3, 2, 1),
        (4, "～", 1, "1.10", 2),
        (5, "🚂", 1, "1.05", 1),
        (5, "🚂", 1, "1.15", 1),
        (5, "A", 1, 11, 1),
        (6, "A", 7, 1, 1),
        (7, "A", 1, 1, 1),
        (8, "A", 1, 2, 1),
        (8, None, 1, 2, 2),
        (10, "F", None, 2, 1),
        (404, "E", 5, 1, 1),
        (500, "A", 1, 20, 1),
        (None, "A", 1, 1, 1),
        (None, None, None, None, None),
        (MAX_ID, "C", MAX_INT, MAX_PRICE, 1),
        (MAX_ID, "C", MAX_INT, MAX_PRICE, 1),
        (1, *_LINE),
    ],
    "payments": [
        (1, 20, "K-1", "2023-12-31"),
        (1, 20, "K-1", "2023-12-31"),
        (1, "-0.50", "", "2024-01-01"),
        (1, None, None, None),
        (2, 6, r"\N", "2024-03-01"),
        (3, None, "K-2", "2024-01-02"),
        (4, -3, "K-3", None),
        (5, 8, "K-4", "2022-01-01"),
        (6, 8, "K-5", "2022-01-01"),
        (8, 50, "K-6", "2024-02-02"),
        (404, 1, "K-7", "2024-02-02"),
        (None, 9, "K-8", "2024-02-02"),
        (None, None, None, None),
        (MAX_ID, MAX_PRICE, "K-9", "2021-01-01"),
    ],
    "order_changes": [
        (
            5,
            1,
            "update",
            "2024-03-10 02:30",
            "2024-03-10 03:30:00.000001",
            2,
            "2022-03-01",
        ),
        (
            5,
            1,
            "update",
            "2024-03-10 02:30",
            "2024-03-10 03:30:00.000001",
            2,
            "2022-03-01",
        ),
        (6, 2, "delete", "2024-01-01 10:00", "2024-01-01 09:00", 1, "2022-03-01"),
        (8, 3, "insert", "2024-01-01 10:00", "2024-01-10 10:00", 1),
        (
            9,
            500,
            "update",
            "2024-02-01 23:59:59.999999",
            "2024-02-02 00:00",
            8,
            "2024-02-01",
        ),
        (10, 600, "delete", "2024-02-01 00:00", "2024-02-01 00:00"),
        (11, 4, "Delete", "2024-02-01 00:00", "2024-02-01 00:00", None),
        (
            12,
            5,
            "update",
            "2024-02-01 00:00",
            "2024-02-01 00:00",
            3,
            None,
            None,
            None,
            "open",
            "",
        ),
        (7, 3, "delete", "2024-01-01 10:00", "2024-01-01 09:30"),
        (4, 1, "delete", "2024-03-11 00:00", "2024-03-11 01:00"),
        (3, 2, "update", "2024-01-01 09:00", "2024-01-09 09:00", 1),
        (8, 3, "insert", "2024-01-01 10:00", "2024-01-10 10:00", 1),
    ],
    "order_docs": [
        (
            1,
            20,
            1,
            "2024-02-01",
            None,
            None,
            "held",
            None,
            [_LINE, _LINE],
            [_PAYMENT, _PAYMENT],
        ),
        (
            2,
            20,
            1,
            "2024-02-01",
            None,
            None,
            "held",
            None,
            [_LINE, _LINE],
            [_PAYMENT, _PAYMENT],
        ),
        (
            3,
            20,
            6,
            "2024-02-02",
            None,
            None,
            "held",
            "",
            [None, _LINE],
            [_PAYMENT, None, ()],
        ),
        (
            4,
            21,
            4,
            "2024-03-01",
            None,
            None,
            "disputed",
            None,
            [("A", 1, None), ("B", 1, 1)],
            [],
        ),
        (5, 22, 3, None, None, None, "held", None, None, []),
        (6, 22, 3, None, None, None, "held", None, [], []),
        (7, 23, 2, None, None, None, "held", None, [], None),
        (
            8,
            None,
            3,
            "2024-01-01",
            None,
            None,
            "held ",
            None,
            [_LINE, ("C", None, 2)],
            [],
        ),
        (
            9,
            None,
            3,
            "2024-01-01",
            None,
            None,
            "held ",
            None,
            [_LINE, ("C", None, 2)],
            [],
        ),
        (
            10,
            1,
            5,
            "2024-05-01",
            None,
            None,
            "open",
            None,
            None,
            [(7, "K-1"), (None, "K-2")],
        ),
        (
            11,
            24,
            None,
            "2024-05-01",
            None,
            None,
            None,
            None,
            [("E", 1, 1), ()],
            [_PAYMENT],
        ),
        (
            12,
            25,
            404,
            "2024-05-01",
            None,
            None,
            "held",
            None,
            [("a", -1, 1), ("Z", 1, 1)],
            [None],
        ),
        (13, 26, 1, None, None, None, None, None, [None], [_PAYMENT]),
        (14, 26, 1, None, None, None, None, None, [()], [_PAYMENT]),
        (MAX_ID, 27, 7, None, None, None, None, None, [("C", MAX_INT, MAX_PRICE)] * 2),
        *(
            (100 + n, 30, 7, None, None, None, text, text)
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ),
        (0, 20, 1, None, None, None, None, None, [("A", -9, 12)]),
    ],
    "order_json": [
        (1, '{"order_number": 1, "payments": [null, {"amount": 1.005}]}'),
        (2, '{"order_number": 2'),
        (3, None),
    ],
}

# Hot key values assigned to every third row of the skewed tables.
HOT_VALUES = {
    "employees": {"reports_to": 7000, "office_code": "1"},
    "customers": {"sales_rep_employee_number": 7000, "country": None},
    "customer_orders": {"customer_number": 200000},
    "order_details": {"product_code": "MK43-00000000", "order_number": 5000000},
    "payments": {"customer_number": None},
    "order_changes": {"order_number": 5000000},
    "order_docs": {"customer_number": 200000, "order_number": 5000000},
}


def coerce_value(value, data_type: DataType):
    """Coerce shorthand to ``data_type``: parse dates and decimals, and pad structs with nulls."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        padded = [*value, *[None] * (len(data_type) - len(value))]
        return {
            field.name: coerce_value(item, field.dataType)
            for field, item in zip(data_type, padded)
        }
    if isinstance(data_type, ArrayType):
        return [coerce_value(item, data_type.elementType) for item in value]
    if isinstance(data_type, DecimalType):
        return Decimal(value).quantize(Decimal("0.01"))
    if isinstance(data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [coerce_value(row, schema) for row in rows], to_arrow_schema(schema)
    )


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from shorthand rows, using the schema of the sales table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every sales table to ``folder``; tables missing from ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_skewed(source: Path, folder: Path) -> str:
    """Copy the tables in ``source`` to ``folder``, assigning a third of the rows to a hot key."""
    for name in SCHEMAS:
        source_table = pq.read_table(source / f"{name}.parquet")
        rows = source_table.to_pylist()
        for column_index, (column, value) in enumerate(
            HOT_VALUES.get(name, {}).items()
        ):
            for row_index, row in enumerate(rows):
                # Select by change_id where present so duplicate changes stay identical.
                if row.get("change_id", row_index) % 3 == column_index:
                    row[column] = value
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), folder / f"{name}.parquet"
        )
    return str(folder)
