"""The two representations of the sales data: seven flat tables and four document collections."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from salesnest.operators.nesting import embed_one
from salesnest.plans.concurrency import run_concurrently
from salesnest.plans.lineage import materialize
from salesnest.sources.schemas import (
    DOCUMENT_SCHEMAS,
    KEY_COLUMNS,
    SCHEMAS,
    require_columns,
)
from salesnest.sources.store import Store


class _LazyFrames:
    """Named DataFrames, each loaded once on first access."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = cache(loader)
        self._locks: dict[str, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            return self._load(name)

    @classmethod
    def of(cls, **frames: DataFrame) -> Self:
        """Create an instance from existing DataFrames."""
        return cls(frames.__getitem__)

    def open(self, spark: SparkSession, names: Sequence[str]) -> dict[str, DataFrame]:
        """Load the named DataFrames concurrently and return them keyed by name."""
        return dict(zip(names, run_concurrently(spark, self.__getitem__, names)))

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the named DataFrames replaced."""
        return type(self)(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    @property
    def employees(self) -> DataFrame:
        return self["employees"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]


class SalesTables(_LazyFrames):
    """The flat tables. A payment belongs to a customer, not to an order."""

    @classmethod
    def read(
        cls, store: Store, name_overrides: Mapping[str, str] | None = None
    ) -> Self:
        """Read tables from a store. ``name_overrides`` maps logical names to stored names."""

        def load(name: str) -> DataFrame:
            df = store.read((name_overrides or {}).get(name, name), SCHEMAS[name])
            require_columns(df, name, KEY_COLUMNS[name])
            return _stage_as_parquet(df, store, name)

        return cls(load)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read from a folder of Parquet tables."""
        return cls.read(Store(spark, folder))

    @property
    def offices(self) -> DataFrame:
        return self["offices"]

    @property
    def customer_orders(self) -> DataFrame:
        return self["customer_orders"]

    @property
    def order_details(self) -> DataFrame:
        return self["order_details"]

    @property
    def payments(self) -> DataFrame:
        return self["payments"]


class SalesDocuments(_LazyFrames):
    """The collections. Orders embed ``order_details`` and ``payments``, employees an ``office``."""

    @classmethod
    def read(
        cls, store: Store, name_overrides: Mapping[str, str] | None = None
    ) -> Self:
        """Read collections from a store. ``name_overrides`` maps logical names to stored names."""

        def load(name: str) -> DataFrame:
            df = store.read(
                (name_overrides or {}).get(name, name), DOCUMENT_SCHEMAS[name]
            )
            return _stage_as_parquet(df, store, name)

        return cls(load)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read from a Parquet folder containing ``order_docs`` and the flat tables."""
        store = Store(spark, folder)

        def load(name: str) -> DataFrame:
            if name == "employees":
                return embed_one(
                    store.read(name), store.read("offices"), "office_code", "office"
                )
            return store.read("order_docs" if name == "orders" else name)

        return cls(load)

    @property
    def orders(self) -> DataFrame:
        return self["orders"]


def _stage_as_parquet(df: DataFrame, store: Store, name: str) -> DataFrame:
    """Stage a text or database table as Parquet, which also validates every record.

    Jobs scan a table several times, usually for a single column, so this avoids repeated parsing.
    """
    return df if store.is_columnar else materialize(df, name)
