"""Migrate flat sales tables to nested documents and report on both data models with PySpark."""

from salesnest.model import SalesDocuments, SalesTables
from salesnest.session import build_session
from salesnest.sources.collection import Batch, Collection
from salesnest.sources.store import Store

__all__ = [
    "Batch",
    "Collection",
    "SalesDocuments",
    "SalesTables",
    "Store",
    "build_session",
]
