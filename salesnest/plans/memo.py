"""Memoization scoped to the lifetime of a DataFrame."""

from collections import defaultdict
from collections.abc import Callable, Hashable
from functools import wraps
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

Result = TypeVar("Result")


def once_per_frame(function: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize ``function(df, *args)`` so that it runs once, even with concurrent callers."""
    cache = WeakKeyDictionary()

    @wraps(function)
    def wrapper(df: DataFrame, *args: Hashable) -> Result:
        locks, results = cache.setdefault(df, (defaultdict(Lock), {}))
        with locks[args]:
            if args not in results:
                results[args] = function(df, *args)
            return results[args]

    return wrapper
