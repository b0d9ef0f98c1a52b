"""Escape column names that come from the data and may contain dots, spaces or backticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quoted(name: str) -> Column:
    """Return the top-level column with exactly this name, escaping special characters."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of ``df`` in order, omitting those in ``excluded``."""
    return [quoted(name) for name in df.columns if name not in excluded]
