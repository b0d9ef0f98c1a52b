"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORDS = """the a of and to in is that river stone garden window morning letter market bridge winter
    harbour candle meadow ladder orchard lantern valley thunder basket village painter journey
    carries opens follows gathers mends crosses quiet narrow golden distant early""".split()


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string").coalesce(2)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def generate_prose(num_words: int, seed: int = 0) -> str:
    """Generate random, benign filler text with a few sentences per line."""
    rng = Random(seed)
    separators = rng.choices([" ", ". ", ".\n"], [40, 3, 1], k=num_words)
    return (
        "".join(rng.choice(WORDS) + separator for separator in separators).rstrip(
            " .\n"
        )
        + "."
    )
