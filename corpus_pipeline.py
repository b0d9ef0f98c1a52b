"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage processes texts without truncation, returns empty output for empty input, and passes
through nulls and extra columns regardless of name. All but the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from salesnest.llm.decontamination import drop_contaminated
from salesnest.llm.pieces import load_vocabulary, sample_segmentations
from salesnest.llm.pii import bootstrap_tagger, redact_personal_data
from salesnest.llm.queries import read_table, fit_toxicity_model
from salesnest.llm.simhash import drop_near_duplicates
from salesnest.llm.toxicity import drop_toxic
from salesnest.plans.lineage import materialize
from salesnest.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or more from the grammar model fitted on ``labels``.

    Scores depend only on the text, so null ids and duplicate rows get no special handling. Null and
    empty texts are kept.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the lowest id (nulls last).

    Exact duplicates collapse to one row, and ties on id are broken by a hash. Null and empty texts
    form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a 10-word n-gram with a ``benchmark`` item, regardless of id.

    Null and empty texts are kept, as are duplicates of uncontaminated rows.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, which is null for null text.

    All rows are kept, including duplicates. Overlapping matches are merged into one placeholder.
    """
    masked = redact_personal_data(docs, bootstrap_tagger(docs))
    return masked.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with sampled ``segmentations``, seeded by the row's id.

    Duplicate rows get identical results, null is a valid id, and null or empty text yields no
    tokens. Existing ``segmentations`` and ``round_trip`` columns are overwritten.
    """
    return sample_segmentations(docs, load_vocabulary()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of documents, labels and benchmark")
    parser.add_argument("target", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.target)
