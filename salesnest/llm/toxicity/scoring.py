"""Fit the toxicity grammar to labelled documents and apply it to a corpus."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from salesnest.functions.names import quoted
from salesnest.llm.batches import with_arrow_columns, to_valid_utf8
from salesnest.llm.sampling import SAMPLE_BYTES, sample_rows, sample_texts
from salesnest.llm.toxicity.learning import learn_lexicon, learn_weights
from salesnest.llm.toxicity.model import ToxicityModel

THRESHOLD = 0.7
SCORES_SCHEMA = """score double,
    clauses array<struct<start: int, end: int, pattern: array<string>, weight: double>>"""


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 2000,
    max_clean: int = 6000,
    key: str = "doc_id",
    text: str = "text",
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit the insult lexicon and weights from ``labels`` (``key``, and ``toxic`` as 0 or 1).

    The training sample is capped at ``max_toxic`` toxic documents, ``max_clean`` clean documents
    and ``max_bytes`` in total. Null keys and labels are ignored, and keys with conflicting labels
    are treated as toxic. Falls back to the built-in English grammar if no documents are labelled.
    """
    unique_labels = (
        labels.select(
            quoted(key).alias("key"), col("toxic").cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(unique_labels.groupBy("toxic").count().collect())
    num_toxic = class_counts.get(True, 0)
    num_clean = class_counts.get(False, 0)
    sampled_labels = sample_rows(
        unique_labels.filter("toxic"), max_toxic, num_toxic
    ).union(sample_rows(unique_labels.filter("NOT toxic"), max_clean, num_clean))
    texts = docs.select(quoted(key).alias("key"), to_valid_utf8(text).alias("text"))
    grouped_texts = texts.join(broadcast(sampled_labels), "key").groupBy("key", "toxic")
    labelled = grouped_texts.agg(F.max("text").alias("text"))
    max_rows = max_toxic + max_clean
    sample = (
        sample_texts(labelled, max_rows, max_bytes, total=max_rows)
        .toArrow()
        .sort_by("key")
    )
    toxic, clean = (
        sample["text"].filter(mask).combine_chunks()
        for mask in (sample["toxic"], pc.invert(sample["toxic"]))
    )
    lexicon = learn_lexicon(toxic, clean)
    clean_weight = max(num_clean / max_clean, 1) / max(num_toxic / max_toxic, 1)
    return ToxicityModel(
        lexicon, learn_weights(ToxicityModel(lexicon), toxic, clean, clean_weight)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and the matched ``clauses`` with their patterns and weights.

    Only the text column is read, and it is never truncated. Null and empty texts score 0. Rows are
    scored independently, so duplicates are preserved and empty input produces empty output.
    Existing ``score`` and ``clauses`` columns are replaced.
    """

    def score_batch(texts: pa.Array) -> list[tuple]:
        return [
            (
                model.score(clauses),
                [(*clause[:3], model.weight(clause)) for clause in clauses],
            )
            for clauses in model.clauses(texts)
        ]

    return with_arrow_columns(docs, text, score_batch, SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    packed = docs.select(struct("*").alias("row"), quoted(text).alias("text"))
    return (
        score_toxicity(packed, model).filter(col("score") < threshold).select("row.*")
    )
