"""Group and deduplicate near-duplicate documents using SimHash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, struct, xxhash64

from salesnest.functions.names import quoted
from salesnest.llm.columns import unique_column_name
from salesnest.llm.simhash.components import connected_components
from salesnest.llm.simhash.fingerprints import SHINGLE_WORDS, with_fingerprint
from salesnest.llm.simhash.links import MAX_DISTANCE, link_fingerprints
from salesnest.plans.lineage import materialize


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its group's minimum key).

    Fingerprints within a Hamming distance of ``max_distance`` are grouped transitively. Texts are
    not truncated. Null and empty texts have fingerprint 0 and therefore share a group. Duplicate
    rows are preserved. Rows with null keys are grouped normally, and a group with only null keys
    has a null id. Other columns are ignored, and empty input produces empty output.
    """
    keyed_docs = docs.select(quoted(key).alias("key"), quoted(text).alias("text"))
    members = materialize(
        _with_duplicate_group(keyed_docs, shingle_words, max_distance), "members"
    )
    component_ids = members.groupBy("group").agg(F.min("key").alias("component_id"))
    # Materializing both sides lets adaptive query execution split skewed groups in the join.
    joined = members.join(materialize(component_ids, "groups").hint("merge"), "group")
    return joined.select(col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, with its columns unchanged.

    The row with the minimum key is kept, ordering nulls last. Ties are broken by a hash of the
    row's values, and identical rows are deduplicated.
    """
    value_columns = (
        array(quoted(name)).cast("string") for name in docs.columns if name != text
    )
    row_id = struct(
        quoted(key).isNull().alias("keyless"),
        quoted(key).alias("key"),
        xxhash64(quoted(text), *value_columns).alias("values"),
    )
    keyed_docs = docs.select(row_id.alias("key"), quoted(text).alias("text"))
    join_key = unique_column_name(docs, "identity")
    groups = _with_duplicate_group(keyed_docs, shingle_words, max_distance).groupBy(
        "group"
    )
    # Cast both keys to string so their types match and the join reuses the deduplication shuffle.
    retained_ids = groups.agg(F.min("key").cast("string").alias(join_key)).select(
        join_key
    )
    distinct_docs = docs.withColumn(join_key, row_id.cast("string")).dropDuplicates(
        [join_key]
    )
    return distinct_docs.join(retained_ids, join_key, "left_semi").drop(join_key)


def _with_duplicate_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (minimum connected fingerprint)."""
    fingerprints = materialize(
        with_fingerprint(docs, shingle_words).drop("text"), "fingerprints"
    )
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    joined = fingerprints.join(
        roots.toDF("fingerprint", "root").hint("merge"), "fingerprint", "left"
    )
    return joined.select(
        "key", "fingerprint", coalesce("root", "fingerprint").alias("group")
    )
