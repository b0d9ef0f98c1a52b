"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from salesnest.llm.columns import text_or_empty
from salesnest.llm.decontamination import (
    build_index,
    contamination_report,
    find_matches,
)
from salesnest.llm.extraction import bootstrap_extractor, extract_main_text
from salesnest.llm.licenses import default_model, scan_licenses
from salesnest.llm.pieces import load_vocabulary, sample_segmentations
from salesnest.llm.pii import bootstrap_tagger, find_personal_data
from salesnest.llm.pii.patterns import PATTERN_KINDS
from salesnest.llm.quality_rules import check_quality, compile_rules, get_rules_by_name
from salesnest.llm.simhash import near_duplicate_groups
from salesnest.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from salesnest.llm.toxicity.scoring import THRESHOLD
from salesnest.llm.urls import UrlRule, filter_urls

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# A page is labelled as spam if it fails any of SPAM_RULES or its URL contains any of SPAM_WORDS.
SPAM_RULES = ("symbols", "shouting", "repetitive")
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "xxx",
)
# Quality rules every document must pass, regardless of which other rules are configured.
BASE_RULES = ("too_short", "repetitive")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the evaluation split, which holds about a third of the documents."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the toxicity grammar on the labels in the training split."""
    return fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and contributing clauses."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "clauses",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    index = build_index(read_table(spark, data_dir, "documents"))
    matches = find_matches(index, read_table(spark, data_dir, "benchmark"))
    return contamination_report(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with a round-trip check."""
    encoded_df = sample_segmentations(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )
    return encoded_df.select("doc_id", "segmentations", "round_trip")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each page's URL, using spam heuristics to label URL templates."""
    page_text = regexp_replace(text_or_empty("html"), r"<[^<>]*+>|&#?\w++;", " ")
    is_spam = ~compile_rules(page_text, get_rules_by_name(SPAM_RULES))["kept"]
    url_has_spam_word = col("url").rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
    label = when(url_has_spam_word, True).when(col("html").isNotNull(), is_spam)
    classified_df = filter_urls(read_table(spark, data_dir, "pages"), label, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a digest of the regex matches."""
    docs = read_table(spark, data_dir, "documents")
    tagger = bootstrap_tagger(docs)
    kinds = [*PATTERN_KINDS, *sorted(set(tagger.kinds) - set(PATTERN_KINDS))]

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        sorted_spans = concat(
            *(sort_array(filter_by_kind(spans, kind)) for kind in kinds)
        )
        span_strings = transform(
            sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    regex_spans = col("pattern_spans")
    return find_personal_data(docs, tagger).select(
        "doc_id",
        *(
            size(filter_by_kind(regex_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(regex_spans), 256).alias("base_sha256"),
        serialize_spans(concat(regex_spans, "tagged_spans")).alias("spans"),
        size("tagged_spans").cast("long").alias("n_added"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, bootstrap_extractor(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and the rules it fails."""
    return check_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        exists("failed_rules", lambda rule: rule.isin(*BASE_RULES)).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected license and the supporting notices."""
    licenses_df = scan_licenses(
        read_table(spark, data_dir, "documents"), default_model()
    )
    return licenses_df.select("doc_id", "license", "families", "notices")
