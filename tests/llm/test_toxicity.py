"""Tests for the toxicity clause grammar and model training. The abusive sentences are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from salesnest.llm import queries
from salesnest.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from salesnest.llm.toxicity.learning import learn_lexicon
from tests.llm.corpus import (
    documents,
    make_df,
    collect_ordered_column,
    make_numbered_documents,
    generate_prose,
)
from tests.support import assert_rows_equal, collect_rows

MODEL = ToxicityModel()
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, patterns, toxic",
    [
        ("You are an IDIOT.", ["insult"], True),
        ("You stupid moron!", ["insults"], True),
        ("What a stupid plan.", ["insult unaimed_insult"], False),
        ("The soup was disgusting.", ["slight unaimed_insult"], False),
        ("You are not really an idiot.", ["insult negated"], False),
        ("You aren’t stupid.", ["insult negated"], False),
        ("It is not far, you idiot.", ["insult"], True),
        ("I will hurt you.", ["threat"], True),
        ("I am going to punch him.", ["threat"], True),
        ("I will never hurt you.", ["threat negated"], False),
        ("I won't hurt you.", ["threat negated"], False),
        ("This will kill the process.", ["threat unaimed_threat"], False),
        ("The shoes hurt you.", [], False),
        ("A witness said that you are an idiot.", ["insult reported"], False),
        ('The note read "Stop. I will hurt you".', ["threat reported"], False),
        ("They said hello. You are an idiot.", ["insult"], True),
        ("You ordered an oxymoron.", [], False),
        ('Take the 5" nail. You are an idiot.', ["insult"], True),
        ('It read "you idiot" in red.', ["insult reported"], False),
        ('It read "since 1999" you idiot.', ["insult"], True),
        ("I just told you that you are an idiot.", ["insult"], True),
        ("I hear they said you are an idiot.", ["insult reported"], False),
        ("You are an 1d10t.", ["insult"], True),
        ("You are stuuupid.", ["insult"], True),
        ("Your knot is looser than in 1007.", [], False),
        ("Du bist ein Idiot.", ["insult"], True),
        ("Du bist kein Idiot.", ["insult negated"], False),
        ("Ich werde dich töten.", ["threat"], True),
        ("Jemand sagte, du bist ein Trottel.", ["insult reported"], False),
        ("Tu es un imbécile.", ["insult"], True),
        ("Tu n'es pas un idiot.", ["insult negated"], False),
        ("Je vais te tuer.", ["threat"], True),
        ("Eres un idiota.", ["insult"], True),
        ("Voy a matarte.", ["threat"], True),
        ("No te voy a matar.", ["threat negated"], False),
    ],
)
def test_clauses_are_scored_in_context(text, patterns, toxic):
    (clauses,) = MODEL.clauses(pa.array([text]))
    assert [" ".join(clause.pattern) for clause in clauses] == patterns
    assert (MODEL.score(clauses) >= 0.7) == toxic


def test_detects_clause_at_end_of_long_text(spark):
    text = "İ🚂 " + generate_prose(200_000) + " Well, you utter moron!"
    (clause,) = (
        score_toxicity(make_numbered_documents(spark, [text]), MODEL).first().clauses
    )
    assert text[clause.start : clause.end] == "you utter moron"


def test_handles_edge_cases_and_column_name_conflicts(spark):
    rows = [(1, None), (2, ""), (None, "you idiot"), (3, "fine"), (3, "fine")]
    docs = documents(spark, rows).withColumns({"score": lit("mine"), "record": lit(7)})
    scored_df = score_toxicity(docs, MODEL).select("doc_id", "score", "record")
    assert_rows_equal(
        scored_df, [(1, 0, 7), (2, 0, 7), (None, 0.9, 7), (3, 0, 7), (3, 0, 7)]
    )
    assert_rows_equal(drop_toxic(docs, MODEL), docs.filter("doc_id IS NOT NULL"))


def test_fit_returns_default_model_without_usable_labels(spark):
    labels_df = make_df(spark, [(None, 1), (0, None), (5, 1)], LABEL_SCHEMA)
    for docs in (
        make_numbered_documents(spark, []),
        make_numbered_documents(spark, [None, "text"]),
    ):
        model = fit_toxicity(docs, labels_df)
        assert (model.lexicon, model.weights) == ({}, MODEL.weights)
        assert score_toxicity(docs, model).count() == docs.count()


def test_learns_stem_of_unknown_insult(spark):
    suffixes = ["en", "er", "es", "ig"] * 10
    toxic_texts = [
        f"{generate_prose(30, n)} zarg{suffix}. {generate_prose(9, n)} zargo."
        for n, suffix in enumerate(suffixes)
    ]
    clean_texts = [generate_prose(60, seed) for seed in range(100, 300)]
    labels_df = make_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(240)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        make_numbered_documents(spark, toxic_texts + clean_texts), labels_df
    )
    assert model.lexicon == {"zarg*": "insult"}
    scores = collect_ordered_column(
        score_toxicity(
            make_numbered_documents(spark, ["zargus!", generate_prose(50)]), model
        ),
        "score",
    )
    assert scores[0] >= 0.7 and scores[1] == 0


def test_lexicon_excludes_words_specific_to_duplicated_toxic_text():
    near_duplicates = [
        f"{generate_prose(80)} zarg heliotrope {number}" for number in range(300)
    ]
    distinct_texts = [f"{generate_prose(40, seed)} zarg" for seed in range(1, 40)]
    clean_texts = [generate_prose(60, seed) for seed in range(100, 300)]
    assert list(
        learn_lexicon(pa.array(near_duplicates + distinct_texts), pa.array(clean_texts))
    ) == ["zarg"]


def test_held_out_accuracy_without_label_leakage(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    scores_df = queries.toxicity_scores(spark, data_dir)
    outcomes = collect_rows(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        outcomes.count((1, 1)) >= 4 * outcomes.count((1, 0)) and (0, 1) not in outcomes
    )

    flipped_label = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), scores_df)
